"""Read and write a target's control table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemill.layouts import CONTROL_LAYOUT
from telemill.operators.control import SOURCE_KEY_COLUMNS, upsert_control
from telemill.runtime.scratch import materialize
from telemill.sinks import Load, Marks, Target
from telemill.sources.landing import empty_frame


def read_control(target: Target) -> DataFrame:
    """Read the control table, or return an empty DataFrame before the first export."""
    if not target.exists(target.names.control):
        return empty_frame(target.spark, CONTROL_LAYOUT.ddl)
    return target.read(target.names.control).select(CONTROL_LAYOUT.names)


def build_control_overwrite(target: Target, control_df: DataFrame) -> Load:
    """Build a load that overwrites the whole control table, as it has only one row per source."""
    return Load.overwriting(target.names.control, CONTROL_LAYOUT, control_df)


def store_control(
    target: Target, control_df: DataFrame, marks: Marks | None = None
) -> None:
    """Overwrite the control table. On failure, the previous version remains readable."""
    target.commit(build_control_overwrite(target, control_df), marks=marks)


def merge_control(target: Target, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the control table and return its rows with a `change` column."""
    merged = materialize(upsert_control(read_control(target), updates))
    store_control(target, merged)
    return read_control(target).join(
        merged.select(*SOURCE_KEY_COLUMNS, "change"), SOURCE_KEY_COLUMNS
    )
