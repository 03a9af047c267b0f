"""Upserts for warehouse tables, since plain Parquet has no merge operation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from telemill.layouts import Layout
from telemill.runtime.counters import observe_metrics
from telemill.runtime.scratch import materialize
from telemill.runtime.sizing import broadcast_if_small, collect_bounded
from telemill.sinks.folder_target import PART_COLUMN, PartRewrite
from telemill.sinks.target import Days, Load
from telemill.sinks.warehouse import Warehouse


def collect_partition_days(df: DataFrame, layout: Layout) -> set[int]:
    """Return the distinct partition days or bands in `df`."""
    return {
        day
        for (day,) in collect_bounded(
            df.selectExpr(layout.epoch_day).distinct(), "days"
        )
    }


def stage_with_days(df: DataFrame, layout: Layout) -> tuple[DataFrame, set[int]]:
    """Materialize `df` and collect its partition days in the same pass."""
    df, metrics = observe_metrics(df, days=f"collect_set({layout.epoch_day})")
    return materialize(df), set(metrics["days"])


def build_upsert_load(
    warehouse: Warehouse,
    table: str,
    layout: Layout,
    df: DataFrame,
    first_by: Sequence[str] = (),
    days: Days | None = None,
) -> Load:
    """Build a load that upserts `df`, which must be unique on `layout.key`, into a table.

    Key matching is null-safe. New keys are appended, and only parts that contain a replaced row
    are rewritten. On a match, the row that sorts first by `first_by` is kept, or the incoming row
    if `first_by` is empty. `days` limits the partitions searched for existing keys when the key
    does not include the time column.
    """
    if not warehouse.exists(table):
        return Load.into(table, layout, df)
    incoming_df, existing_df = _stage_with_merge_candidates(
        warehouse, table, layout, df, days
    )
    merge_key = struct(*layout.key).alias("_key")
    sort_key = struct(*first_by) if first_by else lit(None)
    should_replace = col("new") < col("old") if first_by else lit(True)
    matches_df, metrics = observe_metrics(
        existing_df.select(merge_key, sort_key.alias("old"), PART_COLUMN)
        .join(
            broadcast_if_small(incoming_df.select(merge_key, sort_key.alias("new"))),
            "_key",
        )
        .select("_key", PART_COLUMN, should_replace.alias("won")),
        parts=f"collect_set(if(won, {PART_COLUMN}, NULL))",
    )
    matches_df = materialize(matches_df)

    def anti_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.select("*", merge_key).join(
            broadcast_if_small(right_df), "_key", "left_anti"
        )

    retained_df = anti_join(
        warehouse.read_parts(table, metrics["parts"]), matches_df.where("won")
    )
    upserts_df = anti_join(incoming_df, matches_df.where("NOT won"))
    merged_df = retained_df.unionByName(upserts_df, allowMissingColumns=True)
    evolved_layout = warehouse.layout(table).evolved_for(layout)
    return PartRewrite.of_parts(table, evolved_layout, merged_df, metrics["parts"])


def _stage_with_merge_candidates(
    warehouse: Warehouse, table: str, layout: Layout, df: DataFrame, days: Days | None
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized incoming rows and the existing rows that may match their keys.

    If the key includes the time column, only the incoming rows' days are read. In all cases,
    range filters on numeric key columns let Parquet skip files outside the incoming key range.
    """
    numeric_keys = [name for name in layout.key if layout.field(name).type == "bigint"]
    df, metrics = observe_metrics(
        layout.fit(df),
        _days=f"collect_set({layout.epoch_day})",
        **{name: f"array(min({name}), max({name}))" for name in numeric_keys},
    )
    incoming_df = materialize(df)
    existing_df = warehouse.locate(
        table, set(metrics["_days"]) if layout.time in layout.key else days
    )
    for name in numeric_keys:
        existing_df = existing_df.where(
            col(name).between(*metrics[name]) | col(name).isNull()
        )
    return incoming_df, existing_df
