"""Update tables incrementally, handling late, duplicate, revised and out-of-order documents."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from telemill.functions.times import period_start
from telemill.layouts import Layout
from telemill.operators import SERIES_KEY
from telemill.operators.events import DELIVERY_ORDER, EVENT_KEY, deduplicate_events
from telemill.operators.relational import union_all
from telemill.operators.rollup import summarize_values
from telemill.operators.series import (
    POINT_KEY,
    TIME_COLUMN,
    VERSION_ORDER,
    keep_latest_versions,
    explode_point_versions,
)
from telemill.runtime.scratch import materialize, scratch_scope
from telemill.runtime.sizing import broadcast_if_small
from telemill.sinks import Load, Marks, Warehouse
from telemill.sinks.lots import (
    BUCKET_COLUMN,
    repartition_by_row_count,
    count_rows_per_day,
)
from telemill.sinks.merge import (
    collect_partition_days,
    build_upsert_load,
    stage_with_days,
)

POINT_MEASURES = ["min", "max", "count", "sum", "value", "standard_deviation"]
EVENT_DETAILS = ["application", "event_time", "event_type", "severity", "summary"]
# Maximum number of late values to patch, so their bucket keys are small enough to broadcast.
PATCHED_VALUES = 100_000


def upsert_points(
    warehouse: Warehouse, table: str, metric_docs: DataFrame, marks: Marks | None = None
) -> None:
    """Upsert documents into a table that holds the latest version per series and timestamp.

    Rows keep their version columns, so an older poll cannot overwrite a newer one. Only the
    affected day partitions are read and rewritten, with a single shuffle in between.
    """
    columns = [*POINT_KEY, *VERSION_ORDER, "metric_path", *POINT_MEASURES]
    incoming = explode_point_versions(metric_docs, POINT_MEASURES).select(columns)
    layout = Layout.like(incoming, time=TIME_COLUMN, key=POINT_KEY)
    days = (
        collect_partition_days(explode_point_versions(metric_docs, ()), layout)
        if warehouse.exists(table)
        else set()
    )
    versions = warehouse.read_days(table, days, like=incoming).unionByName(incoming)
    points = keep_latest_versions(
        repartition_by_row_count(versions, layout, SERIES_KEY), within=[BUCKET_COLUMN]
    )
    load = warehouse.replacing_days(table, layout, points, days, grouped=True)
    warehouse.commit(load, marks=marks)


def upsert_events(
    warehouse: Warehouse, table: str, event_docs: DataFrame, marks: Marks | None = None
) -> None:
    """Upsert documents into a table that holds the first delivery of each event.

    An amended event can have a different timestamp, and its ID doesn't identify its day partition.
    The narrow `<table>_keys` index provides that lookup, and is read only for the affected ID ranges.
    """
    events = deduplicate_events(event_docs).select(
        *EVENT_KEY, *DELIVERY_ORDER, *EVENT_DETAILS
    )
    layout = Layout.like(events, time="event_time", key=EVENT_KEY)
    key_table = f"{table}_keys"
    key_layout = Layout.banded(events.select(*EVENT_KEY, "event_time"), "event_id")
    with scratch_scope():
        events, id_ranges = stage_with_days(events, key_layout)
        existing_keys = warehouse.read_days(key_table, id_ranges, like=events)
        matched_keys = existing_keys.join(
            broadcast_if_small(events.select(EVENT_KEY)), EVENT_KEY, "left_semi"
        )
        load = build_upsert_load(
            warehouse,
            table,
            layout,
            events,
            DELIVERY_ORDER,
            collect_partition_days(matched_keys, layout),
        )
        warehouse.commit(load, Load.into(key_table, key_layout, events), marks=marks)


def refresh_rollup(
    warehouse: Warehouse,
    table: str,
    metric_docs: DataFrame,
    width_ms: int,
    marks: Marks | None = None,
) -> None:
    """Incrementally update a rollup (see `summarize_values`) with new documents.

    A maximum cannot be retracted when its value is revised, so the points are also stored in the
    narrow, append-only `<table>_points`. Only the affected day partitions are read. For days with
    few late values, only the affected buckets are recomputed. Other days are recomputed in full,
    which is cheaper than joining to find their unchanged buckets.
    """
    history_table = f"{table}_points"
    bucket_key = [*SERIES_KEY, "bucket_ms"]
    incoming = explode_point_versions(metric_docs, ["value"]).select(
        *POINT_KEY,
        *VERSION_ORDER,
        "value",
        period_start(TIME_COLUMN, width_ms).alias("bucket_ms"),
    )
    rollup_template = summarize_values(incoming)
    history_layout = Layout.like(incoming, time="bucket_ms")
    layout = Layout.like(rollup_template, time="bucket_ms", key=bucket_key)
    daily_counts = count_rows_per_day(incoming, history_layout)
    patch_days = _days_to_patch(warehouse, table, daily_counts)
    with scratch_scope():
        history_dfs = [
            warehouse.read_days(
                history_table, daily_counts.keys() - patch_days, like=incoming
            )
        ]
        unchanged_dfs = []
        if patch_days:
            key_struct = struct(bucket_key)
            late_keys = incoming.where(expr(layout.epoch_day).isin(patch_days)).select(
                key_struct.alias("_late")
            )
            late_keys, join_condition = broadcast(
                materialize(late_keys)
            ), key_struct == col("_late")
            history = warehouse.read_days(history_table, patch_days, like=incoming)
            history_dfs.append(history.join(late_keys, join_condition, "left_semi"))
            existing_buckets = warehouse.read_days(
                table, patch_days, like=rollup_template
            )
            unchanged_dfs.append(
                existing_buckets.join(late_keys, join_condition, "left_anti")
            )
        # Deduplication, aggregation and the file write all reuse this one shuffle.
        versions = repartition_by_row_count(
            union_all([*history_dfs, incoming]), history_layout, SERIES_KEY
        )
        buckets = summarize_values(
            keep_latest_versions(versions, within=[BUCKET_COLUMN]),
            within=[BUCKET_COLUMN],
        )
        merged = union_all([buckets, *unchanged_dfs])
        warehouse.commit(
            Load.into(history_table, history_layout, incoming),
            warehouse.replacing_days(
                table, layout, merged, set(daily_counts), grouped=True
            ),
            marks=marks,
        )


def _days_to_patch(
    warehouse: Warehouse, table: str, daily_counts: Mapping[int, int]
) -> set[int]:
    """Return the existing days with the fewest incoming values, up to `PATCHED_VALUES` values."""
    if not warehouse.exists(table):
        return set()
    existing_days = sorted(
        daily_counts.keys() & warehouse.days(table), key=daily_counts.get
    )
    running_totals = accumulate(daily_counts[day] for day in existing_days)
    return {
        day
        for day, total in zip(existing_days, running_totals)
        if total <= PATCHED_VALUES
    }
