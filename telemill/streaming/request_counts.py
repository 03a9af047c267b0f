"""Run the request count search over hourly windows, counting late arrivals separately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemill.layouts import Layout
from telemill.operators.requests import TRANSACTION_KEY, flag_late_arrivals
from telemill.plans.settings import Schedule
from telemill.runtime.scratch import materialize
from telemill.runtime.sizing import broadcast_if_small
from telemill.sinks import Load, Marks, Warehouse
from telemill.sinks.merge import stage_with_days
from telemill.streaming.runner import StreamOptions, start_stream

_GROUP_KEYS = [*TRANSACTION_KEY, "hour_ms"]


def start_request_counts(
    txn_records: DataFrame,
    warehouse: Warehouse,
    table: str,
    options: StreamOptions,
    lag_minutes: int = Schedule.default_lag_minutes,
) -> StreamingQuery:
    """Maintain `on_time` and `late` counts per account, transaction and hour in `table`.

    A request is late if it was received more than `lag_minutes` after its hour ended, regardless of
    processing time. Counted request ids are stored by day in `<table>_seen` for deduplication.
    Duplicates share the original's event time, so only that day's partition is scanned.
    """
    seen_table = f"{table}_seen"

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        requests = flag_late_arrivals(batch, lag_minutes)
        requests, days = stage_with_days(
            requests, Layout.like(requests, time="hour_ms")
        )
        request_ids = requests.select("request_id", "hour_ms")
        duplicate_ids = warehouse.read_days(seen_table, days, like=request_ids).join(
            broadcast_if_small(request_ids), "request_id", "left_semi"
        )
        new_requests = materialize(
            requests.join(duplicate_ids, "request_id", "left_anti")
        )
        increments = new_requests.selectExpr(
            *_GROUP_KEYS, "bigint(NOT is_late) AS on_time", "bigint(is_late) AS late"
        )
        counts = (
            warehouse.read_days(table, days, like=increments)
            .unionByName(increments)
            .groupBy(_GROUP_KEYS)
            .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))
        )
        warehouse.commit(
            warehouse.replacing_days(
                table, Layout.like(counts, time="hour_ms"), counts, days
            ),
            Load.of(
                seen_table, new_requests.select(request_ids.columns), time="hour_ms"
            ),
            marks=marks,
        )

    source = txn_records.select(
        "request_id", *TRANSACTION_KEY, "event_timestamp", "received_at"
    )
    return start_stream(source, warehouse, options, process_batch)
