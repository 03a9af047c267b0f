"""Deduplicate events, count them by tier, and measure their impact on latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    when,
    zeroifnull,
)

from telemill.functions import exact_sum, ratio
from telemill.functions.times import HOUR_MS, period_number, utc_day
from telemill.operators import APPLICATION_KEY
from telemill.operators.relational import join_lookup, keep_first, union_all
from telemill.operators.series import TIME_COLUMN
from telemill.runtime.scratch import materialize

EVENT_KEY = ["controller", "event_id"]
DELIVERY_ORDER = ["fetched_at", "doc_id"]

_TOTAL_COLUMNS = ("points", "count", "sum")


def deduplicate_events(event_docs: DataFrame) -> DataFrame:
    """Keep the first delivery of each event; overlapping polls return duplicates."""
    return keep_first(event_docs, ["event_id", "controller"], DELIVERY_ORDER)


def filter_events_by_type(event_docs: DataFrame, event_type: str) -> DataFrame:
    """Return the events whose first delivery has the given type.

    Only events with at least one delivery of that type are shuffled.
    """
    has_type = col("event_type") == event_type
    candidates = event_docs.where(has_type).select(EVENT_KEY).distinct()
    return deduplicate_events(
        join_lookup(event_docs, candidates, EVENT_KEY, "doc_id")
    ).where(has_type)


def count_by_tier(events: DataFrame, entity_tiers: DataFrame) -> DataFrame:
    """Count events and errors per tier and UTC day. An event counts once per tier it references."""
    entities = concat(array("triggered_entity"), coalesce("affected_entities", array()))
    event_entities = events.select(
        *APPLICATION_KEY,
        "event_id",
        utc_day("event_time").alias("day"),
        col("severity").eqNullSafe("ERROR").alias("is_error"),
        inline(entities),
    )
    entity_key = [*APPLICATION_KEY, "entity_type", "entity_id"]
    group_key = [*APPLICATION_KEY, "tier_id", "day", "tier_name"]
    return (
        join_lookup(
            event_entities, materialize(entity_tiers), entity_key, spread_by="event_id"
        )
        .select(*group_key, "event_id", "is_error")
        .distinct()
        .groupBy(group_key)
        .agg(count("*").alias("event_count"), count_if("is_error").alias("error_count"))
    )


def compute_latency_around_events(
    events: DataFrame, points: DataFrame, span_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the application's mean latency over the `span_ms` before and after each event.

    To avoid a range join between events and points, running totals are computed within time
    buckets of `span_ms`. Any span is then the tail of one bucket plus the head of the next, so
    the totals only need to be read at three probe timestamps per event time.
    """
    events = materialize(events.select(*EVENT_KEY, "application", "event_time"))
    event_time_key = [*APPLICATION_KEY, "event_time"]
    probes = (
        events.select(event_time_key)
        .distinct()
        .withColumn("probe", explode(lit([-1, 0, 1])))
        .withColumn(TIME_COLUMN, col("event_time") + col("probe") * span_ms)
    )
    totals_by_time = points.groupBy(*APPLICATION_KEY, TIME_COLUMN).agg(
        count("*").alias("points"),
        F.sum("count").alias("count"),
        exact_sum("sum").alias("sum"),
    )
    bucket_window = Window.partitionBy(
        *APPLICATION_KEY, period_number(TIME_COLUMN, span_ms)
    ).orderBy(TIME_COLUMN)
    preceding_window = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = bucket_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    probe_totals = (
        union_all([totals_by_time, probes])
        .withColumns(
            {
                f"head_{name}": zeroifnull(F.sum(name).over(preceding_window))
                for name in _TOTAL_COLUMNS
            }
        )
        .withColumns(
            {
                f"all_{name}": zeroifnull(F.sum(name).over(full_window))
                for name in _TOTAL_COLUMNS
            }
        )
        .where("probe IS NOT NULL")
    )

    def sum_span(start_probe: int, name: str) -> Column:
        head = col(f"head_{name}")
        tail = col(f"all_{name}") - head
        return F.sum(
            when(col("probe") == start_probe, tail).when(
                col("probe") == start_probe + 1, head
            )
        )

    impact = probe_totals.groupBy(event_time_key).agg(
        sum_span(-1, "points").alias("points_before"),
        sum_span(0, "points").alias("points_after"),
        ratio(sum_span(-1, "sum"), sum_span(-1, "count")).alias("latency_before"),
        ratio(sum_span(0, "sum"), sum_span(0, "count")).alias("latency_after"),
    )
    enriched_events = join_lookup(events, impact, event_time_key, spread_by="event_id")
    return enriched_events.select(
        *events.columns, *impact.columns[len(event_time_key) :]
    )
