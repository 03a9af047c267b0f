"""Flatten nested documents to the rows of the exported tables.

Each function preserves the document's other columns, so rows retain routing and lineage metadata.
Strings are truncated later, according to the target table's layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    get,
    lit,
    max_by,
    posexplode,
    struct,
)

from telemill.functions.times import ms_to_timestamp
from telemill.operators import SERIES_KEY, SERIES_KEY_ID_FIRST
from telemill.operators.relational import join_lookup
from telemill.runtime.sizing import broadcast_if_small

# The metric name that a controller returns for a path with no data.
PLACEHOLDER_NAME = "METRIC DATA NOT FOUND"
IS_PLACEHOLDER = f"(metric_name <=> '{PLACEHOLDER_NAME}')"
# Sentinel entity id for events that reference no entity.
NO_ENTITY_ID = -1


def is_placeholder() -> Column:
    """Return whether a metric document is a "not found" placeholder. False for null names."""
    return expr(IS_PLACEHOLDER)


def drop_placeholders(metric_docs: DataFrame) -> DataFrame:
    return metric_docs.where(~is_placeholder())


def flatten_metrics(metric_docs: DataFrame) -> DataFrame:
    """Explode `metric_values` into rows numbered by `value_no`; nulls have `has_value` false."""
    exploded = _explode_with_position(metric_docs, "metric_values", "value_no")
    name_columns = {"metricname": col("metric_name"), "metricpath": col("metric_path")}
    measures = _measures("element", "element.start_time_in_millis")
    return exploded.withColumns({**name_columns, **measures}).drop("element")


def flatten_baselines(baseline_docs: DataFrame) -> DataFrame:
    """Explode `data_timeslices` into rows numbered by `slice_no`; empty ones have `has_value` false.

    Each row uses its slice's start time. The timestamp inside the slice's value is not meaningful.
    """
    exploded = _explode_with_position(baseline_docs, "data_timeslices", "slice_no")
    measures = _measures("element.metric_value", "element.start_time")
    return exploded.withColumns(measures).drop("element")


def flatten_events(event_docs: DataFrame) -> DataFrame:
    """Flatten each document to one row, using its triggering entity or else the first affected one."""
    default_entity = struct(
        lit(NO_ENTITY_ID).cast("bigint").alias("entity_id"),
        lit("").alias("entity_type"),
        lit("").alias("name"),
    )
    entity = coalesce("triggered_entity", get("affected_entities", 0), default_entity)
    return event_docs.withColumns(
        {
            "id": col("event_id"),
            "eventtime": col("event_time"),
            "type": col("event_type"),
            "subtype": col("sub_type"),
            "triggeredentityid": entity["entity_id"],
            "triggeredentityname": entity["name"],
            "triggeredentitytype": entity["entity_type"],
            "eventtimestamp": ms_to_timestamp("event_time"),
        }
    )


def get_latest_series_names(
    metric_docs: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Return each series with the name from its latest document, as `metricname`.

    If `predicate` is given, keep only the series with at least one matching document.
    """
    return (
        drop_placeholders(metric_docs)
        .groupBy(SERIES_KEY_ID_FIRST)
        .agg(
            max_by("metric_name", struct("fetched_at", "doc_id")).alias("metricname"),
            bool_or(lit(True) if predicate is None else predicate).alias("wanted"),
        )
        .where("wanted")
        .select(*SERIES_KEY, "metricname")
    )


def with_metric_names(baseline_docs: DataFrame, series_names: DataFrame) -> DataFrame:
    """Add `metricname` (see `get_latest_series_names`), dropping documents with no matching series."""
    return join_lookup(
        baseline_docs, series_names, SERIES_KEY_ID_FIRST, spread_by="doc_id"
    )


def with_baseline_names(
    baseline_docs: DataFrame, baseline_defs: DataFrame
) -> DataFrame:
    """Add the definition's name as `baseline`, dropping documents with no matching definition."""
    names = baseline_defs.selectExpr(
        "controller", "baseline_id", "baseline_name AS baseline"
    )
    return baseline_docs.join(broadcast_if_small(names), ["controller", "baseline_id"])


def _explode_with_position(
    docs: DataFrame, array_col: str, position_col: str
) -> DataFrame:
    exploded = docs.select(
        "*", posexplode(array_col).alias(position_col, "element")
    ).drop(array_col)
    return exploded.withColumn(position_col, col(position_col) + 1)


def _measures(value_col: str, time_col: str) -> dict[str, Column]:
    passthrough_fields = ("occurrences", "min", "max", "count", "sum", "value")
    return {
        "has_value": col(value_col).isNotNull(),
        "metricid": col("metric_id"),
        "userange": col(f"{value_col}.use_range"),
        "currentvalue": col(f"{value_col}.current"),
        **{name: col(f"{value_col}.{name}") for name in passthrough_fields},
        "standarddeviation": col(f"{value_col}.standard_deviation"),
        "starttimeinmillis": col(time_col),
        "starttimestamp": ms_to_timestamp(time_col),
    }
