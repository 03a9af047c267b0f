"""Data quality reports on dropped, truncated and late-arriving records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    when,
)

from telemill.functions import list_length
from telemill.functions.sql import literal, quote_identifier
from telemill.functions.times import MINUTE_MS, ms_to_timestamp
from telemill.layouts import BASELINE, EVENT, METRIC
from telemill.operators import APPLICATION_KEY
from telemill.operators.control import (
    EVENT_DATA,
    METRIC_DATA,
    SOURCE_KEY_COLUMNS,
    source_key,
)
from telemill.operators.events import deduplicate_events
from telemill.operators.flatten import is_placeholder, drop_placeholders
from telemill.operators.quantiles import exact_percentile
from telemill.operators.relational import join_lookup, union_all
from telemill.operators.series import TIME_COLUMN
from telemill.runtime.scratch import materialize


def count_loadable(
    metric_docs: DataFrame, baseline_docs: DataFrame, event_docs: DataFrame
) -> DataFrame:
    """Count documents and attempted, loadable and dropped elements per family and application."""

    def count_per_document(
        family: str, docs: DataFrame, attempted: Column, usable: Column
    ) -> DataFrame:
        counts = [attempted.alias("attempted"), usable.alias("usable")]
        return docs.select(lit(family).alias("family"), *APPLICATION_KEY, *counts)

    timestamps = col(f"metric_values.{TIME_COLUMN}")
    valid_timestamps = when(~is_placeholder(), array_compact(timestamps))
    slices = col("data_timeslices")
    valid_slices = F.filter(
        slices,
        lambda item: item["start_time"].isNotNull() & item["metric_value"].isNotNull(),
    )
    per_document_counts = [
        count_per_document(
            METRIC, metric_docs, list_length(timestamps), list_length(valid_timestamps)
        ),
        count_per_document(
            BASELINE, baseline_docs, list_length(slices), list_length(valid_slices)
        ),
        count_per_document(EVENT, event_docs, lit(1), lit(1)),
    ]
    return (
        union_all(per_document_counts)
        .groupBy("family", *APPLICATION_KEY)
        .agg(
            count("*").alias("documents"),
            F.sum("attempted").alias("attempted"),
            F.sum("usable").alias("loaded"),
            (F.sum("attempted") - F.sum("usable")).alias("dropped"),
            count_if(col("usable") == 0).alias("empty_documents"),
        )
    )


def measure_truncation_losses(
    table_name: str, df: DataFrame, column_sizes: Mapping[str, int]
) -> DataFrame:
    """Count oversized values and distinct values lost to truncation, per string column.

    Only values at or above the size limit can collide, so shorter ones are counted but never
    shuffled.
    """
    # An all-null row leaves the counts unchanged but ensures every column is reported on empty input.
    null_row = df.sparkSession.range(1).selectExpr(
        *(["string(NULL)"] * len(column_sizes))
    )
    struct_exprs = [
        f"struct({literal(name)} AS column_name, {size} AS size, {quote_identifier(name)} AS text)"
        for name, size in column_sizes.items()
    ]
    unpivoted = (
        df.select(*column_sizes)
        .union(null_row)
        .selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    )
    column_key = ["column_name", "size"]
    per_value = unpivoted.groupBy(
        *column_key, expr("if(length(text) >= size, text, NULL) AS full")
    ).agg(count("text").alias("values"), F.max(length("text")).alias("length"))
    per_truncated_value = per_value.groupBy(*column_key, left("full", "size")).agg(
        F.sum("values").alias("filled"),
        F.sum(expr("if(length > size, values, 0)")).alias("too_long"),
        F.max("length").alias("longest"),
        (count("*") - 1).alias("merged"),
    )
    return per_truncated_value.groupBy(
        lit(table_name).alias("table_name"), *column_key
    ).agg(
        F.sum("filled").alias("filled"),
        F.sum("too_long").alias("too_long"),
        F.max("longest").alias("longest"),
        F.sum("merged").alias("merged"),
    )


def measure_arrival_delays(event_docs: DataFrame, txn_records: DataFrame) -> DataFrame:
    """Summarize the ingestion delay of events per controller and of requests per account."""
    events = deduplicate_events(event_docs).selectExpr(
        "'event' AS feed",
        "controller AS source_name",
        "unix_millis(fetched_at) - event_time AS delay",
    )
    requests = txn_records.selectExpr(
        "request_id",
        "'request' AS feed",
        "account AS source_name",
        "unix_millis(received_at) - unix_millis(event_timestamp) AS delay",
    ).distinct()
    group_key = ["feed", "source_name"]
    histogram = materialize(
        union_all([events, requests])
        .groupBy(*group_key, "delay")
        .agg(count("*").alias("records"))
    )

    def count_later_than(minutes: int) -> Column:
        return F.sum(
            when(col("delay") > minutes * MINUTE_MS, col("records")).otherwise(0)
        )

    totals = histogram.groupBy(group_key).agg(
        F.sum("records").alias("records"),
        count_later_than(5).alias("over_5_min"),
        count_later_than(60).alias("over_60_min"),
        F.max("delay").alias("max_delay_ms"),
    )
    return totals.join(
        exact_percentile(histogram, group_key, "delay", 99), group_key
    ).selectExpr(
        *group_key,
        "records",
        "over_5_min",
        "over_60_min",
        "delay AS p99_delay_ms",
        "max_delay_ms",
    )


def count_backlog(
    control: DataFrame,
    metric_docs: DataFrame,
    event_docs: DataFrame,
    lag_minutes: int = 5,
) -> DataFrame:
    """Count the records still `pending` and those `missed` due to late arrival, per control row."""

    def select_timestamps(
        datatype: str, docs: DataFrame, timestamps: Column
    ) -> DataFrame:
        tagged_docs = docs.withColumn("datatype", lit(datatype))
        return tagged_docs.select(source_key(), "fetched_at", timestamps.alias("times"))

    sources = control.where(
        lower("datatype").isin(METRIC_DATA.lower(), EVENT_DATA.lower())
    )
    landed_dfs = [
        select_timestamps(
            METRIC_DATA,
            drop_placeholders(metric_docs),
            col(f"metric_values.{TIME_COLUMN}"),
        ),
        select_timestamps(EVENT_DATA, event_docs, array("event_time")),
    ]
    is_pending = col("time") >= col("lastruntimestamp")
    is_late = col("fetched_at") > ms_to_timestamp(
        col("lastruntimestamp") + lag_minutes * MINUTE_MS
    )
    counts = (
        join_lookup(
            union_all(landed_dfs),
            sources.select("*", source_key()),
            ["source_key"],
            "times",
        )
        .withColumn("time", explode("times"))
        .groupBy(SOURCE_KEY_COLUMNS)
        .agg(
            count_if(is_pending).alias("pending"),
            F.min(when(is_pending, col("time"))).alias("oldest_pending_ms"),
            count_if(~is_pending & is_late).alias("missed"),
        )
    )
    return (
        sources.select(SOURCE_KEY_COLUMNS)
        .join(counts, SOURCE_KEY_COLUMNS, "left")
        .fillna(0, ["pending", "missed"])
    )
