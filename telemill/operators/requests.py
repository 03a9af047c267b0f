"""The standard named searches over request records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    asc,
    col,
    count,
    desc,
    explode_outer,
    percentile_approx,
    row_number,
    struct,
    transform,
    unix_millis,
    when,
)

from telemill.functions.times import HOUR_MS, MINUTE_MS, ms_to_timestamp, period_start

# Maximum number of rows a search returns, unless overridden in its settings.
DEFAULT_ROW_LIMIT = 20_000
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

TRANSACTION_KEY = ["account", "transaction_name"]


def deduplicate_requests(txn_records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per request, with only `request_id` and the given columns.

    Rows that share a request id are duplicates, so other columns can be pruned before the shuffle.
    """
    return txn_records.select("request_id", *columns).distinct()


def count_transactions(
    txn_records: DataFrame, origin_ms: int, window_ms: int
) -> DataFrame:
    """Count requests per transaction in tumbling windows aligned to `origin_ms`."""
    window_start = origin_ms + period_start(
        unix_millis("event_timestamp") - origin_ms, window_ms
    )
    return (
        deduplicate_requests(
            txn_records, *TRANSACTION_KEY, window_start.alias("start_ms")
        )
        .groupBy(
            "account",
            ms_to_timestamp("start_ms").alias("starttimestamp"),
            ms_to_timestamp(col("start_ms") + window_ms).alias("endtimestamp"),
            "transaction_name",
        )
        .agg(count("*").alias("requests"))
    )


def count_by_segment_tier(txn_records: DataFrame) -> DataFrame:
    """Count requests by transaction, timestamp, application and tier (null if no segments)."""
    group_keys = [*TRANSACTION_KEY, "event_timestamp", "application"]
    return (
        deduplicate_requests(
            txn_records, *group_keys, array_distinct("segments.tier").alias("tiers")
        )
        .withColumn("segments_tier", explode_outer("tiers"))
        .groupBy(*group_keys, "segments_tier")
        .agg(count("*").alias("requests"))
    )


def get_slowest_requests(
    txn_records: DataFrame, limit: int = DEFAULT_ROW_LIMIT
) -> DataFrame:
    """Return the `limit` slowest requests, each with its rank and slowest tier.

    An initial two-column scan finds the response time threshold for the top N, so only requests
    at or above it are read in full, shuffled and ranked.
    """
    columns = [
        "account",
        "application",
        "transaction_name",
        "event_timestamp",
        "response_time_ms",
    ]
    sort_order = [desc("response_time_ms"), asc("request_id")]
    candidates = txn_records.where(
        col("response_time_ms") >= _top_n_threshold(txn_records, limit)
    )
    top_requests = (
        deduplicate_requests(
            candidates, *columns, _slowest_tier().alias("slowest_tier")
        )
        .orderBy(sort_order)
        .limit(limit)
    )
    # The unpartitioned window runs in a single task, but over at most `limit` rows.
    return top_requests.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"), "*"
    )


def estimate_response_percentiles(txn_records: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 response times per transaction."""
    percentiles = percentile_approx(
        "response_time_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
    )
    return (
        deduplicate_requests(
            _filter_valid_response_times(txn_records),
            *TRANSACTION_KEY,
            "response_time_ms",
        )
        .groupBy(TRANSACTION_KEY)
        .agg(
            count("*").alias("requests"),
            *(
                percentiles[i].alias(name)
                for i, name in enumerate(["p50", "p95", "p99"])
            ),
        )
    )


def flag_late_arrivals(txn_records: DataFrame, lag_minutes: int) -> DataFrame:
    """Add each request's event hour and flag those received over `lag_minutes` after it ended."""
    hour_start = period_start(unix_millis("event_timestamp"), HOUR_MS)
    is_late = col("received_at") > ms_to_timestamp(
        hour_start + HOUR_MS + lag_minutes * MINUTE_MS
    )
    return deduplicate_requests(
        txn_records,
        *TRANSACTION_KEY,
        hour_start.alias("hour_ms"),
        is_late.alias("is_late"),
    )


def _filter_valid_response_times(txn_records: DataFrame) -> DataFrame:
    return txn_records.where("response_time_ms >= 0")


def _top_n_threshold(txn_records: DataFrame, limit: int) -> Column:
    """Return the minimum response time of the `limit` slowest requests as a scalar subquery.

    It must be among the `limit` largest distinct times, so the running total only covers those.
    """
    slowest_first = desc("response_time_ms")
    slower_count = F.sum("count").over(Window.orderBy(slowest_first)) - col("count")
    return (
        deduplicate_requests(
            _filter_valid_response_times(txn_records), "response_time_ms"
        )
        .groupBy("response_time_ms")
        .count()
        .orderBy(slowest_first)
        .limit(limit)
        .withColumn("slower", slower_count)
        .where(col("slower") < limit)
        .agg(F.min("response_time_ms"))
        .scalar()
    )


def _slowest_tier() -> Column:
    """Return the tier of the longest segment, breaking ties by earliest position.

    The first segment is excluded because it spans the whole request.
    """

    def build_sort_key(segment: Column, position: Column) -> Column:
        sort_key = struct(
            segment["duration_ms"], -position, segment["tier"].alias("tier")
        )
        return when((position > 0) & segment["duration_ms"].isNotNull(), sort_key)

    return array_max(transform("segments", build_sort_key))["tier"]
