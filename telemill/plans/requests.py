"""Plan the requests that collectors send for each extraction window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, posexplode, sequence

from telemill.functions.text import form_encode, escape_quotes
from telemill.functions.times import MINUTE_MS, format_iso_instant, periods_needed
from telemill.operators import APPLICATION_KEY, SERIES_KEY
from telemill.operators.control import METRIC_DATA, SEARCH_DATA, SOURCE_KEY_COLUMNS
from telemill.runtime.scratch import materialize
from telemill.runtime.sizing import broadcast_if_small

# A controller returns at most this many baseline slices per request.
MAX_SLICES = 1440


def plan_metric_requests(windows: DataFrame, metric_lists: DataFrame) -> DataFrame:
    """Return one request per metric window and entry in its application's metric list."""
    metric_windows = broadcast_if_small(windows.where(col("datatype") == METRIC_DATA))
    return metric_lists.join(metric_windows, APPLICATION_KEY).select(
        *SOURCE_KEY_COLUMNS,
        col("metric_name").alias("subject"),
        form_encode("metric_name").alias("request_text"),
        col("start_ms").cast("string").alias("start_text"),
        col("end_ms").cast("string").alias("end_text"),
    )


def plan_search_requests(windows: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one request per search window and search in its account."""
    search_windows = windows.where(col("datatype") == SEARCH_DATA)
    return search_windows.join(
        searches.withColumnRenamed("account", "application"), "application"
    ).select(
        *SOURCE_KEY_COLUMNS,
        col("search_name").alias("subject"),
        escape_quotes("query_text").alias("request_text"),
        form_encode(format_iso_instant("start_ms")).alias("start_text"),
        form_encode(format_iso_instant("end_ms")).alias("end_text"),
    )


def plan_baseline_requests(
    windows: DataFrame,
    series: DataFrame,
    baselines: DataFrame,
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Return one request per series, selected baseline and window chunk.

    Windows are split into chunks of at most `max_slices` slices so that no response is truncated.
    """
    slice_ms = col("granularity_minutes").cast("bigint") * MINUTE_MS
    chunk_starts = sequence("start_ms", col("end_ms") - 1, slice_ms * max_slices)
    chunk_end = least("end_ms", col("piece_start") + slice_ms * max_slices)
    chunks = (
        windows.where(col("datatype") == METRIC_DATA)
        .join(baselines, APPLICATION_KEY)
        .select("*", posexplode(chunk_starts).alias("position", "piece_start"))
        .select(
            *APPLICATION_KEY,
            "baseline_id",
            (col("position") + 1).alias("piece_no"),
            col("piece_start").alias("start_ms"),
            chunk_end.alias("end_ms"),
            periods_needed(chunk_end - col("piece_start"), slice_ms)
            .cast("int")
            .alias("slices"),
        )
    )
    return series.select(SERIES_KEY).join(
        broadcast_if_small(materialize(chunks)), APPLICATION_KEY
    )
