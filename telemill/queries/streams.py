"""Streaming jobs, run by replaying the landed tables in three batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from telemill.functions.times import ms_to_timestamp
from telemill.jobs.inspection import search_column_statistics, table_extents
from telemill.layouts import DEFAULT_TABLES, METRIC, METRIC_LAYOUT, TARGET_TABLE
from telemill.operators import APPLICATION_KEY, SERIES_KEY
from telemill.operators.flatten import flatten_metrics
from telemill.plans.routes import ApplicationRouter
from telemill.plans.searches import parse_account_and_name
from telemill.queries.sample import march_date, create_temp_warehouse
from telemill.sources.landing import Landing
from telemill.streaming.alerts import start_baseline_alerts
from telemill.streaming.export import STREAMED_FEEDS, start_export
from telemill.streaming.listed_metrics import start_listed_export
from telemill.streaming.loads import (
    start_event_dedup,
    start_metric_load,
    start_rollup,
    start_search_load,
)
from telemill.streaming.replay import Replay
from telemill.streaming.request_counts import start_request_counts
from telemill.table_names import PARKED_METRICS

DELIVERY_CUTOFFS = (march_date(11), march_date(21))


def scheduler_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metrics, baselines and events into tables; return table statistics per application."""
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, *STREAMED_FEEDS.values())
    replay.run(
        partial(start_export, landing.export_config, landing, replay.feed, warehouse)
    )
    return table_extents(warehouse, list(STREAMED_FEEDS), *APPLICATION_KEY)


def stream_metric_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export listed metrics as the lists refresh; count loaded and parked rows per application."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "metric_docs")
    landing = Landing(spark, data_dir)
    replay.run_nonstop(
        partial(start_listed_export, replay.feed("metric_docs"), landing, warehouse)
    )
    loaded_stats_df = table_extents(warehouse, [METRIC], *APPLICATION_KEY).drop(
        "family"
    )
    parked_docs_df = warehouse.read_days(PARKED_METRICS, None, like=landing.metric_docs)
    parked_values_df = flatten_metrics(
        ApplicationRouter(landing.export_config, landing.app_listing).metrics(
            parked_docs_df
        )
    )
    group_keys = ["target_table", *APPLICATION_KEY]
    parked_counts_df = (
        METRIC_LAYOUT.fit(parked_values_df, f"{TARGET_TABLE} AS target_table")
        .groupBy(group_keys)
        .agg(count("starttimeinmillis").alias("parked"))
    )
    return loaded_stats_df.join(parked_counts_df, group_keys, "full").fillna(
        0, ["row_count", "parked"]
    )


def stream_metric_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of metric responses, quarantining invalid ones; return the metric table."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "raw_responses")
    table = DEFAULT_TABLES[METRIC]
    replay.run(
        partial(start_metric_load, replay.feed("raw_responses"), warehouse, table)
    )
    return warehouse.read(table)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across overlapping polls and redeliveries; return one row per event."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "event_docs")
    replay.run(
        partial(start_event_dedup, replay.feed("event_docs"), warehouse, "events")
    )
    return warehouse.read("events").drop("fetched_at")


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return an hourly rollup per series, updated as later polls revise values."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "metric_docs")
    replay.run(
        partial(start_rollup, replay.feed("metric_docs"), warehouse, "hourly_metrics")
    )
    hour_start = ms_to_timestamp("bucket_ms").alias("hour_start")
    return warehouse.read("hourly_metrics").select(
        *SERIES_KEY, hour_start, "points", "value_min", "value_max", "value_sum"
    )


def stream_baseline_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the metric and baseline streams; return alerts for values that breach their baseline."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "metric_docs", "baseline_docs")
    streams = replay.feed("metric_docs"), replay.feed("baseline_docs")
    definitions_df = Landing(spark, data_dir).baseline_defs
    replay.run(
        partial(start_baseline_alerts, *streams, definitions_df, warehouse, "alerts")
    )
    return warehouse.read("alerts")


def stream_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search result pages into tables with schema evolution; return column statistics."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "search_pages")
    replay.run(partial(start_search_load, replay.feed("search_pages"), warehouse))
    return search_column_statistics(warehouse).select(
        *parse_account_and_name("target_table"),
        "label",
        "row_count",
        "filled",
        "distinct_values",
    )


def stream_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream by hour; return counts of on-time and late-arriving requests."""
    warehouse = create_temp_warehouse(spark)
    replay = _create_replay(spark, data_dir, "txn_records")
    replay.run(
        partial(start_request_counts, replay.feed("txn_records"), warehouse, "counts")
    )
    return warehouse.read("counts").select(
        "account",
        ms_to_timestamp("hour_ms").alias("hour_start"),
        "transaction_name",
        "on_time",
        "late",
    )


def _create_replay(spark: SparkSession, data_dir: str, *tables: str) -> Replay:
    return Replay(Landing(spark, data_dir), tables, DELIVERY_CUTOFFS)
