"""Rollups, anomaly detection, forecasts and export data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from telemill.functions.times import DAY_MS, utc_day
from telemill.jobs.incremental import refresh_rollup
from telemill.jobs.models import (
    FITTED_BASELINES,
    FORECASTS,
    backtest_forecasts,
    store_fitted_baselines,
)
from telemill.layouts import EVENT_LAYOUT, METRIC_LAYOUT
from telemill.operators import (
    SERIES_KEY,
    baselines,
    events,
    quality,
    rollup,
    series,
    topology,
)
from telemill.queries.sample import (
    NOW,
    split_by_fetch_time,
    march_date,
    create_temp_warehouse,
)
from telemill.sources.landing import Landing

RELEASE_EVENT = "RELEASE_ROLLED_OUT"

# Source-to-target mappings of the text columns that are checked for truncation.
METRIC_TEXT_COLUMNS = {
    "application": "application",
    "frequency": "frequency",
    "metric_name": "metricname",
    "metric_path": "metricpath",
}
EVENT_TEXT_COLUMNS = {
    "controller": "controller",
    "application": "application",
    "event_type": "type",
    "sub_type": "subtype",
    "severity": "severity",
    "summary": "summary",
}


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metric values by hour and day, keeping the source's measures."""
    docs = Landing(spark, data_dir).metric_docs
    return rollup.roll_up(
        series.explode_point_versions(docs, rollup.ROLLED_UP_MEASURES)
    )


def metric_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily rollup, refresh it incrementally and return each row with its change type."""
    warehouse = create_temp_warehouse(spark)
    table = "daily_metrics"
    snapshots = []
    for docs in split_by_fetch_time(
        Landing(spark, data_dir).metric_docs, march_date(20)
    ):
        refresh_rollup(warehouse, table, docs, DAY_MS)
        snapshots.append(warehouse.read(table))
    initial, final = snapshots

    key = [*SERIES_KEY, "bucket_ms"]
    measures = ["points", "value_sum", "value_max"]
    change_type = (
        when(col("before").isNull(), "new")
        .when(col("before") == struct(measures), "same")
        .otherwise("changed")
    )
    return final.join(
        initial.select(*key, struct(measures).alias("before")), key, "left"
    ).select(
        *SERIES_KEY,
        utc_day("bucket_ms").alias("day"),
        *measures,
        change_type.alias("change"),
    )


def metric_folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of every measure for each folder in the metric path hierarchy."""
    docs = Landing(spark, data_dir).metric_docs
    return rollup.roll_up_folders(
        series.get_metric_points(docs, series.OBSERVATION_COLUMNS)
    )


def metric_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric value with its default baseline and distance in standard deviations."""
    landing = Landing(spark, data_dir)
    slices = baselines.get_default_slices(landing.baseline_docs, landing.baseline_defs)
    return baselines.score_deviations(
        series.explode_point_versions(landing.metric_docs, ["value"]), slices
    )


def metric_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a metric stayed over three standard deviations from its baseline."""
    return baselines.find_breach_episodes(metric_baseline_deviation(spark, data_dir))


def metric_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the metric series that need to be refetched."""
    return series.find_gaps(
        series.get_metric_points(Landing(spark, data_dir).metric_docs, measures=())
    )


def metric_top_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the highest latency per application and day."""
    return series.get_slowest_series(
        series.get_latency_points(Landing(spark, data_dir).metric_docs)
    )


def baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and return seasonal baselines using each application's default definitions."""
    warehouse = create_temp_warehouse(spark)
    store_fitted_baselines(warehouse, Landing(spark, data_dir), NOW)
    return warehouse.read(FITTED_BASELINES)


def metric_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal forecasts on long-running series.

    Returns the actual and predicted values for their last week.
    """
    warehouse = create_temp_warehouse(spark)
    backtest_forecasts(warehouse, Landing(spark, data_dir).metric_docs, march_date(24))
    return warehouse.read(FORECASTS).select(*series.POINT_KEY, "actual", "predicted")


def application_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each controller's applications with their tiers and nodes."""
    return topology.build_application_topology(Landing(spark, data_dir).app_listing)


def event_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per tier and day, mapping entities to tiers through the application model."""
    landing = Landing(spark, data_dir)
    tiers = topology.map_entities_to_tiers(landing.app_listing)
    return events.count_by_tier(events.deduplicate_events(landing.event_docs), tiers)


def event_metric_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare application latency in the hour before and the hour after each release."""
    landing = Landing(spark, data_dir)
    releases = events.filter_events_by_type(landing.event_docs, RELEASE_EVENT)
    return events.compute_latency_around_events(
        releases, series.get_latency_points(landing.metric_docs)
    )


def load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and values attempted, loaded and dropped, per family and application."""
    landing = Landing(spark, data_dir)
    return quality.count_loadable(
        landing.metric_docs, landing.baseline_docs, landing.event_docs
    )


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where truncating text to column sizes loses data or makes distinct values collide."""
    landing = Landing(spark, data_dir)
    metric_sizes = {
        src: METRIC_LAYOUT.field(dst).size for src, dst in METRIC_TEXT_COLUMNS.items()
    }
    event_sizes = {
        src: EVENT_LAYOUT.field(dst).size for src, dst in EVENT_TEXT_COLUMNS.items()
    }
    return quality.measure_truncation_losses(
        "metric_docs", landing.metric_docs, metric_sizes
    ).union(
        quality.measure_truncation_losses("event_docs", landing.event_docs, event_sizes)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays of events and requests to help choose a safe window lag."""
    landing = Landing(spark, data_dir)
    return quality.measure_arrival_delays(landing.event_docs, landing.txn_records)


def export_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's backlog since its last run and how much data arrived too late."""
    landing = Landing(spark, data_dir)
    return quality.count_backlog(
        landing.run_control, landing.metric_docs, landing.event_docs
    )
