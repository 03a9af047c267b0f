"""Queries that plan the next export from the config and control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import epoch_ms
from telemill.jobs.control import merge_control
from telemill.operators import APPLICATION_KEY, SERIES_KEY
from telemill.operators.control import EVENT_DATA, METRIC_DATA, get_landed_watermarks
from telemill.plans.applications import (
    resolve_applications,
    select_baselines,
    select_event_types,
)
from telemill.plans.metric_lists import build_metric_lists
from telemill.plans.requests import (
    plan_baseline_requests,
    plan_metric_requests,
    plan_search_requests,
)
from telemill.plans.routes import ApplicationRouter
from telemill.plans.searches import resolve_searches
from telemill.plans.validation import find_problems
from telemill.plans.windows import get_export_sources, plan_windows
from telemill.queries.sample import NOW, create_warehouse_with_control
from telemill.runtime.scratch import materialize
from telemill.sources.landing import Landing


def config_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export config and return all problems found."""
    return find_problems(Landing(spark, data_dir).export_config)


def application_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each controller's exported applications with their resolved settings."""
    return _applications(Landing(spark, data_dir)).select(
        *APPLICATION_KEY,
        "rule_no",
        "app_id",
        "all_metrics",
        "all_events",
        "only_default_baseline",
        "metric_table",
        "event_table",
        "baseline_table",
        "granularity_minutes",
    )


def event_type_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types to export for each application."""
    landing = Landing(spark, data_dir)
    return select_event_types(_applications(landing), landing.export_config)


def baseline_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline definitions to export for each application."""
    landing = Landing(spark, data_dir)
    return select_baselines(_applications(landing), landing.baseline_defs).select(
        *APPLICATION_KEY,
        "baseline_id",
        "baseline_name",
        "seasonality",
        "number_of_days",
        "is_default",
    )


def account_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's own and saved searches with their target tables."""
    searches_df = resolve_searches(Landing(spark, data_dir).export_config)
    return searches_df.drop("configured_limit").withColumnRenamed(
        "search_table", "target_table"
    )


def plan_extraction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next extraction window for each source."""
    landing = Landing(spark, data_dir)
    return _plan_next_windows(landing, _applications(landing))


def upsert_control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed documents' watermarks into the control table; return each row's outcome."""
    landing = Landing(spark, data_dir)
    watermarks_df = get_landed_watermarks(landing.metric_docs, METRIC_DATA).union(
        get_landed_watermarks(landing.event_docs, EVENT_DATA)
    )
    return merge_control(create_warehouse_with_control(landing), watermarks_df)


def plan_next_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the metric and search requests for the next windows, with their encoded arguments."""
    landing = Landing(spark, data_dir)
    config_df = landing.export_config
    applications_df = ApplicationRouter(config_df, landing.app_listing).applications
    windows_df = materialize(_plan_next_windows(landing, applications_df))
    metric_lists_df = build_metric_lists(
        applications_df, landing.metric_tree, config_df
    )
    return plan_metric_requests(windows_df, metric_lists_df).union(
        plan_search_requests(windows_df, resolve_searches(config_df))
    )


def plan_next_baseline_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the baseline requests for the next windows, each within the controller's slice limit."""
    landing = Landing(spark, data_dir)
    router = ApplicationRouter(landing.export_config, landing.app_listing)
    return plan_baseline_requests(
        _plan_next_windows(landing, router.applications),
        router.metrics(landing.metric_docs).select(SERIES_KEY).distinct(),
        select_baselines(router.applications, landing.baseline_defs),
    )


def _applications(landing: Landing) -> DataFrame:
    return resolve_applications(landing.export_config, landing.app_listing)


def _plan_next_windows(landing: Landing, applications_df: DataFrame) -> DataFrame:
    sources_df = get_export_sources(applications_df, landing.export_config)
    return plan_windows(sources_df, landing.run_control, epoch_ms(NOW))
