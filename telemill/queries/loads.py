"""Backfills, upserts and raw JSON ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.jobs.backfill import backfill_baselines, backfill_events, backfill_metrics
from telemill.jobs.incremental import POINT_MEASURES, upsert_points
from telemill.jobs.ingest import (
    CALL_OUTCOMES,
    PARSED_TABLES,
    record_call_outcomes,
    ingest_responses,
)
from telemill.layouts import BASELINE, DEFAULT_TABLES, EVENT, METRIC, SEARCH
from telemill.operators.series import POINT_KEY
from telemill.queries.sample import (
    split_by_fetch_time,
    march_date,
    create_temp_warehouse,
)
from telemill.sources.landing import Landing


def metric_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the metric table, with one row per value."""
    warehouse = create_temp_warehouse(spark)
    backfill_metrics(warehouse, Landing(spark, data_dir).metric_docs)
    return warehouse.read(DEFAULT_TABLES[METRIC])


def baseline_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the baseline table, enriched with metric and definition names."""
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    backfill_baselines(
        warehouse, landing.baseline_docs, landing.baseline_defs, landing.metric_docs
    )
    return warehouse.read(DEFAULT_TABLES[BASELINE])


def event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the event table, with one flattened row per document."""
    warehouse = create_temp_warehouse(spark)
    backfill_events(warehouse, Landing(spark, data_dir).event_docs)
    return warehouse.read(DEFAULT_TABLES[EVENT])


def metric_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two consecutive batches; return the latest row per series and timestamp."""
    warehouse = create_temp_warehouse(spark)
    table = "metric_points"
    for batch_df in split_by_fetch_time(
        Landing(spark, data_dir).metric_docs, march_date(16)
    ):
        upsert_points(warehouse, table, batch_df)
    return warehouse.read(table).select(
        *POINT_KEY, "doc_id", "metric_path", *POINT_MEASURES
    )


def metric_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw metric responses into one typed row per value, quarantining invalid responses."""
    return _ingest_and_read(spark, data_dir, METRIC)


def baseline_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw baseline responses, quarantining invalid ones; return slices that have a value."""
    return _ingest_and_read(spark, data_dir, BASELINE)


def event_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw event responses into one typed row per event, quarantining invalid responses."""
    return _ingest_and_read(spark, data_dir, EVENT)


def search_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw search responses, quarantining invalid and failed ones; return labelled cells."""
    return _ingest_and_read(spark, data_dir, SEARCH)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the outcome of every API call and the calls to retry; return the outcomes."""
    warehouse = create_temp_warehouse(spark)
    record_call_outcomes(warehouse, Landing(spark, data_dir).raw_responses)
    return warehouse.read(CALL_OUTCOMES)


def _ingest_and_read(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    ingest_responses(warehouse, Landing(spark, data_dir).raw_responses, family)
    return warehouse.read(PARSED_TABLES[family])
