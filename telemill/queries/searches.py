"""Search results as the service sends them, and searches run over the request records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.functions.times import DAY_MS, epoch_ms
from telemill.jobs.inspection import search_rows_as_json
from telemill.jobs.search_text import run_searches
from telemill.layouts import SEARCH_LAYOUT, Layout
from telemill.operators import requests, search_pages, search_tables
from telemill.operators.scroll_chains import resolve_scroll_chains
from telemill.plans.settings import Schedule, reserved_words
from telemill.queries.sample import (
    NOW,
    march_date,
    create_temp_warehouse,
    create_warehouse_with_control,
)
from telemill.sinks import Load
from telemill.sources.landing import Landing
from telemill.table_names import SEARCH_ERRORS


def search_page_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the error pages aside; for every page, whether it is loaded and with how many rows."""
    pages = Landing(spark, data_dir).search_pages
    create_temp_warehouse(spark).commit(
        Load.of(SEARCH_ERRORS, search_pages.get_error_pages(pages))
    )
    return search_pages.classify_pages(pages)


def search_scroll_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of each paged search in cursor order, and whether its result is complete."""
    return resolve_scroll_chains(Landing(spark, data_dir).search_pages)


def search_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table layout of each search: a safe, distinct name and a type for every label."""
    landing = Landing(spark, data_dir)
    labels = search_tables.get_distinct_labels(
        landing.search_pages, search_pages.SEARCH_KEY
    )
    reserved = reserved_words(landing.export_config)
    columns = search_tables.assign_column_names(
        labels, search_pages.SEARCH_KEY, reserved
    )
    return columns.where("label IS NOT NULL")


def search_cells_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result cell converted to its field's type, with those that don't fit flagged."""
    return search_pages.explode_typed_cells(Landing(spark, data_dir).search_pages)


def search_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per transaction and extraction window into a search table; the table."""
    records = Landing(spark, data_dir).txn_records
    window_ms = Schedule.max_days * DAY_MS
    counts = requests.count_transactions(records, epoch_ms(march_date(1)), window_ms)
    warehouse = create_temp_warehouse(spark)
    table = "transaction_counts"
    layout = SEARCH_LAYOUT.with_fields(Layout.like(counts).fields)
    warehouse.commit(Load.into(table, layout, counts))
    return warehouse.read(table)


def search_transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per transaction name, time, application and segment tier."""
    return requests.count_by_segment_tier(Landing(spark, data_dir).txn_records)


def search_slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slowest requests up to the default row limit, and where they spent their time."""
    return requests.get_slowest_requests(Landing(spark, data_dir).txn_records)


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and tail response times of each account's transactions."""
    return requests.estimate_response_percentiles(Landing(spark, data_dir).txn_records)


def search_text_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured search texts over the landed records; every stored row, as JSON."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    run_searches(landing.export_config, landing.record_sets(), warehouse, NOW)
    return search_rows_as_json(warehouse)
