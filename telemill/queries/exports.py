"""Scheduled exports that load target tables based on the config and control table."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from telemill.functions.times import utc_day
from telemill.jobs.control import store_control
from telemill.jobs.event_catalogue import (
    compare_with_configured_types,
    summarize_event_types,
    with_event_catalogue,
    write_event_catalogue,
)
from telemill.jobs.export import Exporter, load_history, rows_per_window, run_export
from telemill.jobs.inspection import read_family, row_times, search_cells, table_extents
from telemill.jobs.metric_lists import refresh_metric_lists
from telemill.layouts import BASELINE, EVENT, FAMILIES, METRIC, SEARCH, family_suffix
from telemill.operators.responses import extract_documents
from telemill.plans.routes import ApplicationRouter
from telemill.queries.sample import NOW, create_warehouse_with_control
from telemill.runtime.scratch import materialize, create_scratch_folder
from telemill.sinks import CsvDirectory, Warehouse
from telemill.sinks.name_lists import NameListStore
from telemill.sources.landing import Landing, literal_frame


def export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one export cycle for all four families; return each table's row count and time range."""
    return table_extents(_export_to_warehouse(spark, data_dir, *FAMILIES), FAMILIES)


def metric_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally export each application's metrics; return the rows of all metric tables."""
    return read_family(_export_to_warehouse(spark, data_dir, METRIC), METRIC)


def baseline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the selected baselines for the exported metrics; return all baseline rows."""
    return read_family(_export_to_warehouse(spark, data_dir, BASELINE), BASELINE)


def event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new events of the configured types and severities; return all event rows."""
    return read_family(_export_to_warehouse(spark, data_dir, EVENT), EVENT)


def search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export new search results to one typed table per search; return all populated cells."""
    cells_df = search_cells(_export_to_warehouse(spark, data_dir, SEARCH)).where(
        "filled"
    )
    return cells_df.drop("label", "filled")


def export_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export until every source is up to date; return the number of rows loaded per window."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    reports = Exporter(landing.export_config, landing, warehouse, audit=True).catch_up(
        NOW
    )
    return rows_per_window(warehouse, [report.cycle for report in reports])


def export_cut_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one export cycle; return string truncation statistics for each affected column."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    report = Exporter(landing.export_config, landing, warehouse, audit=True).run(NOW)
    truncations = [
        {
            **asdict(truncation),
            "family": family,
            "table": truncation.table.removesuffix(family_suffix(family)),
        }
        for family, load in (report.loads if report else {}).items()
        for truncation in load.cuts
    ]
    stats_schema = "size int, filled bigint, cut bigint, longest int"
    truncations_df = literal_frame(
        spark,
        f"family string, table string, column string, {stats_schema}",
        truncations,
    )
    return truncations_df.withColumnsRenamed(
        {"table": "target_table", "column": "column_name"}
    )


def event_catalogue_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event catalogue and export with it; compare its types with the configured types."""
    landing = Landing(spark, data_dir)
    catalogue_dir = f"{create_scratch_folder(spark, 'catalogue')}/types"
    event_types_df = materialize(summarize_event_types(landing.event_docs))
    write_event_catalogue(event_types_df, catalogue_dir)
    config_df = materialize(with_event_catalogue(landing.export_config, catalogue_dir))
    warehouse = create_warehouse_with_control(landing)
    Exporter(config_df, landing, warehouse, audit=True).run(NOW, [EVENT])
    counts_df = (
        load_history(warehouse)
        .groupBy("event_type")
        .agg(F.sum("row_count").alias("exported"))
    )
    comparison_df = compare_with_configured_types(event_types_df, landing.export_config)
    return comparison_df.join(counts_df, "event_type", "left").fillna(0, ["exported"])


def export_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a cycle interrupted after the metric load; return row counts per table and day."""
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    interrupted_exporter = Exporter(landing.export_config, landing, warehouse)
    if cycle := interrupted_exporter.open_cycle(NOW):
        interrupted_exporter.load(cycle, METRIC)

    reopened_warehouse = Warehouse(spark, warehouse.folder)
    run_export(landing.export_config, landing, reopened_warehouse, NOW)
    return (
        row_times(reopened_warehouse, FAMILIES)
        .groupBy("family", "target_table", utc_day("start_ms").alias("day"))
        .agg(count("*").alias("row_count"))
    )


def response_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export metrics and events from raw JSON; return each table's row count and time range."""
    responses_df = Landing(spark, data_dir).parquet_files("raw_responses")
    landing = Landing(
        spark,
        data_dir,
        metric_docs=extract_documents(responses_df, METRIC),
        event_docs=extract_documents(responses_df, EVENT),
    )
    warehouse = create_warehouse_with_control(landing)
    run_export(landing.export_config, landing, warehouse, NOW, families=[METRIC, EVENT])
    return table_extents(warehouse, FAMILIES)


def csv_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one cycle and the control table to CSV; return table row counts and time ranges."""
    landing = Landing(spark, data_dir)
    csv_sink = CsvDirectory(spark, create_scratch_folder(spark, "csv"))
    store_control(csv_sink, landing.run_control)
    run_export(landing.export_config, landing, csv_sink, NOW)
    return table_extents(csv_sink, FAMILIES)


def metric_list_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each application's text file of metric names to poll; return the stored names."""
    landing = Landing(spark, data_dir)
    applications_df = ApplicationRouter(
        landing.export_config, landing.app_listing
    ).applications
    list_store = NameListStore(spark, create_scratch_folder(spark, "metric-lists"))
    refresh_metric_lists(
        list_store, landing.export_config, applications_df, landing.metric_tree
    )
    return list_store.read(applications_df)


def _export_to_warehouse(
    spark: SparkSession, data_dir: str, *families: str
) -> Warehouse:
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    run_export(landing.export_config, landing, warehouse, NOW, families=families)
    return warehouse
