"""Admin commands, each run against freshly loaded tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from telemill.errors import CommandError
from telemill.functions.times import utc_day
from telemill.jobs import commands
from telemill.jobs.backfill import backfill_baselines, backfill_events, backfill_metrics
from telemill.jobs.control import read_control
from telemill.jobs.inspection import (
    count_rows,
    select_rows,
    table_extents,
    table_statistics,
    format_null_columns,
)
from telemill.jobs.rewind import rewind_metrics
from telemill.jobs.search_load import ColumnRules, load_searches
from telemill.layouts import DEFAULT_TABLES, EVENT, METRIC, SEARCH
from telemill.operators import APPLICATION_KEY
from telemill.operators.control import METRIC_DATA, get_control_status
from telemill.operators.relational import union_all
from telemill.operators.sql_text import contains_identifier
from telemill.plans.searches import (
    parse_account_and_name,
    resolve_searches,
    route_by_account_and_name,
    route_to_search_tables,
)
from telemill.plans.settings import reserved_words
from telemill.queries.sample import (
    APPLICATION_NAME,
    CONTROLLER,
    NOW,
    split_by_fetch_time,
    march_date,
    create_temp_warehouse,
    create_warehouse_with_control,
)
from telemill.runtime.parallel import run_concurrently
from telemill.runtime.scratch import materialize
from telemill.sinks import Warehouse
from telemill.sources.landing import Landing, literal_frame

log = logging.getLogger(__name__)

# Asterisks are escaped as they would be in a shell, to prevent glob expansion.
SUBTYPE_REPORT_SQL = r"""
    SELECT controller, application, subtype, event_rows, error_rows,
           coalesce(metric_rows, 0) AS metric_rows
    FROM (SELECT controller, application, subtype,
                 count(\*) AS event_rows, count_if(severity = 'ERROR') AS error_rows
          FROM default_events GROUP BY ALL)
    LEFT JOIN (SELECT controller, application, count(\*) AS metric_rows
               FROM default_metrics GROUP BY ALL) USING (controller, application)
"""
CORRECTION_STATEMENTS = [
    "update default_events set severity = 'WARN' where severity = 'warn'",
    "DELETE FROM Default_Events WHERE severity NOT IN ('INFO','WARN','ERROR')",
    "update default_events set subtype='moved, where unset', summary=subtype",
    "delete from default_events where summary is null",
    r"update default_metrics set sum=value\*count where sum is null",
    "delete from default_metrics where sum is null",
    "update default_metrics set colour=1",
    "delete from default_metrics",
    "drop table default_events",
    "delete from default_events",
]


def show_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric export progress of one controller's applications."""
    control = Landing(spark, data_dir).run_control
    return get_control_status(control, controller=CONTROLLER, datatype=METRIC_DATA)


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data and return each table's row count and time range per owner."""
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    config = landing.export_config
    metric_docs = landing.metric_docs
    pages = route_to_search_tables(landing.search_pages, resolve_searches(config))
    load_tasks = [
        partial(backfill_metrics, warehouse, metric_docs),
        partial(
            backfill_baselines,
            warehouse,
            landing.baseline_docs,
            landing.baseline_defs,
            metric_docs,
        ),
        partial(backfill_events, warehouse, landing.event_docs),
        partial(load_searches, warehouse, pages, ColumnRules(reserved_words(config))),
    ]
    run_concurrently(spark, load_tasks)
    return table_statistics(warehouse, config)


def purge_older(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge old metric rows and summarize the purged and remaining rows per application."""
    warehouse = _load_warehouse(spark, data_dir, METRIC)
    table = DEFAULT_TABLES[METRIC]
    counts_before = materialize(warehouse.read(table).groupBy(APPLICATION_KEY).count())
    commands.purge(warehouse, table.upper(), "older", "2025-03-10_12:00:00_UTC")
    stats_after = (
        warehouse.read(table)
        .groupBy(APPLICATION_KEY)
        .agg(
            F.count("*").alias("kept"),
            F.min("starttimeinmillis").alias("oldest_ms"),
            F.sum("value").alias("value_sum"),
        )
    )
    return (
        counts_before.join(stats_after, APPLICATION_KEY, "left")
        .fillna(0, ["kept"])
        .selectExpr(
            *APPLICATION_KEY, "count - kept AS purged", "kept", "oldest_ms", "value_sum"
        )
    )


def purge_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back recent event loads by purging rows after a cutoff, and return the rest."""
    warehouse = _load_warehouse(spark, data_dir, EVENT)
    table = DEFAULT_TABLES[EVENT]
    commands.purge(warehouse, table, "newer", "2025-03-20_19:00:00_GMT-05:00")
    return warehouse.read(table)


def purge_search_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a separate copy of all search tables in each direction.

    Returns the purged and remaining row counts per direction and table.
    """
    pages = route_by_account_and_name(Landing(spark, data_dir).search_pages)

    def load_and_purge(direction: str) -> DataFrame:
        warehouse = create_temp_warehouse(spark)
        tables = [
            name
            for name, count in load_searches(warehouse, pages).tables.items()
            if count
        ]
        counts = commands.purge_tables(
            warehouse, tables, direction, "2025-03-15_00:00:00_UTC"
        )
        report_rows = [
            {"target_table": table, "purged": count} for table, count in counts.items()
        ]
        return (
            literal_frame(spark, "target_table string, purged bigint", report_rows)
            .join(table_extents(warehouse, [SEARCH]), "target_table", "left")
            .select(
                lit(direction).alias("direction"),
                *parse_account_and_name("target_table"),
                "purged",
                zeroifnull("row_count").alias("kept"),
            )
        )

    purge_tasks = [
        partial(load_and_purge, direction) for direction in commands.PURGE_COMPARISONS
    ]
    return union_all(run_concurrently(spark, purge_tasks))


def set_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the last run of one source, matched case-insensitively, and return the control table."""
    warehouse = create_warehouse_with_control(Landing(spark, data_dir))
    commands.set_last_run(
        warehouse,
        "2025-03-02_06:00:00_UTC",
        "ALDER.apm.example",
        "Storefront-Prod",
        "metricdata",
    )
    return read_control(warehouse)


def rewind_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export two weeks of one application's metrics.

    Returns row counts and value sums per application and day.
    """
    landing = Landing(spark, data_dir)
    warehouse = create_warehouse_with_control(landing)
    initial_batch, _ = split_by_fetch_time(landing.metric_docs, march_date(20))
    backfill_metrics(warehouse, initial_batch)
    app_key = (CONTROLLER, APPLICATION_NAME)
    rewind_metrics(
        warehouse, landing.metric_docs, app_key, "2025-03-10_00:00:00_UTC", NOW
    )
    return (
        warehouse.read(DEFAULT_TABLES[METRIC])
        .groupBy(*APPLICATION_KEY, utc_day("starttimeinmillis").alias("day"))
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def sql_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ad hoc SQL query that counts each application's events by subtype and its metrics."""
    warehouse = _load_warehouse(spark, data_dir, METRIC, EVENT)
    return format_null_columns(select_rows(warehouse, SUBTYPE_REPORT_SQL), ["subtype"])


def sql_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify hung requests as errors and return the updated event table."""
    warehouse = _load_warehouse(spark, data_dir, EVENT)
    table = DEFAULT_TABLES[EVENT]
    commands.execute(
        warehouse,
        f"""UPDATE {table} SET severity = 'ERROR', subtype = 'RECLASSIFIED'
            WHERE type = 'REQUEST_HUNG' AND severity <> 'ERROR'""",
    )
    return warehouse.read(table)


def sql_delete_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete empty and one-minute metric rows and drop the event table.

    Returns each default table's row counts before and after, and whether it exists afterwards.
    """
    warehouse = _load_warehouse(spark, data_dir, METRIC, EVENT)
    tables = list(DEFAULT_TABLES.values())
    counts_before = materialize(
        count_rows(warehouse, tables).toDF("table_name", "rows_before")
    )
    predicate = "count = 0 OR frequency = 'ONE_MIN'"
    for sql in (
        f"DELETE FROM default_metrics WHERE {predicate}",
        "DROP TABLE default_events",
    ):
        commands.execute(Warehouse(spark, warehouse.folder), sql)
    counts_after = count_rows(warehouse, tables).selectExpr(
        "table_name", "row_count IS NOT NULL AS table_exists", "row_count AS rows_after"
    )
    return counts_before.join(counts_after, "table_name")


def sql_text_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run correction statements, some invalid, and report each one's effect on its table."""
    folder = _load_warehouse(spark, data_dir, METRIC, EVENT).folder
    results = []
    for statement_no, sql in enumerate(CORRECTION_STATEMENTS, start=1):
        warehouse = Warehouse(spark, folder)
        try:
            result = {"ok": True, "affected": commands.execute(warehouse, sql)}
        except CommandError as error:
            log.warning("statement %d failed: %s", statement_no, error)
            result = {"ok": False, "affected": 0}
        for table in filter(partial(contains_identifier, sql), warehouse.table_names()):
            result["rows_after"] = warehouse.read(table).count()
        results.append({"statement_no": statement_no, **result})
    schema = "statement_no int, ok boolean, affected bigint, rows_after bigint"
    return literal_frame(spark, schema, results)


def _load_warehouse(spark: SparkSession, data_dir: str, *families: str) -> Warehouse:
    landing = Landing(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    backfills = {
        METRIC: lambda: backfill_metrics(warehouse, landing.metric_docs),
        EVENT: lambda: backfill_events(warehouse, landing.event_docs),
    }
    run_concurrently(spark, [backfills[family] for family in families])
    return warehouse
