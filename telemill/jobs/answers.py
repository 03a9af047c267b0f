"""Export directly from the services' raw JSON responses, without intermediate landing tables.

The response directory contains:

- `applications/`, `baselines/` and `searches/`, and optionally `tiers/` and `nodes/`, each with one
  subdirectory per controller, as described in `service_files`.
- `lists/<name>/`: one text file per word list.
- `calls/<family>/`: JSON Lines files. Each record has one response in `payload`, plus the fields
  in `REQUEST_SCHEMAS`. Files may use any compression codec that Spark infers from the extension.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.types import StructType

from telemill.jobs.export import ExportReport, run_export
from telemill.jobs.ingest import parse_responses
from telemill.layouts import BASELINE, EVENT, METRIC, SEARCH
from telemill.operators.responses import QUARANTINE_COLUMNS
from telemill.plans.settings import Schedule, with_section
from telemill.runtime.counters import observe_metrics
from telemill.runtime.files import SharedPath
from telemill.runtime.scratch import materialize
from telemill.sinks import Target
from telemill.sources.landing import (
    FEEDS,
    FILE_COLUMN,
    FILE_PATH_EXPR,
    FileFeed,
    Landing,
)
from telemill.sources.payloads import explode_documents
from telemill.sources.schemas import TABLE_SCHEMAS
from telemill.sources.service_files import (
    read_app_listing,
    read_baseline_defs,
    with_saved_searches,
)
from telemill.sources.text_lists import read_list_section

_CALL_SCHEMA = (
    "call_id bigint, controller string, application string, fetched_at timestamp"
)
# Request metadata schema for each family. For searches, `application` holds the account.
REQUEST_SCHEMAS = {
    METRIC: _CALL_SCHEMA,
    BASELINE: f"{_CALL_SCHEMA}, baseline_id bigint",
    EVENT: _CALL_SCHEMA,
    SEARCH: f"""{_CALL_SCHEMA}, fetch_id bigint, search_name string, window_start timestamp,
        window_end timestamp, scroll_mode boolean, sent_scroll_id string, scroll_id string""",
}


def export_responses(
    config: DataFrame,
    response_dir: str,
    target: Target,
    now: datetime,
    schedule: Schedule = Schedule(),
) -> ExportReport | None:
    """Run one export cycle over a response directory, quarantining each invalid response once."""
    landing = build_response_landing(config, response_dir)
    return run_export(landing.export_config, landing, target, now, schedule)


def build_response_landing(config: DataFrame, response_dir: str) -> Landing:
    """Build a `Landing` from a response directory.

    Inputs missing from the directory are empty or keep their values from `config`.
    """
    spark = config.sparkSession
    root = SharedPath(config.sparkSession, response_dir)
    for name in (root / "lists").names():
        section = read_list_section(spark, name, f"{root}/lists/{name}")
        config = with_section(config, name, section)
    if (root / "searches").exists():
        config = with_saved_searches(config, f"{root}/searches")
    tables = {"export_config": materialize(config)}
    if (root / "applications").exists():
        tables["app_listing"] = read_app_listing(spark, str(root))
    if (root / "baselines").exists():
        tables["baseline_defs"] = read_baseline_defs(spark, f"{root}/baselines")
    for family in REQUEST_SCHEMAS.keys() & (root / "calls").names():
        tables[FEEDS[family]] = _call_feed(spark, f"{root}/calls/{family}", family)
    return Landing(spark, **tables)


def _call_feed(spark: SparkSession, location: str, family: str) -> FileFeed:
    def parse_files(paths: Sequence[str]) -> DataFrame:
        calls_df = spark.read.schema(f"{REQUEST_SCHEMAS[family]}, payload string").json(
            paths, mode="FAILFAST"
        )
        metadata_exprs = [
            FILE_PATH_EXPR,
            f"'{family}' AS kind",
            "call_id AS response_id",
        ]
        return parse_responses(calls_df.selectExpr("*", *metadata_exprs), family)

    source_exprs = {"doc_id": "call_id", "page_id": "call_id", "account": "application"}
    source_exprs["more_data"] = "coalesce(more_data, false)"
    columns = [
        expr(source_exprs.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(TABLE_SCHEMAS[FEEDS[family]])
    ]

    def read_documents(paths: Sequence[str]) -> DataFrame:
        return explode_documents(parse_files(paths)).select(*columns, FILE_COLUMN)

    def stage_documents(paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        quarantine_record = when(col("documents").isNull(), struct(*QUARANTINE_COLUMNS))
        df = explode_documents(
            parse_files(paths).withColumn("bad_answer", quarantine_record), outer=True
        )
        df = df.select(*columns, FILE_COLUMN, "doc_no", "bad_answer")
        df, metrics = observe_metrics(df, bad_answers="count(bad_answer)")
        staged_df = materialize(df)
        valid_df = staged_df.where("doc_no IS NOT NULL").drop("doc_no", "bad_answer")
        rejected_df = staged_df.where("bad_answer IS NOT NULL").select("bad_answer.*")
        return valid_df, rejected_df if metrics["bad_answers"] else rejected_df.limit(0)

    return FileFeed(location, read_documents, stage_documents)
