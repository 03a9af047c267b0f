"""Streams that update a table incrementally by running a batch job on each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import HOUR_MS
from telemill.jobs.incremental import refresh_rollup, upsert_events
from telemill.jobs.ingest import parse_responses, build_quarantine_load
from telemill.jobs.loads import load_metrics
from telemill.jobs.search_load import ColumnRules, load_searches
from telemill.layouts import METRIC, TARGET_TABLE
from telemill.operators.responses import filter_successful
from telemill.plans.searches import route_by_account_and_name
from telemill.runtime.scratch import materialize
from telemill.sinks import Marks, Target, Warehouse
from telemill.sources.payloads import explode_documents
from telemill.streaming.runner import StreamOptions, start_stream


def start_metric_load(
    raw_responses: DataFrame, target: Target, table: str, options: StreamOptions
) -> StreamingQuery:
    """Parse successful metric responses into `table` and quarantine invalid payloads."""

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        parsed = materialize(batch)
        docs = explode_documents(parsed).withColumns(
            {"doc_id": col("response_id"), TARGET_TABLE: lit(table)}
        )
        load_metrics(
            target, docs, [table], marks=marks, also=[build_quarantine_load(parsed)]
        )

    responses = filter_successful(raw_responses).where(col("kind") == METRIC)
    return start_stream(
        parse_responses(responses, METRIC), target, options, process_batch
    )


def start_search_load(
    search_pages: DataFrame, target: Target, options: StreamOptions
) -> StreamingQuery:
    """Load result pages into one table per account and search, adding columns between batches.

    Columns are stored as strings because inferred types would depend on page arrival order.
    """

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        load_searches(target, batch, ColumnRules(all_text=True), marks=marks)

    return start_stream(
        route_by_account_and_name(search_pages), target, options, process_batch
    )


def start_event_dedup(
    event_docs: DataFrame, warehouse: Warehouse, table: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate events into `table`, keeping the earliest delivery regardless of arrival order."""

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        upsert_events(warehouse, table, batch, marks)

    flat_events = event_docs.drop("triggered_entity", "affected_entities")
    return start_stream(flat_events, warehouse, options, process_batch)


def start_rollup(
    metric_docs: DataFrame,
    warehouse: Warehouse,
    table: str,
    options: StreamOptions,
    width_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Maintain a per-series rollup in `table`, handling overlapping polls and revised values."""

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        refresh_rollup(warehouse, table, batch, width_ms, marks)

    return start_stream(metric_docs, warehouse, options, process_batch)
