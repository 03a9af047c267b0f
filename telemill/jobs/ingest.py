"""Parse raw API responses into flat tables and quarantine those that fail to parse."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from telemill.jobs.loads import LoadReport, report_load
from telemill.layouts import BASELINE, EVENT, EVENT_LAYOUT, METRIC, METRIC_LAYOUT
from telemill.operators import APPLICATION_KEY
from telemill.operators.flatten import (
    flatten_baselines,
    flatten_events,
    flatten_metrics,
    drop_placeholders,
)
from telemill.operators.relational import join_lookup
from telemill.operators.responses import (
    QUARANTINE_COLUMNS,
    call_outcomes,
    get_first_successful_responses,
    explode_json_cells,
)
from telemill.runtime.scratch import materialize, scratch_scope
from telemill.sinks import Load, Target
from telemill.sources.payloads import explode_documents, with_documents
from telemill.table_names import (
    CALL_OUTCOMES,
    CALLS_TO_REPEAT,
    FAILED_SEARCHES,
    INGESTED_CALLS,
    PARSED_TABLES,
    QUARANTINE,
)

_DOCUMENT_KEY = ["response_id", "doc_no"]
_MEASURES = METRIC_LAYOUT.names[METRIC_LAYOUT.names.index("userange") :]


def parse_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Parse each response into `documents`, keeping the raw `payload` only if it is rejected."""
    parsed = with_documents(responses, kind)
    return parsed.withColumn("payload", when(col("documents").isNull(), col("payload")))


def build_quarantine_load(parsed: DataFrame) -> Load:
    """Build a load that quarantines rejected responses along with their payloads."""
    return Load.of(
        QUARANTINE, parsed.where("documents IS NULL").select(QUARANTINE_COLUMNS)
    )


def ingest_responses(target: Target, raw_responses: DataFrame, kind: str) -> LoadReport:
    """Parse responses of one kind and append their rows to its table in `PARSED_TABLES`.

    Rows keep their strings untruncated and record their source response and position. Call IDs are
    committed with the rows, so reruns are idempotent and add only the responses to new calls.
    """
    start_time = time.monotonic()
    table = PARSED_TABLES[kind]
    with scratch_scope():
        responses = get_first_successful_responses(raw_responses, kind)
        if target.exists(INGESTED_CALLS):
            ingested_calls = target.read(INGESTED_CALLS).where(col("kind") == kind)
            new_calls = (
                responses.select("call_id")
                .distinct()
                .join(ingested_calls, "call_id", "left_anti")
            )
            responses = join_lookup(
                responses, materialize(new_calls), ["call_id"], spread_by="response_id"
            )
        parsed = materialize(parse_responses(responses, kind))
        written_counts = target.commit(
            *_build_loads(kind, explode_documents(parsed)),
            build_quarantine_load(parsed),
            Load.of(INGESTED_CALLS, parsed.select("kind", "call_id")),
        )
    del written_counts[INGESTED_CALLS]
    row_count = written_counts.pop(table)
    return report_load(
        kind, start_time, {table: row_count}, attempted=row_count, **written_counts
    )


def record_call_outcomes(target: Target, raw_responses: DataFrame) -> dict[str, int]:
    """Record every call's outcome, the rejected responses, and the calls to retry."""
    with scratch_scope():
        calls = materialize(call_outcomes(raw_responses))
        outcomes = calls.select(
            "call_id", "attempts", "failures", "response_id", "outcome", "documents"
        )
        failed_calls = calls.where("outcome IN ('gave_up', 'rejected')")
        return target.commit(
            Load.of(CALL_OUTCOMES, outcomes),
            build_quarantine_load(calls.where("outcome = 'rejected'")),
            Load.of(
                CALLS_TO_REPEAT,
                failed_calls.select("call_id", "kind", *APPLICATION_KEY, "outcome"),
            ),
        )


def _build_loads(kind: str, docs: DataFrame) -> list[Load]:
    table = PARSED_TABLES[kind]
    if kind == METRIC:
        values = flatten_metrics(drop_placeholders(docs)).where("has_value")
        df = values.select(*_DOCUMENT_KEY, "value_no", *METRIC_LAYOUT.names)
        return [Load.of(table, df, time="starttimeinmillis")]
    if kind == BASELINE:
        slices = flatten_baselines(docs).where("has_value")
        granularity = col("granularity_minutes").alias("granularityminutes")
        df = slices.select(
            *_DOCUMENT_KEY,
            "slice_no",
            *APPLICATION_KEY,
            "frequency",
            granularity,
            *_MEASURES,
        )
        return [Load.of(table, df, time="starttimeinmillis")]
    if kind == EVENT:
        df = flatten_events(docs).select(*_DOCUMENT_KEY, *EVENT_LAYOUT.names)
        return [Load.of(table, df, time="eventtime")]
    failures = docs.where("error_text IS NOT NULL").select(
        *_DOCUMENT_KEY, *APPLICATION_KEY, "error_text"
    )
    return [
        Load.of(table, explode_json_cells(docs)),
        Load.of(FAILED_SEARCHES, failures),
    ]
