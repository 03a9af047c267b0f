"""Parse service responses, summarize call outcomes and explode raw search results into cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from telemill.functions import is_true
from telemill.operators import APPLICATION_KEY
from telemill.operators.relational import join_lookup
from telemill.sources.landing import FEEDS, FILE_COLUMN, FileFeed
from telemill.sources.payloads import (
    HTTP_OK,
    SHAPES,
    json_type,
    explode_documents,
    with_documents,
)
from telemill.sources.schemas import TABLE_SCHEMAS

ATTEMPT_ORDER = ["attempt", "response_id"]
QUARANTINE_COLUMNS = [
    "response_id",
    "call_id",
    "kind",
    *APPLICATION_KEY,
    "fetched_at",
    "payload",
]


def filter_successful(raw_responses: DataFrame) -> DataFrame:
    return raw_responses.where(col("http_status") == HTTP_OK)


def get_first_successful_responses(
    raw_responses: DataFrame, kind: str, candidates: DataFrame | None = None
) -> DataFrame:
    """Return each call's first successful response, filtered by `kind` and optional `candidates`.

    Few calls have multiple successful responses. They are detected using ids only, which avoids
    shuffling payloads as long as the list of such calls is small enough to broadcast.
    """
    successful_responses = filter_successful(raw_responses)
    first_response_id = min_by("response_id", struct(*ATTEMPT_ORDER))
    calls_with_duplicates = (
        successful_responses.groupBy("call_id")
        .agg(first_response_id.alias("first_answer"), count("*").alias("answers"))
        .where("answers > 1")
    )
    candidates = raw_responses if candidates is None else candidates
    matching_responses = filter_successful(candidates).where(col("kind") == kind)
    return (
        join_lookup(
            matching_responses,
            calls_with_duplicates,
            ["call_id"],
            "response_id",
            "left",
        )
        .where("first_answer IS NULL OR first_answer = response_id")
        .select(candidates.columns)
    )


def extract_documents(responses: FileFeed, kind: str) -> FileFeed:
    """Extract documents from successful metric or event responses, in that feed's landing schema."""

    def read_documents(paths: Sequence[str]) -> DataFrame:
        first_responses = get_first_successful_responses(
            responses.read([responses.location]), kind, responses.read(paths)
        )
        documents = explode_documents(with_documents(first_responses, kind))
        feed_schema = StructType.fromDDL(TABLE_SCHEMAS[FEEDS[kind]])
        return documents.withColumnRenamed("response_id", "doc_id").select(
            *feed_schema.names, FILE_COLUMN
        )

    return FileFeed(responses.location, read_documents)


def call_outcomes(raw_responses: DataFrame) -> DataFrame:
    """Return each call's attempt counts and `outcome` (gave_up, rejected, empty or parsed).

    Each row describes the call's first successful response, or its first attempt if none
    succeeded. Payloads are parsed before the shuffle, and only rejected ones are kept and shuffled.
    """
    is_failed = ~col("http_status").eqNullSafe(HTTP_OK)
    parsed_df = raw_responses.withColumn("payload", when(~is_failed, col("payload")))
    for kind in SHAPES:
        parsed_df = with_documents(parsed_df, kind, column=kind).withColumn(
            kind, array_size(kind)
        )
    document_count = coalesce(*SHAPES)
    response = struct(
        when(~is_failed, col("response_id")).alias("response_id"),
        "kind",
        *APPLICATION_KEY,
        "fetched_at",
        document_count.alias("documents"),
        when(document_count.isNull(), col("payload")).alias("payload"),
    )
    outcome = (
        when(col("response_id").isNull(), "gave_up")
        .when(col("documents").isNull(), "rejected")
        .when(col("documents") == 0, "empty")
        .otherwise("parsed")
    )
    return (
        parsed_df.select(
            "call_id",
            *ATTEMPT_ORDER,
            is_failed.alias("failed"),
            response.alias("response"),
        )
        .groupBy("call_id")
        .agg(
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            min_by("response", struct("failed", *ATTEMPT_ORDER)).alias("response"),
        )
        .select("call_id", "attempts", "failures", "response.*")
        .withColumn("outcome", outcome)
    )


def explode_json_cells(search_docs: DataFrame) -> DataFrame:
    """Explode complete, error-free search documents into one row per cell, cast by JSON type."""
    cell_type = col("json_type")
    document_columns = ["response_id", "doc_no", "labels"]
    return (
        search_docs.where(col("error_text").isNull() & ~is_true("more_data"))
        .withColumn("labels", col("result_fields.label"))
        .select(*document_columns, posexplode("results").alias("row_at", "cells"))
        .select(
            *document_columns, "row_at", posexplode("cells").alias("cell_at", "cell")
        )
        .withColumn("json_type", json_type(col("cell")))
        .select(
            "response_id",
            "doc_no",
            (col("row_at") + 1).alias("row_no"),
            (col("cell_at") + 1).alias("cell_no"),
            get("labels", "cell_at").alias("label"),
            "json_type",
            when(cell_type == "number", col("cell").cast("double")).alias(
                "number_value"
            ),
            when(cell_type == "boolean", col("cell").cast("boolean")).alias(
                "boolean_value"
            ),
            when(cell_type == "string", col("cell").cast("string")).alias("text_value"),
        )
    )
