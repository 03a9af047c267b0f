"""Document normalization and filtering helpers shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, md5, struct, to_json

from telemill.llm.storing import materialize
from telemill.runtime.sizing import broadcast_if_small


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Only the ids are shuffled unless duplicates exist.
    """
    valid_df = docs.where(col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().where("count > 1").count():
        return valid_df
    sort_key = struct("row.text", md5(to_json("row")))
    return (
        valid_df.select(struct("*").alias("row"))
        .groupBy("row.doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_utf8_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select `doc_id`, `text` as UTF-8 bytes and any `extra_columns`, one row per document."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        *extra_columns,
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, preserving all columns."""
    excluded_ids = broadcast_if_small(materialize(excluded_df.select("doc_id")))
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
