"""Licence detection using a positional index of rare tokens.

A single pass indexes the positions of template words in each file. The words with the highest
inverse document frequency (IDF) serve as anchors: each hit in a template's postings implies a start
position. Starts with enough anchor hits are verified for word coverage and required phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from telemill.functions.sql import literal
from telemill.llm.corpus import deduplicate_by_id, text_or_empty
from telemill.llm.license_templates import TEMPLATES, Template
from telemill.llm.storing import materialize
from telemill.llm.words import tokenize_words, tokenize_bytes
from telemill.runtime.sizing import broadcast_if_small

# Minimum number of anchor words that must imply the same start position before it is verified.
MIN_ANCHOR_MATCHES = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `matches`, sorted `labels` and best `score`.

    A template matches where all its required phrases, and at least the fraction `min_coverage` of
    its words (see `tokenize_words`), appear at the expected relative positions. Enough anchors are
    used that no such match is missed. Each match has a `start` word offset, the `template` index,
    the `label`, and a `score` equal to its coverage times the template's strength.

    Null or empty text has no words, no matches and a score of zero. Long texts are not truncated.
    IDs are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if not templates or not 0 < min_coverage <= 1:
        raise ValueError(
            "give at least one template, and a min_coverage above 0 and at most 1"
        )
    vocabulary = sorted(
        {word for template in templates for _, word, _ in _iter_postings(template)}
    )
    index = materialize(_build_positional_index(docs, vocabulary))
    catalogue = _build_catalogue(docs.sparkSession, templates, min_coverage)
    anchors = materialize(_select_rarest_postings(catalogue, index))
    matches = (
        _verify_matches(_find_candidate_starts(index, anchors), catalogue)
        .groupBy("doc_id")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    return (
        index.select("doc_id", "n_words")
        .join(matches, "doc_id", "left")
        .withColumn("matches", coalesce("matches", array()))
        .withColumn("labels", sort_array(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max("matches.score"), lit(0.0)))
    )


def _iter_postings(template: Template) -> Iterator[tuple[int, str, bool]]:
    """Yield `(position, word, mandatory)` tuples; words in required phrases are mandatory."""
    parts = enumerate(re.split(r"[\[\]]", template.text))
    words = [
        (word, i % 2 == 1)
        for i, part in parts
        for word in tokenize_bytes(part.encode())
    ]
    return (
        (position, word.decode(), mandatory)
        for position, (word, mandatory) in enumerate(words)
    )


def _build_catalogue(
    spark: SparkSession, templates: Sequence[Template], min_coverage: float
) -> DataFrame:
    def format_row(template_id: int, template: Template) -> str:
        postings = [
            f"named_struct('position', {position}, 'word', {literal(word)}, 'mandatory', {mandatory})"
            for position, word, mandatory in _iter_postings(template)
        ]
        min_words = ceil(round(min_coverage * len(postings), 9))
        metadata_sql = (
            f"{template_id}, {literal(template.label)}, double({template.strength})"
        )
        return f"({metadata_sql}, {min_words}, array({', '.join(postings)}))"

    rows = ", ".join(
        format_row(*indexed_template) for indexed_template in enumerate(templates)
    )
    return spark.sql(
        f"VALUES {rows} AS templates(template, label, strength, required, postings)"
    )


def _build_positional_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    def build_entry(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary),
            struct(position.alias("position"), word.alias("word")),
        )

    return (
        deduplicate_by_id(docs)
        .select("doc_id", tokenize_words(text_or_empty()).alias("words"))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            array_compact(transform("words", build_entry)).alias("entries"),
        )
    )


def _select_rarest_postings(catalogue: DataFrame, index: DataFrame) -> DataFrame:
    """Select each template's highest-IDF postings: one per allowed mismatch, plus `needs` more."""
    doc_words = index.select(explode(array_distinct("entries.word")).alias("word"))
    idf = doc_words.groupBy("word").agg(log(index.count() / count("*")).alias("idf"))
    # Words absent from the corpus have a null IDF after the join and rank as the rarest.
    by_rarity = Window.partitionBy("template").orderBy(
        desc_nulls_first("idf"), "position"
    )
    return (
        catalogue.selectExpr(
            "template", "required", "size(postings) AS size", "inline(postings)"
        )
        .join(idf, "word", "left")
        .withColumn("needs", least("required", lit(MIN_ANCHOR_MATCHES)))
        .withColumn("rank", row_number().over(by_rarity))
        .where("rank <= size - required + needs")
        .selectExpr("word", "template", "position AS offset", "size", "needs")
    )


def _find_candidate_starts(index: DataFrame, anchors: DataFrame) -> DataFrame:
    """Find start positions with enough anchor hits, with the index entries to verify in `near`."""
    return (
        index.selectExpr("doc_id", "entries", "posexplode(entries) AS (number, entry)")
        .join(broadcast_if_small(anchors), col("entry.word") == col("word"))
        .selectExpr(
            "doc_id",
            "template",
            "needs",
            "entry.position - offset AS start",
            "slice(entries, greatest(number - offset, 0) + 1, size) AS near",
        )
        .groupBy("doc_id", "template", "needs", "start")
        .agg(count("*").alias("agreeing"), any_value("near").alias("near"))
        .where("agreeing >= needs")
    )


def _verify_matches(candidates: DataFrame, catalogue: DataFrame) -> DataFrame:
    is_aligned = "array_contains(near, named_struct('position', start + p.position, 'word', p.word))"
    return (
        candidates.join(broadcast_if_small(catalogue), "template")
        .withColumn("missing", expr(f"filter(postings, p -> NOT {is_aligned})"))
        .where("size(postings) - size(missing) >= required")
        .where("NOT exists(missing, p -> p.mandatory)")
        .withColumn("score", expr("strength * (1 - size(missing) / size(postings))"))
        .withColumn("start", greatest("start", lit(0)).cast("long"))
        .select("doc_id", struct("start", "template", "label", "score").alias("match"))
    )
