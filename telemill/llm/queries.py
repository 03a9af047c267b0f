"""Predefined corpus queries, each applying one operator to the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    format_string,
    sha2,
    size,
    sort_array,
)

from telemill.llm.chunk_dedup import remove_repeated_chunks
from telemill.llm.decontamination import find_contamination
from telemill.llm.insult_lexicon import learn_insults
from telemill.llm.kneser_ney import train_language_model
from telemill.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from telemill.llm.licenses import scan_licenses
from telemill.llm.mixing import ANY, Mixture, select_mixture
from telemill.llm.perplexity import classify_by_perplexity
from telemill.llm.quality_rules import score_quality
from telemill.llm.sharding import write_shards
from telemill.llm.simhash import find_near_duplicate_groups
from telemill.llm.suffix_dedup import find_repeated_passages, remove_repeated_substrings
from telemill.llm.toxicity import score_toxicity
from telemill.runtime.scratch import create_scratch_folder
from telemill.runtime.sizing import broadcast_if_small

SHARDS = 64

TRAINING_MIX = Mixture(
    domains={
        **dict.fromkeys(["src12", "src13", "src14", "src15", "src16"], "books"),
        **dict.fromkeys(["src17", "src18", "src19"], "science"),
    },
    default_domain="web",
    weights={
        ("web",): 55,
        ("books",): 25,
        ("science",): 20,
        (ANY, "en"): 4,
        ("web", ANY, "src0"): 3,
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=17,
)

# Independent reference implementation of `benchmark_overlap` in DuckDB SQL.
BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT item_id, text FROM benchmark)),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE doc_id IS NULL AND words <> []),
stretches AS (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1),
            lambda s: array_to_string(words[s + 1:s + size], ' '))) AS stretch
    FROM split JOIN sizes ON doc_id IS NOT NULL OR size = least(len(words), 10)),
hits AS (
    SELECT found.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(found.start, found.start + found.size)) AS word
    FROM stretches AS found JOIN stretches AS item USING (stretch)
    WHERE found.doc_id IS NOT NULL AND item.doc_id IS NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document sample in the training mix, with its epoch and the tokens used."""
    return select_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a trigram model trained on documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    good_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    training_docs = docs.join(broadcast_if_small(good_ids), "doc_id", "left_semi")
    return classify_by_perplexity(docs, train_language_model(training_docs))


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shard files and read them back with their shard IDs."""
    output_dir = f"{create_scratch_folder(spark, 'shards')}/data"
    return write_shards(read_table(spark, data_dir, "documents"), output_dir, SHARDS)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and a digest of the rest.

    `n_repeated_words` counts the words in repeated passages of 50 words or more, including
    passages that are not removed because they are shorter than 400 bytes.
    """
    docs = read_table(spark, data_dir, "documents")
    removal_stats = remove_repeated_substrings(docs, min_bytes=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    repeated_word_counts = (
        find_repeated_passages(docs, min_words=50)
        .groupBy("doc_id")
        .agg(F.sum(col("end") - col("start")).alias("n_repeated_words"))
    )
    return removal_stats.join(repeated_word_counts, "doc_id", "left").fillna(
        0, "n_repeated_words"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its group at Hamming distance <= 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality filter."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        _join_sorted_distinct(col("objections")).alias("objections"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    insults = learn_insults(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, insults).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        _array_size("clauses").alias("n_clauses"),
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document's text, keeping the first occurrence."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", _array_size("spans").alias("n_spans"), "text"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of four common licences in each document and list all matched licences."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(NAME_TEMPLATES)
    )
    return scanned.withColumn("named", name_matches).select(
        "doc_id",
        "n_words",
        _array_size("named").alias("n_base"),
        array_min("named.start").alias("first_word"),
        array_max("named.start").alias("last_word"),
        _join_sorted_distinct(col("named.label")).alias("base_labels"),
        _join_sorted_distinct(col("labels")).alias("labels"),
        "score",
    )


def _array_size(column: str) -> Column:
    return size(column).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
