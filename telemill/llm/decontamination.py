"""Find benchmark passages in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document span that contains enough of the set must contain one of its first few shingles, so
only this prefix is joined. Length and position filters prune impossible alignments, and the
remaining candidates are verified word by word. Only the context around each probe is shuffled,
never the full text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from telemill.llm.batches import (
    OUTPUT_ROWS,
    Batches,
    coalesce_batches,
    split_text_batches,
)
from telemill.llm.corpus import select_utf8_texts, text_or_empty, exclude_documents
from telemill.llm.presence import might_contain, build_bloom_filter
from telemill.llm.storing import materialize, materialized_step
from telemill.llm.words import tokenize_words, tokenize_bytes
from telemill.operators.relational import join_lookup

SHINGLE_WORDS = 3

# Shingle hashes are computed in both Python and Spark SQL, so the seed must match `xxhash64`.
_SPARK_SEED = 42
_ROTATION = 21

_PROBE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "token": pa.int64(),
        "position": pa.int64(),
        "context_start": pa.int64(),
        "context": pa.binary(),
    }
)


@materialized_step
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    containment: float = 1.0,
) -> DataFrame:
    """Find the words in each document that match a window of a `benchmark` item (`item_id`, `text`).

    A window is `window_words` consecutive words from `tokenize_words`; a shorter item is a single
    window. It matches a span of equal length if at least a `containment` fraction of its shingles
    (all by default) appear at the same offsets. Returns `doc_id`, `n_words`, `n_hit`, the matched
    `spans` (half-open word ranges) and the sorted distinct `item_ids`.

    Null and empty texts have no words in either input, and long texts are not truncated. Benchmark
    rows with the same id form one item; rows with a null id can match but are omitted from
    `item_ids`. Document ids are handled as in `deduplicate_by_id`, and other columns are ignored.
    An empty benchmark produces no matches.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window_words must be positive, and containment above 0 and at most 1"
        )
    texts = select_utf8_texts(docs)
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    shingles = materialize(
        _build_shingles(item_windows.select("window").distinct(), containment)
    )
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    prefixes = materialize(
        _select_prefix_shingles(
            shingles, _count_corpus_shingles(texts, shingles, widths)
        )
    )
    probes = materialize(_build_probes(texts, prefixes, widths, window_words))
    matches = materialize(_verify_matches(probes.where("token IS NOT NULL"), prefixes))

    matched_windows = matches.select("doc_id", "window").distinct()
    matched_items = (
        join_lookup(matched_windows, item_windows, ["window"], spread_by="doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    matched_positions = (
        matches.selectExpr(
            "doc_id", "explode(sequence(start, start + size - 1)) AS word"
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("word")).alias("hit"))
    )
    return (
        probes.where("token IS NULL")
        .join(matched_positions.join(matched_items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce(array_size("hit"), lit(0)).cast("long").alias("n_hit"),
            coalesce(_collapse_to_ranges(col("hit")), array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop documents with any `find_contamination` match, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **match_options).where("n_hit > 0")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = array_join(F.slice("words", "start", window_words), " ")
    return (
        benchmark.select("item_id", tokenize_words(text_or_empty()).alias("words"))
        .withColumn("start", explode(starts))
        .select("item_id", window.alias("window"))
        .where("window <> ''")
        .distinct()
    )


def _build_shingles(windows: DataFrame, containment: float) -> DataFrame:
    """Explode windows into shingles (`token`, `offset`), with the number of mismatches allowed."""

    def update_hash(acc: Column, word_index: int) -> Column:
        carry_bits = shiftrightunsigned(acc, 64 - _ROTATION)
        rotated = shiftleft(acc, _ROTATION).bitwiseOR(carry_bits)
        word_hash = xxhash64(get("words", col("offset") + word_index))
        return when(col("width") > word_index, rotated.bitwiseXOR(word_hash)).otherwise(
            acc
        )

    num_shingles = col("size") - col("width") + 1
    return (
        windows.withColumn("words", split("window", " "))
        .withColumn("size", size("words"))
        .withColumn("width", least("size", lit(SHINGLE_WORDS)))
        .withColumn(
            "may_miss", num_shingles - ceil(F.round(num_shingles * containment, 9))
        )
        .withColumn("offset", explode(sequence(lit(0), num_shingles - 1)))
        .withColumn(
            "token", reduce(update_hash, range(SHINGLE_WORDS), lit(0).cast("long"))
        )
        .drop("words")
    )


def _filter_shingles(
    texts: Sequence[list[bytes]], widths: Sequence[int], bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token, text index and word position of each shingle that passes the Bloom filter."""
    text_offsets = np.cumsum([0, *map(len, texts)])
    hash_iter = map(xxh64_intdigest, chain.from_iterable(texts), repeat(_SPARK_SEED))
    tokens = word_hashes = np.fromiter(hash_iter, np.uint64, text_offsets[-1])
    results = [np.empty((3, 0), np.int64)]
    for width in range(1, SHINGLE_WORDS + 1):
        if width > 1:
            tokens = (tokens << _ROTATION | tokens >> 64 - _ROTATION)[
                :-1
            ] ^ word_hashes[width - 1 :]
        if width in widths:
            positions = np.flatnonzero(might_contain(bloom_filter, tokens))
            text_indices = np.searchsorted(text_offsets, positions, "right") - 1
            candidates = np.stack(
                (
                    tokens[positions].view(np.int64),
                    text_indices,
                    positions - text_offsets[text_indices],
                )
            )
            results.append(
                candidates[:, positions + width <= text_offsets[text_indices + 1]]
            )
    return tuple(np.hstack(results))


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    bloom_filter = build_bloom_filter(shingles.select("token"))

    def count_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        words = [tokenize_bytes(text) for text in batch["text"].to_pylist()]
        tokens, _, _ = _filter_shingles(words, widths, bloom_filter.value)
        return dict(zip(("token", "frequency"), np.unique(tokens, return_counts=True)))

    def count_shingles(batches: Batches) -> Batches:
        return coalesce_batches(map(count_batch, split_text_batches(batches)))

    counts = texts.mapInArrow(count_shingles, "token long, frequency long")
    return counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's `may_miss + 1` rarest shingles, then drop those not in the corpus."""
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        join_lookup(shingles, counts, ["token"], spread_by="window", how="left")
        .withColumn("rank", row_number().over(by_frequency))
        .where("rank <= may_miss + 1 AND frequency IS NOT NULL")
        .drop("rank", "frequency")
    )


def _build_probes(
    texts: DataFrame, prefixes: DataFrame, widths: Sequence[int], window_words: int
) -> DataFrame:
    """Emit a row for each position that may match a prefix token, with its surrounding words.

    Each document also produces one row with a null token that records its word count.
    """
    bloom_filter = build_bloom_filter(prefixes.select("token"))

    def probe_texts(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            words = [tokenize_bytes(text) for text in batch["text"].to_pylist()]
            doc_lengths = zip(batch["doc_id"].to_pylist(), map(len, words))
            doc_rows = [
                {"doc_id": doc_id, "n_words": n_words}
                for doc_id, n_words in doc_lengths
            ]
            rows = list(doc_rows)
            for token, text_index, position in zip(
                *_filter_shingles(words, widths, bloom_filter.value)
            ):
                if len(rows) >= OUTPUT_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _PROBE_SCHEMA)
                    rows = []
                start = max(0, position - window_words + 1)
                context = b" ".join(words[text_index][start : position + window_words])
                probe_fields = {
                    "token": token,
                    "position": position,
                    "context_start": start,
                }
                rows.append(
                    {**doc_rows[text_index], **probe_fields, "context": context}
                )
            yield pa.RecordBatch.from_pylist(rows, _PROBE_SCHEMA)

    return texts.mapInArrow(probe_texts, from_arrow_schema(_PROBE_SCHEMA))


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified matches as `doc_id`, `window`, `start` and `size`, measured in words."""
    span_sql = (
        "slice(split(context, ' '), greatest(int(start - context_start), 0) + 1, size)"
    )
    mismatch_sql = (
        "at -> slice(stretch, at, width) <> slice(split(window, ' '), at, width)"
    )
    return (
        join_lookup(probes, prefixes, ["token"], spread_by="doc_id")
        .withColumn("context", col("context").cast("string"))
        .where("n_words >= size")
        .withColumn("start", col("position") - col("offset"))
        .where("start BETWEEN 0 AND n_words - size")
        .withColumn("stretch", expr(span_sql))
        .where(
            f"size(filter(sequence(1, size - width + 1), {mismatch_sql})) <= may_miss"
        )
        .select("doc_id", "window", "start", "size")
    )


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse an ascending array of distinct integers into contiguous half-open ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~get(numbers, i + step).eqNullSafe(n + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
