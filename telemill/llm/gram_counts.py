"""Count a corpus's n-grams of every order for Kneser-Ney smoothing.

For a highest-order n-gram, `count` is its raw frequency (`seen`). For lower orders it is the
continuation count: the number of distinct preceding words. Tasks pre-aggregate their n-grams and
shuffle them to shards in packed blocks. The shard key covers all words of an n-gram, so a frequent
word or context is distributed across all shards.

Each shard aggregates its n-grams of one order, then emits their suffixes and their contributions
to context totals. Most contexts have no frequent n-gram and are never expanded into rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import nullifzero

from telemill.llm.batches import Batches, split_text_batches
from telemill.llm.blocks import (
    BLOCK_SCHEMA,
    Block,
    partition_into_blocks,
    coalesce_arrays,
    serialize_blocks,
    sum_key_runs,
    deserialize_blocks,
)
from telemill.llm.ngrams import (
    CACHED_BYTES,
    START,
    extract_ngrams,
    ngram_keys,
    suffix_keys,
)
from telemill.llm.storing import materialize, materialized_step
from telemill.operators.relational import union_all

# Approximate bytes of input text per shard.
SHARD_BYTES = 2 << 20
# Re-aggregate a shard each time this many bytes of new blocks have been buffered.
MAX_BUFFER_BYTES = 32 << 20

# N-gram blocks contain the language, words, `count` and `seen`. Context blocks contain the key, the
# `total` and `seen` not covered by frequent n-gram rows, and the number of frequent n-grams.
_GRAMS, _CONTEXTS, _TALLIED = range(3)
_COUNT_COLUMNS = [
    "length",
    "language",
    "gram",
    "suffix",
    "context",
    "count",
    "grams",
    "seen",
    "total",
]


@materialized_step
def count_ngrams(
    texts: DataFrame,
    order: int,
    min_count: int,
    passes: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count all n-grams in a DataFrame with `text` and `language` columns.

    An n-gram seen at least `min_count` times gets its own row with `gram`, `suffix` and `context`
    keys. Rarer n-grams are aggregated into rows with a null `gram`, where `grams` is the number of
    n-grams with that `count`. Summing `total` by context gives the combined count of all n-grams
    with that context; this holds for the empty context and any context with a frequent n-gram.

    N-grams are split across `passes` by their last word, which limits peak disk usage.
    """
    texts = materialize(texts.select("text", "language"))
    total_size = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_shards = ceil(total_size / passes / shard_bytes)
    pass_results = []
    for pass_index in range(passes):
        blocks = _count_highest_order(texts, order, num_shards, pass_index, passes)
        for length in range(order, 0, -1):
            blocks = _aggregate_order(blocks, length, order, min_count, num_shards)
        pass_results.append(materialize(blocks))
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = (
        union_all(pass_results)
        .groupBy("shard")
        .applyInArrow(_deserialize_counts, schema)
    )
    return counts.withColumn("gram", nullifzero("gram"))


class _BlockAggregator:
    """Incrementally sums the last `measures` columns of blocks, grouped by the other columns."""

    def __init__(self, width: int, measures: int):
        self._measures = measures
        self._held = [np.empty((width, 0), np.int64)]
        self._unsummed = 0

    def add(self, columns: np.ndarray) -> None:
        if self._unsummed > MAX_BUFFER_BYTES:
            self._held, self._unsummed = [self.result()], 0
        self._held.append(columns)
        self._unsummed += columns.nbytes

    def result(self) -> np.ndarray:
        return _sum_by_ngram(np.hstack(self._held), self._measures)


def _count_highest_order(
    texts: DataFrame, order: int, num_shards: int, pass_index: int, passes: int
) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        sub_batches = split_text_batches(batches, CACHED_BYTES)
        for ngrams in coalesce_arrays(
            extract_ngrams(batch, order, pass_index, passes)[0].T
            for batch in sub_batches
        ):
            yield from _partition_counts(
                np.vstack([ngrams, np.ones_like(ngrams[:2])]), num_shards
            )

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _aggregate_order(
    blocks: DataFrame, length: int, order: int, min_count: int, num_shards: int
) -> DataFrame:
    """Replace the n-grams of one `length` with their aggregated counts, contexts and suffixes.

    The highest order has nearly as many contexts as n-grams, so its n-grams do not contribute to
    context totals. Such a context's total is its own frequency as an n-gram. The only exception is
    the start-of-text context, which is not an n-gram.
    """

    def aggregate_shard(batches: Batches) -> Batches:
        ngram_agg = _BlockAggregator(length + 3, measures=2)
        context_agg = _BlockAggregator(4, measures=3)
        for block in deserialize_blocks(batches):
            if block.kind == _TALLIED:
                yield serialize_blocks([block])
            else:
                (ngram_agg if block.kind == _GRAMS else context_agg).add(block.columns)
        ngram_counts = ngram_agg.result()
        count, seen = ngram_counts[-2:]
        is_frequent = seen >= min_count
        adds_to_total = (ngram_counts[1:-3] == START).all(axis=0) | (length < order)

        frequent_rows = _frequent_ngram_rows(
            ngram_counts.compress(is_frequent, axis=1), adds_to_total[is_frequent]
        )
        rare_rows = _rare_ngram_rows(ngram_counts.compress(~is_frequent, axis=1))
        rows = np.hstack(
            [
                _build_count_columns(length=length, **part)
                for part in (frequent_rows, rare_rows)
            ]
        )
        if rows.size:
            yield serialize_blocks([Block(block.shard, _TALLIED, rows)])

        if length == order - 1:
            context_agg.add(
                np.pad([frequent_rows["gram"], frequent_rows["seen"]], ((0, 2), (0, 0)))
            )
        if length > 1:
            contributions = [
                ngram_keys(ngram_counts[:-3].T),
                count * ~is_frequent,
                seen * ~is_frequent,
                is_frequent,
            ]
            context_agg.add(
                np.compress(is_frequent | adds_to_total, contributions, axis=1)
            )
            suffixes = np.delete(ngram_counts, 1, axis=0)
            suffixes[-2] = 1
            yield from _partition_counts(suffixes, num_shards)
        totals = context_agg.result()
        yield from partition_into_blocks(_CONTEXTS, totals, totals[0], num_shards)

    return blocks.groupBy("shard").applyInArrow(aggregate_shard, BLOCK_SCHEMA)


def _frequent_ngram_rows(
    frequent_counts: np.ndarray, adds_to_total: np.ndarray
) -> dict[str, np.ndarray]:
    ngrams, (count, seen) = frequent_counts[:-2].T, frequent_counts[-2:]
    *_, suffix, gram = suffix_keys(ngrams)
    return {
        "language": frequent_counts[0],
        "gram": gram,
        "suffix": suffix,
        "context": ngram_keys(ngrams[:, :-1]),
        "count": count,
        "grams": np.ones_like(count),
        "seen": seen,
        "total": count * adds_to_total,
    }


def _rare_ngram_rows(rare_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Aggregate rare n-grams by language and count. Unigram rows also get the empty context."""
    # Put the count first: after the language, it would hash like START or END and cancel out a key.
    columns = np.stack(
        [rare_counts[-2], rare_counts[0], np.ones_like(rare_counts[0]), rare_counts[-1]]
    )
    count, language, num_ngrams, seen = _sum_by_ngram(columns, measures=2)
    rows = {"language": language, "count": count, "grams": num_ngrams, "seen": seen}
    return (
        rows | {"context": language, "total": count * num_ngrams}
        if len(rare_counts[1:-2]) == 1
        else rows
    )


def _build_count_columns(**columns: np.ndarray | int) -> np.ndarray:
    """Stack the columns in `_COUNT_COLUMNS` order, filling missing ones with zero."""
    return np.stack(
        np.broadcast_arrays(*(columns.get(name, 0) for name in _COUNT_COLUMNS))
    )


def _deserialize_counts(batches: Batches) -> Batches:
    context_agg = _BlockAggregator(4, measures=3)
    for block in deserialize_blocks(batches):
        if block.kind == _TALLIED:
            yield pa.record_batch(list(block.columns), _COUNT_COLUMNS)
        else:
            context_agg.add(block.columns)
    totals = context_agg.result()
    context, total, seen = totals[:-1].compress(totals[-1] > 0, axis=1)
    yield pa.record_batch(
        list(_build_count_columns(context=context, total=total, seen=seen)),
        _COUNT_COLUMNS,
    )


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    # Sorting keys with their indices packed into the low bits is several times faster than
    # `argsort`. The exact sort then only has to reorder keys that differ in those bits alone.
    index_mask = (1 << len(keys).bit_length()) - 1
    sort_indices = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return sort_indices.take(np.argsort(keys.take(sort_indices), kind="stable"))


def _sum_by_ngram(ngram_counts: np.ndarray, measures: int) -> np.ndarray:
    """Group by n-gram and sum the last `measures` columns."""
    ngrams = ngram_counts[:-measures]
    keys = ngram_keys(ngrams.T)
    sort_indices = _argsort_keys(keys)
    run_ends, sums = sum_key_runs(
        keys.take(sort_indices), ngram_counts[-measures:].take(sort_indices, axis=1)
    )
    return np.vstack([ngrams.take(sort_indices.take(run_ends), axis=1), sums])


def _partition_counts(ngram_counts: np.ndarray, num_shards: int) -> Batches:
    ngram_counts = _sum_by_ngram(ngram_counts, measures=2)
    return partition_into_blocks(
        _GRAMS, ngram_counts, ngram_keys(ngram_counts[:-2].T), num_shards
    )
