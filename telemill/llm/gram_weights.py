"""Sum each document's n-gram weights using a broadcast table and sharded lookups.

Hot n-grams are looked up map-side. The rest are shuffled in packed blocks to the shard that stores
their weights, and the results are summed by document.
"""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemill.llm.batches import Batches, split_text_batches
from telemill.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    coalesce_arrays,
    sum_key_runs,
    deserialize_blocks,
)
from telemill.llm.ngrams import CACHED_BYTES, extract_ngrams, suffix_keys
from telemill.llm.presence import might_contain

# Lookup requests from about this many bytes of text are packed into the same blocks.
REQUEST_BYTES = 4 << 20

# Block kinds, in the order a shard reads them: (gram, weight), (gram, doc_id) and `_SUM_COLUMNS`.
_WEIGHTS, _REQUESTS, _SUMS = range(3)
_SUM_COLUMNS = ["doc_id", "n_words", "log_probability"]


class WeightTable:
    """Maps n-gram keys to weights. Keys are hashes, so their high bits approximate their position."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        sort_indices = np.argsort(keys.view(np.uint64))
        self._keys = np.append(keys.view(np.uint64)[sort_indices], ~np.uint64(0))
        self._weights = np.append(weights[sort_indices], 0)
        bucket_bits = (2 * len(keys) + 1).bit_length()
        self._shift = 64 - bucket_bits
        bucket_min_keys = np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        self._firsts = np.searchsorted(self._keys, bucket_min_keys).astype(np.int32)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the `keys` found and their weights, with zero for missing keys."""
        keys = keys.view(np.uint64)
        positions = self._firsts.take((keys >> self._shift).view(np.int64)).astype(
            np.intp
        )
        pending = np.flatnonzero(self._keys.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[
                self._keys.take(positions.take(pending)) < keys.take(pending)
            ]
        found = (self._keys.take(positions) == keys) & (positions < len(self._keys) - 1)
        return found, self._weights.take(positions) * found


def build_weight_blocks(weights: DataFrame, num_shards: int) -> DataFrame:
    """Pack (`gram`, `weight`) rows into blocks by shard."""

    def pack_weights(batches: Batches) -> Batches:
        for chunk in coalesce_arrays(
            np.stack([batch["gram"], batch["weight"]]) for batch in batches
        ):
            yield from partition_into_blocks(_WEIGHTS, chunk, chunk[0], num_shards)

    return weights.mapInArrow(pack_weights, BLOCK_SCHEMA)


def build_request_blocks(
    texts: DataFrame,
    order: int,
    hot_table: Broadcast,
    bloom_filter: Broadcast,
    num_shards: int,
) -> DataFrame:
    """Emit partial sums from `hot_table` and requests for other n-grams that pass `bloom_filter`.

    Partial sums go through the same shuffle as the requests, so requests are never materialized.
    """

    def look_up_hot_ngrams(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, REQUEST_BYTES):
            sub_batches = split_text_batches(iter([chunk]), CACHED_BYTES)
            results = [
                _score_texts(batch, order, hot_table.value, bloom_filter.value)
                for batch in sub_batches
            ]
            sums, requests = map(np.hstack, zip(*results))
            yield from partition_into_blocks(_SUMS, sums, sums[0], num_shards)
            yield from partition_into_blocks(
                _REQUESTS, requests, requests[0], num_shards
            )

    return texts.mapInArrow(look_up_hot_ngrams, BLOCK_SCHEMA)


def answered_totals(requests: DataFrame, weights: DataFrame) -> DataFrame:
    """Resolve lookup requests and return each document's `n_words` and `log_probability`.

    The inputs come from `build_request_blocks` and `build_weight_blocks`. Each task holds one
    shard's weights in memory at a time and streams that shard's requests against them.
    """
    return (
        weights.unionByName(requests)
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(
            _resolve_requests, ", ".join(f"{name} long" for name in _SUM_COLUMNS)
        )
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS[1:]))
    )


def _score_texts(
    batch: pa.RecordBatch, order: int, hot_table: WeightTable, bloom_filter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partial sums and lookup requests for a batch.

    A text's score sums over its first word's contexts and the n-grams of every order at each token.
    """
    doc_ids = batch["doc_id"].to_numpy()
    ngrams, token_counts = extract_ngrams(batch, order)
    doc_offsets = np.cumsum(token_counts) - token_counts
    start_keys = np.stack(suffix_keys(ngrams[doc_offsets, :-1]))[1:]
    token_keys = np.stack(suffix_keys(ngrams))
    start_weights, start_requests = _score_tokens(
        start_keys, doc_ids, hot_table, bloom_filter
    )
    token_weights, token_requests = _score_tokens(
        token_keys, np.repeat(doc_ids, token_counts), hot_table, bloom_filter
    )
    sums = np.stack(
        [
            doc_ids,
            token_counts - 1,
            start_weights + np.add.reduceat(token_weights, doc_offsets),
        ]
    )
    return sums, np.hstack([start_requests, token_requests])


def _score_tokens(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    hot_table: WeightTable,
    bloom_filter: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's total weight from hot n-grams, and lookup requests for the rest.

    `keys` is indexed by n-gram length. An n-gram is never more frequent than its suffix, so it can
    only be hot or in the model if its suffix is.
    """
    weights = np.zeros_like(doc_ids)
    needs_lookup = np.zeros(keys.T.shape, bool)
    is_hot, maybe_in_model = np.ones((2, len(doc_ids)), bool)
    for length, length_keys in enumerate(keys):
        indices = np.flatnonzero(is_hot)
        is_hot[indices], hot_weights = hot_table.look_up(length_keys.take(indices))
        weights[indices] += hot_weights
        indices = np.flatnonzero(maybe_in_model & ~is_hot)
        maybe_in_model[indices] = might_contain(bloom_filter, length_keys.take(indices))
        needs_lookup[:, length] = maybe_in_model & ~is_hot
    token_indices, lengths = np.divmod(np.flatnonzero(needs_lookup), len(keys))
    return weights, np.stack(
        [keys[lengths, token_indices], doc_ids.take(token_indices)]
    )


def _resolve_requests(batches: Batches) -> Batches:
    for _, shard_blocks in groupby(deserialize_blocks(batches), attrgetter("shard")):
        table = WeightTable(*np.empty((2, 0), np.int64))
        for kind, blocks in groupby(shard_blocks, attrgetter("kind")):
            if kind == _WEIGHTS:
                table = WeightTable(*np.hstack([block.columns for block in blocks]))
                continue
            for chunk in coalesce_arrays(block.columns for block in blocks):
                sums = (
                    _lookup_and_sum_weights(*chunk, table)
                    if kind == _REQUESTS
                    else list(chunk)
                )
                yield pa.record_batch(sums, _SUM_COLUMNS)


def _lookup_and_sum_weights(
    keys: np.ndarray, doc_ids: np.ndarray, table: WeightTable
) -> list[np.ndarray]:
    run_ends, weights = sum_key_runs(doc_ids, table.look_up(keys)[1])
    return [doc_ids.take(run_ends), np.zeros_like(weights), weights]
