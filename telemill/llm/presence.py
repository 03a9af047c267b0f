"""A size-bounded Bloom filter for dropping most unmatched rows before a join.

There are no false negatives. Overfilling the filter only raises the false positive rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from telemill.llm.batches import Batches

MIN_WORDS = 1 << 14
# 32 MB.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 6

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_bloom_filter(keys: DataFrame) -> Broadcast:
    """Build a Bloom filter from a column of 64-bit keys on the executors and broadcast it."""
    n_words = min(
        MAX_WORDS, max(MIN_WORDS, 1 << (keys.count() // KEYS_PER_WORD).bit_length())
    )

    def locate_keys(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(_locate_bits(batch[0].to_numpy(), n_words)), ["word", "bits"]
            )

    key_masks = keys.mapInArrow(locate_keys, "word int, bits long")
    word_masks = key_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitset)


def might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the `keys` that may be in `bitset`, the filter's broadcast value."""
    word_indices, masks = _locate_bits(keys, len(bitset))
    return bitset.take(word_indices) & masks == masks


def _locate_bits(keys: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the bitset and the mask of its three bits in that word."""
    hashes = keys.view(np.uint64) * _HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    masks = 1 << (hashes >> 58) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
    return (hashes >> 20 & n_words - 1).astype(np.int32), masks.view(np.int64)
