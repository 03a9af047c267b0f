"""Word n-gram extraction. Words and n-grams use 64-bit hash keys, so the vocabulary is unbounded.

N-grams are stored in a matrix, one per row: the language hash followed by the word hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

START, END = 1, 2
# Text batch size that keeps the intermediate arrays within the CPU cache.
CACHED_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# Words up to this many bytes are hashed as two 64-bit integers, which avoids a per-word loop.
_SHORT_WORD_BYTES = 16


def extract_ngrams(
    batch: pa.RecordBatch, order: int, partition_id: int = 0, n_partitions: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of a `text` and `language` batch, and each text's total n-gram count.

    Text is split on ASCII whitespace. One n-gram ends at each word and one at the end of the text.
    N-grams are hash-partitioned by last word into `n_partitions`, and only those in `partition_id`
    are returned. The counts cover all partitions.
    """
    texts = batch["text"].to_pylist()
    offsets, hashes = hash_words(b" ".join(texts))
    cumulative_words = np.searchsorted(
        offsets, np.cumsum([len(text) + 1 for text in texts])
    )
    ngram_counts = np.diff(cumulative_words, prepend=0) + 1
    boundaries = np.repeat(np.append(0, cumulative_words), order)
    boundary_tokens = np.tile([END] + [START] * (order - 1), len(texts) + 1)
    tokens = np.insert(hashes, boundaries[1:], boundary_tokens[1:])
    ends = np.flatnonzero(
        (tokens != START) & ((tokens & 0xFFFF) * n_partitions >> 16 == partition_id)
    )
    languages = np.repeat(batch["language"].to_numpy(), ngram_counts + order - 1)
    words = [tokens.take(ends - lag) for lag in reversed(range(order))]
    return np.stack([languages.take(ends), *words]).T, ngram_counts


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and hash of each word."""
    padded = b" " + text + b" " * _SHORT_WORD_BYTES
    in_word = np.frombuffer(padded.translate(_IS_WORD_BYTE), bool)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    head = uint64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    tail = uint64_view[starts + 8] & _PREFIX_BYTE_MASKS.take(lengths - 8, mode="clip")
    hashes = _mix_bits(
        _mix_bits(_mix_bits(_mix_bits(head) + lengths.view(np.uint64)) ^ tail)
    )
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    long_words = (
        padded[start:end]
        for start, end in zip(starts[long_indices], ends[long_indices])
    )
    hashes[long_indices] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return starts - 1, hashes.view(np.int64)


def suffix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return keys for suffixes of 0, 1, 2, ... words. The empty suffix uses the language hash."""
    columns = ngrams.view(np.uint64).T
    keys = [columns[0]]
    for word_hashes in columns[:0:-1]:
        keys.append(_mix_bits(keys[-1]) ^ word_hashes)
    return [key.view(np.int64) for key in keys]


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    return suffix_keys(ngrams)[-1]


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    return (bits ^ bits >> 32) * _HASH_MULTIPLIER
