"""Deduplicate passages using content-defined chunking.

Chunk boundaries depend only on nearby bytes, so a passage produces the same chunks at any offset,
and an insertion affects only the surrounding chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from xxhash import xxh3_64_intdigest

from telemill.llm.batches import Batches, documents, coalesce_batches
from telemill.llm.corpus import select_utf8_texts
from telemill.llm.rolling import (
    BYTE_CODES,
    STRETCH_BYTES,
    rolling_extrema,
    rolling_hashes,
)
from telemill.llm.spans import remove_spans
from telemill.llm.storing import materialize, materialized_step

GEAR = BYTE_CODES.astype(np.uint16)
# Each step shifts the hash by one bit, so its window size in bytes equals its bit width.
GEAR_BITS = 16

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# A boundary after whitespace takes priority over a boundary after any other byte.
_RANK = (1 + _IS_SPACE.astype(np.uint32)) << GEAR_BITS


def remove_repeated_chunks(
    docs: DataFrame, reach: int = 16, min_bytes: int = 140, min_words: int = 50
) -> DataFrame:
    """Remove runs of duplicate chunks, keeping the first occurrence of each passage.

    Occurrences are ordered by document id, then offset. Chunks average about `2 * reach` bytes.
    Runs shorter than both `min_bytes` and `min_words` are kept, which preserves common phrases
    and single lines. Periodic text repeats its own chunks, so even its first occurrence is
    reduced to its start and end. Returns the same columns as `spans.remove_spans`.

    Every later copy of `min_words` whitespace-delimited words is detected: if their complete
    chunks may total less than `min_bytes`, the words are also compared as a single window.
    Otherwise, the ends of a passage are kept where they share a chunk with new text. All
    comparisons use a 64-bit digest.

    Null text is treated as empty, and texts of any length are chunked in full. Ids are handled as
    in `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if reach < 1 or min_words < 1:
        raise ValueError("reach and min_words must be positive")
    texts = select_utf8_texts(docs)
    return remove_spans(
        texts,
        _find_duplicate_spans(texts, reach, min_bytes, min_words),
        min_bytes,
        min_words,
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the value of `hash = (hash << 1) + GEAR[byte]` after each byte."""
    codes = np.concatenate((np.zeros(GEAR_BITS - 1, np.uint16), GEAR.take(data)))
    return rolling_hashes(codes, GEAR_BITS, base=2)


def find_chunk_boundaries(text: bytes, reach: int) -> list[int]:
    """Return the chunk boundary offsets, from zero to the length of the text.

    A boundary is placed where the gear hash is the maximum within `reach` bytes on either side.
    Unlike a bitmask test, this needs no minimum chunk size and rarely produces long chunks. Ties
    all count as maxima, so periodic text, with or without whitespace, is split in every period
    and needs no maximum chunk size. Boundaries prefer whitespace and never split a character.
    """
    data = np.frombuffer(text, np.uint8)
    boundaries = [0]
    for start in range(0, len(data), STRETCH_BYTES):
        end = min(start + STRETCH_BYTES, len(data) - 1)
        offset = max(0, start - reach - GEAR_BITS)
        candidates = (
            offset + _find_local_maxima(data[offset : end + reach + 1], reach) + 1
        )
        boundaries += candidates[(candidates > start) & (candidates <= end)].tolist()
    return [*boundaries, len(data)] if text else boundaries


def _find_local_maxima(data: np.ndarray, reach: int) -> np.ndarray:
    padded = np.zeros(len(data) + 2 * reach, np.uint32)
    scores = padded[reach:-reach]
    np.add(_RANK.take(data), compute_gear_hashes(data), out=scores)
    scores[:-1] *= data[1:] & 0xC0 != 0x80
    rolling_max = rolling_extrema(padded, reach, np.maximum)
    neighbour_max = np.maximum(rolling_max[: len(data)], rolling_max[reach + 1 :])
    return np.flatnonzero((scores >= neighbour_max) & (scores > 0))


def _find_low_coverage_windows(
    text: bytes, boundaries: np.ndarray, reach: int, min_bytes: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of `min_words`-word windows with low chunk coverage.

    Coverage is low if copies may share less than `min_bytes` of complete chunks. Only boundaries
    determined by the window's own bytes count, so all copies are classified the same way.
    """
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text + b" ", np.uint8))
    word_bounds = np.flatnonzero(is_space[:-1] != is_space[1:]).astype(np.int32)
    ends = word_bounds[1::2][min_words - 1 :]
    starts = word_bounds[::2][: len(ends)]
    covered_starts = boundaries.take(
        boundaries.searchsorted(starts + reach + GEAR_BITS), mode="clip"
    )
    covered_ends = boundaries.take(
        boundaries.searchsorted(ends - reach) - 1, mode="clip"
    )
    is_low_coverage = covered_ends - covered_starts < min_bytes
    return starts[is_low_coverage], ends[is_low_coverage]


def _hash_chunks_and_windows(
    doc_id: int, text: bytes, reach: int, min_bytes: int, min_words: int
) -> Iterator[dict[str, np.ndarray]]:
    """Hash a text's chunks and low-coverage windows, with separate seeds to avoid cross-matches."""
    boundaries = np.array(find_chunk_boundaries(text, reach), np.int32)
    yield _hash_spans(doc_id, text, boundaries[:-1], boundaries[1:], seed=0)
    starts, ends = _find_low_coverage_windows(
        text, boundaries, reach, min_bytes, min_words
    )
    if len(starts):
        yield _hash_spans(doc_id, text, starts, ends, seed=1)


def _hash_spans(
    doc_id: int, text: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> dict[str, np.ndarray]:
    hashes = (
        xxh3_64_intdigest(text[start:end], seed)
        for start, end in zip(starts.data, ends.data)
    )
    digests = np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)
    seen_in_text = np.ones(len(digests), bool)
    seen_in_text[np.unique(digests, return_index=True)[1]] = False
    # Periodic text yields a span per period, so merge adjacent in-document duplicates into one row.
    is_run_boundary = np.ones(len(digests) + 1, bool)
    is_run_boundary[1:-1] = ~(seen_in_text[:-1] & seen_in_text[1:]) | (
        ends[:-1] < starts[1:]
    )
    first_indices = np.flatnonzero(is_run_boundary[:-1])
    return {
        "doc_id": np.full(len(first_indices), doc_id),
        "start": starts[first_indices],
        "size": ends[is_run_boundary[1:]] - starts[first_indices],
        "digest": digests[first_indices],
        "seen_in_text": seen_in_text[first_indices],
    }


@materialized_step
def _find_duplicate_spans(
    texts: DataFrame, reach: int, min_bytes: int, min_words: int
) -> DataFrame:
    """Return the byte ranges of chunks and low-coverage windows, except the first per digest."""

    def hash_documents(batches: Batches) -> Batches:
        parts_by_doc = (
            _hash_chunks_and_windows(*doc, reach, min_bytes, min_words)
            for doc in documents(batches)
        )
        return coalesce_batches(part for parts in parts_by_doc for part in parts)

    schema = "doc_id long, start int, size int, digest long, seen_in_text boolean"
    chunks_df = materialize(texts.mapInArrow(hash_documents, schema))
    first_in_doc_df = chunks_df.where("NOT seen_in_text")
    canonical_df = materialize(
        first_in_doc_df.groupBy("digest")
        .agg(F.min("doc_id").alias("owner"), count("*").alias("holders"))
        .where("holders > 1")
        .drop("holders")
    )
    # Both join sides are plain scans, so adaptive query execution can split skewed digests.
    duplicates_df = first_in_doc_df.join(canonical_df, "digest").where(
        "doc_id <> owner"
    )
    span_exprs = ["doc_id", "start", "start + size AS end"]
    return duplicates_df.selectExpr(*span_exprs).unionByName(
        chunks_df.where("seen_in_text").selectExpr(*span_exprs)
    )
