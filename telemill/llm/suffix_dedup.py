"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so windows are partitioned by
content. A window's *anchor* (minimizer) is its quarter-length substring with the smallest hash, so
identical windows have the same anchor at the same offset. Consecutive windows that share an anchor
form a *chunk*. All chunks with the same anchor go into one suffix array, which therefore contains
every occurrence of their windows.

A window's symbols are bytes or words. Lengths, positions and offsets are measured in symbols.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from telemill.llm.batches import (
    Batches,
    documents,
    coalesce_batches,
    split_text_batches,
    rebatch_by_key,
)
from telemill.llm.corpus import select_utf8_texts
from telemill.llm.rolling import (
    BYTE_CODES,
    STRETCH_BYTES,
    rolling_extrema,
    rolling_hashes,
)
from telemill.llm.spans import remove_spans
from telemill.llm.storing import materialize, materialized_step
from telemill.llm.suffix_array import mark_repeated_windows
from telemill.operators.relational import join_lookup
from telemill.runtime.sizing import broadcast_if_small

BLOCK_SYMBOLS = 20
CHUNKS_PER_ARRAY = 2_000
SPLIT_FANOUT = 8

# The two halves of a chunk's 128-bit hash.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_DIGEST_SCHEMA = "digest_high long, digest_low long"
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class _WindowConfig:
    """Sliding window size: `length` bytes, or `length` words if `of_words` is set."""

    length: int
    of_words: bool = False

    @property
    def symbol_bytes(self) -> int:
        return 8 if self.of_words else 1

    def symbols(self, text: bytes) -> bytes | memoryview:
        if not self.of_words:
            return text
        return memoryview(b"".join(map(xxh3_64_digest, text.split()))).cast("Q")


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, max_pieces: int = 1_000
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in different documents, but a
    match never crosses a document boundary. All occurrences are removed, including the first.
    Returns the same columns as `spans.remove_spans`.

    Null texts are treated as empty, and long texts are not truncated. Ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows. Anchors with
    more than `max_pieces` distinct chunks are split to reduce skew; this never changes the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = select_utf8_texts(docs)
    return remove_spans(
        texts, _find_repeated_ranges(texts, _WindowConfig(min_bytes), max_pieces)
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_pieces: int = 1_000
) -> DataFrame:
    """Find the words covered by any sequence of `min_words` words that occurs more than once.

    This also finds passages of short words that fall below the byte threshold of
    `remove_repeated_substrings`. Words are split on ASCII whitespace, ignoring its type and amount,
    and compared by 64-bit hash. All other rules match `remove_repeated_substrings`.

    Returns `doc_id`, `start` and `end` for each maximal run of covered words, as a half-open range
    of zero-based word offsets.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    ranges_df = _find_repeated_ranges(
        select_utf8_texts(docs), _WindowConfig(min_words, of_words=True), max_pieces
    )
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


@materialized_step
def _find_repeated_ranges(
    texts: DataFrame, windows: _WindowConfig, max_pieces: int
) -> DataFrame:
    locations_df = _locate_candidate_chunks(texts, windows)
    chunks_df = _deduplicate_chunks(locations_df, texts, windows)
    repeats_df = _search_chunks(
        chunks_df, windows, _anchor_offset_count(windows.length), max_pieces
    )
    # Periodic text produces one chunk per period. Ranges starting within one window length of each
    # other overlap, so they can be merged before collecting the ranges for each document.
    return (
        join_lookup(locations_df, repeats_df, _DIGEST_COLUMNS, spread_by="doc_id")
        .select("doc_id", *_shifted_range_columns())
        .groupBy("doc_id", floor(col("start") / windows.length))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end")
    )


@materialized_step
def _locate_candidate_chunks(texts: DataFrame, windows: _WindowConfig) -> DataFrame:
    """Locate chunks whose anchor occurs more than once. Only these can contain repeats."""

    def chunk_documents(batches: Batches) -> Batches:
        return coalesce_batches(
            chunks
            for doc in documents(batches)
            for chunks in _generate_chunks(*doc, windows)
        )

    schema = f"doc_id long, place int, size int, anchor int, key long, {_DIGEST_SCHEMA}"
    locations_df = materialize(texts.mapInArrow(chunk_documents, schema))
    duplicate_keys_df = materialize(
        locations_df.groupBy("key").count().where("count > 1").select("key")
    )
    # Both sides are plain scans, so AQE can split the partitions skewed by frequent anchors.
    return locations_df.join(duplicate_keys_df, "key", "left_semi")


def _anchor_length(window_length: int) -> int:
    return max(1, window_length // 4)


def _anchor_offset_count(window_length: int) -> int:
    return window_length - _anchor_length(window_length) + 1


def _generate_chunks(
    doc_id: int, text: bytes, windows: _WindowConfig
) -> Iterator[dict[str, np.ndarray]]:
    symbols = windows.symbols(text)
    window_length = windows.length
    anchor_length = _anchor_length(window_length)
    for segment_start in range(0, len(symbols) - window_length + 1, STRETCH_BYTES):
        segment = symbols[
            segment_start : segment_start + STRETCH_BYTES + window_length - 1
        ]
        first_bytes = np.frombuffer(segment, np.uint8)[:: windows.symbol_bytes]
        hashes = rolling_hashes(BYTE_CODES.take(first_bytes), anchor_length, _HASH_BASE)
        # Pack the position into the low 32 bits so that ties resolve to the leftmost minimum hash.
        packed_hashes = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchors = rolling_extrema(
            packed_hashes, _anchor_offset_count(window_length), np.minimum
        ).astype(np.int32)
        change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.concatenate(([0], change_points, [len(anchors)])).astype(
            np.int32
        )
        starts, ends, anchors = (
            boundaries[:-1],
            boundaries[1:] + (window_length - 1),
            anchors[boundaries[:-1]],
        )
        keys = b"".join(
            xxh3_64_digest(segment[start : start + anchor_length])
            for start in anchors.tolist()
        )
        chunk_ranges = zip(starts.tolist(), ends.tolist())
        digests = np.frombuffer(
            b"".join(
                xxh3_128_digest(segment[start:end]) for start, end in chunk_ranges
            ),
            "<i8",
        )
        yield {
            "doc_id": np.full(len(starts), doc_id),
            "place": starts + segment_start,
            "size": ends - starts,
            "anchor": anchors - starts,
            "key": np.frombuffer(keys, "<i8"),
            "digest_high": digests[::2],
            "digest_low": digests[1::2],
        }


def _deduplicate_chunks(
    locations_df: DataFrame, texts: DataFrame, windows: _WindowConfig
) -> DataFrame:
    """Return one row per distinct chunk, with its `content` and occurrence count (`copies`)."""
    doc_chunks_df = (
        locations_df.groupBy(*_DIGEST_COLUMNS, "key", "anchor", "size")
        .agg(
            count("*").alias("copies"), F.min(struct("doc_id", "place")).alias("first")
        )
        .groupBy("first.doc_id")
        .agg(
            collect_list(
                struct(
                    *_DIGEST_COLUMNS, "key", "anchor", "copies", "first.place", "size"
                )
            ).alias("pieces")
        )
    )
    schema = f"{_DIGEST_SCHEMA}, key long, anchor int, copies long, content binary"
    return materialize(
        texts.join(doc_chunks_df, "doc_id").mapInArrow(
            partial(_extract_chunks, windows), schema
        )
    )


def _extract_chunks(windows: _WindowConfig, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        texts = [windows.symbols(text) for text in batch["text"].to_pylist()]
        doc_indices = np.repeat(
            np.arange(len(texts)), batch["pieces"].value_lengths().to_numpy()
        )
        all_chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        for offset in range(0, all_chunks.num_rows, CHUNKS_PER_ARRAY):
            chunks = all_chunks.slice(offset, CHUNKS_PER_ARRAY)
            locations = zip(
                doc_indices[offset:],
                chunks["place"].to_pylist(),
                chunks["size"].to_pylist(),
            )
            content = pa.array(
                bytes(texts[doc_index][start : start + size])
                for doc_index, start, size in locations
            )
            yield chunks.drop_columns(["place", "size"]).append_column(
                "content", content
            )


def _search_chunks(
    chunks_df: DataFrame, windows: _WindowConfig, num_offsets: int, max_pieces: int
) -> DataFrame:
    """Find repeated ranges within chunks that each span up to `num_offsets` anchor offsets.

    Boilerplate creates hot keys: anchors with many distinct chunks. These chunks are recursively
    split into subchunks, whose keys cover more text and are therefore more selective. In the base
    case a subchunk is a single window keyed by its full content, so each key has only one row.
    """
    hot_keys_df = materialize(
        chunks_df.groupBy("key").count().where(col("count") > max_pieces).select("key")
    )
    if num_offsets == 1 or hot_keys_df.isEmpty():
        return materialize(_find_repeats_by_key(chunks_df, windows))
    hot_keys_df = broadcast_if_small(hot_keys_df)
    band_size = -(-num_offsets // SPLIT_FANOUT)
    subchunks_df = materialize(
        _split_chunks(
            chunks_df.join(hot_keys_df, "key", "left_semi"), windows, band_size
        )
    )
    distinct_df = subchunks_df.groupBy(
        *_DIGEST_COLUMNS, "key", "anchor", "content"
    ).agg(F.sum("copies").alias("copies"))
    subchunk_repeats_df = _search_chunks(
        materialize(distinct_df), windows, band_size, max_pieces
    )
    hot_repeats_df = join_lookup(
        subchunks_df.select("whole", "place", *_DIGEST_COLUMNS),
        subchunk_repeats_df,
        _DIGEST_COLUMNS,
        "whole",
    )
    other_repeats_df = _find_repeats_by_key(
        chunks_df.join(hot_keys_df, "key", "left_anti"), windows
    )
    return materialize(
        other_repeats_df.unionByName(
            hot_repeats_df.select("whole.*", *_shifted_range_columns())
        )
    )


def _split_chunks(
    chunks_df: DataFrame, windows: _WindowConfig, band_size: int
) -> DataFrame:
    """Split chunks into bands of `band_size` anchor offsets, keyed by each band's common text."""
    window_length = windows.length
    symbol_bytes = windows.symbol_bytes
    anchor = col("anchor")
    last_start = (F.length("content") / symbol_bytes).cast("int") - window_length
    bands = sequence(
        floor((anchor - last_start) / band_size), floor(anchor / band_size)
    )
    band_last_start = (anchor - col("band") * band_size).cast("int")
    start = greatest(band_last_start - band_size + 1, lit(0))
    size = least(band_last_start, last_start) - start + window_length
    content = substring("content", start * symbol_bytes + 1, size * symbol_bytes)
    common_text = substring(
        "content",
        band_last_start * symbol_bytes + 1,
        (window_length - band_size + 1) * symbol_bytes,
    )
    return chunks_df.withColumn("band", explode(bands)).select(
        struct(*_DIGEST_COLUMNS).alias("whole"),
        start.alias("place"),
        xxhash64(content).alias("digest_high"),
        xxhash64(lit(1), content).alias("digest_low"),
        xxhash64("band", common_text).alias("key"),
        (anchor - start).alias("anchor"),
        "copies",
        content.alias("content"),
    )


def _shifted_range_columns() -> list[Column]:
    """Shift `start` and `end` by `place` to make them relative to the parent document or chunk."""
    return [
        (col("place") + col(col_name)).alias(col_name) for col_name in ("start", "end")
    ]


def _find_repeats_by_key(chunks_df: DataFrame, windows: _WindowConfig) -> DataFrame:
    def search_suffix_arrays(batches: Batches) -> Batches:
        groups = rebatch_by_key(batches, "key", CHUNKS_PER_ARRAY)
        return coalesce_batches(
            _find_repeats_in_chunks(group, windows) for group in groups
        )

    return (
        chunks_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(search_suffix_arrays, f"{_DIGEST_SCHEMA}, start long, end long")
    )


def _find_repeats_in_chunks(
    chunks: pa.Table, windows: _WindowConfig
) -> dict[str, np.ndarray]:
    """Concatenate chunks, aligning each anchor to a block boundary, and find repeated ranges."""
    window_length = windows.length
    symbol_bytes = windows.symbol_bytes
    block_size = min(BLOCK_SYMBOLS, window_length // 2)
    data = bytearray()
    weights = bytearray()
    chunk_offsets = []
    columns = (chunks[name].to_pylist() for name in ("content", "anchor", "copies"))
    for content, anchor, copies in zip(*columns):
        padding = bytes(-(len(weights) + anchor) % block_size)
        chunk_offsets.append(len(weights) + len(padding))
        data += padding * symbol_bytes + content
        num_windows = len(content) // symbol_bytes - window_length + 1
        weights += (
            padding + bytes([min(copies, 2)]) * num_windows + bytes(window_length - 1)
        )
    is_repeated = mark_repeated_windows(
        np.frombuffer(data, f"u{symbol_bytes}"),
        np.asarray(weights),
        window_length,
        block_size,
    )
    boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    chunk_indices = np.searchsorted(chunk_offsets, boundaries[::2], "right") - 1
    base_offsets = np.array(chunk_offsets)[chunk_indices]
    return {
        **{name: chunks[name].to_numpy()[chunk_indices] for name in _DIGEST_COLUMNS},
        "start": boundaries[::2] - base_offsets,
        "end": boundaries[1::2] - base_offsets + window_length - 1,
    }
