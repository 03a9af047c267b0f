"""Helpers for task code that reads and writes Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
OUTPUT_ROWS = 50_000


def split_text_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with about `target_bytes` of `text`, or a single long text."""
    for batch in batches:
        if batch.num_rows:
            end_offsets = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            bounds = [
                0,
                *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1),
                batch.num_rows,
            ]
            for start, end in zip(bounds, bounds[1:]):
                yield batch.slice(start, end - start)


def documents(batches: Batches) -> Iterator[tuple[int, bytes]]:
    """Yield `(doc_id, text)` for each row."""
    for batch in split_text_batches(batches):
        yield from zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())


def coalesce_batches(parts: Iterable[Mapping[str, np.ndarray]]) -> Batches:
    """Concatenate small sets of equal-length columns into batches of about `OUTPUT_ROWS` rows."""
    buffer, num_rows = [], 0
    for part in parts:
        buffer.append(part)
        num_rows += len(next(iter(part.values())))
        if num_rows >= OUTPUT_ROWS:
            yield _concat_to_batch(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield _concat_to_batch(buffer)


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Iterator[pa.Table]:
    """Rebatch into tables of about `target_rows` rows without splitting a key across tables.

    The input must be sorted by the integer column `key`.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            table = pa.Table.from_batches([*buffer, batch.slice(start, target_rows)])
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _concat_to_batch(parts: Sequence[Mapping[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    )
