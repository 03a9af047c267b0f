"""Columns of 64-bit integers, packed into one binary block per shard.

Spark shuffles and sorts a block as a single row, which is much cheaper than one row per entry.
Within a task, a set of columns is a 2D array of shape (columns, entries).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from telemill.llm.batches import Batches

BLOCK_SCHEMA = "shard long, kind long, width long, block binary"
COALESCE_ENTRIES = 1 << 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """One shard's columns. `kind` distinguishes tables that share a shuffle."""

    shard: int
    kind: int
    columns: np.ndarray


def partition_into_blocks(
    kind: int, columns: np.ndarray, keys: np.ndarray, num_shards: int
) -> Batches:
    """Hash-partition entries by `keys` into one block per non-empty shard, preserving order."""
    shard_ids = (keys.view(np.uint64) * _HASH_MULTIPLIER >> 32) * num_shards >> 32
    shard_sizes = np.bincount(shard_ids.view(np.int64))
    nonempty = np.flatnonzero(shard_sizes)
    if len(nonempty):
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        parts = np.split(
            columns.take(order, axis=1), np.cumsum(shard_sizes[nonempty]), axis=1
        )
        yield serialize_blocks(
            [Block(shard, kind, part) for shard, part in zip(nonempty.tolist(), parts)]
        )


def serialize_blocks(blocks: Sequence[Block]) -> pa.RecordBatch:
    """Serialize blocks to a record batch with `BLOCK_SCHEMA`."""
    return pa.record_batch(
        {
            "shard": [block.shard for block in blocks],
            "kind": [block.kind for block in blocks],
            "width": [len(block.columns) for block in blocks],
            "block": [block.columns.tobytes() for block in blocks],
        }
    )


def deserialize_blocks(batches: Batches) -> Iterator[Block]:
    """Yield blocks one at a time from batches with `BLOCK_SCHEMA`."""
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("shard", "kind", "width"))
        for shard, kind, width, block in zip(*metadata, batch["block"]):
            yield Block(
                shard, kind, np.frombuffer(block.as_py(), np.int64).reshape(width, -1)
            )


def coalesce_arrays(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small sets of columns into arrays of about `COALESCE_ENTRIES` entries."""
    buffer, num_entries = [], 0
    for part in parts:
        buffer.append(part)
        num_entries += part.shape[1]
        if num_entries >= COALESCE_ENTRIES:
            yield np.hstack(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield np.hstack(buffer)


def sum_key_runs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last index of each run of equal `keys`, and its per-column sums of `values`."""
    last_indices = np.flatnonzero(np.diff(keys, append=~keys[-1:]) != 0)
    return last_indices, np.diff(
        np.cumsum(values, axis=-1).take(last_indices, axis=-1), prepend=0
    )
