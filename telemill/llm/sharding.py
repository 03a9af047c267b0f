"""Assign documents to shards using Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev" (NSDI 2016). Slot counts per shard differ by at
most one, and adding or removing a shard reassigns little more than its share of the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

TABLE_SIZE = 65_537
# Cap the table size, since it is built in a single process and broadcast.
MAX_TABLE_SIZE = 1 << 22


def lookup_table(shards: int | Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard ID for each slot. `shards` is a shard count or an iterable of shard IDs.

    Each shard has its own preference order over the slots, and shards claim their next free slot
    in round-robin order. Keep `size` fixed when the shards change, and at about a hundred times
    the shard count for a balanced load.
    """
    shard_ids = range(shards) if isinstance(shards, int) else sorted(set(shards))
    if not 1 < size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(f"the table's size must be a prime below {MAX_TABLE_SIZE}")
    if not 0 < len(shard_ids) <= size:
        raise ValueError(f"there must be between 1 and {size} shards")
    slot_to_shard: dict[int, int] = {}
    for shard, preferences in islice(
        cycle([(id_, _slot_permutation(id_, size)) for id_ in shard_ids]), size
    ):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. `size` is prime, so any step visits every slot."""
    offset = xxh64_intdigest(str(shard), seed=1) % size
    step = xxh64_intdigest(str(shard), seed=2) % (size - 1) + 1
    return (slot % size for slot in count(offset, step))


def assign_shards(
    docs: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a `shard` column using a broadcast lookup on the hash of `key`, without a shuffle.

    All rows are preserved regardless of their text. Rows with equal keys, including nulls, go to the
    same shard. An existing `shard` column is replaced, and empty input returns no rows.
    """
    slot_to_shard = pa.array(lookup_table(shards, table_size), pa.int32())
    arrow_table = pa.table({"slot": range(table_size), "shard": slot_to_shard})
    lookup = docs.sparkSession.createDataFrame(arrow_table)
    slot = pmod(xxhash64(docs[key]), lit(table_size))
    docs = docs.drop("shard")
    return docs.join(broadcast(lookup), slot == lookup["slot"]).select(
        docs["*"], lookup["shard"]
    )


def repartition_by_shard(
    docs: DataFrame, shards: int | Iterable[int], **kwargs
) -> DataFrame:
    """Apply `assign_shards` and rebalance by shard. Large shards may span several partitions."""
    return assign_shards(docs, shards, **kwargs).hint("rebalance", "shard")


def write_shards(
    docs: DataFrame, output_dir: str, shards: int | Iterable[int], **kwargs
) -> DataFrame:
    """Write Parquet partitioned by `shard` to a new `output_dir` and read it back as a DataFrame."""
    partitioned = repartition_by_shard(docs, shards, **kwargs)
    partitioned.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(partitioned.schema).parquet(output_dir)
