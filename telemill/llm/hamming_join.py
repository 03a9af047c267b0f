"""Cluster 64-bit fingerprints within Hamming distance 4 using Golay-code fuzzy hashing.

A fingerprint is split into three segments of 21 or 22 bits, and each segment into two halves. A
key combines a Golay codeword near one segment, which tolerates two bit errors in that segment,
with the exact bits of two of the other four halves. By the pigeonhole principle, fingerprints
within distance 4 share a key:

- If a segment has three or more errors, another has none and the third has at most one.
- Otherwise, decode the segment with the most errors. At most two errors fall outside it, so two of
  the remaining four halves match exactly.

There are no false negatives, and about one in twenty million unrelated pairs shares a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from telemill.llm.batches import Batches, coalesce_batches, rebatch_by_key
from telemill.llm.components import connected_components
from telemill.llm.golay import INDEX_BITS, GolayDecoder
from telemill.llm.storing import materialize
from telemill.operators.relational import join_lookup
from telemill.runtime.sizing import broadcast_if_small

MAX_DISTANCE = 4
TILE_ROWS = 1_024
# Expected number of sampled rows per full tile when estimating bucket sizes.
SAMPLES_PER_TILE = 32
COMPARISON_BATCH_ROWS = 10_000

# Bit offsets of each segment: (start, start of upper half, exclusive end).
_SEGMENTS = [(0, 11, 22), (22, 33, 43), (43, 54, 64)]


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `connected_components` of distinct fingerprints, linked within `max_distance`.

    Each bucket emits a spanning forest instead of all its verified pairs. Buckets larger than
    `tile_rows` are split into tiles so that no task holds an entire skewed bucket. Comparisons run
    within each tile first, then across tiles where they could still merge two components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    sample_fraction = min(1.0, SAMPLES_PER_TILE / tile_rows)
    skewed_keys = materialize(
        _explode_fuzzy_keys(fingerprints.sample(sample_fraction, seed=0))
        .groupBy("key")
        .agg(ceil(count("*") / sample_fraction / tile_rows).alias("tiles"))
        .where("tiles > 1")
    )
    keyed_rows = _explode_fuzzy_keys(fingerprints).join(
        broadcast_if_small(skewed_keys), "key", "left"
    )
    cells = keyed_rows.withColumn("cell", xxhash64("key", _assign_tile(col("tiles"))))
    roots = connected_components(_verify_candidates(cells, max_distance))
    if skewed_keys.isEmpty():
        return roots
    skewed_rows = keyed_rows.where("tiles IS NOT NULL")
    skewed_rows = skewed_rows.join(roots, col("fingerprint") == col("node"), "left")
    skewed_rows = materialize(
        skewed_rows.selectExpr(
            "key", "fingerprint", "coalesce(root, fingerprint) AS root"
        )
    )
    cross_tile_edges = _verify_candidates(
        _build_tile_pairs(skewed_rows, tile_rows), max_distance
    )
    return connected_components(roots.union(cross_tile_edges))


def _assign_tile(num_tiles: Column) -> Column:
    return pmod(xxhash64("key", "fingerprint"), num_tiles)


def _build_tile_pairs(skewed_rows: DataFrame, tile_rows: int) -> DataFrame:
    """Assign a `cell` to each pair of tiles in a bucket where at least one contains outliers.

    Outliers are fingerprints outside their bucket's largest component. In a large group of
    near-duplicates almost all are inside that component, and need not be compared with each other
    again.
    """
    bucket_stats = (
        skewed_rows.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            max_by("root", struct("count", "root")).alias("largest"),
            ceil(F.max("count") / tile_rows).alias("inner_tiles"),
            ceil((F.sum("count") - F.max("count")) / tile_rows).alias("stray_tiles"),
        )
        .where("stray_tiles > 0")
    )
    inner_tiles = col("inner_tiles")
    outlier_tiles = col("stray_tiles")
    is_outlier = col("root") != col("largest")
    tile_id = when(is_outlier, _assign_tile(outlier_tiles)).otherwise(
        outlier_tiles + _assign_tile(inner_tiles)
    )
    num_partners = when(is_outlier, outlier_tiles + inner_tiles).otherwise(
        outlier_tiles
    )
    return (
        join_lookup(skewed_rows, bucket_stats, ["key"], spread_by="fingerprint")
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn(
            "cell",
            xxhash64("key", least(tile_id, "partner"), greatest(tile_id, "partner")),
        )
    )


def _verify_candidates(cells: DataFrame, max_distance: int) -> DataFrame:
    def verify_cells(batches: Batches) -> Batches:
        return coalesce_batches(
            _build_spanning_forest(
                group["cell"].to_numpy(), group["fingerprint"].to_numpy(), max_distance
            )
            for group in rebatch_by_key(batches, "cell", COMPARISON_BATCH_ROWS)
        )

    return (
        cells.select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(verify_cells, "left long, right long")
    )


def fuzzy_keys(
    fingerprints: np.ndarray, decoder: GolayDecoder
) -> dict[str, np.ndarray]:
    """Return `key` and `fingerprint` columns, with about 96 keys per signed 64-bit fingerprint."""
    bits = fingerprints.view(np.uint64)
    keys, source_fingerprints = [], []
    for segment in _SEGMENTS:
        low, _, high = segment
        positions, codeword_indices = decoder.nearby(
            ((bits & _bit_mask(low, high)) >> low).astype(np.int64)
        )
        other_segments = [other for other in _SEGMENTS if other != segment]
        half_masks = [
            _bit_mask(*half)
            for other in other_segments
            for half in (other[:2], other[1:])
        ]
        for pair_index, (first_mask, second_mask) in enumerate(
            combinations(half_masks, 2)
        ):
            decoded = (codeword_indices | pair_index << INDEX_BITS).astype(
                np.uint64
            ) << low
            keys.append(decoded | bits[positions] & (first_mask | second_mask))
            source_fingerprints.append(fingerprints[positions])
    return {
        "key": np.concatenate(keys).view(np.int64),
        "fingerprint": np.concatenate(source_fingerprints),
    }


def _bit_mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def _explode_fuzzy_keys(fingerprints: DataFrame) -> DataFrame:
    decoder = GolayDecoder()

    def decode_segments(batches: Batches) -> Batches:
        return coalesce_batches(
            fuzzy_keys(batch["fingerprint"].to_numpy(), decoder) for batch in batches
        )

    return fingerprints.select("fingerprint").mapInArrow(
        decode_segments, "key long, fingerprint long"
    )


def _build_spanning_forest(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> dict[str, np.ndarray]:
    """Compare fingerprints within the sorted `cells` and link each to its component's minimum."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(nodes))
    remaining_in_cell = (
        np.searchsorted(cells, cells, "right") - np.arange(len(cells)) - 1
    )
    rows = np.arange(len(cells))
    for offset in range(1, remaining_in_cell.max() + 1):
        rows = rows[remaining_in_cell[rows] >= offset]
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = _union_components(
            roots, node_indices[matched_rows], node_indices[matched_rows + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return {"left": nodes[has_parent], "right": nodes[roots[has_parent]]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
