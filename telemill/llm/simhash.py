"""Near-duplicate detection using SimHash fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_digest

from telemill.llm.batches import Batches, split_text_batches
from telemill.llm.corpus import select_utf8_texts, exclude_documents
from telemill.llm.hamming_join import MAX_DISTANCE, cluster_fingerprints
from telemill.llm.storing import materialize, materialized_step
from telemill.operators.relational import join_lookup

SHINGLE_WORDS = 4
HASH_SEED = 42
# Process shingles in batches small enough for the per-bit counts to fit in uint16.
BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time.
    A text shorter than `shingle_words` forms a single shingle; a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "big", signed=True)


@materialized_step
def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `fingerprint` and `component_id` per document.

    Documents are connected if the Hamming distance between their fingerprints is at most
    `max_distance`. `component_id` is the smallest document id in the connected component.
    Fingerprints are deduplicated before the search, so exact copies add no search cost.

    Null and empty texts have fingerprint zero and are clustered normally. Long texts are not
    truncated. Ids are handled as in `deduplicate_by_id`, other columns are ignored, and empty input
    returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_texts(batches: Batches) -> Batches:
        for batch in split_text_batches(batches):
            fingerprints = [
                simhash(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    fingerprints_df = materialize(
        select_utf8_texts(docs).mapInArrow(
            fingerprint_texts, "doc_id long, fingerprint long"
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    # Each row expands to about 100 rows, so set the partition count explicitly to avoid coalescing.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roots_df = cluster_fingerprints(
        distinct_df.repartition(num_partitions, "fingerprint"), max_distance
    )
    clustered_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    clustered_df = materialize(
        clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = join_lookup(
        clustered_df, component_ids_df, ["root"], spread_by="fingerprint"
    )
    return join_lookup(
        fingerprints_df,
        materialize(components_df.select("fingerprint", "component_id")),
        ["fingerprint"],
        "doc_id",
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return exclude_documents(docs, groups_df.where("doc_id <> component_id"))
