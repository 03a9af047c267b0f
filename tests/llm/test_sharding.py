"""Test lookup table balance and stability, and a write/read round trip through shard files."""

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from telemill.llm.sharding import TABLE_SIZE, lookup_table, write_shards


def test_slots_are_balanced_across_shards():
    slot_counts = Counter(lookup_table(64))
    assert slot_counts.keys() == set(range(64))
    assert max(slot_counts.values()) - min(slot_counts.values()) == 1


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = lookup_table(50)
    after = lookup_table(set(range(50)) - {17})
    extra_reassignments = sum(old not in (new, 17) for old, new in zip(before, after))
    assert 17 not in after
    assert extra_reassignments < 0.01 * TABLE_SIZE


@pytest.mark.parametrize(
    ("shards", "size"), [(4, 100), (0, 101), (102, 101), (4, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_write_shards_preserves_rows_and_partitions_by_hash_slot(spark, tmp_path):
    rows = [
        *((i, f"text {i}", "old", i) for i in range(200)),
        *[(None, None, None, None)] * 2,
    ]
    schema = "doc_id long, text string, shard string, slot long"
    docs = spark.createDataFrame(rows + rows[:5], schema)
    stored = write_shards(docs, f"{tmp_path}/shards", 5, table_size=503)
    assert Counter(stored.drop("shard").collect()) == Counter(
        docs.drop("shard").collect()
    )
    table = lookup_table(5, 503)
    for row in stored.where("doc_id IS NOT NULL").collect():
        unsigned_hash = xxh64_intdigest(row.doc_id.to_bytes(8, "little"), 42)
        assert row.shard == table[(unsigned_hash - (unsigned_hash >> 63 << 64)) % 503]
    assert len(list(tmp_path.glob("shards/shard=*"))) == 5
