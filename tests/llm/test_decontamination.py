"""Tests for benchmark contamination detection against brute-force and SQL references."""

import random

import duckdb
import pytest

from telemill.llm.decontamination import drop_contaminated, find_contamination
from telemill.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from tests.llm.corpora import (
    index_by_doc_id,
    make_corpus,
    tokenize_alphanumeric,
    generate_prose,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(text, items, window_size, containment):
    """Return the contaminated word positions in `text` and the matching benchmark item IDs."""
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_alphanumeric(item)
        for window in (
            item[i : i + window_size]
            for i in range(max(len(item) - window_size + 1, bool(item)))
        ):
            ngram_size = min(3, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                doc_window = words[start : start + len(window)]
                num_shared = sum(
                    doc_window[i : i + ngram_size] == window[i : i + ngram_size]
                    for i in offsets
                )
                if num_shared >= containment * len(offsets):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return sorted(hit_positions), sorted(matched_ids - {None})


def assert_matches_reference(spark, texts, items, window_size=10, containment=1.0):
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    actual = index_by_doc_id(
        find_contamination(
            make_corpus(spark, texts), benchmark, window_size, containment
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        hit_positions = [
            position for start, end in row.spans for position in range(start, end)
        ]
        assert (hit_positions, row.item_ids) == reference_contamination(
            text, items, window_size, containment
        )
        assert (row.n_words, row.n_hit) == (
            len(tokenize_alphanumeric(text)),
            len(hit_positions),
        )
    return actual


def test_handles_long_short_and_edge_case_items(spark):
    question = generate_prose("question", 25)
    words = question.split()
    items = [(7, question), (7, "Zwölf"), (10, "red fox"), (2, "red fox")]
    items += [(None, "one two three four"), (3, None), (4, "?!"), (2, "red fox")]
    texts = [
        f"{generate_prose(1, 30)} {question.replace(' ', ', ').replace('a', 'A')} {generate_prose(2, 5)}",
        " ".join(words[3:12]),
        " ".join(words[3:13]),
        "the RED_fox; zwölf, ZWÖLF red",
        "fox one two three four",
        "",
        None,
    ]
    actual = assert_matches_reference(spark, texts, items)
    assert [actual[i].n_hit for i in range(len(texts))] == [25, 0, 10, 3, 4, 0, 0]


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_prefix_filter_has_no_false_negatives_with_small_vocabulary(spark, containment):
    rng = random.Random(1)

    def generate_text(max_words):
        return " ".join(rng.choices("aaabbc", k=rng.randint(0, max_words)))

    items = [(item_id, generate_text(12)) for item_id in range(12)]
    assert_matches_reference(
        spark, [generate_text(60) for _ in range(30)], items, 8, containment
    )


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_corpus(spark, [generate_prose(1, 40), None])
    assert index_by_doc_id(
        drop_contaminated(docs, spark.createDataFrame([], BENCHMARK_SCHEMA))
    ).keys() == {0, 1}


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    assert sorted(map(tuple, benchmark_overlap(spark, sample_dir).collect())) == sorted(
        expected
    )
    assert any(contaminated for *_, contaminated in expected)
