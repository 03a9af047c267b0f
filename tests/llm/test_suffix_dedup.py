"""Test suffix arrays and exact substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemill.llm.queries import suffix_array_dedup
from telemill.llm.rolling import STRETCH_BYTES
from telemill.llm.suffix_array import build_suffix_array
from telemill.llm.suffix_dedup import find_repeated_passages, remove_repeated_substrings
from tests.llm.corpora import (
    index_by_doc_id,
    make_corpus,
    generate_prose,
    tokenize_whitespace,
)


def reference_suffix_dedup(texts, length):
    """Return the retained bytes and the number of removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        retained_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results.append(
            (
                retained_bytes,
                sum(is_removed for is_removed, _ in groupby(removed.tolist())),
            )
        )
    return results


def assert_matches_reference(spark, texts, length, **options):
    actual = index_by_doc_id(
        remove_repeated_substrings(make_corpus(spark, texts), length, **options)
    )
    results = [(bytes(actual[i].kept), len(actual[i].spans)) for i in range(len(texts))]
    assert results == reference_suffix_dedup(texts, length)
    return actual


def assert_passages_match_reference(spark, texts, length, **options):
    tokenized = [tuple(tokenize_whitespace(text)) for text in texts]
    ngram_counts = Counter(
        w[i : i + length] for w in tokenized for i in range(len(w) - length + 1)
    )
    expected = []
    for doc_id, words in enumerate(tokenized):
        repeated = np.zeros(len(words), bool)
        for i in range(len(words) - length + 1):
            if ngram_counts[words[i : i + length]] > 1:
                repeated[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(repeated, prepend=False, append=False)
        ).tolist()
        expected += [(doc_id, *span) for span in zip(boundaries[::2], boundaries[1::2])]
    actual = find_repeated_passages(make_corpus(spark, texts), length, **options)
    assert expected
    assert sorted(map(tuple, actual.collect())) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=60)
    | st.lists(st.integers(-99, 99), max_size=60)
)
def test_suffix_array_is_sorted_lexicographically(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_repeated_substring_must_reach_min_length_within_one_document(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=400))
    short_passage = passage[::-1][:399]
    texts = [f"<{passage}>", f"[{passage}]", f"<{short_passage}>", f"[{short_passage}]"]
    texts += [passage[:200], passage[200:]]
    actual = assert_matches_reference(
        spark, [*texts, "a" * 400, "b" * 401, "", None], 400
    )
    assert [actual[i].n_removed for i in range(10)] == [
        400,
        400,
        0,
        0,
        0,
        0,
        0,
        401,
        0,
        0,
    ]
    assert actual[0].text == "<>"


@pytest.mark.parametrize("length", [2, 13, 47])
def test_removes_overlapping_repeats(spark, length):
    rng = random.Random(length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, length))) for _ in range(6)]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(25)]
    assert_matches_reference(spark, texts, length)


def test_splitting_skewed_anchors_finds_all_repeated_substrings(spark):
    rng = random.Random(5)

    def generate_padding():
        return "".join(rng.choices("xy", k=rng.randint(0, 30)))

    boilerplate = generate_prose(0, 20)[:50]
    assert_matches_reference(
        spark,
        [generate_padding() + boilerplate + generate_padding() for _ in range(150)],
        64,
        max_pieces=3,
    )


def test_removes_repeat_spanning_a_chunk_boundary(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=STRETCH_BYTES + 5_000))
    actual = assert_matches_reference(
        spark, [text, text[STRETCH_BYTES - 70 : STRETCH_BYTES + 130]], 100
    )
    assert [tuple(span) for span in actual[0].spans] == [
        (STRETCH_BYTES - 70, STRETCH_BYTES + 130)
    ]


def test_repeated_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"a{i}" for i in range(51))
    short_passage = " ".join(f"b{i}" for i in range(49))
    long_passage = generate_prose(1, 200)
    texts = [
        f"one {passage} two",
        f"three {passage}",
        short_passage,
        short_passage,
        long_passage,
        long_passage,
        None,
    ]
    make_corpus(spark, [*texts, generate_prose(2, 200)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = index_by_doc_id(suffix_array_dedup(spark, str(tmp_path)))
    num_bytes = len(long_passage.encode())
    assert [actual[i].n_removed for i in range(8)] == [
        0,
        0,
        0,
        0,
        num_bytes,
        num_bytes,
        0,
        0,
    ]
    assert [actual[i].n_repeated_words for i in range(8)] == [
        51,
        51,
        0,
        0,
        200,
        200,
        0,
        0,
    ]


@pytest.mark.parametrize("length", [2, 50])
def test_passage_matching_ignores_whitespace_differences(spark, length):
    rng = random.Random(length)
    phrases = [
        tokenize_whitespace(generate_prose(seed, rng.randint(1, length)))
        for seed in range(6)
    ]
    texts = [
        "".join(
            word + rng.choice([" ", "\n", "\t "])
            for phrase in sampled
            for word in phrase
        )
        for sampled in (rng.choices(phrases, k=rng.randint(0, 12)) for _ in range(25))
    ]
    assert_passages_match_reference(
        spark, [*texts, "x " * length, "y " * 170, " ", "", None], length
    )


def test_splitting_skewed_anchors_finds_all_repeated_passages(spark):
    rng = random.Random(5)

    def generate_padding():
        return " ".join(rng.choices("xy", k=rng.randint(0, 25)))

    texts = [
        f"{generate_padding()} {generate_prose(0, 40)} {generate_padding()}"
        for _ in range(150)
    ]
    assert_passages_match_reference(spark, texts, 50, max_pieces=3)
