"""Tests for data mixing against hand-computed budgets and a sequential per-leaf reference."""

import random
from collections import Counter, defaultdict

import pytest
from xxhash import xxh64_intdigest

from telemill.llm.mixing import (
    ANY,
    Mixture,
    allocate_budgets,
    mix_documents,
    select_mixture,
)
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_corpus

LEAF_DOMAINS = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 300),
    ("web", "de", "c", 1_000),
    ("books", "en", "d", 5_000),
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"total_tokens": 800}, [10, 190, 200, 400]),
        ({"total_tokens": 2_000}, [10, 300, 690, 1_000]),
        ({"total_tokens": 4_000}, [10, 300, 1_000, 2_690]),
        ({"total_tokens": 4_000, "max_epochs": 4}, [40, 960, 1_000, 2_000]),
        ({"total_tokens": 15}, [2, 1, 4, 8]),
        ({"corpus_share": 9, "weights": {(ANY, "de"): 0}}, [10, 300, 0, 5_000]),
        (
            {"total_tokens": 80, "weights": {("web",): 3, ("web", "en", "b"): 4}},
            [6, 24, 30, 20],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_other_branches(
    spark, options, expected
):
    leaves = spark.createDataFrame(
        LEAF_DOMAINS, "domain string, lang string, source string, tokens long"
    )
    budgets = dict(
        allocate_budgets(leaves, Mixture(**options))
        .select("source", "budget")
        .collect()
    )
    assert [budgets[source] for source in "abcd"] == expected


def reference_sampling_hash(seed, epoch, doc_id):
    digest = 42
    for value, num_bytes in ((seed, 4), (epoch, 4), (doc_id, 8)):
        digest = xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
    return digest >> 1


def test_fills_each_leaf_budget_in_epoch_and_seeded_hash_order(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            "w " * rng.randint(0, 30),
            rng.choice(["en", None]),
            rng.choice([*"aaaab", None]),
        )
        for i in range(600)
    ]
    mixture = Mixture(
        {("books",): 0.5}, {"b": "books"}, total_tokens=11_111, max_epochs=3, seed=5
    )
    selected = select_mixture(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), mixture
    ).collect()

    token_counts = defaultdict(dict)
    for doc_id, text, lang, source in rows:
        token_counts[lang or "", source or ""][doc_id] = len(text.split())
    expected = []
    for leaf, remaining_budget in {
        (row.lang, row.source): row.leaf_budget for row in selected
    }.items():
        for epoch in range(3):
            for doc_id in sorted(
                token_counts[leaf], key=lambda i: reference_sampling_hash(5, epoch, i)
            ):
                if tokens_used := min(remaining_budget, token_counts[leaf][doc_id]):
                    expected.append((doc_id, epoch, tokens_used))
                    remaining_budget -= tokens_used
    assert sorted(
        (row.doc_id, row.epoch, row.tokens_used) for row in selected
    ) == sorted(expected)
    assert sum(row.tokens_used for row in selected) == 11_111
    assert {row.epoch for row in selected} == {0, 1, 2}


def test_mixed_documents_appear_once_per_selected_epoch(spark):
    docs = make_corpus(spark, ["one two", "three four", None])
    mixed_df = mix_documents(docs, Mixture(corpus_share=2, max_epochs=2))
    assert Counter(row.text for row in mixed_df.collect()) == {
        "one two": 2,
        "three four": 2,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Mixture({("web",): -1})
