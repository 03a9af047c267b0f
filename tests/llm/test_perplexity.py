"""Test sharded Kneser-Ney scores against the reference recursion, and the classifier on labels."""

import random
from collections import Counter, defaultdict
from itertools import product
from math import ceil, log

import numpy as np
import pytest

from telemill.llm import perplexity
from telemill.llm.gram_counts import count_ngrams
from telemill.llm.gram_weights import WeightTable, answered_totals
from telemill.llm.kneser_ney import (
    UNITS_PER_NAT,
    prepare_language_texts,
    train_language_model,
)
from telemill.llm.ngrams import hash_words
from telemill.llm.perplexity import classify_by_perplexity, compute_log_probabilities
from telemill.llm.queries import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    index_by_doc_id,
    make_corpus,
    generate_prose,
    tokenize_whitespace,
)

START, END = object(), object()


class ReferenceNgramModel:
    def __init__(self, texts, order, min_count):
        self.order, self.min_count = order, min_count
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.seen = Counter(
            ngram[i:] for ngram in counts.elements() for i in range(order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimated(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimated(n):
        if n[1] and n[2] and n[3]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            if all(0 < discount < k for k, discount in enumerate(discounts, 1)):
                return discounts
        return [0.5, 1.0, 1.5]

    def grams(self, text):
        order = self.order
        tokens = [START] * (order - 1) + tokenize_whitespace(text) + [END]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        raw_counts = {w: self.seen[(*ngram[:-1], w)] for w in followers}
        frequent = {
            w: c for w, c in followers.items() if raw_counts[w] >= self.min_count
        }
        discounts = self.discounts[len(ngram)]
        discounted = {w: c - discounts[min(c, 3) - 1] for w, c in frequent.items()}
        total = sum(followers.values())
        return (
            discounted.get(ngram[-1], 0)
            + (total - sum(discounted.values())) * backoff_prob
        ) / total


@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (4, 1), (1, 3)])
def test_log_probabilities_match_reference_model(spark, order, min_count):
    rng = random.Random(order)
    words = [f"{'wW'[i % 2]}{i}{'.,;:!?'[i % 7 : i % 9]}" for i in range(150)]

    def generate_zipf_text():
        frequencies = [rank**-1.3 for rank in range(1, 151)]
        return " ".join(rng.choices(words, frequencies, k=rng.randrange(80)))

    rows = [
        (i, generate_zipf_text(), ["en", "en", None][i % 3], "web") for i in range(90)
    ]
    rows += [
        (90, "never seen ###", "en", "web"),
        (91, None, "en", "web"),
        (92, "w0", "xx", "web"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    model = train_language_model(docs.where("doc_id < 60"), order, min_count, passes=2)
    actual = index_by_doc_id(
        compute_log_probabilities(docs, model, hot_share=0.01, passes=2)
    )

    assert actual[92].log_probability == 0
    for lang in ("en", None):
        lang_rows = [row for row in rows if row[2] == lang]
        reference = ReferenceNgramModel(
            [row[1] for row in lang_rows if row[0] < 60], order, min_count
        )
        for doc_id, text, *_ in lang_rows:
            expected = sum(
                log(reference.probability(ngram)) for ngram in reference.grams(text)
            )
            nats = actual[doc_id].log_probability / UNITS_PER_NAT
            assert nats == pytest.approx(expected, abs=1e-3)


def test_word_hashes_match_only_for_equal_words_of_any_length():
    spellings = product(range(20), "abé\0", range(20))
    words = [
        f"{'a' * prefix_len}{middle}{'a' * suffix_len}"
        for prefix_len, middle, suffix_len in spellings
    ] * 2
    _, hashes = hash_words(" \t\n".join(words).encode())
    assert len(hashes) == len(words)
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_empty_training_corpus_keeps_all_non_blank_documents(spark):
    model = train_language_model(make_corpus(spark, []), passes=1)
    actual = index_by_doc_id(
        classify_by_perplexity(make_corpus(spark, ["some words", " ", None]), model)
    )
    assert {doc_id: row.kept for doc_id, row in actual.items()} == {
        0: True,
        1: False,
        2: False,
    }


def test_model_includes_every_repeated_word(spark):
    text = " ".join(f"word{i}" for i in range(50_000))
    model = train_language_model(make_corpus(spark, [text] * 3), order=1, passes=1)
    assert model.tokens == 3 * 50_001
    assert model.weights.where("seen = 3").count() == 50_001


def test_sharded_counts_are_exact_with_skew_and_duplicates(spark):
    texts = (
        [generate_prose(seed, 60).replace(" ", " the ") for seed in range(30)]
        + [generate_prose(0, 40)] * 30
        + [None]
    )
    counts = count_ngrams(
        prepare_language_texts(make_corpus(spark, texts)),
        3,
        3,
        passes=2,
        shard_bytes=1_000,
    )
    actual = counts.where("grams > 0").groupBy("length", "count").sum("grams").collect()

    followers = ReferenceNgramModel(texts, 3, 3).followers
    expected = Counter(
        (len(context) + 1, count)
        for context in followers
        for count in followers[context].values()
    )
    assert {
        (length, count): num_ngrams for length, count, num_ngrams in actual
    } == expected


def test_contexts_without_frequent_ngrams_produce_no_rows(spark):
    texts = [" ".join(f"word{i}" for i in range(5_000)), *["word7 again"] * 3]
    counts = count_ngrams(
        prepare_language_texts(make_corpus(spark, texts)), 3, 3, passes=1
    ).collect()
    followers = ReferenceNgramModel(texts, 3, 3).followers
    assert sum(row.grams for row in counts) == sum(map(len, followers.values()))
    assert len(counts) < 30


def test_ngrams_are_shuffled_in_batches_and_match_broadcast_scores(spark, monkeypatch):
    docs = make_corpus(
        spark, [generate_prose(seed, 1_000) for seed in range(10)]
    ).coalesce(1)
    model = train_language_model(
        docs.where("doc_id < 8"), order=2, min_count=1, passes=1
    )
    broadcast_scores = index_by_doc_id(
        compute_log_probabilities(docs, model, hot_share=1e-9, passes=1)
    )
    shuffled_row_counts = []

    def answered_totals_spy(requests, weights):
        shuffled_row_counts.append(requests.count())
        return answered_totals(requests, weights)

    monkeypatch.setattr(perplexity, "answered_totals", answered_totals_spy)
    assert (
        index_by_doc_id(compute_log_probabilities(docs, model, hot_share=2, passes=1))
        == broadcast_scores
    )
    assert 0 < sum(shuffled_row_counts) < 100


@pytest.mark.parametrize("held", [[], [-1], [0, 1, 2, -2, 2**63 - 1, -(2**63)]])
def test_weight_table_lookup_matches_only_stored_keys(held):
    weights = {key: i - 1 for i, key in enumerate(held)}
    table = WeightTable(*np.array([held, list(weights.values())], np.int64))
    lookup_keys = [*range(-3, 4), 2**63 - 1, -(2**63), 2**40]
    expected = [(key in weights, weights.get(key, 0)) for key in lookup_keys]
    assert list(zip(*table.look_up(np.array(lookup_keys)))) == expected


def test_thresholds_are_exact_and_reject_held_out_low_quality_documents(
    spark, sample_dir
):
    labels = read_table(spark, sample_dir, "labels")
    unscorable_docs = spark.createDataFrame(
        [(-1, "no model", "xx", ""), (-2, "", "en", "")], DOCUMENTS_SCHEMA
    )
    docs = read_table(spark, sample_dir, "documents").unionByName(unscorable_docs, True)
    training_docs = docs.join(
        labels.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    actual = index_by_doc_id(
        classify_by_perplexity(docs, train_language_model(training_docs))
    )

    assert (actual[-1].perplexity, actual[-1].kept) == (None, True)
    assert (actual[-2].perplexity, actual[-2].kept) == (None, False)
    for lang in ("en", "de"):
        rows = [row for row in actual.values() if row.lang == lang and row.perplexity]
        threshold = sorted(row.perplexity for row in rows)[
            ceil(len(rows) * 90 / 100) - 1
        ]
        assert all(
            (r.threshold, r.kept) == (threshold, r.perplexity <= threshold)
            for r in rows
        )
    held_out = labels.where("doc_id % 2 = 1").collect()
    good_kept, bad_kept = (
        [actual[r.doc_id].kept for r in held_out if r.quality == q] for q in (1, 0)
    )
    assert sum(good_kept) > 0.95 * len(good_kept)
    assert sum(bad_kept) < 0.5 * len(bad_kept)
