"""Test text quality signals against brute force, and the label model against ground truth."""

import random
from collections import Counter

import pytest

from telemill.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from telemill.llm.quality_rules import score_quality
from telemill.llm.queries import quality_verdicts, read_table
from tests.llm.corpora import (
    index_by_doc_id,
    make_corpus,
    generate_prose,
    tokenize_whitespace,
)


def reference_base_counts(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b ", "b\n", "\n", " \n", "#😀\t", "\x0b", " ", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(80)]
    texts += [
        None,
        "",
        "x x x x x",
        "x x x x x x",
        f"{generate_prose(1, 30_000)} {generate_prose(1, 500)}",
    ]
    actual = index_by_doc_id(score_quality(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = reference_base_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(2)
    accuracy_on_good = (0.95, 0.9, 0.7, 0.99, 0.6)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.5, 0.55)

    def sample_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = LabelModel.fit(Counter(sample_votes() for _ in range(60_000)), rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


@pytest.mark.parametrize("junk", [0, 4, 60])
def test_rejects_junk_and_tolerates_one_failed_rule_at_any_junk_ratio(spark, junk):
    clean = [generate_prose(seed, 40 + 5 * seed) for seed in range(60)]
    repeated_lines_text = "\n".join(
        line for seed in range(6) for line in (generate_prose(seed, 40), "Again.")
    )
    # Synthetic corruptions: symbol runs and all-caps text with exclamation marks.
    corrupted = [
        generate_prose(f"runs {i}", 80).replace(" ", "### ") for i in range(junk)
    ]
    corrupted += [
        generate_prose(f"loud {i}", 80).upper().replace(" ", "!! ") for i in range(junk)
    ]
    actual = index_by_doc_id(
        score_quality(make_corpus(spark, [*clean, repeated_lines_text, *corrupted]))
    )
    assert {doc_id for doc_id, row in actual.items() if row.kept} == set(range(61))
    assert actual[60].objections == ["repeated_lines"]


def test_quality_predictions_match_unseen_labels(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    predictions = quality_verdicts(spark, sample_dir).join(labels, "doc_id")
    is_correct = [
        row.kept == row.quality
        for row in predictions.where("NOT base_failed").collect()
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 100
