"""Quality filtering by weak supervision.

No single rule rejects a document. Each votes or abstains, a `LabelModel` estimates rule accuracies
from their agreement across the corpus, and documents are classified by posterior probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, try_divide, when

from telemill.llm.corpus import exclude_documents
from telemill.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from telemill.llm.storing import materialize
from telemill.llm.text_signals import compute_text_signals
from telemill.runtime.sizing import collect_bounded

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class QualityRule(NamedTuple):
    """A labeling rule on the ratio `part / whole` of two `compute_text_signals` columns.

    Votes good inside the `good` range, votes bad outside the `bearable` range, and abstains in
    between. Also abstains when the denominator is below `needs`, since the ratio is then too noisy.
    """

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    bearable: tuple[float, float]
    needs: int = 10

    def vote(self) -> Column:
        ratio = try_divide(self.part, self.whole)
        return (
            when(col(self.whole) < self.needs, ABSTAIN)
            .when(ratio.between(*self.good), GOOD)
            .when(~ratio.between(*self.bearable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", (3.5, 7), (3, 10)),
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.03), (0, 0.1)),
    QualityRule("punctuation", "n_marks", "word_chars", (0, 0.07), (0, 0.11), needs=40),
    QualityRule("odd_words", "n_odd_words", "n_words", (0, 0.05), (0, 0.2)),
    QualityRule(
        "function_words", "n_short_words", "n_words", (0.18, 0.7), (0.1, 0.85), needs=20
    ),
    QualityRule("capitals", "n_capitals", "word_chars", (0, 0.12), (0, 0.35), needs=40),
    QualityRule("exclamations", "n_exclamations", "n_words", (0, 0.05), (0, 0.25)),
    QualityRule("digits", "n_digits", "word_chars", (0, 0.1), (0, 0.4), needs=40),
    QualityRule("echoes", "n_echo_words", "n_words", (0, 0.05), (0, 0.15)),
    QualityRule(
        "variety", "n_distinct_words", "n_words", (0.55, 1), (0.15, 1), needs=20
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", (0, 0.15), (0, 0.35), needs=4
    ),
)


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each document's `compute_text_signals` columns and quality classification.

    `objections` lists the rules that voted bad, and `p_good` is the posterior probability. `kept`
    is true if `p_good` is at least `min_probability` and `base_failed` is false. Only vote pattern
    counts are collected to the driver: at most `3 ** len(rules)` rows, in practice hundreds.

    Null or empty text has no words and fails the base check. Long texts are not truncated. IDs are
    handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    with_votes = materialize(compute_text_signals(docs)).withColumn(
        "votes", array(*(r.vote() for r in rules))
    )
    pattern_counts = collect_bounded(
        with_votes.groupBy("votes").count(), "patterns of votes"
    )
    model = LabelModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    failed_rules = [
        when(col("votes")[i] == BAD, rule.name) for i, rule in enumerate(rules)
    ]
    return (
        with_votes.withColumn("objections", array_compact(array(*failed_rules)))
        .withColumn("p_good", model.probability_good(col("votes")))
        .withColumn("base_failed", expr(BASE_FAILURE_CONDITION))
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
        .drop("votes")
    )


def drop_low_quality(docs: DataFrame, **kwargs) -> DataFrame:
    """Drop the documents rejected by `score_quality`, preserving all columns."""
    return exclude_documents(docs, score_quality(docs, **kwargs).where("NOT kept"))
