"""Estimate the accuracy of labeling rules without ground-truth labels.

Implements the Dawid-Skene model (1979): each document is good or bad, and rules are conditionally
independent given that class, with a separate error rate for each class. Abstentions carry no
evidence. Expectation-maximisation (EM) needs only the count of each vote pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log, tanh

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors. Their weight is a fixed fraction of the corpus, so the model behaves consistently at any
# corpus size. They also prevent label switching when one class is absent.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.9
PRIOR_ACCURACY_ON_BAD = 0.6
PRIOR_WEIGHT_FRACTION = 0.002
MIN_PRIOR_DOCS = 4

MAX_ITERATIONS = 200
TOLERANCE = 1e-9

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, pattern_counts: Mapping[Votes, int], rules: int) -> LabelModel:
        """Fit the model with EM, given the document count for each vote pattern."""
        model = cls(
            PRIOR_GOOD_FRACTION,
            (PRIOR_ACCURACY_ON_GOOD,) * rules,
            (PRIOR_ACCURACY_ON_BAD,) * rules,
        )
        sorted_counts = sorted(pattern_counts.items())
        for _ in range(MAX_ITERATIONS):
            model, previous = model._refitted(sorted_counts), model
            if (
                max(
                    abs(new - old)
                    for new, old in zip(model._rates(), previous._rates())
                )
                < TOLERANCE
            ):
                break
        return model

    def probability_good(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_idx, evidence in enumerate(self._evidence()):
            evidence_by_vote = lit([evidence[BAD], evidence[ABSTAIN], evidence[GOOD]])
            log_odds += evidence_by_vote[votes[rule_idx] - BAD]
        return (1 + F.tanh(log_odds / 2)) / 2

    def _rates(self) -> tuple[float, ...]:
        return (self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad)

    def _prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratios, clamped so no vote favours the opposite class."""
        return [
            {
                GOOD: max(0.0, log(on_good / (1 - on_bad))),
                ABSTAIN: 0.0,
                BAD: min(0.0, log((1 - on_good) / on_bad)),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def _refitted(self, pattern_counts: Sequence[tuple[Votes, int]]) -> LabelModel:
        evidence = self._evidence()
        good_counts, bad_counts = {}, {}
        for votes, count in pattern_counts:
            log_odds = self._prior_log_odds() + sum(
                e[vote] for e, vote in zip(evidence, votes)
            )
            good_counts[votes] = count * (1 + tanh(log_odds / 2)) / 2
            bad_counts[votes] = count - good_counts[votes]
        total = sum(count for _, count in pattern_counts)
        prior_weight = max(MIN_PRIOR_DOCS, PRIOR_WEIGHT_FRACTION * total)

        def smoothed_rate(successes: float, trials: float, prior: float) -> float:
            return (successes + prior * prior_weight) / (trials + prior_weight)

        def estimate_accuracies(
            counts: dict[Votes, float], label: int, prior: float
        ) -> tuple[float, ...]:
            return tuple(
                smoothed_rate(
                    sum(
                        count
                        for votes, count in counts.items()
                        if votes[rule_idx] == label
                    ),
                    sum(
                        count
                        for votes, count in counts.items()
                        if votes[rule_idx] != ABSTAIN
                    ),
                    prior,
                )
                for rule_idx in range(len(evidence))
            )

        return LabelModel(
            smoothed_rate(sum(good_counts.values()), total, PRIOR_GOOD_FRACTION),
            estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracies(bad_counts, BAD, PRIOR_ACCURACY_ON_BAD),
        )
