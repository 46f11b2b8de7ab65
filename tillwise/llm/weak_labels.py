"""Weak supervision: estimate the accuracy of heuristic labellers from their agreement alone.

A labeller votes 1 (good), -1 (bad) or 0 (abstain). The model assumes that non-abstaining votes are conditionally
independent given a latent true label, with one accuracy parameter per labeller.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.vectors import to_matrix
from tillwise.sources.small_tables import collect_as_arrow

# Prior pseudo-counts of correct and incorrect votes per labeller. They break the symmetry between the two classes
# and keep the accuracy of low-coverage labellers away from 0 and 1.
_RIGHT, _WRONG = 4, 1
_MAX_STEPS, _TOLERANCE = 1000, 1e-9


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: dict[str, float]

    @property
    def prior_log_odds(self) -> float:
        return float(_log_odds(self.good_share))

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given its vote columns."""
        evidence = sum(
            F.col(name) * float(_log_odds(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + F.exp(-evidence - self.prior_log_odds))


def fit_label_model(votes: DataFrame, vote_columns: Sequence[str]) -> LabelModel:
    """Fit the model to all rows by expectation-maximisation (EM).

    Rows with identical votes are interchangeable, so Spark counts each vote pattern once and EM iterates over those
    counts on the driver. There are at most 3 ** len(vote_columns) patterns.
    """
    table = to_matrix(collect_as_arrow(votes.groupBy(*vote_columns).count()).columns)
    table = table[np.lexsort(table.T)]
    patterns, counts = table[:, :-1], table[:, -1]
    class_prior = 0.5
    accuracies = np.full(len(vote_columns), _RIGHT / (_RIGHT + _WRONG))
    for _ in range(_MAX_STEPS):
        expected_good = counts / (
            1 + np.exp(-_log_odds(class_prior) - patterns @ _log_odds(accuracies))
        )
        expected_correct = expected_good @ (patterns > 0) + (counts - expected_good) @ (
            patterns < 0
        )
        prev_params = np.append(accuracies, class_prior)
        accuracies = (expected_correct + _RIGHT) / (
            counts @ (patterns != 0) + _RIGHT + _WRONG
        )
        class_prior = (expected_good.sum() + _RIGHT) / (counts.sum() + _RIGHT + _WRONG)
        if np.abs(np.append(accuracies, class_prior) - prev_params).max() < _TOLERANCE:
            break
    return LabelModel(
        float(class_prior), dict(zip(vote_columns, accuracies.tolist(), strict=True))
    )


def _log_odds(probability):
    return np.log(probability / (1 - probability))
