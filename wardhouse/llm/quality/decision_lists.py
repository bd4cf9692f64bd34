"""Learn decision lists of threshold rules by sequential covering.

Rules are grown by information gain and pruned on held-out examples, as in Cohen, "Fast Effective
Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)
FeatureArrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single ``CASE WHEN`` that returns the first matching rule as a string, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: FeatureArrays,
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive class in ``labels``.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
    remaining third. Learning stops at the first rule that covers fewer than ``min_support``
    positives or has precision below ``min_precision``. Single-class input produces no rules.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    while True:
        held_out = np.zeros(len(labels), bool)
        for class_mask in (labels, ~labels):
            held_out[np.flatnonzero(uncovered & class_mask)[2::3]] = True
        conditions = _grow_rule(features, labels, uncovered & ~held_out)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, features, labels, held_out)
        covered = uncovered & rule.holds(features)
        if labels[covered].sum() < max(min_support, min_precision * covered.sum()):
            return rules
        rules.append(rule)
        uncovered &= ~covered


def _grow_rule(
    features: FeatureArrays, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add conditions until only positives are covered or there is no information gain."""
    conditions = ()
    while labels[covered].any() and not labels[covered].all():
        scores = dict(
            _find_best_threshold(feature, above, values[covered], labels[covered])
            for feature, values in features.items()
            for above in (True, False)
            if np.ptp(values[covered]) > 0
        )
        best = max(scores, key=scores.get, default=None)
        if best is None or scores[best][0] <= 0:
            break
        conditions += (best,)
        covered = covered & best.holds(features)
    return conditions


def _find_best_threshold(
    feature: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[Condition, tuple[float, float]]:
    """Return the best condition for a feature and direction, with its ``(gain, margin)`` score.

    The margin is the normalised gap between the values around the threshold, used to break ties.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    coverage = np.bincount(value_indices).cumsum()[:-1]
    true_positives = np.bincount(value_indices, labels).cumsum()[:-1]
    if above:
        coverage = len(labels) - coverage
        true_positives = labels.sum() - true_positives
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / coverage / labels.mean()
    )
    low, high = unique_values[gains.argmax() :][:2]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    return Condition(feature, above, float(threshold)), (
        gains.max(),
        (high - low) / np.ptp(unique_values),
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: FeatureArrays,
    labels: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the conditions with the best smoothed held-out precision.

    If no prefix covers a held-out positive, there is no evidence for a more general rule, so all
    conditions are kept.
    """

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = labels[held_out & rule.holds(features)]
        return covered_labels.sum() / (len(covered_labels) + 1)

    best = max(
        (Rule(conditions[: last + 1]) for last in range(len(conditions))),
        key=smoothed_precision,
    )
    return best if smoothed_precision(best) else Rule(conditions)
