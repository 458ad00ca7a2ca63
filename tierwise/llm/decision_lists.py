"""Decision lists of threshold rules, learned by sequential covering.

Based on Fuernkranz and Widmer's incremental reduced-error pruning (1994): grow a rule on two thirds of
the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """`feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def test(self, features: Mapping):
        """Apply the condition to arrays or to Spark columns."""
        return (operator.gt if self.above else operator.le)(
            features[self.feature], self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def test(self, features: Mapping):
        """Apply the rule to arrays or to Spark columns."""
        return reduce(
            operator.and_, (condition.test(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null if none matches."""
    empty_case = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda case, rule: case.when(rule.test(features), str(rule)), rules, empty_case
    )


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_coverage: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive `labels`. The examples should be shuffled.

    Learning stops at the first rule that covers fewer than `min_coverage` remaining positives, or whose
    precision is below `min_precision` on either all remaining examples or those in the pruning set.
    """
    rules = []
    remaining = np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2
    while conditions := _grow_rule(examples, labels, remaining & ~prune_mask):
        rule = _prune_rule(conditions, examples, labels, remaining & prune_mask)
        covered = remaining & rule.test(examples)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if not meets_precision or labels[covered].sum() < min_coverage:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no split has any gain."""
    conditions = []
    while 0 < labels[mask].sum() < mask.sum():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name][mask], labels[mask])
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 1e-9:
            break
        conditions.append(condition)
        mask = mask & condition.test(examples)
    return conditions


def _find_best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (FOIL gain, normalised margin, condition) for the best threshold in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    total_below, positives_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    counts_by_side = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(values) - total_below),
    }
    splits = []
    for above, (positives, coverage) in counts_by_side.items():
        gains = positives * np.log2(np.maximum(positives, 1) / coverage / labels.mean())
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    labels: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of `conditions` with the best score on `mask`, or all of them if no score is positive."""

    def score_rule(rule: Rule) -> int:
        covered = mask & rule.test(examples)
        return 2 * labels[covered].sum() - covered.sum()

    best_rule = max(
        (Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))),
        key=score_rule,
    )
    return best_rule if score_rule(best_rule) > 0 else Rule(tuple(conditions))
