"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994). Each rule is grown on two
thirds of the examples until it is pure, then pruned against the held-out third. The examples it
covers are removed, and the next rule is learned from the remainder.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tillhouse.functions.logic import all_of

Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _find_best_condition(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> Condition | None:
    """Return the condition with the highest margin-weighted FOIL gain, or None if there is no gain.

    A threshold with a narrow margin is likely to misclassify unseen examples. Margins are measured
    in standard deviations of the covered negative examples.
    """
    labels = is_positive[covered]
    best_condition = None
    best_gain = 1e-9
    for name, values in features.items():
        uniques, inverse = np.unique(values[covered], return_inverse=True)
        if len(uniques) < 2:
            continue
        n_below = np.cumsum(
            [np.bincount(inverse, labels), np.bincount(inverse)], axis=1
        )
        scale = max(
            values[covered & ~is_positive].std(), (uniques[-1] - uniques[0]) / 100
        )
        margin_weights = np.log2(2 + np.diff(uniques) / scale)
        for is_above, (n_pos, n_total) in enumerate(
            [n_below[:, :-1], n_below[:, -1:] - n_below[:, :-1]]
        ):
            gains = (
                margin_weights
                * n_pos
                * np.log2(np.maximum(n_pos, 1) / n_total / labels.mean())
            )
            idx = gains.argmax()
            if gains[idx] > best_gain:
                best_gain = gains[idx]
                best_condition = Condition(
                    name, bool(is_above), float(uniques[idx : idx + 2].mean())
                )
    return best_condition


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray, covered: np.ndarray
) -> Rule:
    rule = ()
    while 0 < is_positive[covered].sum() < covered.sum():
        condition = _find_best_condition(features, is_positive, covered)
        if condition is None:
            break
        rule = (*rule, condition)
        covered = covered & condition.holds(features)
    return rule


def _prune_rule(
    rule: Rule,
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule that scores best on the held-out examples.

    The rule is returned unchanged if no prefix covers a held-out positive example.
    """
    prefix_masks = np.logical_and.accumulate(
        [condition.holds(features) for condition in rule]
    )
    n_true_pos = (prefix_masks & held_out & is_positive).sum(axis=1)
    n_false_pos = (prefix_masks & held_out & ~is_positive).sum(axis=1)
    return rule[: np.argmax(n_true_pos - n_false_pos) + 1] if n_true_pos.any() else rule


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
    min_positives: int = 2,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that identify the positive examples. Examples must be in random order.

    Stops at the first rule that covers fewer than ``min_positives`` new positives, has precision
    below ``min_precision``, or covers more held-out negatives than held-out positives.
    """
    rules = []
    remaining = np.ones(len(is_positive), bool)
    while True:
        class_rank = np.where(
            is_positive,
            np.cumsum(remaining & is_positive),
            np.cumsum(remaining & ~is_positive),
        )
        held_out = remaining & (class_rank % 3 == 0)
        rule = _grow_rule(features, is_positive, remaining & ~held_out)
        if not rule:
            return rules
        rule = _prune_rule(rule, features, is_positive, held_out)
        covered = remaining & np.all(
            [condition.holds(features) for condition in rule], axis=0
        )
        labels = is_positive[covered]
        held_out_labels = is_positive[covered & held_out]
        if (
            labels.sum() < min_positives
            or labels.mean() < min_precision
            or 2 * held_out_labels.sum() < len(held_out_labels)
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null."""

    def add_branch(case_expr: Column, rule: Rule) -> Column:
        predicate = all_of(condition.holds(features) for condition in rule)
        return case_expr.when(predicate, " AND ".join(map(str, rule)))

    return reduce(add_branch, rules, when(lit(False), ""))
