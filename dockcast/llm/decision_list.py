"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on feature arrays or columns."""
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        """Evaluate the rule on feature arrays or columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null if none match."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.holds(features), str(rule))
    return cases


@dataclass(frozen=True)
class SequentialCovering:
    """A sequential covering rule learner.

    A rule is accepted if it covers at least ``min_support`` of the remaining positive rows, with a precision of at
    least ``min_precision``. Learning stops at ``max_rules``, or after ``attempts`` consecutive grow/prune splits yield
    no acceptable rule.
    """

    min_support: int = 2
    min_precision: float = 0.8
    max_rules: int = 20
    max_conditions: int = 4
    attempts: int = 3

    def learn(
        self, features: Mapping[str, np.ndarray], target: np.ndarray, seed: int
    ) -> tuple[Rule, ...]:
        """Learn rules that predict ``target``, fitting each one on the rows that no earlier rule covers."""
        rng = np.random.default_rng(seed)
        uncovered = np.ones(len(target), bool)
        rules, failures = [], 0
        while (
            len(rules) < self.max_rules
            and failures < self.attempts
            and (target & uncovered).any()
        ):
            grow_mask = rng.random(len(target)) < 2 / 3
            conditions = self._grow(features, target, uncovered & grow_mask)
            rule = (
                _prune_rule(conditions, features, target, uncovered & ~grow_mask)
                if conditions
                else None
            )
            if rule and self._acceptable(
                rule.holds(features) & uncovered, target, ~grow_mask
            ):
                rules.append(rule)
                uncovered &= ~rule.holds(features)
                failures = 0
            else:
                failures += 1
        return tuple(rules)

    def _grow(
        self, features: Mapping[str, np.ndarray], target: np.ndarray, mask: np.ndarray
    ) -> list[Condition]:
        """Greedily add the condition with the highest information gain until only positive rows are covered."""
        conditions = []
        while (
            len(conditions) < self.max_conditions
            and target[mask].any()
            and not target[mask].all()
        ):
            splits = [
                split
                for name in features
                for split in _find_best_splits(name, features[name][mask], target[mask])
            ]
            if not splits:
                break
            conditions.append(max(splits, key=lambda split: split[:2])[2])
            mask = mask & conditions[-1].holds(features)
        return conditions

    def _acceptable(
        self, covered: np.ndarray, target: np.ndarray, holdout: np.ndarray
    ) -> bool:
        is_precise = all(
            (mask & target).sum() >= self.min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        return is_precise and (covered & target).sum() >= self.min_support


def _find_best_splits(
    feature: str, values: np.ndarray, target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, relative gap, condition). The gap breaks ties."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, target))[:-1]
    sides = {
        False: (rows_below, positives_below),
        True: (len(values) - rows_below, target.sum() - positives_below),
    }
    splits = []
    for above, (n_rows, n_positives) in sides.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / target.mean()
        )
        best_idx = gains.argmax()
        low, high = unique_values[best_idx : best_idx + 2].tolist()
        if gains[best_idx] > 0:
            relative_gap = (high - low) / (abs(high) + abs(low))
            splits.append(
                (
                    gains[best_idx],
                    relative_gap,
                    Condition(feature, above, _rounded_midpoint(low, high)),
                )
            )
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 18))
    margin = (high - low) / 4
    return next(
        (
            candidate
            for candidate in candidates
            if low + margin <= candidate < high - margin
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Prune the rule to the shortest prefix of ``conditions`` that minimizes errors on the holdout rows."""
    candidates = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return min(
        candidates, key=lambda rule: (rule.holds(features) != target)[holdout].sum()
    )
