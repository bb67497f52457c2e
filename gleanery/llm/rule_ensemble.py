"""A sparse ensemble of conjunctive rules (RuleFit: Friedman and Popescu, 2008).

Shallow trees are boosted on subsamples, and the path to each node becomes a candidate rule. An
L1-regularized logistic regression then selects a sparse subset of the rules. The resulting model
is interpretable and compiles into a single Spark expression.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.llm.training import fit_logistic, sigmoid_column, sigmoid

N_TREES = 48
TREE_DEPTH = 3
TREE_ROWS = 2048
MIN_LEAF_ROWS = 2
LEARNING_RATE = 0.5
L1_PENALTY = 0.2
L2_PENALTY = 0.2

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics | Column):
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def evaluate_rule(rule: Rule, statistics: Statistics | Column):
    """Evaluate a rule on a mapping of named arrays or on a struct column."""
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A classifier whose log odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Build an expression for the probability of label 1 from a struct of statistics."""
        terms = [
            F.when(evaluate_rule(r, statistics), w).otherwise(0.0)
            for r, w in self.weights.items()
        ]
        return sigmoid_column(_balanced_sum([F.lit(self.intercept), *terms]))

    def to_json(self) -> str:
        rules = [
            {"conditions": rule, "weight": float(w)} for rule, w in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, text: str) -> RuleEnsemble:
        data = json.loads(text)
        weights = {
            tuple(starmap(Condition, r["conditions"])): r["weight"]
            for r in data["rules"]
        }
        return cls(data["intercept"], weights)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: Statistics, labels: np.ndarray, seed: int = 0
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 ``labels``. With no training rows, every score is 0.5."""
    if not len(labels):
        return RuleEnsemble(0.0, {})
    # Deduplicate rules that match the same rows, keeping the shortest.
    rule_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(_generate_candidate_rules(statistics, labels, seed), key=len):
        rule_by_mask.setdefault(
            np.packbits(evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rule_by_mask.values())

    indicators = np.column_stack(
        [labels > 0, *(evaluate_rule(rule, statistics) for rule in rules)]
    )
    packed = np.packbits(indicators, axis=1)
    _, unique_rows, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    # Noise in a rule's gradient grows with the square root of the row count, so scale L1 to match.
    l1 = L1_PENALTY * np.sqrt(len(labels) / 100)
    intercept, weights = fit_logistic(
        indicators[unique_rows, 1:], labels[unique_rows], counts, l1, L2_PENALTY
    )
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights.tolist()) if abs(w) > 1e-3}
    )


def _generate_candidate_rules(
    statistics: Statistics, labels: np.ndarray, seed: int
) -> Iterator[Rule]:
    rng = np.random.default_rng(seed)
    names = list(statistics)
    positive_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    log_odds = np.full(len(labels), np.log(positive_rate / (1 - positive_rate)))
    for _ in range(N_TREES):
        rows = rng.permutation(len(labels))[: min(TREE_ROWS, 1 + 3 * len(labels) // 4)]
        sampled_names = rng.permutation(names)[: 1 + len(names) // 2].tolist()
        sample = {name: statistics[name][rows] for name in sampled_names}
        for rule, delta in _grow_tree(sample, (labels - sigmoid(log_odds))[rows], ()):
            log_odds += LEARNING_RATE * delta * evaluate_rule(rule, statistics)
            yield rule


def _grow_tree(
    sample: Statistics, residuals: np.ndarray, path: Rule
) -> Iterator[tuple[Rule, float]]:
    """Yield the rule for each node below ``path``, with its mean residual minus its parent's."""
    if len(path) == TREE_DEPTH or not (split := _best_split(sample, residuals)):
        return
    for condition in (split, split._replace(above=False)):
        mask = condition.holds(sample)
        yield (*path, condition), residuals[mask].mean() - residuals.mean()
        child_sample = {name: values[mask] for name, values in sample.items()}
        yield from _grow_tree(child_sample, residuals[mask], (*path, condition))


def _best_split(sample: Statistics, residuals: np.ndarray) -> Condition | None:
    """Find the split that minimizes squared error, trying midpoints between observed values."""
    n_left = np.arange(1, len(residuals))
    meets_min_rows = np.minimum(n_left, n_left[::-1]) >= MIN_LEAF_ROWS
    best_split, best_gain = None, 1e-9
    for name, values in sample.items():
        order = np.argsort(values)
        sorted_values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        thresholds = (sorted_values[:-1] + sorted_values[1:]) / 2
        gains = (
            left_sums**2
            / (n_left * n_left[::-1])
            * (meets_min_rows & (thresholds < sorted_values[1:]))
        )
        if gains.max(initial=0) > best_gain:
            best_split = Condition(name, True, float(thresholds[gains.argmax()]))
            best_gain = gains.max()
    return best_split


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
