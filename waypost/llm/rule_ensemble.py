"""A sparse weighted-rule classifier based on Friedman and Popescu's RuleFit (2008)."""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.llm.logistic import fit_lasso

_NUM_BINS = 64
_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 5
_MIN_SPLIT_GAIN = 2.0


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is set, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of feature names to arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 3,
        penalty: float = 0.002,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit boosted trees, turn the path to each node into a candidate rule, and select rules with the lasso.

        With no rows or no useful split, return an intercept-only model of the smoothed positive rate.
        """
        rules = sorted(
            set(_generate_tree_paths(features, labels, num_trees, max_depth, seed)),
            key=lambda rule: (len(rule), rule),
        )
        if not rules:
            return cls(
                float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), {}
            )
        coverage = np.array([_evaluate_rule(rule, features) for rule in rules])
        # Deduplicate rules by coverage, keeping the shortest, then aggregate rows that match the same rules.
        unique_indices = np.sort(np.unique(_pack_flags(coverage), return_index=True)[1])
        rules, coverage = [rules[index] for index in unique_indices], coverage[
            unique_indices
        ].T
        _, unique_rows, pattern_ids = np.unique(
            _pack_flags(coverage), return_index=True, return_inverse=True
        )
        label_counts = np.bincount(
            2 * pattern_ids + labels, minlength=2 * len(unique_rows)
        ).reshape(-1, 2)
        weights, intercepts = fit_lasso(
            coverage[unique_rows].astype(np.float32), label_counts, penalty
        )
        weights = weights[:, 1] - weights[:, 0]
        rule_weights = {
            rule: float(weight) for rule, weight in zip(rules, weights) if weight
        }
        return cls(float(intercepts[1] - intercepts[0]), rule_weights)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a single expression over the `features` struct."""
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced expression tree, because Spark's analyzer recurses once per level."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _pack_flags(flags: np.ndarray) -> np.ndarray:
    packed = np.ascontiguousarray(np.packbits(flags, axis=1))
    return packed.view(f"S{packed.shape[1]}").ravel()


def _generate_tree_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
):
    """Yield the decision paths of gradient-boosted trees, each fitted on a random half of the features."""
    if not len(labels):
        return
    rng = np.random.default_rng(seed)
    bins = {
        name: np.searchsorted(_bin_edges(values, labels), values)
        for name, values in features.items()
    }
    prior = (labels.sum() + 1) / (len(labels) + 2)
    logits = np.full(len(labels), np.log(prior / (1 - prior)))

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: Sequence[str], remaining_depth: int
    ) -> Iterator[Rule]:
        predicted = 1 / (1 + np.exp(-logits[rows]))
        residuals = labels[rows] - predicted
        hessians = predicted * (1 - predicted)
        splits = [
            (*_find_best_split(bins[name][rows], residuals, hessians), name)
            for name in feature_names
            if remaining_depth
        ]
        gain, split_bin, name = max(splits, default=(0, 0, ""))
        if gain < _MIN_SPLIT_GAIN:
            logits[rows] += _LEARNING_RATE * residuals.sum() / (hessians.sum() + 1)
            return
        values = features[name][rows]
        is_above = bins[name][rows] > split_bin
        threshold = float(values[~is_above].max() + values[is_above].min()) / 2
        for side in (False, True):
            other_conditions = [
                condition for condition in path if condition[:2] != (name, side)
            ]
            rule = tuple(sorted([*other_conditions, Condition(name, side, threshold)]))
            yield rule
            yield from grow_tree(
                rows[is_above == side], rule, feature_names, remaining_depth - 1
            )

    for _ in range(num_trees):
        sampled_features = rng.choice(
            list(features), (len(features) + 1) // 2, replace=False
        ).tolist()
        yield from grow_tree(np.arange(len(labels)), (), sampled_features, max_depth)


def _bin_edges(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return per-class quantiles as bin edges, so the boundary of a rare class is also a candidate split."""
    quantiles = np.linspace(0, 1, _NUM_BINS // 2)
    return np.unique(
        [np.quantile(values[labels == label], quantiles) for label in np.unique(labels)]
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the best second-order log-likelihood gain and the bin to split after."""
    cum_count, cum_residual, cum_hessian = (
        np.cumsum(np.bincount(bins, weights)) for weights in (None, residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + 1) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + 1)
    gains = np.where(
        np.minimum(cum_count, cum_count[-1] - cum_count) >= _MIN_LEAF_SIZE,
        gains - gains[-1],
        0,
    )
    return float(gains.max()), int(gains.argmax())
