"""A sparse, interpretable rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Candidate rules come from shallow gradient-boosted trees: the path to each node is a conjunction of split conditions.
L1-regularised logistic regression then selects and weights a subset. Training runs in memory on a bounded sample.
The fitted model is a single Spark expression, so executors do not need to load a model for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import exp, lit, when

from nightgate.llm.saved import save_model_fields, load_model_fields

_NUM_THRESHOLDS = 128
_LEARNING_RATE = 0.3
_LASSO_STEPS = 25
_LASSO_SWEEPS = 20


@dataclass(frozen=True, order=True)
class SplitCondition:
    feature: str
    above: bool
    cut: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        return (
            features[self.feature] > self.cut
            if self.above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


type Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters. `penalty` is the L1 strength, scaled by 1 / sqrt(n_rows) to track sampling noise."""

    trees: int = 40
    depth: int = 3
    min_leaf_rows: int = 3
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier where the log-odds of label 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: dict[str, np.ndarray],
        labels: np.ndarray,
        config: FitConfig = FitConfig(),
    ) -> RuleEnsemble:
        """Fit on 0/1 labels. If either class is missing, return an intercept-only model using the smoothed prior."""
        prior = log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(prior, {})
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            set(_generate_tree_rules(features, labels, prior, config)),
            key=lambda rule: (len(rule), rule),
        ):
            rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
        matches = np.frombuffer(b"".join(rules_by_mask), bool).reshape(
            len(rules_by_mask), len(labels)
        )
        intercept, *weights = _fit_lasso_logistic(
            matches, labels, prior, config.penalty / len(labels) ** 0.5
        ).tolist()
        return cls(
            intercept,
            {
                rule: weight
                for rule, weight in zip(rules_by_mask.values(), weights)
                if weight
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleEnsemble:
        fields = load_model_fields(spark, path)
        weights = {
            tuple(SplitCondition(**condition) for condition in rule["if"]): rule[
                "weight"
            ]
            for rule in fields["rules"]
        }
        return cls(fields["intercept"], weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory at `path` so it can be applied to unlabelled corpora."""
        rules = [
            {"if": list(map(vars, rule)), "weight": weight}
            for rule, weight in self.weights.items()
        ]
        save_model_fields(spark, path, {"intercept": self.intercept, "rules": rules})

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over the `features` struct."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _generate_tree_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, prior: float, config: FitConfig
) -> Iterator[Rule]:
    """Grow gradient-boosted trees, each on a random half of the features, and yield every non-root node's path."""
    rng = np.random.default_rng(config.seed)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
        if len(thresholds[name])
    }
    log_odds = np.full(len(labels), prior)
    for _ in range(config.trees if bins else 0):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        sampled_features = rng.choice(
            list(bins), (len(bins) + 1) // 2, replace=False
        ).tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split_args = residuals[rows], hessians[rows], config.min_leaf_rows
            splits = [
                (*_find_best_split(bins[name][rows], *split_args), name)
                for name in sampled_features
                if len(path) < config.depth
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            values, is_above = features[name][rows], bins[name][rows] > split_bin
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                child = tuple(sorted([*path, SplitCondition(name, above, threshold)]))
                nodes.append((child, rows[is_above == above]))
                yield child


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles plus evenly spaced thresholds, since low-quality samples often fall in a sparse tail."""
    fractions = np.linspace(0, 1, _NUM_THRESHOLDS, endpoint=False)
    thresholds = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return thresholds[thresholds < values.max()]


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, min_rows: int
) -> tuple[float, int]:
    """Return the best split's second-order gain and the last bin in its left child."""
    cum_rows, cum_resid, cum_hess = (
        np.cumsum(np.bincount(bins, weights)) for weights in (None, residuals, hessians)
    )
    gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    gains = np.where(
        (cum_rows >= min_rows) & (cum_rows[-1] - cum_rows >= min_rows),
        gains - gains[-1],
        0,
    )
    return gains.max(), gains.argmax()


def _fit_lasso_logistic(
    matches: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit L1-regularised logistic regression using proximal Newton steps solved by coordinate descent.

    Return the unpenalised intercept followed by one weight per row of `matches`. Samples that match the same
    rules are aggregated first, which keeps the design matrix small.
    """
    packed = np.packbits(np.vstack([np.ones(len(labels), bool), matches]), axis=0).T
    patterns, pattern_indices = np.unique(packed, axis=0, return_inverse=True)
    design = np.unpackbits(patterns, axis=1, count=len(matches) + 1).astype(np.float32)
    pattern_freq, positive_freq = (
        np.bincount(pattern_indices, weights) / len(labels)
        for weights in (None, labels)
    )
    penalties = np.append(0, np.full(len(matches), penalty))

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return design @ weights.astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        return (
            pattern_freq @ np.logaddexp(0, log_odds(weights))
            - positive_freq @ log_odds(weights)
            + penalties @ np.abs(weights)
        )

    weights = np.append(prior, np.zeros(len(matches)))
    for _ in range(_LASSO_STEPS):
        probs = _sigmoid(log_odds(weights))
        gradient = (pattern_freq * probs - positive_freq).astype(np.float32) @ design
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        hessian_weights = pattern_freq * np.maximum(probs * (1 - probs), 1e-5)
        scaled = design[:, active] * np.sqrt(hessian_weights, dtype=np.float32)[:, None]
        step = np.zeros_like(weights)
        step[active] = _solve_proximal_step(
            weights[active], gradient[active], scaled.T @ scaled, penalties[active]
        )
        previous_loss = loss(weights)
        weights = min(
            (weights + step * step_size for step_size in (1, 0.5, 0.25, 0.1, 0)),
            key=loss,
        )
        if previous_loss - loss(weights) < 1e-6:
            break
    return weights


def _solve_proximal_step(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step from `initial_weights` that minimises an L1-penalised quadratic, using soft thresholding."""
    weights = initial_weights.copy()
    gradient = gradient.astype(np.float64)
    for _ in range(_LASSO_SWEEPS):
        for i, penalty in enumerate(penalties):
            rho = weights[i] * hessian[i, i] - gradient[i]
            updated = (rho - min(max(rho, -penalty), penalty)) / hessian[i, i]
            if updated != weights[i]:
                gradient += (updated - weights[i]) * hessian[i]
                weights[i] = updated
    return weights - initial_weights
