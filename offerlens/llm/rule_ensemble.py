"""Sparse rule ensembles (Friedman and Popescu, 2008), fitted on a bounded sample and applied as a column expression.

Boosted trees generate one candidate rule for the path to each node. Lasso logistic regression then
selects a sparse subset of those rules.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

type Sample = Mapping[str, np.ndarray]

# Candidate lasso penalties, strongest first.
PENALTIES = (0.008, 0.004, 0.002, 0.001, 0.0005)

_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 2
_WORKING_SET_INCREMENT = 16
_GRADIENT_TOLERANCE = 1e-5


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, sample: Sample) -> np.ndarray:
        """Return a boolean mask of the sample rows that satisfy the condition."""
        return (sample[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"`{self.statistic}` {'>' if self.above else '<='} {self.threshold!r}D"


type Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models log odds as an intercept plus the weights of all matching rules. Each rule is a Spark SQL conjunction."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        sample: Sample,
        labels: np.ndarray,
        trees: int = 50,
        depth: int = 3,
        seed: int = 0,
    ) -> Self:
        """Fit to labels in [0, 1]. The model predicts 0.5 for an empty sample and a constant for a single class."""
        if len(set(labels)) < 2:
            return cls(math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)), {})
        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask: dict[bytes, Rule] = {}
        for rule in sorted(
            _generate_candidate_rules(
                sample, labels, trees, depth, np.random.default_rng(seed)
            ),
            key=len,
        ):
            rules_by_mask.setdefault(
                np.packbits(_evaluate_rule(rule, sample)).tobytes(), rule
            )
        rules = list(rules_by_mask.values())
        rule_matrix = np.array(
            [_evaluate_rule(rule, sample) for rule in rules], bool
        ).reshape(len(rules), len(labels))
        intercept, weights = fit_lasso_logistic(
            rule_matrix, labels, _select_penalty(rule_matrix, labels)
        )
        rule_weights = {
            " AND ".join(map(str, rules[i])): float(weights[i])
            for i in np.flatnonzero(weights)
        }
        return cls(intercept, rule_weights)

    def probability(self) -> Column:
        """Return the probability of label 1, computed from columns named after the training features."""
        terms = [
            f"{self.intercept!r}D",
            *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()),
        ]
        return 1 / (1 + exp(-expr(" + ".join(terms))))


def _select_penalty(rule_matrix: np.ndarray, labels: np.ndarray) -> float:
    """Select the strongest penalty whose loss on a 25% holdout set is within one standard error of the best."""
    holdout_mask = np.arange(len(labels)) % 4 == 0
    losses = []
    for penalty in PENALTIES:
        intercept, weights = fit_lasso_logistic(
            rule_matrix[:, ~holdout_mask], labels[~holdout_mask], penalty
        )
        log_odds = (
            intercept
            + weights[weights != 0] @ rule_matrix[weights != 0][:, holdout_mask]
        )
        losses.append(np.logaddexp(0, log_odds) - labels[holdout_mask] * log_odds)
    best_losses = min(losses, key=np.mean)
    loss_threshold = best_losses.mean() + best_losses.std() / math.sqrt(
        len(best_losses)
    )
    return next(
        penalty
        for penalty, loss in zip(PENALTIES, losses, strict=True)
        if loss.mean() <= loss_threshold
    )


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus `penalty` times the L1 norm of the weights.

    `rule_matrix` has one boolean row per rule. Rules are added to a working set while their absolute gradient
    exceeds the penalty. Once no rule outside the set does, its solution is optimal for the full problem.
    """
    weights = np.zeros(len(rule_matrix))
    working_set = np.zeros(0, int)
    intercept = 0.0
    while True:
        design_matrix = np.column_stack(
            [np.ones(len(labels), bool), rule_matrix[working_set].T]
        )
        solution = _proximal_descent(
            design_matrix, labels, np.append(intercept, weights[working_set]), penalty
        )
        intercept, weights[working_set] = float(solution[0]), solution[1:]
        errors = (_sigmoid(design_matrix @ solution) - labels) / len(labels)
        kkt_violations = (
            np.array([abs(errors @ rule_mask) for rule_mask in rule_matrix]) - penalty
        )
        kkt_violations[working_set] = 0
        top_indices = np.argsort(-kkt_violations, stable=True)[:_WORKING_SET_INCREMENT]
        new_indices = top_indices[kkt_violations[top_indices] > _GRADIENT_TOLERANCE]
        if not len(new_indices):
            return intercept, weights
        working_set = np.append(working_set, new_indices)


def _proximal_descent(
    design_matrix: np.ndarray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Run accelerated proximal gradient descent on the distinct design rows. The first weight is not penalised."""
    _, unique_indices, inverse_indices = np.unique(
        np.packbits(design_matrix, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    unique_rows = design_matrix[unique_indices].astype(float)
    row_freqs = np.bincount(inverse_indices) / len(labels)
    positive_freqs = np.bincount(inverse_indices, labels) / len(labels)
    step_size = 4 / np.linalg.eigvalsh(unique_rows.T * row_freqs @ unique_rows)[-1]
    shrinkage = step_size * penalty * (np.arange(len(initial_weights)) > 0)
    current = initial_weights
    lookahead = initial_weights
    momentum_steps = 0
    while True:
        gradient_update = (
            lookahead
            - step_size
            * (row_freqs * _sigmoid(unique_rows @ lookahead) - positive_freqs)
            @ unique_rows
        )
        updated = np.sign(gradient_update) * np.maximum(
            np.abs(gradient_update) - shrinkage, 0
        )
        if np.abs(updated - lookahead).max() <= step_size * _GRADIENT_TOLERANCE:
            return updated
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum_steps + 1
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)


def _generate_candidate_rules(
    sample: Sample, labels: np.ndarray, trees: int, depth: int, rng: np.random.Generator
) -> Iterator[Rule]:
    """Yield the path to each non-root node of boosted regression trees, each fitted on subsampled rows and features."""
    residuals = labels - labels.mean()
    for _ in range(trees):
        subsample_mask = rng.random(len(labels)) < max(0.5, 100 / len(labels))
        feature_names = rng.permutation(sorted(sample))[
            : math.ceil(len(sample) / 2)
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            row_indices = np.flatnonzero(node_mask & subsample_mask)
            node_sample = {name: sample[name][row_indices] for name in feature_names}
            split = (
                _find_best_split(node_sample, residuals[row_indices])
                if len(path) < depth
                else None
            )
            if not split:
                residuals[node_mask] -= _LEARNING_RATE * residuals[row_indices].mean()
                continue
            for above in (False, True):
                condition = Condition(split[0], above, split[1])
                nodes.append(((*path, condition), node_mask & condition.holds(sample)))
                yield tuple(sorted(nodes[-1][0]))


def _find_best_split(sample: Sample, residuals: np.ndarray) -> tuple[str, float] | None:
    """Find the feature and threshold that most reduce squared error. Thresholds are midpoints of adjacent values."""
    best_split, best_gain = None, 1e-9
    left_counts = np.arange(1, len(residuals))
    right_counts = len(residuals) - left_counts
    for name, values in sample.items():
        order = values.argsort(stable=True)
        is_valid = (np.diff(values[order]) > 0) & (
            np.minimum(left_counts, right_counts) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
            * (1 / left_counts + 1 / right_counts)
        )
        if gains.max(initial=0) > best_gain:
            split_index = gains.argmax()
            best_split = (
                name,
                float(values[order[split_index : split_index + 2]].mean()),
            )
            best_gain = gains[split_index]
    return best_split


def _evaluate_rule(rule: Rule, sample: Sample) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(sample) for condition in rule])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
