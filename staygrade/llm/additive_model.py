"""A generalised additive model with pairwise interactions, for labels between 0 and 1.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions". Each term is a
lookup table over the bins of one or two features. Cyclic boosting updates each term with a shallow
tree, with one split per feature, fitted to the histogram of the current gradients.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# Main effects use up to 256 bins; pairwise interactions use a 16x16 grid.
_BINS, _PAIR_BINS = 256, 16
_FOLDS, _PATIENCE = 4, 10
_LEAF_L2_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Log-odds are ``intercept`` plus one lookup per term; ``edges`` are the feature bin edges."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        return _sigmoid(self.intercept + _sum_term_scores(self.tables, bins))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    *,
    pairs: int = 8,
    learning_rate: float = 0.1,
    max_cycles: int = 200,
) -> AdditiveModel:
    """Fit all main effects, then the ``pairs`` interactions that best explain the residuals.

    Each stage is boosted once per fold, with early stopping on that fold's validation loss, and the
    tables are averaged. With no training rows, every predicted probability is 0.5.
    """
    edges = [_bin_edges(column) for column in features.T]
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(labels) < _FOLDS:
        return AdditiveModel(intercept, edges, {})
    bins = _bin_features(features, edges)
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS

    def fit_fold(
        terms: Sequence[Term], fold: int, base_tables: dict
    ) -> dict[Term, np.ndarray]:
        logits = intercept + _sum_term_scores(base_tables, bins)
        new_tables = _boost(
            terms, bins, labels, logits, folds == fold, learning_rate, max_cycles
        )
        return base_tables | new_tables

    def average_tables(fits: Sequence[dict]) -> dict[Term, np.ndarray]:
        return {term: np.mean([fit[term] for fit in fits], axis=0) for term in fits[0]}

    main_effects = [(feature,) for feature in range(len(edges))]
    fits = [fit_fold(main_effects, fold, {}) for fold in range(_FOLDS)]
    probs = _sigmoid(intercept + _sum_term_scores(average_tables(fits), bins))
    top_pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -_fit_best_tree(
            pair, _cell_indices(pair, bins), labels, probs
        )[0],
    )[:pairs]
    fits = [fit_fold(top_pairs, fold, fit) for fold, fit in enumerate(fits)]
    return AdditiveModel(intercept, edges, average_tables(fits))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile and equal-width edges, so splits can also fall inside gaps in the data."""
    values = values if len(values) else np.zeros(1)
    quantiles = np.quantile(values, np.linspace(0, 1, _BINS * 3 // 4 + 1)[1:-1])
    uniform_edges = np.linspace(values.min(), values.max(), _BINS // 4 + 2)[1:-1]
    return np.sort(np.append(quantiles, uniform_edges))


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, features.T)]
    )


def _term_shape(term: Term) -> tuple[int, ...]:
    return (_BINS,) if len(term) == 1 else (_PAIR_BINS, _PAIR_BINS)


def _cell_indices(term: Term, bins: np.ndarray) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    shape = _term_shape(term)
    return np.ravel_multi_index(bins[list(term)] // (_BINS // shape[0]), shape)


def _sum_term_scores(tables: dict[Term, np.ndarray], bins: np.ndarray) -> np.ndarray:
    scores = (table.take(_cell_indices(term, bins)) for term, table in tables.items())
    return sum(scores, np.zeros(bins.shape[1]))


def _fit_best_tree(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the best tree's gain and lookup table, breaking ties with the middle split."""
    shape = _term_shape(term)
    grad_hess = (labels - probs, probs * (1 - probs))
    histogram = np.stack(
        [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in grad_hess]
    )
    # Compute per-leaf gradient and Hessian sums for every candidate combination of splits.
    leaves = [histogram]
    for axis in range(1, len(shape) + 1):
        left_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for left in left_sums
            for child in (left, left.take([-1], axis) - left)
        ]
    leaf_values = [
        gradient / (hessian + _LEAF_L2_PENALTY) for gradient, hessian in leaves
    ]
    gains = sum(value * leaf[0] for value, leaf in zip(leaf_values, leaves))
    best_indices = np.flatnonzero(gains >= gains.max() - 1e-12)
    splits = np.unravel_index(best_indices[len(best_indices) // 2], shape)

    table = np.empty(shape)
    regions = product(*((slice(split + 1), slice(split + 1, None)) for split in splits))
    for region, value in zip(regions, leaf_values):
        table[region] = value[splits]
    return float(gains[splits]), table


def _boost(
    terms: Sequence[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    validation_mask: np.ndarray,
    learning_rate: float,
    max_cycles: int,
) -> dict[Term, np.ndarray]:
    """Boost from ``logits`` and return the tables of the cycle with the lowest validation loss."""
    order = np.argsort(validation_mask, kind="stable")
    n_train = np.sum(~validation_mask)
    labels, logits = labels[order], logits[order]
    cells = {term: _cell_indices(term, bins)[order] for term in terms}

    def validation_loss() -> float:
        return np.mean(
            np.logaddexp(0, logits[n_train:]) - labels[n_train:] * logits[n_train:]
        )

    tables = {term: np.zeros(_term_shape(term)) for term in terms}
    best_tables = dict(tables)
    best_loss = validation_loss()
    best_cycle = 0
    for cycle in range(1, max_cycles + 1):
        for term in terms:
            probs = _sigmoid(logits[:n_train])
            _, tree = _fit_best_tree(
                term, cells[term][:n_train], labels[:n_train], probs
            )
            tables[term] = tables[term] + learning_rate * tree
            logits += (learning_rate * tree).take(cells[term])
        if (loss := validation_loss()) < best_loss - 1e-5:
            best_tables = dict(tables)
            best_loss = loss
            best_cycle = cycle
        elif cycle - best_cycle >= _PATIENCE:
            break
    return best_tables
