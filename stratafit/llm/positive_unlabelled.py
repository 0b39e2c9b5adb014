"""Linear classifiers for positive-unlabelled (PU) learning (Kiryo et al., NeurIPS 2017).

If a fraction ``prior`` of the unlabelled examples is positive, the risk on the unobserved negatives
is the risk of classifying all unlabelled examples as negative, minus ``prior`` times the risk of
classifying the positives as negative. A true risk is never negative. A negative estimate means the
classifier is overfitting its positives, so the step performs gradient ascent on that term instead.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

LEARNING_RATE = 0.3
MOMENTUM, SQUARES_MOMENTUM = 0.9, 0.99
# The failure probability of the confidence bound on the class prior.
PRIOR_CONFIDENCE_DELTA = 0.1
# With only the convex loss, a misspecified prior shifts the scores but barely affects their ranking.
RANKING_FIT_PARAMS = {"prior": 0.1, "steps": 150, "decay": 1e-4}


class Examples(NamedTuple):
    """A sparse matrix in COO format with one row per example and one column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def select(self, row_mask: np.ndarray) -> "Examples":
        """Return the examples selected by the mask, reindexed from 0."""
        entry_mask = row_mask[self.rows]
        shape = (int(row_mask.sum()), self.shape[1])
        rows = (np.cumsum(row_mask) - 1)[self.rows[entry_mask]]
        return Examples(rows, self.columns[entry_mask], self.values[entry_mask], shape)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the linear score of each example; the last weight is the intercept."""
        terms = self.values * weights[self.columns]
        return np.bincount(self.rows, terms, self.shape[0]) + weights[-1]

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the margins to the weights."""
        terms = self.values * margin_grads[self.rows]
        return np.append(
            np.bincount(self.columns, terms, self.shape[1]), margin_grads.sum()
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss of each margin for a positive label, and its derivative."""
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def sigmoid_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`logistic_loss`, but bounded, so that no single example can dominate."""
    losses = sigmoid(-margins)
    return losses, losses * (losses - 1)


def non_negative_risk(
    margins: np.ndarray, is_positive: np.ndarray, prior: float, loss_fn: LossFunction
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk estimate and the per-margin gradient for the update step."""
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    (positive_losses, positive_grads), (negative_losses, negative_grads) = loss_fn(
        margins
    ), loss_fn(-margins)
    negative_risk = negative_weights @ negative_losses
    margin_grads = positive_weights * positive_grads
    margin_grads -= np.copysign(1, negative_risk) * negative_weights * negative_grads
    return positive_weights @ positive_losses + max(negative_risk, 0), margin_grads


def fit_weights(
    examples: Examples,
    is_positive: np.ndarray,
    prior: float,
    steps: int = 300,
    decay: float = 1e-6,
    losses: Sequence[LossFunction] = (logistic_loss, sigmoid_loss),
) -> np.ndarray:
    """Minimise the risk with Adam, running ``steps`` per loss (by default convex, then bounded).

    Features can only be evidence for the positive class, so their weights are clipped at zero.
    """
    weights = np.append(np.zeros(examples.shape[1]), np.log(prior / (1 - prior)))
    for loss_fn in losses:
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, steps + 1):
            _, margin_grads = non_negative_risk(
                examples.margins(weights), is_positive, prior, loss_fn
            )
            gradient = examples.gradient(margin_grads) + decay * np.append(
                weights[:-1], 0
            )
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SQUARES_MOMENTUM) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - SQUARES_MOMENTUM**step)) + 1e-8
            step_size = LEARNING_RATE * (1 - step / steps) / (1 - MOMENTUM**step)
            weights -= step_size * first_moment / scale
            weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def estimate_prior(examples: Examples, is_positive: np.ndarray) -> float:
    """Estimate the class prior of the unlabelled data by best bin estimation (Garg et al., NeurIPS 2021).

    The fraction of unlabelled examples above any score threshold is at least ``prior`` times the
    fraction of positives above it, with equality if no negative scores that high. The estimate is
    the ratio of the two fractions at the threshold that minimises its upper confidence bound. Only
    the ranking of the scores matters. They come from two-fold cross-fitting: each fold is scored by
    a classifier trained on the other.
    """
    is_odd = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % 2 == 1
    )
    scores = np.zeros(len(is_positive))
    sizes = np.array([is_positive.sum(), (~is_positive).sum()])
    if sizes.min() < 2:
        return 1.0
    for train_mask in (is_odd, ~is_odd):
        train_examples = examples.select(train_mask)
        train_labels = is_positive[train_mask]
        weights = fit_weights(
            train_examples, train_labels, losses=[logistic_loss], **RANKING_FIT_PARAMS
        )
        scores[~train_mask] = examples.margins(weights)[~train_mask]
    thresholds = np.unique(scores[is_positive])
    positive_frac, unlabelled_frac = (
        1 - np.searchsorted(np.sort(group_scores), thresholds) / len(group_scores)
        for group_scores in (scores[is_positive], scores[~is_positive])
    )
    best_idx = np.argmin(
        (
            unlabelled_frac
            + np.sqrt(np.log(4 / PRIOR_CONFIDENCE_DELTA) / (2 * sizes)).sum()
        )
        / positive_frac
    )
    return float(
        max(unlabelled_frac[best_idx], 0.5 / sizes[1]) / positive_frac[best_idx]
    )
