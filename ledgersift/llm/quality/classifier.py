"""Logistic regression on sets of hashed features, with Platt calibration."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from ledgersift.llm.arrays import segment_ids, segment_sums, unpack_segments
from ledgersift.llm.quality.views import N_FEATURE_SLOTS

# Minimum G-statistic against the label for a feature to be selected. About one feature in a
# thousand reaches it by chance (p = 0.001).
MIN_FEATURE_SCORE = 10.8


class Classifier(NamedTuple):
    """A linear model with a weight per selected feature slot and an intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, features: pa.Array, labels: np.ndarray, max_features: int) -> Self:
        """Fit to 0/1 labels using up to ``max_features`` of the most informative features."""
        slots, offsets = unpack_segments(features, "<i4")
        selected_slots = _select_top_features(
            slots, np.repeat(labels == 1, np.diff(offsets)), labels, max_features
        )
        slot_to_column = np.full(N_FEATURE_SLOTS, -1, np.int32)
        slot_to_column[selected_slots] = np.arange(len(selected_slots))
        selected_idx = np.flatnonzero(slot_to_column[slots] >= 0)
        inputs = np.zeros((len(labels), len(selected_slots)), np.float32)
        inputs[
            segment_ids(offsets)[selected_idx], slot_to_column[slots[selected_idx]]
        ] = 1
        weights = fit_logistic_regression(
            inputs, labels, np.zeros(len(selected_slots) + 1), penalty=0.3
        )
        return cls(selected_slots, weights[:-1], weights[-1])

    def log_odds(self, features: pa.Array) -> np.ndarray:
        """Return the log-odds of the positive class for each feature set."""
        slot_weights = np.zeros(N_FEATURE_SLOTS)
        slot_weights[self.slots] = self.weights
        slots, offsets = unpack_segments(features, "<i4")
        return segment_sums(slot_weights[slots], offsets) + self.intercept

    def calibrated(self, features: pa.Array, labels: np.ndarray) -> Self:
        """Return a copy with Platt scaling fitted on held-out rows; unchanged if there are none."""
        slope, shift = fit_logistic_regression(
            self.log_odds(features)[:, None], labels, np.array([1, 0])
        )
        return self._replace(
            weights=slope * self.weights, intercept=slope * self.intercept + shift
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with the logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit weights (intercept last) by damped Newton steps, L2-regularized towards ``prior``."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])

    def loss(weights: np.ndarray) -> float:
        margins = (1 - 2 * labels) * (inputs @ weights)
        return (
            np.logaddexp(0, margins).sum()
            + penalty * np.square(weights - prior).sum() / 2
        )

    weights = prior.astype(float)
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - labels) + penalty * (weights - prior)
        scaled = inputs * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(prior)), gradient
        )
        if step @ gradient < 1e-3:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _select_top_features(
    slots: np.ndarray, is_positive: np.ndarray, labels: np.ndarray, max_features: int
) -> np.ndarray:
    doc_freq = np.bincount(slots, minlength=N_FEATURE_SLOTS)
    active_slots = np.flatnonzero(doc_freq)
    doc_freq = doc_freq[active_slots]
    n_positive = np.bincount(slots[is_positive], minlength=N_FEATURE_SLOTS)[
        active_slots
    ]

    def log_likelihood(n_ones: np.ndarray, n_total: np.ndarray) -> np.ndarray:
        pos_term, neg_term, total_term = (
            n * np.log(np.maximum(n, 1)) for n in (n_ones, n_total - n_ones, n_total)
        )
        return pos_term + neg_term - total_term

    split_loglik = log_likelihood(n_positive, doc_freq) + log_likelihood(
        labels.sum() - n_positive, len(labels) - doc_freq
    )
    g_statistic = 2 * (split_loglik - log_likelihood(labels.sum(), len(labels)))
    top_idx = np.argsort(-g_statistic, kind="stable")[:max_features]
    return active_slots[top_idx[g_statistic[top_idx] >= MIN_FEATURE_SCORE]]
