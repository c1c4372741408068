"""Scaled forward and forward-backward algorithms, vectorized over batches of sequences.

Sequences are sorted longest first and processed in lockstep, so each time step takes a few array
operations on the active sequences. Weights are probabilities for a hidden Markov model and
exponentiated scores for a conditional random field; all must be positive.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgersift.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


class Expectations(NamedTuple):
    """State posteriors for each position, plus the expected transition counts and the log of the
    total path weight, both summed over all sequences."""

    states: np.ndarray
    transitions: np.ndarray
    log_weight: float


def forward_backward(
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> Expectations:
    """Compute posteriors for sequences of ``symbols``, which index the rows of ``emissions``."""
    length_order, batch_sizes = _sort_sequences_by_length(offsets)
    step_offsets = lengths_to_offsets(batch_sizes)
    order = offsets[length_order][concat_ranges(0, batch_sizes)] + segment_ids(
        step_offsets
    )
    weights = emissions.take(symbols[order], axis=0)
    alpha = np.empty_like(weights)
    scales = np.empty((len(weights), 1), weights.dtype)
    ones = np.ones((len(initial), 1), weights.dtype)
    spans = list(pairwise(step_offsets.tolist()))

    predicted = initial[None, :]
    for start, end in spans:
        current = np.multiply(
            predicted[: end - start], weights[start:end], out=alpha[start:end]
        )
        current /= current.dot(ones, out=scales[start:end])
        predicted = current.dot(transitions)

    weights /= scales
    pair_weights = np.zeros_like(transitions)
    for (start, end), (prev_start, _) in pairwise(reversed(spans)):
        step_weights = weights[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        pair_weights += alpha[prev_slice].T.dot(step_weights)
        beta = step_weights.dot(transitions.T)
        weights[prev_slice] *= beta
        alpha[prev_slice] *= beta

    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    posteriors = alpha.take(inverse_order, axis=0, out=weights, mode="clip")
    return Expectations(
        posteriors,
        pair_weights * transitions,
        float(np.log(scales).sum(dtype=np.float64)),
    )


def log_likelihoods(
    initial: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
    symbols: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the natural log of each sequence's total weight, storing only the current step."""
    length_order, batch_sizes = _sort_sequences_by_length(offsets)
    starts = offsets[length_order]
    log_weights = np.zeros(len(length_order))
    ones = np.ones(len(initial))
    predicted = initial[None, :]
    for step, batch_size in enumerate(batch_sizes.tolist()):
        current = predicted[:batch_size] * emissions.take(
            symbols[starts[:batch_size] + step], axis=0
        )
        scale = current.dot(ones)
        log_weights[:batch_size] += np.log(scale)
        predicted = current.dot(transitions) / scale[:, None]
    return log_weights[np.argsort(length_order)]


def _sort_sequences_by_length(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sequence indices, longest first, and the number of active sequences at each step."""
    lengths = np.diff(offsets)
    return (
        np.argsort(-lengths, kind="stable"),
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )
