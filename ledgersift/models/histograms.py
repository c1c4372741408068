"""Executor-side gradient boosting steps: feature binning and residual histogram aggregation."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa

BATCHES_PER_BLOCK = 5
BLOCK_SCHEMA = "signs binary, bins binary"

# One tuple per node, root first: (split feature, last bin that goes left, left child index, margin
# contribution). The right child directly follows the left one; a leaf's feature is -1.
BinnedTree = Sequence[tuple[int, int, int, float]]


def binned_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of (0/1 label, feature array) and pack them into blocks of one byte per value."""
    for block_batches in batched(batches, BATCHES_PER_BLOCK):
        labels, features = pa.Table.from_batches(block_batches).columns
        values = (
            features.combine_chunks().flatten().to_numpy().reshape(-1, len(thresholds))
        )
        bins = np.array(list(map(np.searchsorted, thresholds, values.T)), np.uint8)
        signs = (2 * labels.to_numpy() - 1).astype(np.int8)
        yield pa.record_batch({"signs": [signs.tobytes()], "bins": [bins.tobytes()]})


def residual_totals(
    finished: Sequence[BinnedTree],
    growing: BinnedTree,
    nodes: list[int],
    n_bins: int,
    block: Sequence[bytes],
) -> np.ndarray:
    """Compute the residual count, sum and sum of squares per node of ``growing``, feature and bin.

    The first tree fits labels encoded as -1 and 1. Later trees fit the negative log-loss gradient.
    """
    signs = np.frombuffer(block[0], np.int8).astype(float)
    bins = np.frombuffer(block[1], np.uint8).reshape(-1, len(signs))
    margins = np.zeros(len(signs))
    for tree in finished:
        margins += np.array([contribution for *_, contribution in tree]).take(
            _leaves(tree, bins)
        )
    with np.errstate(over="ignore"):
        residuals = 4 * signs / (1 + np.exp(2 * signs * margins)) if finished else signs

    node_offsets = _leaves(growing, bins).astype(np.intp) * n_bins
    residual_powers = (None, residuals, residuals * residuals)
    totals = np.empty((len(nodes), len(bins), n_bins, len(residual_powers)))
    for feature, feature_bins in enumerate(bins):
        flat_indices = node_offsets + feature_bins
        for power, weights in enumerate(residual_powers):
            sums = np.bincount(flat_indices, weights, len(growing) * n_bins)
            totals[:, feature, :, power] = sums.reshape(-1, n_bins)[nodes]
    return totals


def _leaves(tree: BinnedTree, bins: np.ndarray, node: int = 0) -> np.ndarray:
    """Return each row's leaf index. Byte arithmetic is several times faster than conditionals."""
    feature, last_bin, left, _ = tree[node]
    if feature < 0:
        return np.array([node], np.min_scalar_type(len(tree)))
    goes_left = bins[feature] <= last_bin
    return goes_left * _leaves(tree, bins, left) + ~goes_left * _leaves(
        tree, bins, left + 1
    )
