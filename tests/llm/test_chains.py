"""Test the forward-backward recursions against brute-force enumeration of state paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.chains import forward_backward, log_likelihoods


def test_posteriors_and_likelihoods_match_brute_force():
    rng = np.random.default_rng(0)
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((4, 3))
    offsets = lengths_to_offsets([3, 0, 5, 1, 5, 2])
    symbols = rng.integers(4, size=offsets[-1])

    posteriors = np.zeros((len(symbols), 3))
    transition_counts = np.zeros((3, 3))
    log_weights = []
    for start, end in pairwise(offsets):
        path_weights = {
            path: initial[list(path[:1])].prod()
            * emissions[symbols[start:end], list(path)].prod()
            * np.prod([transitions[step] for step in pairwise(path)])
            for path in product(range(3), repeat=end - start)
        }
        log_weights.append(np.log(total := sum(path_weights.values())))
        for path, weight in path_weights.items():
            posteriors[list(range(start, end)), list(path)] += weight / total
            for step in pairwise(path):
                transition_counts[step] += weight / total

    actual = forward_backward(initial, transitions, emissions, symbols, offsets)
    assert actual.states == pytest.approx(
        posteriors
    ) and actual.transitions == pytest.approx(transition_counts)
    assert actual.log_weight == pytest.approx(sum(log_weights))
    assert log_likelihoods(
        initial, transitions, emissions, symbols, offsets
    ) == pytest.approx(log_weights)


def test_long_sequence_does_not_underflow():
    uniform = np.full((2, 2), 0.5)
    symbols = np.zeros(20_000, int)
    (actual,) = log_likelihoods(
        uniform[0], uniform, uniform, symbols, lengths_to_offsets([20_000])
    )
    assert actual == pytest.approx(20_000 * np.log(0.5))
