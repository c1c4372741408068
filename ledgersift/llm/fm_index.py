"""An FM-index over word sequences with vectorized backward search.

The Burrows-Wheeler transform and each suffix's owner id are stored in wavelet trees; the text and
suffix array are discarded. Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend the
match to the left, and where that fails, shorten it on the right to the enclosing LCP interval.
"""

import numpy as np

from ledgersift.llm.arrays import lengths_to_offsets, segment_ids, run_offsets


class WaveletTree:
    """A wavelet matrix (Claude and Navarro) of non-negative integers, one bit vector per level.

    Each 64-bit entry packs 32 bits of a level into its low half and the count of preceding set
    bits into its high half.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=1)).bit_length())):
            is_one = (values >> bit & 1).astype(bool)
            padded = np.pad(is_one, (0, 32 - len(is_one) % 32))
            bits = np.packbits(padded, bitorder="little").view("<u4")
            block_ranks = lengths_to_offsets(np.bitwise_count(bits))
            self._levels.append(
                (bit, block_ranks[:-1] << 32 | bits, len(values) - block_ranks[-1])
            )
            values = np.concatenate([values[~is_one], values[is_one]])
        alphabet = np.arange(1 << len(self._levels))
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before the corresponding position."""
        return self._descend(values, positions) - self._leaf_starts[values]

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range ``[bounds[0], bounds[1])``."""
        min_values = np.zeros_like(bounds[0])
        for _, entries, n_zeros in self._levels:
            ones = _rank1(entries, bounds)
            zeros = bounds - ones
            has_no_zero = zeros[0] == zeros[1]
            min_values = min_values << 1 | has_no_zero
            bounds = np.where(has_no_zero, n_zeros + ones, zeros)
        return min_values

    def _descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, entries, n_zeros in self._levels:
            ones = _rank1(entries, positions)
            positions = np.where(values & 1 << bit, n_zeros + ones, positions - ones)
        return positions


class FmIndex:
    """An index of sequences of codes below ``n_codes``, each with a non-negative owner id."""

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        owner_ids: np.ndarray,
        n_codes: int,
    ):
        # End each sequence with a unique sentinel so matches cannot cross sequence boundaries.
        text = np.insert(
            codes.astype(np.int64), offsets[1:], n_codes + np.arange(len(owner_ids))
        )
        suffixes, self._lcp = _build_suffix_array(text)
        text = np.minimum(text, n_codes)
        self._transform = WaveletTree(text[suffixes - 1])
        self._code_starts = lengths_to_offsets(np.bincount(text, minlength=n_codes))
        self._holders = WaveletTree(
            np.repeat(owner_ids, np.diff(offsets) + 1)[suffixes]
        )
        ends = len(text) - _previous_smaller(self._lcp[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._lcp), ends])

    def matching_statistics(
        self, codes: np.ndarray, offsets: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, considering
        only indexed sequences whose owner id is below that query's limit."""
        statistics = np.zeros(len(codes), np.int64)
        starts, positions, lengths = (
            offsets[:-1],
            offsets[1:] - 1,
            np.zeros(len(owner_limits), np.int64),
        )
        bounds = self._enclosing[:, lengths].astype(np.int64)
        while (is_active := positions >= starts).any():
            starts, positions, lengths, owner_limits, bounds = (
                state[..., is_active]
                for state in (starts, positions, lengths, owner_limits, bounds)
            )
            query_codes = codes[positions]
            extended = self._code_starts[query_codes] + self._transform.rank(
                query_codes, bounds
            )
            is_match = (extended[0] < extended[1]) & (
                self._holders.minimum(extended) < owner_limits
            )
            should_advance = is_match | (lengths == 0)
            boundary = np.where(self._lcp[bounds[0]] >= self._lcp[bounds[1]], *bounds)
            bounds = np.where(is_match, extended, self._enclosing[:, boundary])
            statistics[positions] = lengths = np.where(
                is_match, lengths + 1, self._lcp[boundary]
            )
            positions = positions - should_advance
        return statistics


def _rank1(entries: np.ndarray, positions: np.ndarray) -> np.ndarray:
    entry = entries.take(positions >> 5)
    return (entry >> 32) + np.bitwise_count(entry & ~(-1 << (positions & 31)))


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array with a trailing 0."""
    levels = [text.astype(np.int32)]
    suffixes = np.argsort(text)
    while True:
        ranks = levels[-1].astype(np.int64)
        keys = (ranks << 32 | np.roll(ranks, -(1 << len(levels) - 1)))[suffixes]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        group_offsets = run_offsets(keys[order])
        if len(group_offsets) > len(text):
            break
        levels.append(np.empty_like(levels[0]))
        levels[-1][suffixes] = segment_ids(group_offsets)

    lcp = np.zeros(len(text) + 1, np.int32)
    prefix_lengths = lcp[1:-1]
    for level, ranks in reversed(list(enumerate(levels))):
        prefix_lengths[
            ranks[suffixes[:-1] + prefix_lengths]
            == ranks[suffixes[1:] + prefix_lengths]
        ] += (1 << level)
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. Zeros map to index 0."""
    nearest = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
