"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003


class Tile(NamedTuple):
    """A span of tokens that matches between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common span of unmarked tokens.

    Tiles never overlap and may appear in any order. Ties are broken by the earliest position in
    the pattern, then in the text. The longest match length is found by binary search and every
    scan is linear, so repetitive sequences cost no more than others.
    """
    pattern_tokens = _Tokens(pattern)
    text_tokens = _Tokens(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_match and any(
        _find_matches(pattern_tokens, text_tokens, min_match)
    ):
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            if any(_find_matches(pattern_tokens, text_tokens, mid)):
                length = mid
            else:
                max_length = mid - 1
        for tile in _find_matches(pattern_tokens, text_tokens, length):
            pattern_tokens.mark(tile.pattern_start, length)
            text_tokens.mark(tile.text_start, length)
            tiles.append(tile)
        max_length = length - 1
    return tiles


class _Tokens:
    def __init__(self, tokens: Sequence[int]):
        self._values = list(tokens)
        self._is_marked = bytearray(len(tokens))

    def run(self, start: int, length: int) -> list[int]:
        return self._values[start : start + length]

    def mark(self, start: int, length: int) -> None:
        self._is_marked[start : start + length] = b"\1" * length

    def is_free(self, start: int, length: int) -> bool:
        """Check that a span is unmarked. No tile is shorter, so testing its endpoints suffices."""
        return not (self._is_marked[start] or self._is_marked[start + length - 1])

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the start index and rolling hash of every unmarked span of ``length`` tokens."""
        base_power = pow(_BASE, length, _MODULUS)
        rolling_hash = 0
        n_unmarked = 0
        for index, token in enumerate(self._values):
            if self._is_marked[index]:
                rolling_hash = n_unmarked = 0
                continue
            n_unmarked += 1
            outgoing_term = (
                self._values[index - length] * base_power if n_unmarked > length else 0
            )
            rolling_hash = (rolling_hash * _BASE + token - outgoing_term) % _MODULUS
            if n_unmarked >= length:
                yield index - length + 1, rolling_hash


def _find_matches(pattern: _Tokens, text: _Tokens, length: int) -> Iterator[Tile]:
    """Yield the first unmarked match in the text for each unmarked span of the pattern."""
    starts_by_hash = defaultdict(deque)
    for start, rolling_hash in text.windows(length):
        starts_by_hash[rolling_hash].append(start)
    for start, rolling_hash in pattern.windows(length):
        candidates = (
            starts_by_hash.get(rolling_hash, ())
            if pattern.is_free(start, length)
            else ()
        )
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        for text_start in candidates:
            is_equal = pattern.run(start, length) == text.run(text_start, length)
            if is_equal and text.is_free(text_start, length):
                yield Tile(start, text_start, length)
                break
