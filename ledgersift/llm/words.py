"""Tokenized texts, dictionary-encoded so that each distinct word is processed once per batch."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ledgersift.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    unpack_segments,
)

_NGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class TokenizedTexts:
    """Encoded texts. Text ``i`` has ``vocabulary`` indices ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.Array) -> Self:
        """Build from one list of tokens per text, dropping empty strings."""
        offsets = lengths_to_offsets(
            pc.list_value_length(token_lists).fill_null(0).to_numpy()
        )
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        if not is_nonempty.all():
            tokens = tokens.filter(is_nonempty)
            offsets = lengths_to_offsets(is_nonempty)[offsets]
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def replaced(self, subtokens: Self) -> Self:
        """Replace each word with its subtokens; ``subtokens`` has one text per vocabulary entry."""
        counts = subtokens.lengths[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[self.codes], counts)]
        return type(self)(
            subtokens.vocabulary, codes, lengths_to_offsets(counts)[self.offsets]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, raw), np.uint64, len(raw))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the per-string offsets."""
    text = unpack_segments(strings, "u1")[0].tobytes().decode()
    lengths = pc.utf8_length(strings).fill_null(0).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), lengths_to_offsets(lengths)


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of ``size`` consecutive values."""
    count = max(len(values) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(size):
        hashes *= _NGRAM_HASH_MULTIPLIER
        hashes += values[shift : shift + count]
    return mix64(hashes)


def ngram_starts(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of n-grams that fit within a segment, and per-segment offsets."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
