"""Pre-tokenization, merging and decoding for byte-level BPE with an end-of-word suffix."""

import heapq
import json
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from ledgersift.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    unpack_segments,
)
from ledgersift.llm.words import TokenizedTexts

# Words up to this many bytes are merged in a vectorized batch; longer words each use a heap.
MAX_BATCHED_WORD_LENGTH = 64

# Preprocessing that the tokenizer file must specify. It ensures words never span whitespace.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_WORD_OR_NEWLINE = regex.compile(_WORD_PATTERN + r"|\n")
_TOMBSTONE = -1


class Merges:
    """Vocabulary and merge rules of a lowercasing ``tokenizers`` BPE with an end-of-word suffix."""

    def __init__(self, spec: dict):
        _require_word_end_bpe(spec)
        model = spec["model"]
        vocab = model["vocab"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        remapped_chars = (chr(0x100 + offset) for offset in range(256))
        alphabet = [
            chr(byte) if byte in _PRINTABLE_BYTES else next(remapped_chars)
            for byte in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet])
        self._last_ids = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in alphabet]
        )
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] * len(self.tokens) + vocab[right] for left, right in rules]
        )
        self._merged_ids = np.array([vocab[left + right] for left, right in rules])

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a tokenizer file from the driver's local filesystem."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split ``texts`` into normalized words, treating each special token as a separate word."""
        whitespace_tokens = TokenizedTexts.split(texts)
        return whitespace_tokens.replaced(self.words_in(whitespace_tokens.vocabulary))

    def words_in(self, strings: pa.Array) -> TokenizedTexts:
        """Like ``split``, but for strings that contain no ASCII whitespace.

        Latin letters are stable across Unicode versions, so they are split in one regex pass. Other
        scripts need the Unicode tables of the tokenizer's own normalizer and pre-tokenizer.
        """
        fallback_pattern = "|".join(
            [r"[^\x00-\x{24F}]", *(rf"\Q{token}\E" for token in self.special_ids)]
        )
        needs_fallback = pc.match_substring_regex(strings, fallback_pattern)
        latin = pc.if_else(needs_fallback, "", strings).to_numpy(zero_copy_only=False)
        matches = pa.array(
            _WORD_OR_NEWLINE.findall("\n".join(["", *latin, ""]).lower()), pa.string()
        )
        is_separator = pc.equal(matches, "\n")
        word_lists = list_array(
            pc.if_else(is_separator, "", matches), np.flatnonzero(is_separator)
        )
        if len(fallback_indices := np.flatnonzero(needs_fallback)):
            fallback_lists = pa.array(
                self._unusual_words(strings.take(fallback_indices).to_pylist()),
                word_lists.type,
            )
            order = np.arange(len(word_lists))
            order[fallback_indices] = len(word_lists) + np.arange(len(fallback_indices))
            word_lists = pa.concat_arrays([word_lists, fallback_lists]).take(order)
        return TokenizedTexts.of_lists(word_lists)

    def merge(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, merging the lowest-ranked pair first (leftmost on ties)."""
        data, offsets = unpack_segments(words, "u1")
        lengths = np.diff(offsets)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        is_short = lengths <= MAX_BATCHED_WORD_LENGTH
        self._merge_side_by_side(ids, offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            ids[word_slice] = self._merge_by_heap(ids[word_slice].tolist())
        for token, token_id in self.special_ids.items():
            for word_index in np.flatnonzero(pc.equal(words, token)):
                ids[offsets[word_index] : offsets[word_index + 1]] = _TOMBSTONE
                ids[offsets[word_index]] = token_id
        keep_mask = ids != _TOMBSTONE
        return list_array(
            ids[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence into space-separated tokens, skipping unknown ids."""
        is_token = np.append(
            self.tokens.is_valid().to_numpy(zero_copy_only=False), False
        )
        is_known = is_token.take(ids, mode="clip")
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        return pc.binary_join(list_array(self.tokens.take(ids), offsets), " ")

    def _unusual_words(self, strings: list[str]) -> list[list[str]]:
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True)
        special_pattern = regex.compile(
            r"(\L<tokens>)", tokens=list(self.special_ids) or ["\n"]
        )

        def pre_tokenize(part: str) -> list[str]:
            if part in self.special_ids:
                return [part]
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            ]

        return [
            [
                word
                for part in special_pattern.split(string)
                for word in pre_tokenize(part)
            ]
            for string in strings
        ]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of rules if no rule applies."""
        return self._pairs.get_indexer(left * len(self.tokens) + right) % (
            len(self._pairs) + 1
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge a batch of words in place, applying one merge per unfinished word on each pass."""
        no_merge_rank = len(self._pairs)
        positions = concat_ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        ranks = self._ranks(ids[positions], ids[np.roll(positions, -1)])
        while len(lengths):
            ranks[offsets[1:] - 1] = no_merge_rank
            best = np.minimum.reduceat(
                (ranks << 32) + np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < no_merge_rank
            merge_indices = best[can_merge] & 0xFFFFFFFF
            ids[positions[merge_indices]] = merged = self._merged_ids[
                ranks[merge_indices]
            ]
            # Pairs that cross a word boundary are masked out on the next pass.
            ranks[merge_indices] = self._ranks(
                merged, ids[positions.take(merge_indices + 2, mode="clip")]
            )
            ranks[merge_indices - 1] = self._ranks(
                ids[positions[merge_indices - 1]], merged
            )
            ids[positions[merge_indices + 1]] = _TOMBSTONE
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair, len(self.tokens)): rank
            for rank, pair in enumerate(self._pairs)
        }

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one long word in O(n log n) using a heap and a linked list with two sentinels."""
        ids = [_TOMBSTONE, *ids, _TOMBSTONE]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get((ids[pos], ids[next_pos[pos]]))

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), _TOMBSTONE
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return ids[1:-1]


def _require_word_end_bpe(spec: dict) -> None:
    model = spec["model"]
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(map(model.get, model_options))
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a lower-casing byte-level BPE with word ends"
        )
