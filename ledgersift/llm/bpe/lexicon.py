"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the ids determined by the input so far. Emitting ids as early
as possible lets words with equivalent suffixes share states. The arcs are stored in one Arrow
file, which is memory-mapped and shared by all workers on a host.
"""

from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix
from typing import Self

import numpy as np
import pyarrow as pa

from ledgersift.llm.arrays import (
    list_array,
    flatten_list_array,
    lengths_to_offsets,
    unpack_segments,
)

_WORD_END_LABEL = 256
_N_LABELS = 257

_TokenIds = tuple[int, ...]


def compile_lexicon(words: pa.Array, token_ids: pa.Array) -> bytes:
    """Build and serialize a transducer mapping distinct, short ``words`` to their ``token_ids``."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: Sequence[tuple[_TokenIds, _TokenIds]], depth: int
    ) -> tuple[int, _TokenIds]:
        """Return the state reached after ``depth`` labels and the entries' common output prefix."""
        if len(entries[0][0]) == depth:
            return 0, entries[0][1]
        branches = [
            (label, *build_state(list(group), depth + 1))
            for label, group in groupby(entries, lambda entry: entry[0][depth])
        ]
        prefix = commonprefix([output for _, _, output in branches]) if depth else ()
        arcs = tuple(
            (label, target, output[len(prefix) :]) for label, target, output in branches
        )
        return states.setdefault(arcs, len(states)), prefix

    labels = ((*word.encode(), _WORD_END_LABEL) for word in words.to_pylist())
    if entries := sorted(zip(labels, map(tuple, token_ids.to_pylist()), strict=True)):
        build_state(entries, 0)

    # States are numbered in post-order, so the last arc belongs to the start state.
    rows = [
        {"key": state * _N_LABELS + label, "target": target, "output": output}
        for arcs, state in states.items()
        for label, target, output in arcs
    ]
    schema = pa.schema(
        {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.RecordBatch.from_pylist(rows, schema))
    return sink.getvalue().to_pybytes()


class Lexicon:
    """A zero-copy reader for a compiled transducer."""

    def __init__(self, source: pa.NativeFile):
        arcs = pa.ipc.open_file(source).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]
        self.n_states = int(self._keys[-1]) // _N_LABELS + 1 if len(arcs) else 0

    @classmethod
    def open(cls, path: str) -> Self:
        """Memory-map a file containing the output of ``compile_lexicon``."""
        return cls(pa.memory_map(path))

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up ``words``, returning a mask of the accepted words and their token id lists."""
        data, offsets = unpack_segments(words, "u1")
        labels = np.insert(data.astype(np.int16), offsets[1:], _WORD_END_LABEL)
        lengths = np.diff(offsets) + 1
        paths = np.zeros(len(labels), np.int64)
        is_accepted = np.zeros(len(words), bool)

        active_words = np.arange(len(words) if self.n_states else 0)
        positions = lengths_to_offsets(lengths)[active_words]
        states = np.full(len(active_words), self.n_states - 1)
        while len(active_words):
            keys = states * _N_LABELS + labels[positions]
            paths[positions] = arcs = np.minimum(
                self._keys.searchsorted(keys), len(self._keys) - 1
            )
            has_arc = self._keys[arcs] == keys
            is_last = labels[positions] == _WORD_END_LABEL
            is_accepted[active_words[has_arc & is_last]] = True
            is_active = has_arc & ~is_last
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        token_ids, arc_offsets = flatten_list_array(
            self._outputs.take(paths[np.repeat(is_accepted, lengths)])
        )
        return is_accepted, list_array(
            token_ids, arc_offsets[lengths_to_offsets(lengths[is_accepted])]
        )
