"""PII detection over full texts using overlapping windows, and redaction of the detected spans."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ledgersift.llm.arrays import lengths_to_offsets, run_offsets
from ledgersift.llm.pii.network import Tagger, encode_code_points
from ledgersift.llm.pii.patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    is_card_number,
    is_ip_address,
    find_pattern_spans,
)
from ledgersift.llm.tasks import text_column, with_computed_columns
from ledgersift.llm.words import code_points

# Each window labels its core. The margins on either side overlap adjacent cores and add context.
CORE_CHARS, MARGIN_CHARS = 256, 16

_WINDOW_BATCH_SIZE = 1024

# Minimal format checks that a predicted span must pass to be reported.
_PLAUSIBILITY_CHECKS = {
    "email": re.compile(r"\w ?(@|[\[(]at[\])]) ?\w.*(\.|dot).*\w").search,
    "ip": lambda value: is_ip_address(value) and value.count(".") == 3,
    "card": is_card_number,
    "phone": lambda value: 9 <= len(extract_digits(value)) <= 15,
    "secret": re.compile(r"(?=\D*\d)(?=[^A-Za-z]*[A-Za-z])[!-~]{14,}").fullmatch,
}


class _SpanFragment(NamedTuple):
    """A run of one tag in one window; ``evidence`` is its score minus the non-PII tag's score."""

    row: int
    start: int
    end: int
    kind: str
    evidence: float


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` array column with fields ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points and end-exclusive. Spans are sorted in ``PII_KINDS`` order, then by
    start. All pattern matches are kept, and tagger spans are added if they overlap none of them. A
    null or empty text has no spans.
    """
    schema = (
        "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return with_computed_columns(
        docs, text_column(), lambda texts: [_find_all_spans(tagger, texts)], schema
    )


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. A null text stays null.
    """
    return with_computed_columns(
        docs, docs["text"].cast("string"), partial(_redact, tagger), "text string"
    )


def predict_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    """Predict the spans in each text using only the tagger.

    Windows are decoded independently, then adjacent or overlapping fragments are merged into one
    span. The span gets the highest-scoring kind whose plausibility check it passes.
    """
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    row = text = None
    for fragments in _group_adjacent_fragments(
        sorted(_predict_window_fragments(tagger, texts))
    ):
        if fragments[0].row != row:
            row, text = fragments[0].row, texts[fragments[0].row].as_py()
        start, end, kind_scores = (
            fragments[0].start,
            max(fragment.end for fragment in fragments),
            Counter(),
        )
        for fragment in fragments:
            kind_scores[fragment.kind] += fragment.evidence
        kinds = [
            kind
            for kind, _ in kind_scores.most_common()
            if _PLAUSIBILITY_CHECKS[kind](text[start:end])
        ]
        if kinds:
            spans[row].append(Span(kinds[0], start, end))
    return spans


def _predict_window_fragments(
    tagger: Tagger, texts: pa.Array
) -> Iterator[_SpanFragment]:
    """Yield tagged runs that overlap their window's core. Windows never cross text boundaries."""
    points, offsets = code_points(texts)
    lengths = np.diff(offsets)
    width = CORE_CHARS + 2 * MARGIN_CHARS
    n_windows = -(-lengths // CORE_CHARS)
    rows = np.repeat(np.arange(len(texts)), n_windows)
    window_starts = (
        np.arange(len(rows)) - lengths_to_offsets(n_windows)[rows]
    ) * CORE_CHARS - MARGIN_CHARS
    views = sliding_window_view(np.pad(encode_code_points(points), width), width)
    steps = np.arange(width)

    for batch in np.array_split(
        np.arange(len(rows)), len(rows) // _WINDOW_BATCH_SIZE + 1
    ):
        batch_rows = rows[batch]
        batch_starts = window_starts[batch]
        is_text = (steps >= -batch_starts[:, None]) & (
            steps < (lengths[batch_rows] - batch_starts)[:, None]
        )
        char_ids = views[offsets[batch_rows] + batch_starts + width] * is_text
        scores = tagger.scores(np.ascontiguousarray(char_ids.T))
        tags = tagger.best_tags(scores).T * is_text
        for window in np.flatnonzero(tags.any(axis=1)).tolist():
            run_bounds = run_offsets(tags[window]).tolist()
            window_start = int(batch_starts[window])
            for start, end in pairwise(run_bounds):
                tag = tags[window, start]
                if tag and end > MARGIN_CHARS and start < width - MARGIN_CHARS:
                    tag_scores = scores[start:end, :, window].sum(axis=0).tolist()
                    location = (
                        int(batch_rows[window]),
                        start + window_start,
                        end + window_start,
                    )
                    yield _SpanFragment(
                        *location, PII_KINDS[tag - 1], tag_scores[tag] - tag_scores[0]
                    )


def _group_adjacent_fragments(
    fragments: list[_SpanFragment],
) -> Iterator[list[_SpanFragment]]:
    group, group_end = [], (-1, 0)
    for fragment in fragments:
        if group and (fragment.row, fragment.start) > group_end:
            yield group
            group = []
        group.append(fragment)
        group_end = max(group_end, (fragment.row, fragment.end))
    if group:
        yield group


def _find_all_spans(
    tagger: Tagger, texts: pa.Array
) -> list[list[tuple[str, int, int, bool]]]:
    spans_per_text = []
    for matched, predicted in zip(
        find_pattern_spans(texts), predict_spans(tagger, texts), strict=True
    ):
        covered = {pos for span in matched for pos in range(span.start, span.end)}
        non_overlapping = [
            span
            for span in predicted
            if covered.isdisjoint(range(span.start, span.end))
        ]
        spans = [(*span, True) for span in matched] + [
            (*span, False) for span in non_overlapping
        ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        )
    return spans_per_text


def _redact(tagger: Tagger, texts: pa.Array) -> list[pa.Array]:
    spans_per_text = _find_all_spans(tagger, texts.fill_null(""))
    redacted = []
    has_spans = pa.array(map(bool, spans_per_text), pa.bool_())
    for text, spans in zip(
        texts.filter(has_spans).to_pylist(), filter(None, spans_per_text), strict=True
    ):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join(parts) + text[cursor:])
    return [pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))]
