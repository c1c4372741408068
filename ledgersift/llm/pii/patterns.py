"""Regex detection of PII in standard formats. Span offsets are in code points and end-exclusive."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone", "secret")


class Span(NamedTuple):
    """A character range that contains one of the ``PII_KINDS``."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in the value, in order."""
    return [int(character) for character in value if "0" <= character <= "9"]


def is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    doubled = (2 * digit % 10 + digit // 5 for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_ip_address(value: str) -> bool:
    """Return whether the value contains exactly four numbers, each at most 255."""
    octets = [octet.lstrip("0") for octet in re.findall("[0-9]+", value)]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


class _PatternSpec(NamedTuple):
    pattern: str
    is_valid: Callable[[str], bool]
    # A failed match would fail everywhere in this run, so skipping it keeps the search linear.
    dead_end: str = "(?!)"


_PATTERN_SPECS = {
    "email": _PatternSpec(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        r"[A-Za-z0-9._%+-]+",
    ),
    "ip": _PatternSpec(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", is_ip_address, "[0-9]+"),
    "card": _PatternSpec(r"[0-9](?:[ -]?[0-9])+", is_card_number),
    "phone": _PatternSpec(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(extract_digits(value)) <= 15
    ),
}


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's valid leftmost non-overlapping matches, ordered by kind and then start."""
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, spec in _PATTERN_SPECS.items():
        regex = re.compile(f"({spec.pattern})|{spec.dead_end}")
        for row in np.flatnonzero(pc.match_substring_regex(texts, spec.pattern)):
            spans[row] += [
                Span(kind, *match.span())
                for match in regex.finditer(texts[row].as_py())
                if match.lastindex and spec.is_valid(match[0])
            ]
    return spans
