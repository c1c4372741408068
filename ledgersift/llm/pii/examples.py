"""Weakly labelled and synthetic training examples for an unlabelled corpus.

Pattern matches in corpus excerpts provide weak labels. So that the tagger generalizes beyond the
patterns, synthetic values in other formats are inserted into those excerpts, along with non-PII
numbers and codes as hard negatives. All values are randomly generated.
"""

import string
from collections.abc import Sequence
from random import Random

import pyarrow as pa

from ledgersift.llm.pii.patterns import Span, is_card_number, find_pattern_spans

Example = tuple[str, list[Span]]

# Templates by PII kind. Letters in braces are _RandomFields keys, and # is a random digit. In
# secrets, | separates the value from its prefix and suffix, which are not part of the span.
_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{n}@{w}#.{w}.{t}",
        "{w}_{w}@{w}-{w}.{t}",
        "{w} [at] {w} [dot] {t}",
        "{w}.{w}(at){w}.{t}",
        "{w}{n}[at]{w}[.]{t}",
    ),
    "ip": ("{b}.{b}.{b}.{b}", "{b}.{b}.{b}.{b}", "{b}[.]{b}[.]{b}[.]{b}"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### ### ###",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "secret": (
        "password=|{h}",
        "{w}={w}&key=|{h}",
        'token = "|{h}|"',
        "secret: |{k}",
        "api_key='|{k}|'",
        "|AKIA{u}",
    ),
    None: (
        "{n}",
        "####",
        "#####",
        "{n}.#",
        "{n},###",
        "{n},###,###",
        "${n}.##",
        "{n}%",
        "({n})",
        "[{n}]",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "##:##",
        "v#.{n}.#",
        "{W}",
        "{W}{W}!!",
        "{W}-{W} #.#",
        "{w}#",
        "{w}={n}",
        '"{w}"',
        "({w})",
        "{w}: {w}",
        "{w} at {w}",
        "www.{w}.{t}",
        "https://{w}.{t}/{w}/{n}",
    ),
}


class _RandomFields(dict):
    """A mapping that generates a new random value on each lookup of a template field."""

    def __init__(self, rng: Random):
        self._rng = rng

    def __missing__(self, field: str) -> str:
        if field == "t":
            return self._rng.choice(["com", "org", "net", "de", "fr", "es"])
        if field in "bn":
            return str(self._rng.randrange(256 if field == "b" else 100))
        alphabet, min_length, max_length = {
            "w": (string.ascii_lowercase, 3, 8),
            "W": (string.ascii_uppercase, 2, 9),
            "h": (string.digits + "abcdef", 16, 40),
            "k": (string.digits * 2 + string.ascii_letters, 16, 32),
            "u": (string.digits + string.ascii_uppercase, 16, 16),
        }[field]
        return "".join(
            self._rng.choices(alphabet, k=self._rng.randint(min_length, max_length))
        )


def generate_training_examples(
    excerpts: Sequence[str], n_synthetic: int, seed: int = 0
) -> list[Example]:
    """Return pattern-labelled excerpts plus ``n_synthetic`` synthetic examples."""
    examples = list(
        zip(excerpts, find_pattern_spans(pa.array(excerpts, pa.string())), strict=True)
    )
    # Exclude text with digits from the negatives, since it may contain PII the patterns missed.
    negatives = [
        text
        for text, spans in examples
        if not spans and not any(map(str.isdigit, text))
    ]
    words = " ".join(negatives).split()
    rng = Random(seed)
    synthetic = [_generate_synthetic_example(words, rng) for _ in range(n_synthetic)]
    return [
        *(example for example in examples if example[1]),
        *((text, []) for text in negatives),
        *synthetic,
    ]


def _generate_synthetic_example(words: list[str], rng: Random) -> Example:
    kind = rng.choice([*_TEMPLATES, None, None])
    value = _render_template(rng.choice(_TEMPLATES[kind]), rng)
    if kind == "card":
        value = next(
            filter(is_card_number, (value[:-1] + digit for digit in string.digits))
        )
    prefix, value, *suffix = value.split("|") if kind == "secret" else ("", value)
    before = _sample_context(words, rng) + rng.choice("     \n") + prefix
    after = "".join(suffix) + rng.choice(["", "", "", "", ".", ",", "!!", "***"])
    spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
    return f"{before}{value}{after} {_sample_context(words, rng)}", spans


def _render_template(template: str, rng: Random) -> str:
    with_digits = "".join(
        rng.choice(string.digits) if char == "#" else char for char in template
    )
    return with_digits.format_map(_RandomFields(rng))


def _sample_context(words: list[str], rng: Random) -> str:
    """Sample a few consecutive words from the corpus, or occasionally generate random ones."""
    length = rng.randrange(10)
    if len(words) < 100 or rng.random() < 0.2:
        return _render_template(" ".join(["{w}"] * length), rng)
    start = rng.randrange(len(words))
    return " ".join(words[start : start + length])
