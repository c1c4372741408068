"""Training the PII tagger on a bounded sample of labelled spans."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.llm.pii.examples import Example, generate_training_examples
from ledgersift.llm.pii.network import Tagger, encode_code_points
from ledgersift.llm.pii.patterns import PII_KINDS
from ledgersift.llm.sampling import sample_excerpt, hash_sample, hashed_fraction
from ledgersift.llm.tasks import text_column
from ledgersift.llm.words import code_points

_WINDOW_CHARS, _WINDOWS_PER_STEP = 64, 48
_LEARNING_RATE, _LONGEST_GRADIENT = 0.06, 200.0


def train_tagger_on_corpus(
    docs: DataFrame,
    n_excerpts: int = 2000,
    excerpt_chars: int = 200,
    n_synthetic: int = 8000,
) -> Tagger:
    """Train a tagger on weakly labelled excerpts from at most ``n_excerpts`` documents.

    If the corpus is empty, the tagger is trained on synthetic examples only.
    """
    candidates = docs.filter(
        hashed_fraction(text_column()) * docs.count() < 2 * n_excerpts
    )
    sample = hash_sample(
        candidates.select(sample_excerpt(excerpt_chars)).distinct(), n_excerpts
    )
    return train_tagger(
        generate_training_examples([row.text for row in sample.collect()], n_synthetic)
    )


def train_tagger(
    examples: Sequence[Example], n_hidden: int = 8, n_steps: int = 600
) -> Tagger:
    """Train with Adam on windows of labelled text. Tag 0 is non-PII; the rest are ``PII_KINDS``."""
    if not examples:
        raise ValueError("there are no examples to learn from")
    points, offsets = code_points(pa.array([f"{text}\n" for text, _ in examples]))
    char_ids = encode_code_points(points)
    tags = np.zeros(len(points), np.int64)
    centres = []
    for (text, spans), offset in zip(examples, offsets[:-1].tolist(), strict=True):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = PII_KINDS.index(kind) + 1
            centres.append(offset + (start + end) // 2)
        if not spans or len(text) > 4 * _WINDOW_CHARS:
            first_centre = min(len(text) // 2, 2 * _WINDOW_CHARS)
            centres.extend(
                range(offset + first_centre, offset + len(text) + 1, 4 * _WINDOW_CHARS)
            )

    rng = np.random.default_rng(0)
    centres = np.array(centres)
    tagger = Tagger.initial(n_hidden, len(PII_KINDS) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        left_context = rng.integers(
            _WINDOW_CHARS // 3, 2 * _WINDOW_CHARS // 3, _WINDOWS_PER_STEP
        )
        starts = rng.choice(centres, _WINDOWS_PER_STEP) - left_context
        positions = (starts + np.arange(_WINDOW_CHARS)[:, None]) % len(char_ids)
        _, grads = tagger.loss_and_gradient(char_ids[positions], tags[positions])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        learning_rate = _LEARNING_RATE * min(1, 2.02 - 2 * step / n_steps)
        learning_rate *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(
            tagger, grads, first_moments, second_moments, strict=True
        ):
            grad /= max(1, grad_norm / _LONGEST_GRADIENT)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return tagger
