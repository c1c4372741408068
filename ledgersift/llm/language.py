"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for each language is a sum over hashed features: its character n-grams, its
prefixes and suffixes, the word itself, and the set of languages whose common-word lexicon contains
it. Learned transition weights penalise language switches, and forward-backward computes each
word's posterior (Lafferty, McCallum and Pereira, 2001). Labels are per document, so training
splices spans from two documents into synthetic code-switched sequences.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from ledgersift.llm.chains import Expectations, forward_backward
from ledgersift.llm.sampling import sample_excerpt, hashed_fraction
from ledgersift.llm.tasks import CHUNK_BYTES, text_column, with_computed_columns
from ledgersift.llm.words import TokenizedTexts, code_points
from ledgersift.operators.lookup import lookup_join

UNDETERMINED = "und"
# Training rejects more labels than this, which bounds the size of the sample and broadcast model.
MAX_LANGUAGES = 256
# The first word of a text is weighted this much more than the middle one, and the last this much
# less, so that an evenly mixed text is classified as the language it starts in.
LEAD_WEIGHT = 0.3

# In scripts without spaces a whole sentence is a single token, so long tokens get several votes.
_LETTERS_PER_VOTE = 16
_SLOT_BITS = 17
_AFFIX_LENGTHS = (3, 4, 5)
_LEXICON_WORDS = 200
_LETTER_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEQUENCES_PER_STEP, _SEQUENCE_WORDS = 48, 24
_LEARNING_RATE, _TRANSITION_RATE = 0.05, 0.5


class _Features:
    """Hashed feature slots for a vocabulary: three n-grams per letter, plus word-level features."""

    def __init__(self, vocabulary: pa.Array):
        chars, offsets = code_points(pc.utf8_lower(vocabulary))
        is_letter = _is_letter_table()[chars]
        self.n_letters = np.diff(lengths_to_offsets(is_letter)[offsets])
        self._offsets = lengths_to_offsets(self.n_letters + 1)
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        size = self._offsets[-1]
        letters = np.full(size + max(_AFFIX_LENGTHS) + 1, ord(" "), np.uint32)
        letters[concat_ranges(starts + 1, self.n_letters)] = chars[is_letter]

        ngram, in_word = letters[:size] * _LETTER_HASH_MULTIPLIER, np.ones(size, bool)
        ngrams = [ngram]
        for shift in range(1, max(_AFFIX_LENGTHS) + 1):
            next_chars = letters[shift : shift + size] * in_word
            ngrams.append(
                ngram := ((ngram ^ ngram >> 15) + next_chars) * _LETTER_HASH_MULTIPLIER
            )
            in_word &= next_chars != ord(" ")
        self.identities = segment_sums(mix64(ngrams[-1]), self._offsets)
        prefixes = [ngrams[n][starts] for n in _AFFIX_LENGTHS]
        suffixes = [ngrams[n][np.maximum(ends - n, starts)] for n in _AFFIX_LENGTHS]
        self._by_letter = [ngram >> 32 - _SLOT_BITS for ngram in ngrams[:3]]
        self._by_word = [
            _hash_to_slots(values) for values in (*prefixes, *suffixes, self.identities)
        ]

    def add(self, values: np.ndarray) -> None:
        """Add a word-level feature, given one value per word."""
        self._by_word.append(_hash_to_slots(values))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's score per language. Words without letters score zero."""
        ngram_scores = sum(weights.take(slots, axis=0) for slots in self._by_letter)
        word_scores = sum(weights.take(slots, axis=0) for slots in self._by_word)
        return (segment_sums(ngram_scores, self._offsets) + word_scores) * (
            self.n_letters > 0
        )[:, None]

    def gradient(self, score_grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through ``scores``, returning active slots and their weight gradients."""
        word_ids = [segment_ids(self._offsets)] * len(self._by_letter)
        word_ids = np.concatenate(
            word_ids + [np.arange(len(score_grad))] * len(self._by_word)
        )
        slots = pa.array(
            np.concatenate(self._by_letter + self._by_word)
        ).dictionary_encode()
        language_grads = (score_grad * (self.n_letters > 0)[:, None]).T
        slot_grads = [
            np.bincount(slots.indices, grad[word_ids]) for grad in language_grads
        ]
        return slots.dictionary.to_numpy(), np.stack(slot_grads, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF.

    ``lexicon`` holds sorted word hashes, and ``lexicon_marks`` a hash of each word's language set.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_marks: np.ndarray

    def expectations(self, words: TokenizedTexts) -> tuple[_Features, Expectations]:
        """Return the vocabulary's features and the posteriors of all words."""
        features = _Features(words.vocabulary)
        indices = self.lexicon.searchsorted(features.identities) % len(self.lexicon)
        features.add(
            self.lexicon_marks[indices] * (self.lexicon[indices] == features.identities)
        )
        scores = features.scores(self.weights)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        initial = np.ones(len(self.languages), np.float32)
        transitions = np.exp(self.transitions)
        posteriors = forward_backward(
            initial, transitions, emissions, words.codes, words.offsets
        )
        return features, posteriors


def train_language_model(
    labelled: DataFrame,
    docs_per_language: int = 1000,
    excerpt_chars: int = 600,
    n_steps: int = 200,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns.

    Samples up to ``docs_per_language`` texts per language and takes one excerpt from each. Rows
    without a language or without letters are ignored, and duplicates count once. If no rows
    remain, the model has no languages.
    """
    labelled = labelled.select(F.col("lang").cast("string"), "text")
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    )
    sample = (
        lookup_join(labelled, labelled.groupBy("lang").count(), ["lang"])
        .filter(hashed_fraction(text_column()) * F.col("count") < 2 * docs_per_language)
        .select("lang", sample_excerpt(excerpt_chars))
        .distinct()
        .withColumn("place", row_number)
        .filter((F.col("place") <= docs_per_language) & F.col("text").rlike(r"\p{L}"))
        .orderBy("lang", "place")
        .limit(MAX_LANGUAGES * docs_per_language + 1)
        .toArrow()
    )
    labels = sample["lang"].combine_chunks().dictionary_encode()
    if len(labels.dictionary) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    words = TokenizedTexts.split(sample["text"].combine_chunks())
    return _fit(
        words, labels.indices.to_numpy(), labels.dictionary.to_pylist(), n_steps
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to every row, based only on its text.

    ``lang_pred`` is the language with the largest expected share of words, with ties broken
    alphabetically, and ``score`` is that share. ``lang_spans`` lists runs of words with the same
    most likely language, as zero-based, end-exclusive word indices. A text without letters, or any
    text if the model has no languages, gets ``und``, a score of 0 and no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    spans_type = "array<struct<lang: string, start: long, end: long>>"
    return with_computed_columns(
        docs,
        text_column(),
        lambda texts: _identify_batch(broadcast_model.value, texts),
        f"lang_pred string, score double, lang_spans {spans_type}",
        chunk_bytes=6 * CHUNK_BYTES // max(len(model.languages), 4),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``.

    If ``wanted`` is given, the predicted language must also be in it. A model with no languages
    only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(text_column().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_wanted = F.col("lang_pred").isin(model.languages if wanted is None else wanted)
    return predictions.filter(is_wanted & (F.col("score") >= min_score)).select("row.*")


@cache
def _is_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(0x110000, dtype="<u4").view("<U1"))


def _hash_to_slots(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 64 - _SLOT_BITS).astype(np.uint32)


def _build_lexicon(
    words: TokenizedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes of each language's most frequent words and their language-set hashes."""
    word_hashes = _Features(words.vocabulary).identities
    word_labels = labels[segment_ids(words.offsets)]
    labels_by_hash: dict[int, tuple[int, ...]] = {}
    for label in np.unique(labels).tolist():
        hashes, counts = np.unique(
            word_hashes[words.codes[word_labels == label]], return_counts=True
        )
        for word_hash in hashes[
            np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        ].tolist():
            labels_by_hash[word_hash] = (*labels_by_hash.get(word_hash, ()), label)
    lexicon = sorted(labels_by_hash)
    label_set_hashes = [hash(labels_by_hash[word_hash]) for word_hash in lexicon]
    return np.array(lexicon, np.uint64), np.array(label_set_hashes, np.int64)


def _splice_excerpts(
    words: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Sample a mini-batch of training sequences and their per-word labels.

    Each sequence switches from one excerpt to another at most once, at a random word.
    """
    label_offsets = run_offsets(labels)
    label_pairs = rng.integers(len(label_offsets) - 1, size=(2, _SEQUENCES_PER_STEP, 1))
    first, second = rng.integers(
        label_offsets[label_pairs], label_offsets[label_pairs + 1]
    )
    steps = np.arange(_SEQUENCE_WORDS)
    text_ids = np.where(
        steps < rng.integers(1, 2 * _SEQUENCE_WORDS, first.shape), first, second
    )
    positions = (rng.integers(1 << 30, size=first.shape) + steps) % words.lengths[
        text_ids
    ]
    vocab_ids, codes = np.unique_inverse(
        words.codes[words.offsets[text_ids] + positions].ravel()
    )
    offsets = np.arange(0, len(codes) + 1, _SEQUENCE_WORDS)
    return (
        TokenizedTexts(words.vocabulary.take(vocab_ids), codes, offsets),
        labels[text_ids],
    )


def _fit(
    words: TokenizedTexts, labels: np.ndarray, languages: list[str], n_steps: int
) -> LanguageModel:
    """Maximise the conditional likelihood with AdaGrad, taking more steps for more languages."""
    n_languages = len(languages)
    rng = np.random.default_rng(0)
    weights, transitions = (
        np.zeros((n_rows, n_languages), np.float32)
        for n_rows in (1 << _SLOT_BITS, n_languages)
    )
    model = LanguageModel(
        languages, weights, transitions, *_build_lexicon(words, labels)
    )
    weight_sq_grads = np.ones_like(weights)
    transition_sq_grads = np.ones_like(transitions)
    for _ in range(n_steps * -(-n_languages // 4)):
        batch, targets = _splice_excerpts(words, labels, rng)
        features, posteriors = model.expectations(batch)
        score_grad = np.zeros((len(batch.vocabulary), n_languages))
        np.add.at(
            score_grad,
            batch.codes,
            np.eye(n_languages)[targets.ravel()] - posteriors.states,
        )
        slots, gradient = features.gradient(score_grad)
        weight_sq_grads[slots] += gradient**2
        weights[slots] += _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[slots])

        gradient = -posteriors.transitions
        np.add.at(gradient, (targets[:, :-1], targets[:, 1:]), 1)
        transition_sq_grads += gradient**2
        transitions += _TRANSITION_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def _identify_batch(model: LanguageModel, texts: pa.Array) -> list:
    if not model.languages:
        return [[value] * len(texts) for value in (UNDETERMINED, 0.0, [])]
    words = TokenizedTexts.split(texts)
    label_names = pa.array([*model.languages, UNDETERMINED])
    features, posteriors = model.expectations(words)
    text_ids = segment_ids(words.offsets)
    position_weights = 1 + LEAD_WEIGHT * (
        1 - 2 * concat_ranges(0, words.lengths) / words.lengths[text_ids]
    )
    weights = (
        position_weights * np.ceil(features.n_letters / _LETTERS_PER_VOTE)[words.codes]
    )
    votes = segment_sums(posteriors.states * weights[:, None], words.offsets)
    total_votes = votes.sum(axis=1)
    has_letters = total_votes > 0
    text_labels = np.where(has_letters, votes.argmax(axis=1), len(model.languages))

    word_labels = posteriors.states.argmax(axis=1)
    span_offsets = run_offsets(word_labels, text_ids)
    keep_span = has_letters[text_ids[span_offsets[:-1]]]
    starts = span_offsets[:-1][keep_span]
    ends = span_offsets[1:][keep_span]
    text_starts = words.offsets[text_ids[starts]]
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            starts - text_starts,
            ends - text_starts,
        ],
        ["lang", "start", "end"],
    )
    score = votes.max(axis=1) / np.where(has_letters, total_votes, 1)
    return [
        label_names.take(text_labels),
        score,
        list_array(spans, starts.searchsorted(words.offsets)),
    ]
