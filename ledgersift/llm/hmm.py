"""A hidden Markov language model, trained by Baum-Welch on a whole corpus (Rabiner, 1989).

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Each state
emits a symbol: the end token, a frequent word, or a class of rarer words hashed by prefix and
suffix. Word probabilities within a class use add-one smoothing, with one pseudo-count reserved for
unseen words. This keeps the matrices small enough to broadcast, while the full word counts, which
grow with the corpus, remain a DataFrame that is joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    pack_segments,
    segment_sums,
    split_segments,
    unpack_segments,
)
from ledgersift.llm.chains import forward_backward, log_likelihoods
from ledgersift.llm.tasks import (
    CHUNK_BYTES,
    map_chunks,
    map_partitions,
    text_column,
    with_computed_columns,
)
from ledgersift.llm.vocabulary import most_frequent_words, word_counts
from ledgersift.llm.words import TokenizedTexts
from ledgersift.sources.scratch import checkpoint, checkpoint_and_release

# Training splits long texts into sequences of at most this length; scoring never splits them.
SEQUENCE_TOKENS = 512

_END, _N_CLASSES, _N_OWN_SYMBOLS = 0, 2048, 4096
_N_SYMBOLS = 1 + _N_CLASSES + _N_OWN_SYMBOLS
_PSEUDO_COUNT = 0.05


class HmmParameters(NamedTuple):
    """Initial, transition and emission probabilities. Emissions are indexed by (symbol, state)."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class MarkovModel:
    """A fitted model. ``counts`` has every training word and ``head`` the most frequent ones.

    ``masses`` holds the sum of add-one smoothed word counts for each symbol. ``history`` is the
    log-likelihood of the training symbols before each iteration.
    """

    chain: HmmParameters
    counts: DataFrame
    head: pa.Table
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int
    history: list[float]


def train_markov_model(
    docs: DataFrame, n_states: int = 8, n_iterations: int = 5, head_words: int = 150_000
) -> MarkovModel:
    """Fit a model on ``docs``, including duplicates. A null text contributes only an end token.

    Counts for the ``head_words`` most frequent words are broadcast so that most tokens skip the
    join. An empty corpus yields a uniform distribution over symbols.
    """
    counts = checkpoint_and_release(word_counts(docs, _tokenize))
    head = most_frequent_words(counts, max(head_words, _N_OWN_SYMBOLS))
    top_words = head["word"][:_N_OWN_SYMBOLS].to_pylist()
    sc = docs.sparkSession.sparkContext

    def encode_batch(texts: pa.RecordBatch) -> list:
        words = _tokenize(texts["text"])
        return [
            _pack_sequences(
                words, _head_indices(words.vocabulary, pa.array(top_words, pa.string()))
            )
        ]

    def assign_symbols(words: pa.Array) -> list:
        return [
            _words_to_symbols(
                words, _head_indices(words, pa.array(top_words, pa.string()))
            )
        ]

    sequences = checkpoint(
        map_chunks(docs.select(text_column()), encode_batch, "symbols binary")
    )
    by_symbol = with_computed_columns(
        counts, F.col("word"), assign_symbols, "symbol int"
    ).groupBy("symbol")
    symbol_counts = _to_dense_matrix(
        by_symbol.agg(F.sum("count"), F.count("*")), _N_SYMBOLS
    )
    n_texts = docs.count()
    symbol_counts[_END] = n_texts, n_texts > 0
    smoothed_counts = symbol_counts.sum(axis=1)
    smoothed_counts[1 : 1 + _N_CLASSES] += 1

    chain = _init_parameters(smoothed_counts, n_states)
    history = []
    schema = ", ".join(
        ["place int", *(f"state_{state} double" for state in range(n_states))]
    )
    for _ in range(n_iterations):
        chain_bc = sc.broadcast(chain)
        partition_counts = map_partitions(
            sequences,
            lambda chunks: _e_step(chain_bc.value, chunks),
            schema,
            CHUNK_BYTES // 4,
        )
        total_counts = partition_counts.groupBy("place").sum(
            *partition_counts.columns[1:]
        )
        expected_counts = _to_dense_matrix(total_counts, _N_SYMBOLS + n_states + 2)
        chain = _m_step(expected_counts[:-1] + _PSEUDO_COUNT)
        history.append(float(expected_counts[-1, 0]))
    n_tokens, n_distinct = map(int, symbol_counts.sum(axis=0))
    smoothed_counts = np.maximum(smoothed_counts, 1)
    return MarkovModel(
        chain, counts, head, smoothed_counts, n_texts, n_tokens, n_distinct, history
    )


def score_documents(docs: DataFrame, model: MarkovModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the exact log10 probability of the whole text, and ``base_score`` is the same under
    an add-one unigram model with the same counts. ``n_known`` is the number of tokens seen in
    training. A null or empty text is scored as a single end token.
    """
    head_bc = docs.sparkSession.sparkContext.broadcast(model.head)
    n_end_tokens = model.n_texts
    word_level_params = model.chain._replace(
        emissions=model.chain.emissions / model.masses[:, None]
    )
    encoded = with_computed_columns(
        docs.select("doc_id", "text"),
        text_column(),
        lambda texts: _encode(head_bc.value, n_end_tokens, texts),
        "symbols binary, n_tokens long, n_common long, common_logs double, rare array<string>",
    )
    encoded = checkpoint(
        encoded.drop("text").withColumn("row", F.monotonically_increasing_id())
    )
    rare_word_stats = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.expr("sum(log10(count + 1)) AS rare_logs"))
    )
    scored = with_computed_columns(
        encoded.drop("rare"),
        F.col("symbols"),
        partial(_log10_likelihoods, word_level_params),
        "path_logs double",
        8 * CHUNK_BYTES,
    )
    log_count_sum = F.expr("common_logs + coalesce(rare_logs, 0)")
    log_unigram_total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_common + coalesce(n_rare, 0) AS n_known"),
        (log_count_sum - F.col("n_tokens") * log_unigram_total).alias("base_score"),
        (log_count_sum + F.col("path_logs")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts))


def _head_indices(words: pa.Array, head: pa.Array) -> np.ndarray:
    """Return each word's index in ``head`` (the most frequent words), or -1 if absent."""
    return pc.index_in(words, head).fill_null(-1).to_numpy()


def _words_to_symbols(words: pa.Array, head_indices: np.ndarray) -> np.ndarray:
    data, offsets = unpack_segments(words, "u1")
    starts, ends = offsets[:-1], offsets[1:]
    affix_keys = data[starts].astype(np.int64)
    for suffix_offset in (1, 2, 3):
        affix_keys = affix_keys << 8 | data[np.maximum(ends - suffix_offset, starts)]
    classes = 1 + (mix64(affix_keys) % _N_CLASSES).astype(np.int64)
    has_own_symbol = (head_indices >= 0) & (head_indices < _N_OWN_SYMBOLS)
    return np.where(has_own_symbol, 1 + _N_CLASSES + head_indices, classes).astype(
        np.int16
    )


def _pack_sequences(words: TokenizedTexts, head_indices: np.ndarray) -> pa.Array:
    symbols = np.insert(
        _words_to_symbols(words.vocabulary, head_indices)[words.codes],
        words.offsets[1:],
        _END,
    )
    return pack_segments(symbols, lengths_to_offsets(words.lengths + 1))


def _encode(head: pa.Table, n_end_tokens: int, texts: pa.Array) -> list:
    """Return each text's symbols, token count, statistics from ``head``, and words not in it."""
    words = _tokenize(texts)
    head_indices = _head_indices(words.vocabulary, head["word"])
    log_counts = np.append(np.log10(head["count"].to_numpy() + 1), 0)[head_indices]
    is_rare = (head_indices < 0)[words.codes]
    rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
    return [
        _pack_sequences(words, head_indices),
        words.lengths + 1,
        words.lengths - np.diff(rare_offsets) + (n_end_tokens > 0),
        segment_sums(log_counts[words.codes], words.offsets)
        + np.log10(n_end_tokens + 1),
        list_array(words.vocabulary.take(words.codes[is_rare]), rare_offsets),
    ]


def _log10_likelihoods(chain: HmmParameters, sequences: pa.Array) -> list[np.ndarray]:
    return [log_likelihoods(*chain, *unpack_segments(sequences, "i2")) / np.log(10)]


def _init_parameters(smoothed_counts: np.ndarray, n_states: int) -> HmmParameters:
    """Initialize with high self-transition probabilities and randomly perturbed word frequencies.

    From this starting point, the states quickly converge to topics.
    """
    noise = np.random.default_rng(0).lognormal(
        sigma=0.3, size=(len(smoothed_counts), n_states)
    )
    emissions = (smoothed_counts[:, None] + 1) * noise
    transitions = 0.99 * np.eye(n_states) + 0.01 / n_states
    return HmmParameters(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _e_step(chain: HmmParameters, chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield a partition's expected emission, transition and initial counts, one column per state.

    An extra final row holds the log-likelihood.
    """
    n_states = len(chain.initial)
    counts = np.zeros((_N_SYMBOLS + n_states + 2, n_states))
    for chunk in chunks:
        symbols, offsets = unpack_segments(chunk["symbols"], "i2")
        symbols = symbols.astype(np.int64)
        offsets = split_segments(offsets, SEQUENCE_TOKENS)
        expectations = forward_backward(*chain, symbols, offsets)
        for state, posteriors in enumerate(expectations.states.T):
            counts[:_N_SYMBOLS, state] += np.bincount(symbols, posteriors, _N_SYMBOLS)
        counts[_N_SYMBOLS:-2] += expectations.transitions
        counts[-2] += expectations.states[offsets[:-1]].sum(axis=0)
        counts[-1, 0] += expectations.log_weight
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield [nonzero_rows, *counts[nonzero_rows].T]


def _m_step(counts: np.ndarray) -> HmmParameters:
    emissions = counts[:_N_SYMBOLS]
    transitions = counts[_N_SYMBOLS:-1]
    initial = counts[-1]
    return HmmParameters(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _to_dense_matrix(df: DataFrame, n_rows: int) -> np.ndarray:
    """Collect ``df`` into a dense matrix, using its first column as the row index."""
    row_indices, *columns = (column.to_numpy() for column in df.toArrow().columns)
    matrix = np.zeros((n_rows, len(columns)))
    matrix[row_indices] = np.stack(columns, axis=1)
    return matrix
