"""Remove substrings that already occur in an earlier document, using an FM-index per shard.

Matching every document against every shard would take quadratic time, so windows are partitioned
by content. A window's anchor is the trigram that starts at its longest word; identical windows have
the same anchor, and adjacent windows usually do too.

1. Anchors that occur in two or more documents are assigned to the shard of the earliest one. A
   duplicated passage is therefore routed in one piece to the same shard as its original.
2. Each shard indexes the distinct spans it receives, queries the index with all of them, and
   reports the intervals whose matching statistics reach the window length.
3. An anchor too frequent for one shard is salted across many. Windows that find no match there are
   regrouped into far fewer shards each round, until one shard has seen the earliest occurrence.

Hashes are used only for routing. Every removal is based on an exact match of the words.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.arrays import (
    list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from ledgersift.llm.fm_index import FmIndex
from ledgersift.llm.tasks import (
    map_chunks,
    map_groups,
    text_column,
    with_computed_columns,
)
from ledgersift.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    ngram_starts,
    hash_strings,
)
from ledgersift.operators.lookup import skew_join_by_counts
from ledgersift.sources.scratch import checkpoint, checkpoint_and_release

_ANCHOR_WORDS = 3
_ANCHORS_PER_SHARD = 48
_WINDOWS_PER_SPAN = 256

# A span of words that occurs in a row at each of ``starts``. It belongs to bucket ``salt`` of a
# shard salted into ``n_salts`` buckets; ``n_salts = 0`` marks a confirmed duplicate.
_SPAN_SCHEMA = (
    "doc_id long, variant long, text string, n_words long, shard long, salt long, n_salts long,"
    " starts array<long>"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``window_words`` is the minimum match length in words. A shard receives about ``fan_in``
    occurrences of an anchor, which bounds its size and does not affect the result."""

    window_words: int = 13
    fan_in: int = 512

    def __post_init__(self):
        if self.window_words < _ANCHOR_WORDS or self.fan_in < 2:
            raise ValueError(
                f"window_words must be at least {_ANCHOR_WORDS}, fan_in at least 2"
            )


def find_duplicate_intervals(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return the word ranges ``[start, end)`` that also occur in a document with a smaller ``doc_id``.

    Ranges may overlap. ``variant``, a hash of the text, distinguishes rows with the same id.
    """
    texts = _select_texts(docs).filter("doc_id IS NOT NULL")
    routed = texts.join(_route_anchors_to_shards(texts, repeats), "doc_id")
    pending = map_chunks(routed, partial(_split_into_spans, repeats), _SPAN_SCHEMA)
    round_results = []
    while not round_results or not pending.isEmpty():
        salted = pending.withColumn("shard", F.xxhash64("shard", "salt"))
        results = map_groups(
            salted, "shard", partial(_search_shard, repeats), _SPAN_SCHEMA
        )
        round_results.append(checkpoint_and_release(results))
        pending = round_results[-1].filter("n_salts > 0")
    return (
        reduce(DataFrame.union, round_results)
        .filter("n_salts = 0")
        .withColumn("start", F.explode("starts"))
        .selectExpr("doc_id", "variant", "start", "start + n_words AS end")
    )


def remove_duplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for every input row.

    Text is split on ASCII whitespace, and the remaining words are joined by a single space. A word
    is removed if it lies in a window that also occurs in a document with a smaller id. Repeats
    within a document are therefore kept, rows with the same id are not deduplicated against each
    other, and rows with a null id are excluded from matching. Null text yields an empty string.
    """
    intervals = (
        find_duplicate_intervals(docs, repeats)
        .groupBy("doc_id", "variant")
        .agg(F.collect_set(F.struct("start", "end")).alias("found"))
        .selectExpr("doc_id", "variant", "found.start AS starts", "found.end AS ends")
    )
    with_intervals = _select_texts(docs).join(intervals, ["doc_id", "variant"], "left")
    return map_chunks(
        with_intervals,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    text_hash = F.xxhash64(text_column()).alias("variant")
    return docs.select(F.col("doc_id").cast("long"), text_hash, text_column())


def _route_anchors_to_shards(
    texts: DataFrame, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return the shared ``anchors`` of each ``doc_id``, with their ``shards`` and ``salt_counts``."""
    extract_anchors = partial(_list_anchors, repeats)
    doc_anchors = with_computed_columns(
        texts, F.col("text"), extract_anchors, "anchors array<long>"
    )
    doc_anchors = checkpoint(doc_anchors.select("doc_id", "anchors"))
    occurrences = doc_anchors.select(
        "doc_id", F.posexplode("anchors").alias("place", "anchor")
    )
    # Round up to a power of two so that adjacent anchors in a passage are salted the same way.
    n_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.count("*") / repeats.fan_in)))).cast(
        "long"
    )
    section = F.min(F.expr(f"place DIV {_ANCHORS_PER_SHARD}"))
    shared_anchors = checkpoint_and_release(
        occurrences.groupBy("anchor")
        .agg(
            F.xxhash64(F.min("doc_id"), section, n_salts).alias("shard"),
            n_salts.alias("n_salts"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    return checkpoint_and_release(
        skew_join_by_counts(
            occurrences,
            shared_anchors,
            ["anchor"],
            F.col("n_salts") * repeats.fan_in / 2,
        )
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("anchor", "shard", "n_salts")).alias("routes"))
        .select("doc_id", "routes.anchor", "routes.shard", "routes.n_salts")
        .toDF("doc_id", "anchors", "shards", "salt_counts")
    )


def _find_anchor_runs(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and anchor hash of each run of windows anchored at the same word."""
    hashes = hash_strings(words.vocabulary)
    length_ranks = 255 - np.minimum(pc.binary_length(words.vocabulary).to_numpy(), 255)
    priorities = (length_ranks.astype(np.uint64) << 24 | hashes >> 40) << 32
    minimizers = priorities[words.codes] | np.arange(len(words.codes), dtype=np.uint64)
    width = 1
    n_candidates = window_size - _ANCHOR_WORDS + 1
    while step := min(width, n_candidates - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    window_starts, _ = ngram_starts(words.offsets, window_size)
    anchor_positions = minimizers[window_starts].astype(np.uint32)
    runs = run_offsets(anchor_positions)
    anchors = ngram_hashes(hashes[words.codes], _ANCHOR_WORDS)[
        anchor_positions[runs[:-1]]
    ]
    return window_starts[runs[:-1]], np.diff(runs), anchors.view(np.int64)


def _list_anchors(repeats: SubstringDedupConfig, texts: pa.Array) -> list[pa.Array]:
    words = TokenizedTexts.split(texts)
    starts, _, anchors = _find_anchor_runs(words, repeats.window_words)
    return [list_array(anchors, starts.searchsorted(words.offsets))]


def _split_into_spans(
    repeats: SubstringDedupConfig, docs: pa.RecordBatch
) -> list[pa.Array]:
    """Split documents into spans of consecutive windows routed to the same shard and salt."""
    words = TokenizedTexts.split(docs["text"])
    starts, n_windows, anchors = _find_anchor_runs(words, repeats.window_words)
    row_ids = words.offsets.searchsorted(starts, side="right") - 1
    shared_anchors, shards, salt_counts = (
        docs[name].flatten() for name in ("anchors", "shards", "salt_counts")
    )
    route_indices = pc.index_in(anchors, shared_anchors)
    shards, n_salts = (
        column.take(route_indices).fill_null(0).to_numpy()
        for column in (shards, salt_counts)
    )
    sections = (starts - words.offsets[row_ids]) // _WINDOWS_PER_SPAN
    salt_hashes = mix64(
        mix64(docs["doc_id"].to_numpy())[row_ids] + sections.astype(np.uint64)
    ).view(np.int64)

    runs = run_offsets(row_ids, sections, shards, n_salts)
    is_routed = n_salts[runs[:-1]] > 0
    lengths = (
        np.diff(lengths_to_offsets(n_windows)[runs])[is_routed]
        + repeats.window_words
        - 1
    )
    starts, row_ids, shards, n_salts, salt_hashes = (
        column[runs[:-1][is_routed]]
        for column in (starts, row_ids, shards, n_salts, salt_hashes)
    )
    texts = _join_words(words, starts, lengths)
    starts_in_doc = starts - words.offsets[row_ids]
    return _extract_spans(
        docs,
        row_ids,
        texts,
        lengths,
        shards,
        salt_hashes % n_salts,
        n_salts,
        starts_in_doc,
    )


def _search_shard(
    repeats: SubstringDedupConfig, shard: pa.RecordBatch, _: np.ndarray
) -> list[pa.Array]:
    """Return the duplicate intervals and, for salted shards, the windows still pending a match."""
    window_size = repeats.window_words
    words = TokenizedTexts.split(shard["text"])
    match_lengths = _matching_statistics(shard, words)
    is_maximal = match_lengths >= np.maximum(
        window_size, np.append(0, match_lengths[:-1])
    )
    is_pending = np.zeros_like(is_maximal)
    is_pending[ngram_starts(words.offsets, window_size)[0]] = True
    salts = shard["salt"].to_numpy()
    n_salts = shard["n_salts"].to_numpy()
    is_pending &= (match_lengths < window_size) & np.repeat(n_salts > 1, words.lengths)

    starts = np.flatnonzero(is_maximal | is_pending)
    row_ids = words.offsets.searchsorted(starts, side="right") - 1
    needs_next_round = is_pending[starts]
    texts = _join_words(words, starts, window_size * needs_next_round)
    starts_in_doc, occurrence_offsets = flatten_list_array(
        shard["starts"].take(row_ids)
    )
    span_indices = segment_ids(occurrence_offsets)
    return _extract_spans(
        shard,
        row_ids[span_indices],
        texts.take(span_indices),
        np.maximum(match_lengths[starts], window_size)[span_indices],
        hash_strings(texts).view(np.int64)[span_indices],
        (salts[row_ids] // repeats.fan_in)[span_indices],
        (-(-n_salts[row_ids] // repeats.fan_in) * needs_next_round)[span_indices],
        starts_in_doc + (starts - words.offsets[row_ids])[span_indices],
    )


def _matching_statistics(shard: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    """Index each distinct span under its earliest document, then query the index with all spans."""
    _, doc_ranks = np.unique_inverse(shard["doc_id"].to_numpy())
    text_ids = shard["text"].dictionary_encode().indices.to_numpy()
    order = np.lexsort((doc_ranks, text_ids))
    indexed_rows = order[run_offsets(text_ids[order])[:-1]]
    lengths = words.lengths[indexed_rows]
    codes = words.codes[concat_ranges(words.offsets[indexed_rows], lengths)]
    index = FmIndex(
        codes,
        lengths_to_offsets(lengths),
        doc_ranks[indexed_rows],
        len(words.vocabulary),
    )
    return index.matching_statistics(words.codes, words.offsets, doc_ranks)


def _join_words(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    span_words = words.vocabulary.take(words.codes[concat_ranges(starts, lengths)])
    return pc.binary_join(
        list_array(span_words.cast(pa.string()), lengths_to_offsets(lengths)), " "
    )


def _extract_spans(
    source: pa.RecordBatch, row_ids: np.ndarray, *columns
) -> list[pa.Array]:
    """Group span occurrences into ``_SPAN_SCHEMA`` rows to reduce shuffle size for repetitive text."""
    group_cols = ["doc_id", "variant", "text", "n_words", "shard", "salt", "n_salts"]
    doc_keys = source.select(group_cols[:2]).take(row_ids).columns
    table = pa.table([*doc_keys, *columns], [*group_cols, "start"])
    grouped = table.group_by(group_cols, use_threads=False).aggregate(
        [("start", "distinct")]
    )
    return [grouped[name].combine_chunks() for name in (*group_cols, "start_distinct")]


def _remove_spans(docs: pa.RecordBatch) -> list:
    words = TokenizedTexts.split(docs["text"])
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
    for name, delta in (("starts", 1), ("ends", -1)):
        positions, offsets = flatten_list_array(docs[name])
        np.add.at(
            coverage_deltas, positions + words.offsets[segment_ids(offsets)], delta
        )
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    remaining = TokenizedTexts(
        words.vocabulary,
        words.codes[keep_mask],
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    text = _join_words(remaining, remaining.offsets[:-1], remaining.lengths)
    return [docs["doc_id"], words.lengths, words.lengths - remaining.lengths, text]
