"""Feature extraction for the two document views, each a packed set of hashed features.

The content view holds lexical features: word occurrence, stem frequency, word shape and
repetition. The metadata view holds no words: it covers the metadata columns, document size, line
statistics and compression ratio.
"""

import string
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgersift.llm.arrays import (
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack_segments,
    concat_ranges,
    run_offsets,
    unpack_segments,
)
from ledgersift.llm.tasks import map_chunks, text_column
from ledgersift.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    ngram_starts,
    hash_strings,
)

VIEWS = ("content", "metadata")
N_FEATURE_SLOTS = 1 << 20

_STEM_LENGTH = 4

# A word's shape is its first and last byte. Letters and digits map to their character class, and
# other bytes are unchanged.
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * 154,
    ),
    np.uint8,
).astype(np.int64)

# Parallel arrays of row indices and feature hashes.
_RowFeatures = tuple[np.ndarray, np.ndarray]


def build_document_views(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, a row hash ``key``, and the ``content`` and ``metadata`` features.

    Numeric ``metadata`` columns are bucketed by order of magnitude; all others are categorical.
    Null is treated as a separate category.
    """

    def hash_feature(name: str) -> Column:
        is_numeric = isinstance(docs.select(name).schema[0].dataType, NumericType)
        value = (
            F.floor(F.log2(F.abs(F.col(name).cast("double")) + 1))
            if is_numeric
            else name
        )
        return F.xxhash64(F.lit(name), value)

    field_hashes = F.array(*map(hash_feature, metadata)).cast("array<long>")
    df = docs.select(
        F.col("doc_id").cast("long"), text_column(), field_hashes.alias("fields")
    )
    df = df.withColumn("key", F.xxhash64(*df.columns))
    return map_chunks(
        df, _extract_views, "doc_id long, key long, content binary, metadata binary"
    )


def _extract_views(docs: pa.RecordBatch) -> list[pa.Array]:
    views = (
        _content_features(docs["text"]),
        _metadata_features(docs["text"], docs["fields"]),
    )
    return [
        docs["doc_id"],
        docs["key"],
        *(_pack_feature_sets(view, len(docs)) for view in views),
    ]


def _content_features(texts: pa.Array) -> list[_RowFeatures]:
    words = TokenizedTexts.split(texts)
    row_ids = segment_ids(words.offsets)
    n_words = np.maximum(words.lengths, 1)
    normalized_vocab = pc.ascii_trim(
        pc.utf8_lower(words.vocabulary), string.punctuation
    )
    hashes = hash_strings(normalized_vocab)[words.codes]

    stems = hash_strings(pc.utf8_slice_codeunits(normalized_vocab, 0, _STEM_LENGTH))
    stem_rows, stems, stem_counts = _count_row_values(row_ids, stems[words.codes])
    stem_freqs = np.where(stem_counts > 1, stem_counts / n_words[stem_rows], 0)

    data, offsets = unpack_segments(words.vocabulary, "u1")
    shapes = (
        _BYTE_CLASSES[data[offsets[:-1]]] << 8 | _BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    shape_rows, shapes, shape_counts = _count_row_values(row_ids, shapes[words.codes])

    starts, trigram_offsets = ngram_starts(words.offsets, 3)
    trigram_rows, _, _ = _count_row_values(
        segment_ids(trigram_offsets), ngram_hashes(hashes, 3)[starts]
    )
    n_repeated = np.diff(trigram_offsets) - np.bincount(
        trigram_rows, minlength=len(texts)
    )
    return [
        (row_ids, hashes),
        _levels(np.log2(1 + 400 * stem_freqs), stem_rows, stems),
        _levels(8 * shape_counts / n_words[shape_rows], shape_rows, shapes),
        _levels(10 * n_repeated / n_words),
        _levels(np.log2(n_words)),
    ]


def _metadata_features(texts: pa.Array, field_hashes: pa.Array) -> list[_RowFeatures]:
    values, offsets = flatten_list_array(field_hashes)
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_lines, n_spaces = (
        pc.count_substring(texts, char).to_numpy() + 1 for char in "\n "
    )
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    compressed_sizes = np.array([len(zlib.compress(text, 1)) for text in encoded_texts])
    return [
        (segment_ids(offsets), values),
        _levels(2 * np.log2(n_bytes)),
        _levels(np.log2(n_lines)),
        _levels(np.log2(n_bytes / n_lines)),
        _levels(8 * np.log2(n_bytes / n_spaces)),
        _levels(np.minimum(20 * compressed_sizes / n_bytes, 20)),
    ]


def _levels(
    values: np.ndarray,
    row_ids: np.ndarray | None = None,
    feature_ids: np.ndarray | None = None,
) -> _RowFeatures:
    """Thermometer-encode values, one feature per integer reached, so any can act as a threshold."""
    counts = values.astype(np.int64)
    value_indices = segment_ids(lengths_to_offsets(counts))
    levels = concat_ranges(0 if feature_ids is None else feature_ids << 16, counts)
    return value_indices if row_ids is None else row_ids[value_indices], levels


def _count_row_values(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, low 32 bits of value) pairs and their counts."""
    pairs = np.sort(row_ids << 32 | values.astype(np.uint32))
    runs = run_offsets(pairs)
    return pairs[runs[:-1]] >> 32, pairs[runs[:-1]] & 0xFFFFFFFF, np.diff(runs)


def _pack_feature_sets(feature_groups: list[_RowFeatures], n_rows: int) -> pa.Array:
    slots = [
        mix64(mix64(values) + i) % N_FEATURE_SLOTS
        for i, (_, values) in enumerate(feature_groups)
    ]
    row_ids, slots, _ = _count_row_values(
        np.concatenate([row_ids for row_ids, _ in feature_groups]),
        np.concatenate(slots),
    )
    return pack_segments(
        slots.astype("<i4"), row_ids.searchsorted(np.arange(n_rows + 1))
    )
