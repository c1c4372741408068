"""Near-duplicate detection with b-bit MinHash (Li and König, 2010) and exact verification.

1. Compute each document's LSH band keys and a signature from the low bits of its MinHash values.
2. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
3. Compare signatures within each LSH bucket and merge likely matches into candidate groups.
   Oversized buckets are first pruned of documents with too much unique text to match any other
   document in the bucket, such as pages that only share a template.
4. Re-read the texts of the candidate groups and verify likely matches by exact Jaccard similarity
   on their shingles. The verified links form the connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ledgersift.llm.arrays import (
    list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    pack_segments,
    concat_ranges,
    run_offsets,
    unpack_segments,
)
from ledgersift.llm.linking import LinkPredicate, smallest_reachable, spanning_links
from ledgersift.llm.tasks import map_chunks, text_column, with_computed_columns
from ledgersift.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    ngram_starts,
    hash_strings,
)
from ledgersift.operators.lookup import LookupTable, lookup_join
from ledgersift.sources.scratch import checkpoint, checkpoint_and_release

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# A pair stays a candidate if its estimate is at most this many standard errors below the threshold.
ESTIMATE_MARGIN = 5

_MULTIPLE_OWNERS = 0


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash sketch parameters.

    Documents are linked if ``100 * intersection >= min_percent * union`` for their sets of
    ``shingle_words``-word shingles. A signature keeps ``n_bits`` of each of ``n_minima`` MinHash
    values. The block sizes limit how much one task compares at a time and do not affect the result.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_minima: int = 256
    n_bits: int = 2
    block_signatures: int = 1024
    block_shingles: int = 200_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be between 1 and 100")
        if self.n_minima <= 0 or self.n_minima % 64:
            raise ValueError("n_minima must be a positive multiple of 64")

    @property
    def band_size(self) -> int:
        """The most MinHash values per band that satisfy ``MAX_FALSE_NEGATIVE_RATE``, at least 1."""
        threshold = self.min_percent / 100
        sizes = range(1, self.n_minima + 1)
        miss_rates = {
            size: (1 - threshold**size) ** (self.n_minima // size) for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= MAX_FALSE_NEGATIVE_RATE),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.n_bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_minima) / (
            1 - collision_prob
        )
        return threshold - ESTIMATE_MARGIN * std_error

    def bit_planes(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by document, bit and word."""
        return unpack_segments(signatures, "<u8")[0].reshape(
            -1, self.n_bits, self.n_minima // 64
        )

    def estimate(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from bit planes, correcting for random low-bit collisions."""
        n_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(one ^ others, axis=-2)
        ).sum(axis=-1)
        collision_prob = 2.0**-self.n_bits
        return (1 - n_mismatches / self.n_minima - collision_prob) / (
            1 - collision_prob
        )


def sketch_documents(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Compute a MinHash sketch for each row.

    Returns ``doc_id``, ``n_shingles``, ``set_digest``, ``bands``, the packed ``signature`` and
    ``holder``, a hash of the id and text that distinguishes rows with the same id.
    """
    schema = "n_shingles long, set_digest binary, bands array<long>, signature binary"
    texts = docs.select(F.col("doc_id").cast("long"), text_column())
    texts = texts.withColumn("holder", F.xxhash64("doc_id", "text"))
    return with_computed_columns(
        texts, text_column(), partial(_sketch_batch, minhash), schema
    ).drop("text")


def find_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle becomes
    a single shingle; a text without words has no shingles and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Rows with the same id are treated as one document with the links of all their texts. A row with
    a null id is never linked, has no component and is kept.
    """
    sketches = checkpoint(
        sketch_documents(docs, minhash).withColumnRenamed("doc_id", "id")
    )
    linkable = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    canonical_ids = (
        linkable.groupBy("set_digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    linkable = lookup_join(linkable, canonical_ids.drop("n_rows"), ["set_digest"])
    duplicate_links = linkable.filter("id != original").selectExpr(
        "id AS a", "original AS b"
    )
    representatives = linkable.filter("original IS NULL OR id = original")

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_column())
    candidates = _find_candidate_groups(representatives, texts, minhash)
    members = lookup_join(texts, candidates, ["id"], "inner").distinct()
    links = spanning_links(
        members, partial(_exact_predicates, minhash), minhash.block_shingles
    )

    components = lookup_join(
        sketches, smallest_reachable(links.union(duplicate_links)), ["id"]
    )
    component_id = F.coalesce("smallest", "id")
    return components.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    duplicate_status = checkpoint(
        find_near_duplicates(docs, minhash)
        .groupBy(
            F.col("doc_id")
            .cast(docs.select("doc_id").schema[0].dataType)
            .alias("doc_id")
        )
        .agg(F.every("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    unique_docs = LookupTable(
        duplicate_status.select("doc_id"), ["doc_id"], is_stored=True
    ).attach(docs, "anti")
    repeated_ids = duplicate_status.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = LookupTable(repeated_ids, ["doc_id"], is_stored=True).matching(docs)
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _find_candidate_groups(
    sketches: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return ``group``, ``weight`` and ``centrality`` for each ``id`` with a candidate match.

    Centrality is the total size of a document's shared LSH buckets: the larger they are, the
    closer the document is to the centre of its group.
    """
    banded = sketches.select("id", F.explode("bands").alias("group"))
    shared_buckets = banded.groupBy("group").count().filter("count > 1")
    is_large_bucket = F.col("count") > minhash.block_signatures
    colliding = (
        lookup_join(banded, shared_buckets, ["group"], "inner")
        .groupBy("id")
        .agg(
            F.collect_set(F.when(~is_large_bucket, F.col("group"))).alias("groups"),
            F.collect_set(F.when(is_large_bucket, F.col("group"))).alias("crowds"),
            F.sum("count").alias("centrality"),
        )
    )
    signatures = sketches.select("id", "holder", "signature", "n_shingles").distinct()
    colliding = checkpoint(colliding.join(signatures, "id"))
    columns = ["group", "id", F.lit(1).alias("weight"), "centrality", "signature"]
    members = colliding.withColumn("group", F.explode("groups")).select(columns)
    if not (large_bucket_docs := colliding.filter(F.size("crowds") > 0)).isEmpty():
        members = members.union(
            _prune_large_buckets(large_bucket_docs, texts, minhash).select(columns)
        )
    candidate_links = spanning_links(
        members, partial(_approximate_predicates, minhash), minhash.block_signatures
    )
    min_weight = max(1, minhash.block_shingles // minhash.block_signatures)
    return (
        colliding.join(smallest_reachable(candidate_links), "id")
        .groupBy("id")
        .agg(
            F.min("smallest").alias("group"),
            F.greatest(F.max("n_shingles"), F.lit(min_weight)).alias("weight"),
            F.max("centrality").alias("centrality"),
        )
    )


def _prune_large_buckets(
    docs: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return one row per document and oversized bucket (``group``) where it may still have a match.

    A shingle unique to one document in ``docs`` counts towards every union and no intersection.
    If ``excess`` is a document's ratio of unique to shared shingles, a pair's Jaccard similarity
    is at most 1 / (1 + excess_a + excess_b). Shingle counts can therefore rule out pairs without
    generating them.
    """
    texts = lookup_join(texts, docs.select("id").distinct(), ["id"], "semi")
    texts = texts.select(F.xxhash64("id", "text").alias("holder"), "text")
    unique_counts = (
        map_chunks(
            texts, partial(_find_shingle_owners, minhash), "shingle long, holder long"
        )
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last"))
        .filter("holder = last")
        .groupBy("holder")
        .agg(F.count("*").alias("n_private"))
    )
    excess = F.expr("coalesce(n_private / greatest(n_shingles - n_private, 1), 0)")
    max_excess = 100 / minhash.min_percent - 1 + 1e-9
    scored = (
        docs.drop("groups")
        .join(unique_counts, "holder", "left")
        .withColumn("excess", excess)
    )
    members = checkpoint_and_release(scored.filter(F.col("excess") <= max_excess))
    members = members.withColumn("group", F.explode("crowds")).drop("crowds")
    bucket_min_excess = members.groupBy("group").agg(F.min("excess").alias("least"))
    return lookup_join(members, bucket_min_excess, ["group"]).filter(
        F.col("excess") + F.col("least") <= max_excess
    )


def _find_shingle_owners(
    minhash: MinHashConfig, chunk: pa.RecordBatch
) -> list[np.ndarray]:
    """Return a chunk's distinct shingles, each with its sole owner or ``_MULTIPLE_OWNERS``."""
    words = _tokenize_and_pad(chunk["text"], minhash.shingle_words)
    hashes, offsets = _shingle_hashes(words, minhash.shingle_words)
    order = np.argsort(hashes)
    hashes = hashes[order]
    owners = chunk["holder"].to_numpy()[segment_ids(offsets)[order]]
    starts = run_offsets(hashes)[:-1]
    has_single_owner = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    return [
        hashes[starts].view(np.int64),
        np.where(has_single_owner, owners[starts], _MULTIPLE_OWNERS),
    ]


def _tokenize_and_pad(texts: pa.Array, min_words: int) -> TokenizedTexts:
    """Lowercase and tokenize texts, padding short non-empty ones with an out-of-vocabulary code."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    lengths = words.lengths
    offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, min_words), 0)
    )
    codes = np.full(offsets[-1], len(words.vocabulary))
    codes[concat_ranges(offsets[:-1], lengths)] = words.codes
    return TokenizedTexts(words.vocabulary, codes, offsets)


def _shingle_hashes(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))[words.codes]
    starts, offsets = ngram_starts(words.offsets, shingle_words)
    return ngram_hashes(word_hashes, shingle_words)[starts], offsets


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute each text's minimum hash per permutation, remixed so the low bits are unbiased."""
    values = hashes.astype(np.uint32)
    has_shingles = np.diff(offsets) > 0
    starts = offsets[:-1][has_shingles]
    permuted = np.empty_like(values)
    minima = np.zeros((len(has_shingles), n_permutations), np.uint64)
    for i, multiplier in enumerate(
        mix64(np.arange(n_permutations)).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        minima[has_shingles, i] = np.minimum.reduceat(permuted, starts)
    return mix64(minima + (np.arange(n_permutations, dtype=np.uint64) << 32))


def _pack_low_bits(minima: np.ndarray, n_bits: int) -> np.ndarray:
    bits = (
        minima.astype(np.uint8)[:, None, :]
        >> np.arange(n_bits, dtype=np.uint8)[:, None]
        & 1
    )
    return np.packbits(bits, axis=-1).view("<u8")


def _sketch_batch(minhash: MinHashConfig, texts: pa.Array) -> list:
    words = _tokenize_and_pad(texts, minhash.shingle_words)
    hashes, offsets = _shingle_hashes(words, minhash.shingle_words)
    set_sizes, digests = [], []
    for start, end in pairwise(offsets):
        sorted_hashes = np.sort(hashes[start:end])
        distinct_hashes = sorted_hashes[run_offsets(sorted_hashes)[:-1]]
        set_sizes.append(len(distinct_hashes))
        digests.append(xxh3_128_digest(distinct_hashes.tobytes()))

    minima = _compute_minhashes(hashes, offsets, minhash.n_minima)
    band_size = minhash.band_size
    n_bands = minhash.n_minima // band_size
    row_offsets = np.arange(len(texts) + 1)
    bands = (
        minima[:, : n_bands * band_size]
        .reshape(-1, band_size)
        .sum(axis=1)
        .view(np.int64)
    )
    planes = _pack_low_bits(minima, minhash.n_bits)
    signatures = pack_segments(planes.ravel(), row_offsets * planes[0].size)
    return [set_sizes, digests, list_array(bands, row_offsets * n_bands), signatures]


def _filter_by_estimated_jaccard(
    minhash: MinHashConfig, planes: np.ndarray, one: int, others: np.ndarray
) -> np.ndarray:
    return others[
        minhash.estimate(planes[one], planes[others]) >= minhash.least_estimate
    ]


def _approximate_predicates(
    minhash: MinHashConfig, chunk: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[LinkPredicate]:
    planes = minhash.bit_planes(chunk["signature"])
    return (
        partial(_filter_by_estimated_jaccard, minhash, planes[start:end])
        for start, end in pairwise(tiles)
    )


def _exact_predicates(
    minhash: MinHashConfig, chunk: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[LinkPredicate]:
    words = _tokenize_and_pad(chunk["text"], minhash.shingle_words)
    hashes, offsets = _shingle_hashes(words, minhash.shingle_words)
    planes = _pack_low_bits(
        _compute_minhashes(hashes, offsets, minhash.n_minima), minhash.n_bits
    )
    shingle_ids = _assign_shingle_ids(words, minhash.shingle_words)
    for start, end in pairwise(tiles):
        doc_offsets = offsets[start : end + 1]
        sets = _ShingleSets(
            shingle_ids[doc_offsets[0] : doc_offsets[-1]], doc_offsets - doc_offsets[0]
        )
        yield partial(_filter_by_exact_jaccard, minhash, planes[start:end], sets)


def _assign_shingle_ids(words: TokenizedTexts, shingle_words: int) -> np.ndarray:
    """Dictionary-encode shingles as integer ids, avoiding any risk of hash collisions."""
    starts, _ = ngram_starts(words.offsets, shingle_words)
    shingle_ids = words.codes[starts]
    for shift in range(1, shingle_words):
        prefix_keys = (
            shingle_ids * (len(words.vocabulary) + 1) + words.codes[starts + shift]
        )
        shingle_ids = (
            pa.array(prefix_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return shingle_ids


class _ShingleSets:
    """The shingle sets of one tile, as bitsets over the shingles shared by two or more sets."""

    def __init__(self, shingle_ids: np.ndarray, offsets: np.ndarray):
        n_sets = len(offsets) - 1
        entries = np.sort(shingle_ids * n_sets + segment_ids(offsets))
        shingles, set_ids = np.divmod(entries[run_offsets(entries)[:-1]], n_sets)
        self.sizes = np.bincount(set_ids, minlength=n_sets)
        doc_freqs = np.diff(run_offsets(shingles))
        set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
        bit_indices = segment_ids(lengths_to_offsets(doc_freqs[doc_freqs > 1]))
        width = np.count_nonzero(doc_freqs > 1) // 64 + 1
        bits = np.zeros(n_sets * width, np.uint64)
        np.add.at(
            bits,
            set_ids * width + (bit_indices >> 6),
            1 << (bit_indices & 63).astype(np.uint64),
        )
        self._bits = bits.reshape(n_sets, width)

    def intersections(self, one: int, others: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self._bits[one] & self._bits[others]).sum(
            axis=1, dtype=np.int64
        )


def _filter_by_exact_jaccard(
    minhash: MinHashConfig,
    planes: np.ndarray,
    sets: _ShingleSets,
    one: int,
    others: np.ndarray,
) -> np.ndarray:
    others = _filter_by_estimated_jaccard(minhash, planes, one, others)
    intersection = sets.intersections(one, others)
    union = sets.sizes[one] + sets.sizes[others] - intersection
    return others[
        (intersection > 0) & (100 * intersection >= minhash.min_percent * union)
    ]
