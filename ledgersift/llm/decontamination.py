"""Detect benchmark items in documents by greedy string tiling, even if fragmented or reordered.

A seed is an n-gram of ``min_match`` tokens. Every tile consists of seeds shared by the document and
the item, so a single scan reduces each document to the few spans that may contain a benchmark seed.
These are joined to the items on seed, and each candidate pair is tiled. Matching shuffles no raw
text. The benchmark is broadcast only if its measured size is small; otherwise skewed seed and item
join keys are salted.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import temp_column_name
from ledgersift.llm.arrays import list_array, lengths_to_offsets
from ledgersift.llm.tasks import (
    map_chunks,
    text_column,
    text_digest,
    with_computed_columns,
)
from ledgersift.llm.tiling import greedy_tiles
from ledgersift.llm.words import TokenizedTexts, ngram_hashes, ngram_starts
from ledgersift.operators.lookup import LookupTable, lookup_join
from ledgersift.sources.scratch import checkpoint, checkpoint_and_measure

# The Bloom filter grows with the benchmark up to 32 MiB. Overfilling it only adds rows to the join.
MAX_FILTER_WORDS = 1 << 22

# A passage shared by at least this many distinct item texts (e.g. an instruction) is boilerplate.
BOILERPLATE_ITEMS = 10

_FILTER_N_HASHES = 4
_GAP_TOKEN = 0


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_percent: int = 50,
    min_passage: int = 13,
) -> DataFrame:
    """Return each matching pair of distinct text (keyed by ``digest``) and benchmark item.

    A text matches if tiles cover at least ``min_percent`` of the item, or if it contains a verbatim
    passage from the item: ``min_passage`` consecutive tokens, none of them boilerplate.

    Rows also include ``item_id``, the item's token ``coverage`` (0 to 1), and ``n_tiles``. Tokens
    are lowercased runs of letters, marks and digits. A tile has at least ``min_match`` tokens, so
    shorter items never match. Items are deduplicated.
    """
    if min_match < 1 or not 0 < min_percent <= 100:
        raise ValueError("min_match must be positive and min_percent between 1 and 100")
    min_passage = max(min_passage, min_match)
    items = benchmark.select("item_id", text_column()).distinct()
    items = checkpoint(
        _with_candidate_spans(items, min_match, lambda seeds: np.ones(len(seeds), bool))
        .withColumn("item", F.monotonically_increasing_id())
        .selectExpr("item", "item_id", "tokens AS pattern", "seeds")
    )
    items = checkpoint(
        items.join(_find_passage_starts(items, min_passage), "item", "left")
    )
    probes = _select_probe_seeds(items, min_match, min_percent, min_passage)
    probes, n_probes = checkpoint_and_measure(probes, F.count("*"))
    seed_filter = _build_bloom_filter(
        items.select(F.explode("seeds").alias("seed")), n_probes
    )
    texts = checkpoint(
        _with_candidate_spans(docs.select("text"), min_match, seed_filter)
        .select(text_digest(), "tokens", "seeds")
        .distinct()
    )
    text_seeds = texts.select(
        "digest", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    pairs = LookupTable(probes, ["seed"], is_stored=True).attach(text_seeds, "inner")
    pairs = (
        pairs.select("digest", "item").distinct().join(texts.drop("seeds"), "digest")
    )
    patterns = LookupTable(items.drop("seeds"), ["item"], is_stored=True)
    sequences = patterns.attach(pairs, "inner").drop("item")
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"digest binary, item_id {id_type}, n_tokens long, n_covered long, n_tiles long"
    )
    return (
        map_chunks(
            sequences,
            partial(_compute_tile_coverage, min_match, min_passage),
            f"{schema}, verbatim boolean",
        )
        .filter(
            F.col("verbatim")
            | (100 * F.col("n_covered") >= min_percent * F.col("n_tokens"))
        )
        .selectExpr("digest", "item_id", "n_covered / n_tokens AS coverage", "n_tiles")
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_percent: int = 50,
    min_passage: int = 13,
) -> DataFrame:
    """Check each row's text for benchmark contamination; see ``find_benchmark_matches``.

    Returns one row per input row with ``doc_id``, ``contaminated``, the number of matched items
    (``n_items``), and the ``item_id`` and ``coverage`` of the highest-coverage item (smallest id on
    ties). Clean documents have a null ``item_id`` and a coverage of 0.
    """
    match_stats = (
        find_benchmark_matches(docs, benchmark, min_match, min_percent, min_passage)
        .groupBy("digest")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    docs_with_stats = lookup_join(
        docs.select("doc_id", text_digest()), match_stats, ["digest"]
    )
    return docs_with_stats.fillna(0, ["n_items", "coverage"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "coverage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_percent: int = 50,
    min_passage: int = 13,
) -> DataFrame:
    """Return the rows of ``docs`` whose text matches no benchmark item."""
    matches = find_benchmark_matches(
        docs, benchmark, min_match, min_percent, min_passage
    )
    contaminated = LookupTable(matches.select("digest").distinct(), ["digest"])
    digest_col = temp_column_name()
    return contaminated.attach(
        docs.withColumn(digest_col, text_digest()), "anti", [digest_col]
    ).drop(digest_col)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    whitespace_tokens = TokenizedTexts.split(texts)
    lowercased = pc.utf8_lower(whitespace_tokens.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    return whitespace_tokens.replaced(
        TokenizedTexts.split(pc.replace_with_mask(lowercased, has_non_alnum, cleaned))
    )


def _with_candidate_spans(
    df: DataFrame, seed_length: int, seed_filter: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add candidate ``seeds`` and the hashed ``tokens`` they cover, dropping rows with no seeds.

    Each run of uncovered tokens after a span collapses to a single gap token.
    """

    def extract_spans(texts: pa.Array) -> list:
        words = _tokenize(texts)
        hashes, (starts, offsets) = words.hashes(), ngram_starts(
            words.offsets, seed_length
        )
        seeds = ngram_hashes(hashes, seed_length)[starts]
        is_hit = seed_filter(seeds)
        is_covered = np.zeros(len(hashes), bool)
        for shift in range(seed_length):
            is_covered[starts[is_hit] + shift] = True
        keep_mask = is_covered | np.roll(is_covered, 1)
        text_starts = words.offsets[:-1][words.lengths > 0]
        keep_mask[text_starts] = is_covered[text_starts]
        tokens = np.where(
            is_covered[keep_mask], hashes[keep_mask].view(np.int64), _GAP_TOKEN
        )
        return [
            list_array(tokens, lengths_to_offsets(keep_mask)[words.offsets]),
            list_array(
                seeds[is_hit].view(np.int64), lengths_to_offsets(is_hit)[offsets]
            ),
        ]

    with_spans = with_computed_columns(
        df, text_column(), extract_spans, "tokens array<long>, seeds array<long>"
    )
    return with_spans.filter(F.size("seeds") > 0)


def _find_passage_starts(items: DataFrame, length: int) -> DataFrame:
    """Return the start positions of each item's boilerplate-free passages of ``length`` tokens."""
    starts = F.sequence(F.lit(1), F.size("pattern") - length + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("pattern", start, length))
    )
    ngrams = (
        items.filter(F.size("pattern") >= length)
        .withColumn("wording", F.xxhash64("pattern"))
        .select("item", "wording", F.posexplode(hashes).alias("start", "run"))
    )
    counts = ngrams.groupBy("run").agg(F.count_distinct("wording").alias("n_items"))
    overlap_window = (
        Window.partitionBy("item").orderBy("start").rowsBetween(1 - length, length - 1)
    )
    return (
        lookup_join(
            ngrams, counts.filter(F.col("n_items") >= BOILERPLATE_ITEMS), ["run"]
        )
        .withColumn("is_clear", F.count("n_items").over(overlap_window) == 0)
        .filter("is_clear")
        .groupBy("item")
        .agg(F.collect_list("start").alias("passages"))
    )


def _select_probe_seeds(
    items: DataFrame, seed_length: int, min_percent: int, min_passage: int
) -> DataFrame:
    """Select (``item``, ``seed``) rows such that any document matching an item has one of its seeds.

    An item's most frequent seeds, such as an instruction that prefixes every item, are pruned as
    long as their combined coverage stays below ``min_percent``. Joining on them would pair every
    item with every document that contains them. Pruning causes no false negatives, because every
    passage keeps its rarest seed.
    """
    seeds = items.select("item", F.posexplode("seeds").alias("start", "seed"))
    repeated_seeds = seeds.groupBy("seed").count().filter("count > 1")
    seeds = lookup_join(seeds, repeated_seeds, ["seed"]).fillna(1, ["count"])
    item_window = Window.partitionBy("item")
    n_covered = F.count("*").over(item_window.orderBy(F.desc("level")))
    frequency_cutoffs = (
        seeds.withColumn(
            "token", F.explode(F.sequence("start", F.col("start") + seed_length - 1))
        )
        .groupBy("item", "token")
        .agg(F.max("count").alias("level"))
        .withColumn(
            "suffices", 100 * n_covered >= min_percent * F.count("*").over(item_window)
        )
        .filter("suffices")
        .groupBy("item")
        .agg(F.max("level").alias("ceiling"))
    )
    coverage_probes = (
        seeds.join(frequency_cutoffs, "item")
        .filter("count <= ceiling")
        .select("item", "seed")
    )
    passage_window = item_window.orderBy("start").rowsBetween(
        0, min_passage - seed_length
    )
    rarest_seeds = seeds.withColumn(
        "seed", F.min(F.struct("count", "seed")).over(passage_window)["seed"]
    )
    passages = items.select("item", F.explode("passages").alias("start"))
    passage_probes = rarest_seeds.join(passages, ["item", "start"]).select(
        "item", "seed"
    )
    return coverage_probes.union(passage_probes).distinct()


def _build_bloom_filter(
    seeds: DataFrame, n_seeds: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build and broadcast a blocked Bloom filter, returning its membership test.

    A seed's high bits select a 64-bit word, and its low bits select the bits to set in that word.
    """
    n_words = min(max(2 * n_seeds, 1), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(seed >> {6 * n} & 63))" for n in range(_FILTER_N_HASHES)
    )
    word_masks = seeds.groupBy(F.shiftrightunsigned("seed", 32) % n_words).agg(
        F.bit_or(F.expr(mask_sql))
    )
    indices, masks = (column.to_numpy() for column in word_masks.toArrow().columns)
    bitset = np.zeros(n_words, np.uint64)
    bitset[indices] = masks.view(np.uint64)
    bitset_bc = seeds.sparkSession.sparkContext.broadcast(bitset)

    def may_contain(hashes: np.ndarray) -> np.ndarray:
        words = bitset_bc.value[(hashes >> 32) % n_words]
        all_bits_set = np.uint64(1)
        for probe in range(_FILTER_N_HASHES):
            all_bits_set = all_bits_set & words >> (hashes >> 6 * probe & 63)
        return all_bits_set.astype(bool)

    return may_contain


def _compute_tile_coverage(
    min_match: int, min_passage: int, pairs: pa.RecordBatch
) -> list:
    patterns, texts, starts = (
        pairs.select(["pattern", "tokens", "passages"]).to_pydict().values()
    )
    tilings = list(map(partial(greedy_tiles, min_match=min_match), patterns, texts))
    n_covered = [sum(tile.length for tile in tiles) for tiles in tilings]
    n_tokens = pc.list_value_length(pairs["pattern"])
    n_tiles = list(map(len, tilings))
    has_passage = list(
        map(partial(_contains_passage, min_passage), patterns, texts, starts)
    )
    return [
        pairs["digest"],
        pairs["item_id"],
        n_tokens,
        n_covered,
        n_tiles,
        has_passage,
    ]


def _contains_passage(
    length: int, pattern: list, text: list, starts: list | None
) -> bool:
    """Return whether ``text`` contains a verbatim passage from ``pattern``.

    Compares tokens rather than tiles, since a longer tile may split a passage.
    """
    passages = {tuple(pattern[start : start + length]) for start in starts or ()}
    return any(
        tuple(text[pos : pos + length]) in passages
        for pos in range(len(text) - length + 1)
    )
