"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours so far. Each round runs a local join over every
vector's neighbours and reverse neighbours, and over fresh random-hyperplane LSH buckets; better
candidates replace worse ones. A link is a pair that meets the cosine threshold, and a list that
fills up with links doubles its capacity. Iteration stops once a round adds almost no new links and
a recall audit against brute force passes.

Identical vectors are deduplicated and weighted by their copy count. A list cannot grow to hold a
near-duplicate cluster that covers a third of the table, so when one is saturated (full of links at
maximum capacity), links are counted exactly within its component without being materialized. Such
clusters are found immediately and would dominate the isolated pairs, so their convergence is
checked separately and they are excluded from the audit.
"""

import math
import warnings
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.arrays import flatten_list_array, mix64, segment_ids, concat_ranges
from ledgersift.llm.linking import smallest_reachable, build_comparison_tiles
from ledgersift.llm.sampling import hash_sample
from ledgersift.llm.tasks import CHUNK_BYTES, map_chunks, map_groups
from ledgersift.operators.lookup import lookup_join
from ledgersift.sources.scratch import checkpoint, checkpoint_and_release

# Maximum relative growth in links, per list-size bucket, for a round to count as converged.
CONVERGENCE_TOLERANCE = 0.001

_NO_THRESHOLD = -2.0


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for NN-descent.

    Vectors are linked if their cosine similarity is at least ``min_cosine``. Neighbour lists grow
    from ``n_neighbours`` to ``max_neighbours``. A local join compares at most roughly ``cell_size``
    vectors, and each round adds ``n_tables`` LSH tables. The audit compares ``n_audited`` vectors
    with unsaturated lists against all others and requires a link recall of ``min_recall``; a
    warning is issued if that is not reached within ``max_rounds``.
    """

    min_cosine: float = 0.93
    n_neighbours: int = 8
    max_neighbours: int = 32
    cell_size: int = 192
    n_tables: int = 6
    n_audited: int = 1000
    min_recall: float = 0.99
    max_rounds: int = 20
    block_size: int = 1024


def find_embedding_duplicates(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the recall per input row.

    Vectors in ``embedding`` are compared, in double precision, if they have the same length and
    the same non-null ``label``. A vector that is null or zero, contains a null or non-finite value,
    or has no id is never linked. ``component_id`` is the smallest id in the connected component,
    and rows with that id are ``kept``. Duplicate rows count as separate vectors linked to each
    other. ``audited_recall`` is the same in every row and is measured on distinct vectors with
    unsaturated neighbour lists.
    """
    rows = checkpoint(_vectors(embeddings))
    vectors = _deduplicate_vectors(rows, descent)
    graph, edges, recall = _descend(vectors.drop("vec_id", "n_copies"), descent)

    components = checkpoint(smallest_reachable(edges))
    links = graph.filter(F.col("cosine") >= descent.min_cosine)
    symmetric_links = links.selectExpr(
        "stack(2, id, other, other, id) AS (id, other)"
    ).distinct()
    duplicated = vectors.filter("n_copies > 1")
    symmetric_links = lookup_join(
        symmetric_links, duplicated.selectExpr("id AS other", "n_copies"), ["other"]
    )
    graph_counts = symmetric_links.groupBy("id").agg(
        F.expr("sum(coalesce(n_copies, 1)) AS n_listed")
    )
    exact_counts = _count_links_in_saturated_components(
        vectors, components, _admission_thresholds(graph, descent), descent
    )

    members = checkpoint(
        vectors.select("id", "vec_id", "n_copies").join(components, "id", "left")
    )
    component_ids = (
        members.dropna().groupBy("smallest").agg(F.min("vec_id").alias("name"))
    )
    results = (
        lookup_join(members, component_ids, ["smallest"])
        .join(graph_counts, "id", "left")
        .join(exact_counts, "id", "left")
        .selectExpr(
            "id",
            "coalesce(n_links, n_listed, 0) + n_copies - 1 AS n_links",
            "coalesce(name, vec_id) AS name",
        )
    )
    canonical_ids = duplicated.selectExpr("`group`", "vector", "id AS original")
    rows = lookup_join(rows, canonical_ids, ["group", "vector"])
    rows = checkpoint(rows.selectExpr("vec_id", "coalesce(original, id) AS id"))
    return lookup_join(rows, results.filter("n_links > 0"), ["id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "coalesce(name, vec_id) <=> vec_id AS kept",
        f"{recall}D AS audited_recall",
    )


def _vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, a unique ``id``, the comparison ``group`` and the ``vector`` if valid."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    is_valid &= F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    prepared = embeddings.select(
        "vec_id",
        F.xxhash64("label", F.size("embedding")).alias("group"),
        F.when(is_valid, F.col("embedding")).alias("vector"),
    )
    return prepared.withColumn("id", F.monotonically_increasing_id())


def _deduplicate_vectors(rows: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return distinct valid vectors with their minimum ids, ``n_copies`` and group's ``n_bits``."""
    distinct = checkpoint_and_release(
        rows.filter("vector IS NOT NULL")
        .groupBy("group", "vector")
        .agg(
            *(F.min(name).alias(name) for name in ("id", "vec_id")),
            F.expr("count(*) n_copies"),
        )
    )
    n_bits = F.greatest(
        F.ceil(F.log2(F.count("*") / (descent.cell_size / 2))), F.lit(0)
    )
    bits_per_group = distinct.groupBy("group").agg(n_bits.alias("n_bits"))
    return checkpoint(lookup_join(distinct, bits_per_group, ["group"]))


def _descend(
    vectors: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, DataFrame, float]:
    """Run NN-descent and return the neighbour graph, spanning edges and estimated recall.

    The graph has columns ``id``, ``other`` and ``cosine``. The edges span every link seen.
    """
    graph = vectors.selectExpr("id", "id AS other", "0D AS cosine").limit(0)
    edges = graph.selectExpr("id AS a", "other AS b")
    min_rounds = _min_rounds(vectors.agg(F.max("n_bits")).first()[0] or 0, descent)
    for round_idx in range(descent.max_rounds):
        thresholds = _admission_thresholds(graph, descent).select("id", "floor")
        states = vectors.drop("n_bits").join(thresholds, "id", "left")
        states = checkpoint(states.fillna(_NO_THRESHOLD, ["floor"]))
        members = _assign_join_cells(vectors, graph, descent, round_idx).join(
            states, "id"
        )
        schema = "id long, other long, cosine double"
        candidates = map_groups(
            members, "cell", partial(_run_local_joins, descent), schema
        )
        candidates = checkpoint_and_release(candidates)
        edges = edges.union(candidates.filter(F.col("cosine").isNull()).drop("cosine"))
        prev_graph = graph
        graph = checkpoint(
            _select_top_neighbours(graph.union(candidates.dropna()), descent)
        )

        is_last = round_idx == descent.max_rounds - 1
        if is_last or (
            round_idx + 1 >= min_rounds and _has_converged(prev_graph, graph, descent)
        ):
            if (
                recall := _estimate_recall(vectors, graph, descent)
            ) >= descent.min_recall:
                break
    else:
        warnings.warn(
            f"only {recall:.1%} of the audited links were found", stacklevel=3
        )
    return graph, edges, recall


def _min_rounds(n_bits: int, descent: NNDescentConfig) -> int:
    """Return the rounds needed for a pair at the threshold to collide with probability ``min_recall``.

    When links are rare, an earlier round may find none and the audit may sample none. Link growth
    can only be measured from the second round on.
    """
    collision_prob = (
        1 - math.acos(np.clip(descent.min_cosine, -1, 1)) / math.pi
    ) ** n_bits
    rounds = range(2, descent.max_rounds)
    sufficient = (
        n
        for n in rounds
        if 1 - (1 - collision_prob) ** (n * descent.n_tables) >= descent.min_recall
    )
    return next(sufficient, descent.max_rounds)


def _has_converged(
    prev_graph: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> bool:
    """Check that link growth is within tolerance per list size (1, 2-3, 4-7, ..., saturated)."""
    prev_counts = _admission_thresholds(prev_graph, descent).selectExpr(
        "id", "n_links AS n_before"
    )
    counts = (
        _admission_thresholds(graph, descent)
        .filter("n_links > 0")
        .join(prev_counts, "id", "left")
    )
    max_links = F.coalesce(F.sum("n_before"), F.lit(0)) * (1 + CONVERGENCE_TOLERANCE)
    size_buckets = counts.groupBy("is_full", F.floor(F.log2("n_links")))
    return not any(
        row[-1] for row in size_buckets.agg(F.sum("n_links") > max_links).collect()
    )


def _assign_join_cells(
    vectors: DataFrame, graph: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Return (``cell``, ``id``) assignments, splitting oversized cells with a per-round salt."""
    buckets = map_chunks(
        vectors, partial(_assign_lsh_buckets, descent, seed), "cell long, id long"
    )
    neighbourhoods = graph.selectExpr(
        "stack(3, id, other, other, id, id, id) AS (cell, id)"
    )
    cells = checkpoint(buckets.union(neighbourhoods).distinct())
    n_parts = F.ceil(F.count("*") / descent.cell_size).alias("n_parts")
    oversized = cells.groupBy("cell").agg(n_parts).filter("n_parts > 1")
    salt = F.pmod(F.xxhash64("id", "cell", F.lit(seed)), "n_parts")
    return lookup_join(cells, oversized, ["cell"]).select(
        F.xxhash64("cell", salt).alias("cell"), "id"
    )


def _select_top_neighbours(
    candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Keep each vector's top k candidates, doubling k until it exceeds the link count or the cap."""
    id_window = Window.partitionBy("id")
    n_links = F.count_if(F.col("cosine") >= descent.min_cosine).over(id_window)
    n_doublings = F.greatest(
        F.ceil(F.log2((n_links + 1) / descent.n_neighbours)), F.lit(0)
    )
    return (
        candidates.groupBy("id", "other")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn(
            "place", F.row_number().over(id_window.orderBy(F.desc("cosine"), "other"))
        )
        .filter(F.col("place") <= descent.max_neighbours)
        .withColumn("room", descent.n_neighbours * F.pow(2, n_doublings))
        .filter("place <= room")
        .drop("place", "room")
    )


def _admission_thresholds(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return each list's minimum candidate cosine (``floor``), ``is_full`` and ``n_links``."""
    worst_cosine = F.min("cosine")
    list_size = F.count("*")
    is_full = (list_size == descent.max_neighbours) & (
        worst_cosine >= descent.min_cosine
    )
    threshold = F.when(is_full, worst_cosine).when(
        list_size >= descent.n_neighbours,
        F.least(worst_cosine, F.lit(descent.min_cosine)),
    )
    n_links = F.count_if(F.col("cosine") >= descent.min_cosine).alias("n_links")
    return graph.groupBy("id").agg(
        threshold.alias("floor"), is_full.alias("is_full"), n_links
    )


def _exact_link_counts(
    vectors: DataFrame, sampled_ids: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Count links by brute force, returning ``n_true`` for each sampled ``id`` that has any."""
    query_table = vectors.join(F.broadcast(sampled_ids), "id").toArrow()
    broadcast_queries = vectors.sparkSession.sparkContext.broadcast(query_table)

    def count_chunk_links(chunk: pa.RecordBatch) -> list:
        queries = broadcast_queries.value
        query_vectors = queries["vector"].combine_chunks().cast(chunk["vector"].type)
        query_matrix, chunk_matrix = np.split(
            _l2_normalize(pa.concat_arrays([query_vectors, chunk["vector"]])),
            [len(query_vectors)],
        )
        is_link = query_matrix @ chunk_matrix.T >= descent.min_cosine
        is_link &= np.equal.outer(
            queries["group"].to_numpy(), chunk["group"].to_numpy()
        )
        is_link &= np.not_equal.outer(queries["id"].to_numpy(), chunk["id"].to_numpy())
        counts = is_link.sum(axis=1)
        return [queries["id"].to_numpy()[counts > 0], counts[counts > 0]]

    counts = map_chunks(vectors, count_chunk_links, "id long, n long", CHUNK_BYTES // 4)
    return counts.groupBy("id").agg(F.sum("n").alias("n_true"))


def _estimate_recall(
    vectors: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> float:
    """Estimate mean recall on sampled unsaturated lists, capping true links at list capacity."""
    unsaturated_ids = vectors.select("id").join(
        _admission_thresholds(graph, descent).filter("is_full"), "id", "anti"
    )
    sampled_ids = hash_sample(unsaturated_ids, descent.n_audited)
    true_counts = checkpoint(_exact_link_counts(vectors, sampled_ids, descent))
    links = graph.filter(F.col("cosine") >= descent.min_cosine)
    found_counts = (
        links.join(F.broadcast(true_counts), "id", "semi").groupBy("id").count()
    )
    recall = F.expr(
        f"least(coalesce(count, 0) / least(n_true, {descent.max_neighbours}), 1)"
    )
    return (
        true_counts.join(found_counts, "id", "left")
        .agg(F.coalesce(F.avg(recall), F.lit(1.0)))
        .first()[0]
    )


def _count_links_in_saturated_components(
    vectors: DataFrame,
    components: DataFrame,
    thresholds: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Return the exact ``n_links`` for each ``id`` in a component with a saturated list.

    Core vectors, those within half the threshold angle of the component's densest vector, are all
    linked to each other and need no pairwise comparison. Only the rest are compared with every
    member, in tiles. Counts include all copies of a linked vector but not a vector's own copies.
    """
    members = vectors.select("id", "n_copies", "vector").join(components, "id")
    members = members.withColumnRenamed("smallest", "group")
    centres = checkpoint(
        members.join(thresholds.filter("is_full"), "id")
        .groupBy("group")
        .agg(F.max_by("vector", "floor").alias("centre"))
    )
    if centres.isEmpty():
        return members.selectExpr("id", "0L AS n_links").limit(0)
    core_cosine = math.sqrt((1 + descent.min_cosine) / 2) + 1e-9

    def flag_core_vectors(chunk: pa.RecordBatch) -> list:
        cosines = np.vecdot(
            _l2_normalize(chunk["vector"]), _l2_normalize(chunk["centre"])
        )
        passthrough = (chunk[name] for name in ("group", "id", "n_copies", "vector"))
        return [*passthrough, cosines >= core_cosine]

    schema = (
        "`group` long, id long, n_copies long, vector array<double>, is_settled boolean"
    )
    members = map_chunks(
        lookup_join(members, centres, ["group"], "inner"), flag_core_vectors, schema
    )
    members = checkpoint(members.withColumn("weight", F.lit(1)))
    core = members.filter("is_settled").select("group", "id", "n_copies")
    core_sizes = core.groupBy("group").agg(F.sum("n_copies").alias("n_core"))
    core_counts = lookup_join(core, core_sizes, ["group"]).selectExpr(
        "id", "n_core - n_copies"
    )
    tiles = build_comparison_tiles(members, descent.block_size)
    tile_counts = map_groups(
        tiles, "tile", partial(_count_links, descent), "id long, n long"
    )
    return tile_counts.union(core_counts).groupBy("id").agg(F.sum("n").alias("n_links"))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Return a float64 matrix of unit-length rows, zero-padding the shorter vectors."""
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    matrix[segment_ids(offsets), concat_ranges(0, np.diff(offsets))] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_lsh_buckets(
    descent: NNDescentConfig, seed: int, chunk: pa.RecordBatch
) -> list[np.ndarray]:
    """Hash each vector to one cell per table, by its group and ``n_bits`` random hyperplanes."""
    normalized = _l2_normalize(chunk["vector"])
    masks = (1 << chunk["n_bits"].to_numpy()) - 1
    cells = []
    for table in range(descent.n_tables):
        hyperplanes = np.random.default_rng([seed, table]).normal(
            size=(normalized.shape[1], 64)
        )
        signatures = (
            np.packbits(normalized @ hyperplanes > 0, axis=1).view(np.int64)[:, 0]
            & masks
        )
        cells.append(
            mix64(chunk["group"].to_numpy() + table * (masks > 0)).view(np.int64)
            ^ signatures
        )
    return [np.concatenate(cells), np.tile(chunk["id"].to_numpy(), descent.n_tables)]


def _run_local_joins(
    descent: NNDescentConfig, chunk: pa.RecordBatch, cells: np.ndarray
) -> list:
    """Return neighbour candidates, plus edges with a null cosine that span each cell's links."""
    normalized = _l2_normalize(chunk["vector"])
    ids, groups, thresholds = (
        chunk[name].to_numpy() for name in ("id", "group", "floor")
    )
    roots, pairs = ids.copy(), []
    for start, end in pairwise(cells.tolist()):
        cosines = normalized[start:end] @ normalized[start:end].T
        cosines[groups[start:end, None] != groups[start:end]] = -np.inf
        np.fill_diagonal(cosines, -np.inf)
        is_link = cosines >= descent.min_cosine
        is_candidate = cosines >= thresholds[start:end, None]
        if end - start > descent.n_neighbours + 1:
            ranks = (-cosines).argsort(axis=1).argsort(axis=1)
            is_candidate &= ranks < np.where(
                is_link, descent.max_neighbours, descent.n_neighbours
            )
        src, dst = is_candidate.nonzero()
        pairs.append((ids[start + src], ids[start + dst], cosines[src, dst]))
        if is_link.any():
            cell_roots = roots[start:end]
            while (
                cell_roots
                != (
                    new_roots := np.where(is_link, cell_roots, cell_roots[:, None]).min(
                        axis=1
                    )
                )
            ).any():
                cell_roots[:] = new_roots
    is_edge = roots != ids
    pairs.append((ids[is_edge], roots[is_edge], np.full(is_edge.sum(), np.nan)))
    src, dst, cosines = map(np.concatenate, zip(*pairs, strict=True))
    return [src, dst, pa.array(cosines, mask=np.isnan(cosines))]


def _count_links(
    descent: NNDescentConfig, chunk: pa.RecordBatch, tiles: np.ndarray
) -> list:
    normalized = _l2_normalize(chunk["vector"])
    sides = chunk["side"].to_numpy()
    n_copies = chunk["n_copies"].to_numpy()
    counts = np.zeros(len(chunk), np.int64)
    for start, end in pairwise(tiles):
        left, right = (
            start + np.flatnonzero(sides[start:end] * sign >= 0) for sign in (-1, 1)
        )
        is_link = (normalized[left] @ normalized[right].T >= descent.min_cosine) & (
            left[:, None] != right
        )
        counts[left], counts[right] = (
            is_link @ n_copies[right],
            n_copies[left] @ is_link,
        )
    return [chunk["id"], counts]
