"""Link similar members within groups of any size, without materialising all pairs.

Members are rows with a ``group``, an ``id`` and a ``weight``, the row's size within a task.
They are compared in tiles: one block of bounded weight against itself, or two against each other.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.tasks import map_groups
from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import LookupTable, lookup_join
from ledgersift.sources.scratch import checkpoint

# Takes a member and its candidates, as indices within a tile, and returns the matching candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Takes a chunk of tiles and their offsets, and yields one predicate per tile.
LinkPredicateFactory = Callable[[pa.RecordBatch, np.ndarray], Iterator[LinkPredicate]]


def spanning_links(
    members: DataFrame, tests: LinkPredicateFactory, block_weight: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all within-group links.

    An oversized group is hash-partitioned into blocks, and its leader (the member with the highest
    ``centrality``) is replicated to each. Members connected to the leader within their block are
    marked ``is_settled`` and need no further comparison with each other, so a group of near
    duplicates takes linear work. The remaining members are compared with the whole group, so no
    link is missed. Each tile emits at most one edge per member.
    """
    members = checkpoint(members)
    large_groups = checkpoint(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
            F.min(F.struct(-F.col("centrality"), "id"))["id"].alias("leader"),
        )
        .filter("n_blocks > 1")
    )
    members = LookupTable(large_groups, ["group"], is_stored=True).attach(members)
    members = members.withColumn("leads", F.col("id").eqNullSafe(F.col("leader"))).drop(
        "leader"
    )
    block_ids = F.when(
        F.col("leads"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("id"), "n_blocks")))
    partitioned = members.withColumn("tile", F.explode(block_ids))
    partitioned = partitioned.withColumns(
        {"tile": F.xxhash64("group", "tile"), "side": F.lit(0)}
    )
    intra_block_edges = _build_spanning_forests(partitioned, tests)
    if large_groups.isEmpty():
        return intra_block_edges.select("a", "b")

    intra_block_edges = checkpoint(intra_block_edges)
    settled = intra_block_edges.filter("is_settled").selectExpr(
        "`group`", "a AS id", "is_settled"
    )
    flagged = members.filter("n_blocks > 1").join(
        settled.distinct(), ["group", "id"], "left"
    )
    tiles = build_comparison_tiles(flagged.fillna(False, ["is_settled"]), block_weight)
    return intra_block_edges.union(_build_spanning_forests(tiles, tests)).select(
        "a", "b"
    )


def build_comparison_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate members into tiles so that each pair within a group is compared once.

    Pairs in which both members have ``is_settled`` set are skipped. Adds ``tile`` and ``side``,
    where ``side`` is 0 for a block compared with itself, otherwise -1 or 1 for the two blocks.
    """
    members = checkpoint(members)
    is_settled = F.col("is_settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = members.groupBy("group").agg(
        *(
            F.ceil(
                F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
            ).alias(name)
            for name, condition in (("n_open", ~is_settled), ("n_settled", is_settled))
        )
    )
    row_hash = F.xxhash64("id", "group")
    block_id = F.when(is_settled, n_open + F.pmod(row_hash, n_settled)).otherwise(
        F.pmod(row_hash, n_open)
    )
    n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
    tile_id = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup_join(members, block_counts.filter(n_open > 0), ["group"], "inner")
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            *members.columns,
            tile_id.alias("tile"),
            F.expr("int(sign(block - partner)) AS side"),
        )
    )


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Map each ``id`` on an edge (``a``, ``b``) to its connected component's ``smallest`` id."""
    components = checkpoint(connected_components(edges).withColumnRenamed("node", "id"))
    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    return lookup_join(components, min_ids, ["component"]).drop("component")


def _build_spanning_forests(tiles: DataFrame, tests: LinkPredicateFactory) -> DataFrame:
    schema = "`group` long, a long, b long, is_settled boolean"
    return map_groups(
        tiles.drop("n_blocks"), "tile", partial(_forest_edges, tests), schema
    )


def _forest_edges(
    tests: LinkPredicateFactory, chunk: pa.RecordBatch, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return an edge from each member to the smallest id connected to it within its tile."""
    ids, sides, is_leader = (
        chunk[name].to_numpy(zero_copy_only=False) for name in ("id", "side", "leads")
    )
    roots = ids.copy()
    is_settled = np.zeros(len(ids), bool)
    for (start, end), predicate in zip(
        pairwise(offsets), tests(chunk, offsets), strict=True
    ):
        tile_roots = roots[start:end]
        _union_linked_members(tile_roots, sides[start:end], predicate)
        for leader_root in tile_roots[is_leader[start:end]]:
            is_settled[start:end] = tile_roots == leader_root
    should_emit = is_settled | (roots != ids)
    return [
        column[should_emit]
        for column in (chunk["group"].to_numpy(), ids, roots, is_settled)
    ]


def _union_linked_members(
    roots: np.ndarray, sides: np.ndarray, predicate: LinkPredicate
) -> None:
    """Merge the roots of linked members in place, skipping pairs that already share a root."""
    right = np.flatnonzero(sides >= 0)
    for member in np.flatnonzero(sides <= 0):
        candidates = right if sides[member] else right[member + 1 :]
        candidates = candidates[roots[candidates] != roots[member]]
        if len(candidates) and len(matches := predicate(member, candidates)):
            roots_to_merge = np.append(roots[matches], roots[member])
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
