"""Co-locate linked documents in equal-sized shards using balanced label propagation.

Based on Ugander and Backstrom (2013), using only DataFrame operations. Identical texts form one
node, and nodes that share a key (by default a line) are all neighbours. Node pairs are never
materialized: counting each key's nodes per shard gives the same information.

1. Linked nodes and large nodes are distributed evenly across the shards.
2. In each round, a node proposes a move to the shard that holds most of its neighbours, and the
   highest-gain proposals are accepted up to the shards' quotas.
3. The small, unlinked nodes then fill every shard up to the same size.

Joins on a key or a duplicate group are salted for hot keys. Only a few numbers per shard and a
bounded list of hot keys are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.llm.tasks import text_column
from ledgersift.operators.lookup import skew_join_by_counts
from ledgersift.sources.scratch import checkpoint

ROW_OVERHEAD_BYTES = 16

_HEAVY_NODES_PER_SHARD = 8
_N_LOTS = 16


def line_link_keys(min_chars: int = 40) -> Column:
    """Return link keys for ``assign_shards``: the lines of ``text`` long enough to be distinctive."""
    return F.filter(
        F.split(text_column(), "\n"), lambda line: F.length(line) >= min_chars
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    link_keys: Column | None = None,
    n_rounds: int = 3,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every input row.

    The size is the text's UTF-8 byte length (0 for null) plus 16. Shards deviate from their mean
    size by at most ``tolerance`` times the mean or the largest document size, whichever is greater.
    Identical texts are co-located unless that would violate this bound. ``link_keys`` gives each
    row an array of keys, ``line_link_keys`` by default; null keys are ignored. Slots are numbered
    from 0 in each shard, in a deterministic pseudorandom order. Duplicate rows and rows with a null
    id get their own slots.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keys = F.array_compact(line_link_keys() if link_keys is None else link_keys)
    doc_metadata = checkpoint(
        docs.select(
            "doc_id",
            *_size_and_checksum(),
            F.xxhash64(text_column()).alias("node"),
            F.transform(keys, lambda key: F.xxhash64(key)).alias("keys"),
        )
    )
    size_stats = doc_metadata.agg(F.sum("size"), F.avg("size"), F.max("size")).first()
    total_size, mean_size, max_size = (value or 0 for value in size_stats)
    layout = _ShardLayout(n_shards, total_size / n_shards, tolerance)

    df = _split_oversized(_with_unique_hash(doc_metadata.drop("keys")), layout)
    edges = checkpoint(_build_node_key_edges(doc_metadata))
    linked_nodes = edges.select("node", F.lit(True).alias("is_linked")).distinct()
    nodes = checkpoint(
        df.groupBy("node")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
        .join(linked_nodes, "node", "left")
        .withColumn("is_filler", F.expr(f"is_linked IS NULL AND size <= {mean_size}D"))
    )
    placement = _initial_placement(
        nodes.filter("NOT is_filler").select("node", "size"), layout
    )
    for round_index in range(n_rounds):
        placement = checkpoint(_propagate_labels(placement, edges, layout, round_index))
    filler_nodes = nodes.filter("is_filler").select("node", "size")
    placement = placement.union(
        layout.pour(filler_nodes, "node", layout.loads(placement))
    )

    node_shards = checkpoint(
        placement.drop("size").join(nodes.select("node", "n_rows"), "node")
    )
    df = checkpoint(
        skew_join_by_counts(df, node_shards, ["node"], F.col("n_rows")).drop(
            "node", "n_rows"
        )
    )
    max_deviation = max(max_size, tolerance * layout.capacity)
    if any(abs(load - layout.capacity) > max_deviation for load in layout.loads(df)):
        df = _rebalance_overflow(df, layout)
    numbered = _with_prefix_sum(df, ["shard"], n_shards, "draw", F.lit(1))
    return numbered.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


def write_shards(docs: DataFrame, placement: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new Parquet directory, partitioned by shard.

    ``placement`` is the result of ``assign_shards``. A large shard spans multiple files, with file
    names and rows in slot order. Null text is written as an empty string.
    """
    texts = docs.select("doc_id", text_column()).distinct()
    texts = texts.select(F.struct("doc_id", *_size_and_checksum()).alias("key"), "text")
    slots = placement.withColumn("key", F.struct("doc_id", "size", "text_crc32"))
    sharded_docs = slots.join(texts, "key").select("shard", "slot", "doc_id", "text")
    checkpoint(sharded_docs).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _size_and_checksum() -> list[Column]:
    size = F.octet_length(text_column()).cast("long") + ROW_OVERHEAD_BYTES
    return [size.alias("size"), F.crc32(text_column()).alias("text_crc32")]


class _ShardLayout:
    """Shard count, target bytes per shard and imbalance tolerance."""

    def __init__(self, count: int, capacity: float, tolerance: float):
        self.count = count
        self.capacity = capacity
        self.tolerance = tolerance

    def loads(self, placement: DataFrame) -> list[int]:
        """Return the total bytes in each shard."""
        size_by_shard = dict(placement.groupBy("shard").sum("size").collect())
        return [size_by_shard.get(shard, 0) for shard in range(self.count)]

    def pour(self, df: DataFrame, order_col: str, loads: Sequence[int]) -> DataFrame:
        """Assign ``shard`` by water-filling: bring the least-loaded shards up to a common size."""
        total_size = df.agg(F.sum("size")).first()[0] or 0
        target_load = min(
            (total_size + load_sum) / n
            for n, load_sum in enumerate(accumulate(sorted(loads)), 1)
        )
        boundaries = list(accumulate(max(target_load - load, 0) for load in loads))
        midpoint = F.col("before") + F.col("size") / 2
        shard = F.size(
            F.filter(
                _double_array_literal(boundaries[:-1]),
                lambda boundary: boundary <= midpoint,
            )
        )
        with_offsets = _with_prefix_sum(df, [], 1, order_col, F.col("size"))
        return with_offsets.select(*df.columns, shard.alias("shard"))


def _double_array_literal(values: Sequence[float]) -> Column:
    literals = ", ".join(f"{float(value)}D" for value in values)
    return F.expr(f"array({literals})").cast("array<double>")


def _with_prefix_sum(
    df: DataFrame, group_cols: list[str], n_groups: int, order_col: str, amount: Column
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``amount`` per group, ordered by ``order_col``.

    ``order_col`` must be a uniform hash, so its top bits split each of the few groups into even
    slices. The slice offsets are broadcast: at most 16 rows per shuffle partition, plus two per
    group.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_bits = max((8 * n_partitions // n_groups).bit_length(), 1)
    sliced = df.withColumns(
        {"slice": F.shiftright(order_col, 64 - n_bits), "amount": amount}
    )
    slice_offset = F.sum("amount").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - F.col("amount")
    totals = sliced.groupBy(*group_cols, "slice").agg(F.sum("amount").alias("amount"))
    offsets = totals.select(*group_cols, "slice", slice_offset.alias("offset"))
    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(order_col)
    running_total = F.sum("amount").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(F.broadcast(offsets), [*group_cols, "slice"]).select(
        *df.columns, (F.col("offset") + running_total - F.col("amount")).alias("before")
    )


def _with_unique_hash(df: DataFrame) -> DataFrame:
    """Add a hash column ``draw`` that differs between duplicate rows and is order-independent.

    Duplicate rows are counted, then numbered in batches that separate tasks can explode.
    """
    batch_size = 1 << 16
    return checkpoint(
        df.groupBy(*df.columns)
        .count()
        .withColumn("first", F.expr(f"explode(sequence(0, count - 1, {batch_size}))"))
        .repartition("doc_id", "node", "first")
        .withColumn(
            "copy",
            F.expr(f"explode(sequence(first, least(first + {batch_size}, count) - 1))"),
        )
        .select(*df.columns, F.xxhash64("copy", "node", "doc_id").alias("draw"))
    )


def _split_oversized(df: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Split duplicate groups that exceed shard capacity into nodes that fit.

    There are fewer such groups than shards, so they are safe to collect.
    """
    groups = df.groupBy("node").agg(
        F.sum("size").alias("size"), F.count("*").alias("n_rows")
    )
    oversized = groups.filter((F.col("size") > layout.capacity) & (F.col("n_rows") > 1))
    node_ids = [group.node for group in oversized.collect()]
    if not node_ids:
        return df
    is_oversized = F.col("node").isin(node_ids)
    numbered = _with_prefix_sum(
        df.filter(is_oversized), ["node"], len(node_ids), "draw", F.lit(1)
    )
    split_index = F.expr(f"before DIV greatest(floor({layout.capacity}D / size), 1)")
    split_rows = numbered.withColumn("node", F.xxhash64("node", split_index)).drop(
        "before"
    )
    return df.filter(~is_oversized).union(checkpoint(split_rows))


def _build_node_key_edges(doc_metadata: DataFrame) -> DataFrame:
    """Return an edge per ``node`` and shared ``key``, with the per-neighbour weight ``pull``.

    The weights of a node's neighbours through one key sum to 1, so boilerplate cannot outweigh a
    real link.
    """
    edges = checkpoint(
        doc_metadata.select("node", F.explode("keys").alias("key")).distinct()
    )
    key_stats = edges.groupBy("key").agg(
        F.count("*").alias("n"), F.min("node").alias("founder")
    )
    edges = skew_join_by_counts(
        edges, checkpoint(key_stats.filter("n > 1")), ["key"], F.col("n")
    )
    return edges.selectExpr("node", "key", "founder", "1 / (n - 1) AS pull")


def _initial_placement(nodes: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Assign the few heavy nodes, largest first, to the least-loaded shard; water-fill the rest."""
    is_heavy = F.col("size") > layout.capacity / _HEAVY_NODES_PER_SHARD

    def assign_node(state: Column, node: Column) -> Column:
        least_loaded = (
            F.array_position(state.loads, F.array_min(state.loads)) - 1
        ).cast("int")
        loads = F.transform(
            state.loads,
            lambda load, shard: load
            + node["size"] * (shard == least_loaded).cast("long"),
        )
        placement = F.array_append(state.placed, node.withField("shard", least_loaded))
        return F.struct(loads.alias("loads"), placement.alias("placed"))

    initial_state = F.struct(F.array_repeat(F.lit(0), layout.count), F.array()).cast(
        "struct<loads: array<long>, placed: array<struct<size: long, node: long, shard: int>>>"
    )
    largest_first = F.sort_array(F.collect_list(F.struct("size", "node")), asc=False)
    heavy = nodes.filter(is_heavy).agg(
        F.aggregate(largest_first, initial_state, assign_node).alias("state")
    )
    heavy = checkpoint(
        heavy.select(F.inline("state.placed")).select("node", "size", "shard")
    )
    return checkpoint(
        heavy.union(layout.pour(nodes.filter(~is_heavy), "node", layout.loads(heavy)))
    )


def _propagate_labels(
    placement: DataFrame, edges: DataFrame, layout: _ShardLayout, seed: int
) -> DataFrame:
    """Run one round of label propagation. Quotas may use the capacity left for filler nodes."""
    loads = layout.loads(placement)
    mean_load = sum(loads) / layout.count
    slack = max(layout.capacity - mean_load, layout.tolerance * layout.capacity)
    inbound_quotas = _double_array_literal([mean_load + slack - load for load in loads])
    outbound_quotas = _double_array_literal(
        [load - mean_load + slack for load in loads]
    )

    # Accept proposals in batches, so that no single task ranks all proposals for a shard.
    batch_keys = ["shard", "target", "level", "lot"]
    proposals = _propose_moves(
        placement, edges, inbound_quotas[F.col("shard")] > slack / 16, seed
    ).withColumns(
        {
            "level": F.floor(F.log2("gain")),
            "lot": F.pmod(F.xxhash64("node", F.lit(seed)), _N_LOTS),
        }
    )
    proposals = checkpoint(proposals)
    accepted = proposals.groupBy(*batch_keys).agg(F.sum("size").alias("size"))
    for shard_col, quota in (
        ("target", inbound_quotas[F.col("target")]),
        ("shard", outbound_quotas[F.col("shard")]),
    ):
        window = Window.partitionBy(shard_col).orderBy(
            F.desc("level"), F.xxhash64(*batch_keys)
        )
        ranked = accepted.filter(F.col("size") <= quota).withColumn(
            "sum", F.sum("size").over(window)
        )
        accepted = ranked.filter(F.col("sum") <= quota)
    moves = proposals.join(accepted, batch_keys, "semi").select("node", "target")
    with_targets = placement.join(moves, "node", "left")
    return with_targets.selectExpr("node", "size", "coalesce(target, shard) AS shard")


def _propose_moves(
    placement: DataFrame, edges: DataFrame, has_capacity: Column, seed: int
) -> DataFrame:
    """Return the nodes that would ``gain`` neighbours by moving to a ``target`` shard.

    Each key has one preferred shard. Its nodes in that shard stay and the others move to it, which
    prevents neighbours from simply swapping shards.
    """
    edge_shards = checkpoint(edges.join(placement, "node"))
    tiebreaker = F.xxhash64("founder", "shard", F.lit(seed))
    best_shard = F.max(F.struct(has_capacity, "count", tiebreaker, "shard")).over(
        Window.partitionBy("key")
    )
    shard_counts = (
        edge_shards.groupBy("key", "founder", "shard")
        .count()
        .withColumn("best", best_shard)
    )
    best_move = F.max(
        F.when(F.col("target") != F.col("shard"), F.struct("there", "target"))
    )
    return (
        skew_join_by_counts(
            edge_shards,
            checkpoint(shard_counts.drop("founder")),
            ["key", "shard"],
            F.col("count"),
        )
        .repartition("node")
        .groupBy("node", "size", "shard", F.col("best.shard").alias("target"))
        .agg(
            F.expr("round(sum(pull * best.count), 9) AS there"),
            F.expr("sum(pull * (count - 1)) AS here"),
        )
        .groupBy("node", "size", "shard")
        .agg(
            best_move.target.alias("target"),
            F.round(best_move.there - F.sum("here"), 6).alias("gain"),
        )
        .filter("gain > 0")
    )


def _rebalance_overflow(df: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Move overflow rows to underfilled shards when whole groups cannot be packed evenly."""
    with_offsets = checkpoint(
        _with_prefix_sum(df, ["shard"], layout.count, "draw", F.col("size"))
    )
    fits = F.col("before") + F.col("size") / 2 <= layout.capacity
    retained = with_offsets.filter(fits).drop("before")
    overflow = with_offsets.filter(~fits).drop("before")
    reassigned = layout.pour(overflow.drop("shard"), "draw", layout.loads(retained))
    return checkpoint(retained.unionByName(reassigned))
