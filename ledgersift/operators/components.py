"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.lookup import LookupTable, lookup_join
from ledgersift.sources.scratch import checkpoint, checkpoint_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` with an edge (``a``, ``b``) to another node.

    A component is identified by one of its nodes. Each iteration assigns new pseudo-random
    priorities and maps every node to a representative: the minimum by priority among itself and
    its neighbours. Nodes with the same representative are merged. Every iteration shrinks the
    graph by a constant factor in expectation, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The first
    iteration orders by node ID, which immediately contracts every star centred on its smallest
    node. Neighbours are only aggregated, never collected, so high-degree nodes do not cause skew.
    """
    mappings: list[DataFrame] = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges:
        mappings.append(checkpoint(_min_neighbours(edges, seed=len(mappings))))
        representatives = LookupTable(mappings[-1], ["node"], is_stored=True)
        edges, n_edges = _deduplicate_edges(_relabel_edges(edges, representatives))

    if not mappings:
        return edges.toDF("node", "component")
    # Compose the mappings in reverse to keep each join as small as that iteration's graph.
    components_df = mappings.pop().toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, components_df.withColumnRenamed("node", "target"), ["target"]
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return components_df


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges; return the checkpointed edges and their count."""
    distinct_edges = (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return checkpoint_and_measure(distinct_edges, F.count("*"))


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        endpoint: F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        for endpoint in "ab"
    }
    a, b = (
        F.struct(priorities[endpoint].alias("priority"), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["name"].alias("target"))
    )


def _relabel_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    for endpoint in "ab":
        edges = (
            representatives.attach(edges, on=[endpoint])
            .drop(endpoint)
            .withColumnRenamed("target", endpoint)
        )
    return edges
