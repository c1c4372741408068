"""Persisted tree models, and scoring them with native Spark expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import (
    array_literal,
    long_expression,
    quoted,
    sql_literal,
)
from ledgersift.functions.numeric import sigmoid
from ledgersift.operators.reshape import with_columns_no_pushdown
from ledgersift.schema import KEY
from ledgersift.sources.tables import small_table

BOOSTED, SINGLE_TREE = "boosted", "single_tree"

TREE_SCHEMA = """
    tree_id bigint,
    model_name string,
    nodes array<struct<
        node: int, feature: string, threshold: double, null_left: boolean,
        left_node: int, right_node: int, cover: bigint, leaf_value: double
    >>
"""

# Models are serialised with every task, so their size is validated on load.
MAX_NODES = 1_000_000
# Nested conditionals for larger trees would exceed the JVM's compilation size limit.
MAX_NESTED_NODES = 63


class Node(NamedTuple):
    """A split or leaf node. Values <= ``threshold`` go left, as do nulls if ``null_left``."""

    node: int
    feature: str | None = None
    threshold: float | None = None
    null_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    cover: int = 1
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.left_node is None


@dataclass(frozen=True)
class Tree:
    """One tree of a model, with its nodes keyed by ID. The root is node 0."""

    tree_id: int
    model_name: str
    nodes: dict[int, Node]

    @cached_property
    def paths(self) -> list[tuple[Node, ...]]:
        """All root-to-leaf paths, from left to right."""
        leaf_paths, stack = [], [(self.nodes[0],)]
        while stack:
            path = stack.pop()
            if path[-1].is_leaf:
                leaf_paths.append(path)
            else:
                children = (path[-1].right_node, path[-1].left_node)
                stack.extend((*path, self.nodes[child]) for child in children)
        return leaf_paths


def load_trees(table: DataFrame, model_name: str | None = None) -> list[Tree]:
    """Load the trees from a ``TREE_SCHEMA`` table, optionally filtered to one model."""
    if model_name is not None:
        table = table.filter(F.col("model_name") == model_name)
    n_nodes = table.select(F.sum(F.size("nodes"))).first()[0] or 0
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"the trees have {n_nodes} nodes; at most {MAX_NODES} are supported"
        )

    def parse_nodes(row) -> dict[int, Node]:
        return {node.node: Node(**node.asDict()) for node in row.nodes}

    trees = [
        Tree(row.tree_id, row.model_name, parse_nodes(row)) for row in table.collect()
    ]
    return sorted(trees, key=lambda tree: tree.tree_id)


def trees_table(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Convert trees to a ``TREE_SCHEMA`` DataFrame; the inverse of ``load_trees``."""
    rows = [
        (tree.tree_id, tree.model_name, list(tree.nodes.values())) for tree in trees
    ]
    return small_table(spark, rows, TREE_SCHEMA)


def split_features(trees: Sequence[Tree]) -> list[str]:
    """Return the sorted names of the features that any of the trees splits on."""
    nodes = (node for tree in trees for node in tree.nodes.values())
    return sorted({node.feature for node in nodes if not node.is_leaf})


def feature_array(features: Sequence[str]) -> Column:
    """Combine the ``features`` columns into one array of doubles."""
    return F.array(*map(quoted, features)).cast("array<double>")


def _nested_if_sql(tree: Tree, node: Node, field: str) -> str:
    if node.is_leaf:
        return sql_literal(getattr(node, field))
    condition = f"{quoted(node.feature)} <= {sql_literal(node.threshold)}"
    left = _nested_if_sql(tree, tree.nodes[node.left_node], field)
    right = _nested_if_sql(tree, tree.nodes[node.right_node], field)
    return f"IF(coalesce({condition}, {sql_literal(node.null_left)}), {left}, {right})"


def _traverse_tree(tree: Tree, field: str) -> Column:
    """Traverse the tree using arrays of node fields. Slower than nested IFs; handles any depth."""
    nodes = list(tree.nodes.values())
    index_by_id = {node.node: i for i, node in enumerate(nodes)}
    features = split_features([tree])

    def build_array(getter) -> Column:
        return array_literal(map(getter, nodes))

    feature_indices = build_array(
        lambda node: 0 if node.is_leaf else features.index(node.feature)
    )
    thresholds = build_array(lambda node: node.threshold)
    null_left = build_array(lambda node: node.null_left)
    # Leaves point to themselves, so extra iterations are no-ops once a row reaches a leaf.
    left = build_array(
        lambda node: index_by_id[node.node if node.is_leaf else node.left_node]
    )
    right = build_array(
        lambda node: index_by_id[node.node if node.is_leaf else node.right_node]
    )

    def descend(index: Column, _level: Column) -> Column:
        goes_left = F.coalesce(
            feature_array(features)[feature_indices[index]] <= thresholds[index],
            null_left[index],
        )
        return F.when(goes_left, left[index]).otherwise(right[index])

    levels = F.array_repeat(F.lit(0), max(map(len, tree.paths)) - 1)
    return build_array(lambda node: getattr(node, field))[
        F.aggregate(levels, F.lit(index_by_id[0]), descend)
    ]


def predict_leaf(tree: Tree, field: Literal["node", "leaf_value"]) -> Column:
    """Return the node ID or the value of each row's predicted leaf."""
    if len(tree.nodes) > MAX_NESTED_NODES:
        return _traverse_tree(tree, field)
    return long_expression(_nested_if_sql(tree, tree.nodes[0], field))


def margin(trees: Sequence[Tree]) -> Column:
    """Sum the predicted leaf values, in log-odds. Pairwise sums keep the expression shallow."""
    if len(trees) > 1:
        return margin(trees[: len(trees) // 2]) + margin(trees[len(trees) // 2 :])
    return predict_leaf(trees[0], "leaf_value") if trees else F.lit(0.0)


def with_risk_score(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Add the ``risk_score`` predicted by the tree ensemble."""
    return with_columns_no_pushdown(accounts, {"risk_score": sigmoid(margin(trees))})


def score_each_model(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Compute ``margin`` and ``risk_score`` in a single pass, one row per model and account."""
    model_names = sorted({tree.model_name for tree in trees})
    margins = [
        margin([tree for tree in trees if tree.model_name == name])
        for name in model_names
    ]
    margin_by_model = F.map_from_arrays(
        F.lit(model_names).cast("array<string>"), "margins"
    )
    return (
        accounts.withColumn("margins", F.array(*margins).cast("array<double>"))
        .select(KEY, F.explode(margin_by_model).alias("model_name", "margin"))
        .select(
            "model_name", KEY, "margin", sigmoid(F.col("margin")).alias("risk_score")
        )
    )
