"""Readable decision rules from trees: per-account decision paths and per-leaf statistics."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import array_literal
from ledgersift.models.inputs import MISSING_SENTINEL
from ledgersift.models.trees import (
    Node,
    Tree,
    feature_array,
    split_features,
    predict_leaf,
)
from ledgersift.operators.lookup import LookupTable
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.tables import small_table

LEAF_KEY = ["tree_id", "leaf_node"]

_LEAF_SCHEMA = """
    model_name string, tree_id bigint, leaf_node int, leaf_value double, cover_share double,
    path string, rule string, tested array<string>
"""


def _format_split_condition(parent: Node, child: Node) -> str:
    is_left_child = child.node == parent.left_node
    if parent.null_left and parent.threshold <= MISSING_SENTINEL / 2:
        return f"({parent.feature} is {'null' if is_left_child else 'not null'})"
    null_clause = "or null" if is_left_child == parent.null_left else "and not null"
    return f"({parent.feature} {'<=' if is_left_child else '>'} {parent.threshold!r} {null_clause})"


def leaves_table(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """Return one row per leaf, with the node IDs, rule and split features of its path."""
    rows = [
        (
            tree.model_name,
            tree.tree_id,
            path[-1].node,
            path[-1].leaf_value,
            path[-1].cover / path[0].cover,
            ">".join(str(node.node) for node in path),
            " AND ".join(_format_split_condition(*edge) for edge in pairwise(path))
            or "all accounts",
            [node.feature for node in path[:-1]],
        )
        for tree in trees
        for path in tree.paths
    ]
    return small_table(spark, rows, _LEAF_SCHEMA)


def _with_leaf_keys(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    tree_ids = array_literal(tree.tree_id for tree in trees).cast("array<bigint>")
    leaf_ids = F.array(*(predict_leaf(tree, "node") for tree in trees)).cast(
        "array<int>"
    )
    leaf_keys = F.arrays_zip(
        tree_ids.alias("tree_id"), F.col("_leaves").alias("leaf_node")
    )
    return (
        accounts.withColumn("_leaves", leaf_ids)
        .select("*", F.inline(leaf_keys))
        .drop("_leaves")
    )


def with_leaves(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return one row per account and tree, joined to its predicted leaf in ``leaves_table``."""
    leaf_lookup = LookupTable(
        leaves_table(accounts.sparkSession, trees), LEAF_KEY, is_stored=True
    )
    return leaf_lookup.attach(_with_leaf_keys(accounts, trees))


def decision_paths(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return the decision path per account and tree, with a count of splits evaluated on nulls."""
    features = split_features(trees)
    feature_values = F.map_from_arrays(
        F.lit(features).cast("array<string>"), feature_array(features)
    )
    null_splits = F.filter("tested", lambda feature: F.col("values")[feature].isNull())
    return with_leaves(accounts.withColumn("values", feature_values), trees).select(
        KEY,
        *LEAF_KEY,
        "leaf_value",
        "path",
        F.size("tested").alias("depth"),
        F.size(null_splits).alias("n_null_tests"),
        "rule",
    )


def leaf_rule_summary(accounts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return current account and positive counts and training cover for all leaves, even empty ones."""
    leaf_counts = (
        _with_leaf_keys(accounts, trees)
        .groupBy(*LEAF_KEY)
        .agg(
            F.count("*").alias("n_accounts"),
            F.count(LABEL).alias("n_labelled"),
            F.count_if(F.col(LABEL) == 1).alias("n_positive"),
        )
    )
    count_columns = ["n_accounts", "n_labelled", "n_positive"]
    total_accounts = F.sum("n_accounts").over(Window.partitionBy("tree_id"))
    return (
        leaves_table(accounts.sparkSession, trees)
        .join(leaf_counts, LEAF_KEY, "left")
        .fillna(0, count_columns)
        .select(
            "model_name",
            *LEAF_KEY,
            *count_columns,
            F.try_divide("n_positive", "n_labelled").alias("positive_rate"),
            F.try_divide("n_accounts", total_accounts).alias("account_share"),
            "cover_share",
        )
    )
