"""Histogram-based gradient boosting that produces the same model as ``GBTClassifier``.

Spark's estimator scans one cached object per account at every level of every tree, and caches new
objects for each tree. Here the rows are binned once, to one byte per feature. Each level is one
Spark job that aggregates the residuals by bin, and only those histograms leave the executors.
"""

import json
import math
import operator
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.models import histograms
from ledgersift.schema import LABEL
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import resolve_hadoop_path, small_table

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(histograms)

ROWS_PER_TASK = 200_000
# Approximate sample size for candidate thresholds, as in Spark ML. Trees are fitted on all rows.
THRESHOLD_SAMPLE_SIZE = 10_000
N_BINS = 32

_EPSILON = np.finfo(float).eps
_SAVED_NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
"""


@dataclass
class _Node:
    """A tree node, initially a leaf. ``totals`` is its residual count, sum and sum of squares."""

    totals: np.ndarray
    feature: int = -1
    last_bin: int = -1
    left: int = -1
    gain: float = -1.0

    @property
    def mean(self) -> float:
        return float(self.totals[1] / self.totals[0])


def fit_boosted_trees(
    train_df: DataFrame,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    min_leaf: int,
    seed: int,
) -> GBTClassificationModel:
    """Fit boosted regression trees with log loss on numeric ``features`` and a 0/1 ``label``."""
    if min(n_trees, min_leaf) < 1 or max_depth < 0 or not 0 < learning_rate <= 1:
        raise ValueError(
            "need n_trees and min_leaf >= 1, max_depth >= 0, 0 < learning_rate <= 1"
        )
    n_rows, n_labelled = train_df.select(
        F.count("*"), F.count_if(F.col(LABEL).isin(0, 1))
    ).first()
    if not 0 < n_labelled == n_rows:
        raise ValueError(
            "boosting needs at least one row, and a label of 0 or 1 in every row"
        )

    thresholds = _candidate_thresholds(train_df, n_rows, seed)
    # A larger-than-expected sample can produce more than ``N_BINS`` bins.
    n_bins = 1 + max(map(len, thresholds))
    blocks = (
        train_df.select(LABEL, vector_to_array(F.col("features")))
        .coalesce(math.ceil(n_rows / ROWS_PER_TASK))
        .mapInArrow(
            partial(histograms.binned_blocks, thresholds), histograms.BLOCK_SCHEMA
        )
        .rdd.map(tuple)
        .persist(StorageLevel.MEMORY_AND_DISK_DESER)
    )
    weights = [1.0, *[float(learning_rate)] * (n_trees - 1)]
    trees: list[list[_Node]] = []
    try:
        for _ in weights:
            fitted_trees = list(map(_to_binned_tree, trees, weights))
            trees.append(_grow_tree(blocks, n_bins, fitted_trees, max_depth, min_leaf))
    finally:
        blocks.unpersist()
    settings = {
        "maxIter": n_trees,
        "maxDepth": max_depth,
        "stepSize": float(learning_rate),
        "minInstancesPerNode": min_leaf,
        "seed": seed,
    }
    return _as_spark_model(train_df.sparkSession, trees, weights, thresholds, settings)


def _candidate_thresholds(
    train_df: DataFrame, n_rows: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from the same rows Spark ML samples for this seed."""
    spark = train_df.sparkSession
    jdf = train_df.select("features")._jdf
    fraction = min(THRESHOLD_SAMPLE_SIZE / n_rows, 1.0)
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = jdf.rdd().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, jdf.schema()), spark
    )
    values = np.stack(
        sample_df.select(vector_to_array(F.col("features"))).toArrow()[0].to_numpy()
    )
    n_bins = min(N_BINS, n_rows)
    return [
        _equal_frequency_thresholds(column, fraction * n_rows, n_bins)
        for column in values.T
    ]


def _equal_frequency_thresholds(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Return midpoints for roughly equal-frequency bins, zero-padding to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    n_zeros = expected_size - counts.sum()
    if n_zeros > 100 * _EPSILON * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    thresholds = []
    cumulative_counts = np.cumsum(counts).tolist()
    target = stride = expected_size / n_bins
    for index, midpoint in enumerate(midpoints):
        if abs(cumulative_counts[index] - target) < abs(
            cumulative_counts[index + 1] - target
        ):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def _grow_tree(
    blocks: RDD,
    n_bins: int,
    fitted_trees: list[histograms.BinnedTree],
    max_depth: int,
    min_leaf: int,
) -> list[_Node]:
    """Grow the next tree, making one pass over the data per level."""
    tree, frontier = [_Node(np.ones(3))], [0]
    for depth in range(max(max_depth, 1)):
        build_histograms = partial(
            histograms.residual_totals,
            fitted_trees,
            _to_binned_tree(tree, 0),
            frontier,
            n_bins,
        )
        first_child_id = len(tree)
        for node_id, histogram in zip(
            frontier, blocks.map(build_histograms).reduce(operator.add), strict=True
        ):
            node = tree[node_id]
            left = histogram.cumsum(axis=1)
            right = left[:, -1:] - left
            if depth == 0:
                node.totals = left[0, 0] + right[0, 0]
            gains = _split_gains(node.totals, left, right, min_leaf)
            best = divmod(int(gains.argmax()), n_bins)
            if depth < max_depth and gains[best] > 0:
                (node.feature, node.last_bin), node.left, node.gain = (
                    best,
                    len(tree),
                    gains[best],
                )
                tree += [_Node(left[best].copy()), _Node(right[best].copy())]
        child_ids = range(first_child_id, len(tree))
        frontier = [
            node_id
            for node_id in child_ids
            if abs(_variance(tree[node_id].totals)) >= _EPSILON
        ]
        if not frontier:
            break
    return tree


def _split_gains(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if a child has fewer than ``min_leaf`` rows."""
    n = parent[0]
    n_left = left[..., 0]
    n_right = right[..., 0]
    gains = (
        _variance(parent)
        - n_left / n * _variance(left)
        - n_right / n * _variance(right)
    )
    return np.where(np.minimum(n_left, n_right) >= min_leaf, gains, 0)


def _variance(totals: np.ndarray) -> np.ndarray:
    n = np.maximum(totals[..., 0], 1)
    total = totals[..., 1]
    sum_squares = totals[..., 2]
    return (sum_squares - total * total / n) / n


def _to_binned_tree(tree: Sequence[_Node], weight: float) -> histograms.BinnedTree:
    return [
        (node.feature, node.last_bin, node.left, weight * node.mean) for node in tree
    ]


def _as_spark_model(
    spark: SparkSession,
    trees: Sequence[Sequence[_Node]],
    weights: Sequence[float],
    thresholds: Sequence[np.ndarray],
    settings: dict[str, float],
) -> GBTClassificationModel:
    """Save the trees in Spark ML's model format and load them, the only way to import trees."""
    uid = GBTClassifier().uid
    now = int(time.time() * 1000)

    def build_metadata(
        class_name: str, params: dict[str, float], **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "timestamp": now,
        }
        header |= {
            "sparkVersion": spark.version,
            "numFeatures": len(thresholds),
            **extra_fields,
        }
        defaults = {"impurity": "variance"}
        return json.dumps({**header, "paramMap": params, "defaultParamMap": defaults})

    def serialize_node(node_id: int, node: _Node) -> tuple:
        stats = (
            node.mean,
            _variance(node.totals),
            node.totals.tolist(),
            int(node.totals[0]),
        )
        if node.feature < 0:
            return node_id, *stats, node.gain, -1, -1, (-1, [], -1)
        split = (node.feature, [thresholds[node.feature][node.last_bin]], -1)
        return node_id, *stats, node.gain, node.left, node.left + 1, split

    model_metadata = build_metadata(
        "classification.GBTClassificationModel", settings, numTrees=len(trees)
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, serialize_node(*node))
        for tree_id, tree in enumerate(trees)
        for node in enumerate(tree)
    ]
    datasets = {
        "metadata": ("text", [(model_metadata,)], "value string"),
        "treesMetadata": (
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        "data": ("parquet", node_rows, _SAVED_NODE_SCHEMA),
    }
    model_dir = new_scratch_path(spark, "boosted-trees")
    try:
        for name, (file_format, rows, schema) in datasets.items():
            small_table(spark, rows, schema).coalesce(1).write.save(
                f"{model_dir}/{name}", file_format
            )
        return GBTClassificationModel.load(model_dir)
    finally:
        file_system, path = resolve_hadoop_path(spark, model_dir)
        file_system.delete(path, True)
