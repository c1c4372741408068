"""Export fitted Spark ML trees to the storage format used for scoring, auditing and explanation."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.numeric import ROUNDING_DECIMALS
from ledgersift.models.classifiers import BoostedTrees, DecisionTree
from ledgersift.models.inputs import MISSING_SENTINEL
from ledgersift.models.training import RiskModel, TrainingSet
from ledgersift.models.trees import BOOSTED, SINGLE_TREE, Node, Tree


def export_trees(
    train: TrainingSet,
    classifier: DecisionTree | BoostedTrees,
    model: RiskModel,
    model_dir: str,
) -> list[Tree]:
    """Return ``trees_over_inputs`` for a numeric-only model, using the original feature names.

    As in the model itself, split conditions apply to rounded feature values.
    """
    if not train.has_both_classes:
        return [_single_leaf_tree(train, classifier)]
    feature_by_input = dict(
        zip(model.features.inputs, model.features.numeric, strict=True)
    )

    def convert_node(node: Node) -> Node:
        if node.is_leaf:
            return node
        return node._replace(
            feature=feature_by_input[node.feature],
            threshold=_round_down(node.threshold),
        )

    return [
        Tree(
            tree.tree_id,
            tree.model_name,
            {node_id: convert_node(node) for node_id, node in tree.nodes.items()},
        )
        for tree in trees_over_inputs(model, model_dir)
    ]


def trees_over_inputs(model: RiskModel, model_dir: str) -> list[Tree]:
    """Read a saved model's trees from ``model_dir``, with splits on its preprocessed inputs.

    The saved files are the only public way to access tree nodes in PySpark. Boosted leaves hold
    log-odds and single-tree leaves hold positive rates. A node's cover is its training row count.
    """
    spark_model = model.classifier
    nodes_df = SparkSession.active().read.parquet(
        f"{model_dir}/stages/*_{spark_model.uid}/data"
    )
    if isinstance(spark_model, GBTClassificationModel):
        # Spark's boosted margin is half the log-odds.
        name, scales = BOOSTED, [2 * weight for weight in spark_model.treeWeights]
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        name, scales = SINGLE_TREE, [1.0]
        nodes_df = nodes_df.withColumn("treeID", F.lit(0))

    nodes: dict[int, dict[int, Node]] = defaultdict(dict)
    for row in nodes_df.collect():
        nodes[row.treeID][row.id] = _parse_node(
            row, model.features.inputs, scales[row.treeID]
        )
    return [Tree(tree_id, name, nodes[tree_id]) for tree_id in sorted(nodes)]


def _single_leaf_tree(
    train: TrainingSet, classifier: DecisionTree | BoostedTrees
) -> Tree:
    name = SINGLE_TREE
    value = train.constant_score(classifier)
    if isinstance(classifier, BoostedTrees):
        name = BOOSTED
        value = math.log(value / (1 - value))
    return Tree(0, name, {0: Node(0, cover=max(train.n_accounts, 1), leaf_value=value)})


def _parse_node(row: Row, features: Sequence[str], scale: float) -> Node:
    if row.leftChild < 0:
        return Node(row.id, cover=row.rawCount, leaf_value=scale * row.prediction)
    threshold = row.split.leftCategoriesOrThreshold[0]
    return Node(
        row.id,
        features[row.split.featureIndex],
        threshold,
        null_left=MISSING_SENTINEL <= threshold,
        left_node=row.leftChild,
        right_node=row.rightChild,
        cover=row.rawCount,
    )


def _round_down(threshold: float) -> float:
    """Round a threshold down to ``ROUNDING_DECIMALS``, preserving how it splits rounded values."""
    rounded = round(threshold, ROUNDING_DECIMALS)
    return (
        rounded
        if rounded <= threshold
        else round(rounded - 10**-ROUNDING_DECIMALS, ROUNDING_DECIMALS)
    )
