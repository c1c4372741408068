"""Exact explanations for a saved model of any supported type.

Contributions are relative to the mean output over the model's training accounts. The output is
the score for a single decision tree, and the log-odds of the score for other model types.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.explain.shapley import COMPARISON_DECIMALS, explain_trees
from ledgersift.features import splits
from ledgersift.functions.expressions import quoted
from ledgersift.models.classifiers import DecisionTree
from ledgersift.models.export import trees_over_inputs
from ledgersift.models.inputs import MISSING_SENTINEL, quantise_woe_sql
from ledgersift.models.training import RiskModel
from ledgersift.models.trees import Tree, predict_leaf
from ledgersift.schema import KEY
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table, write_table

_SORTABLE_REASON = """struct<
    order: double, feature: string, feature_value: double, category: string, contribution: double
>"""
# Avoids zero cover on branches that no training account reaches.
_COVER_EPSILON = 1e-12


class SavedModel:
    """A model saved by ``train_model``, loaded and applied to a feature table.

    ``scored`` holds each account's features, its ``split`` at training time and its ``risk_score``.
    """

    def __init__(self, accounts: DataFrame, model_dir: str):
        self._spark = accounts.sparkSession
        model_path = f"{model_dir}/model"
        self.model = RiskModel.load(model_path)
        self._trees = (
            trees_over_inputs(self.model, model_path) if self.model.has_trees else []
        )
        split_assignments = self._spark.read.parquet(
            f"{model_dir}/split.parquet"
        ).select(KEY, "split")
        features = accounts.select(KEY, *map(quoted, self.model.features.names))
        self.scored = checkpoint(
            self.model.score(features.join(split_assignments, KEY, "left"))
        )

    def with_reasons(self, accounts: DataFrame) -> DataFrame:
        """Add ``base_value`` and ``reasons``, an array of all features by descending contribution."""
        features = self.model.features

        def build_reason(index: int, name: str) -> Column:
            contribution = F.col("contribution")[index]
            values = [F.col(quoted(name)), F.lit(None)]
            numeric_value, category = (
                reversed(values) if name in features.categorical else values
            )
            sort_key = -F.round(contribution, COMPARISON_DECIMALS)
            return F.struct(
                sort_key, F.lit(name), numeric_value, category, contribution
            )

        reason_structs = (
            build_reason(*entry).cast(_SORTABLE_REASON)
            for entry in enumerate(features.names)
        )
        sorted_reasons = F.sort_array(F.array(*reason_structs))
        reasons = F.transform(
            sorted_reasons, lambda reason: reason.dropFields("order")
        ).alias("reasons")
        explained = self._with_contributions(self.model.with_inputs(accounts))
        return explained.select(*map(quoted, accounts.columns), "base_value", reasons)

    def decision_paths(self) -> DataFrame:
        """Return the split conditions on every root-to-leaf path; empty for non-tree models.

        A numeric split requires a value <= ``threshold`` if ``at_most`` is true, and a greater one
        otherwise. A categorical split has one row per matching ``category``. ``unknown_passes``
        indicates whether missing numeric values and unseen categories satisfy the condition.
        """
        features = self.model.features
        input_to_feature = dict(zip(features.inputs, features.names, strict=True))
        conditions = [
            (tree.tree_id, path[-1].node, path[-1].leaf_value, step)
            + (
                input_to_feature[parent.feature],
                parent.threshold,
                child.node == parent.left_node,
            )
            for tree in self._trees
            for path in tree.paths
            for step, (parent, child) in enumerate(pairwise(path), 1)
        ]
        base_schema = (
            "tree_id bigint, leaf int, leaf_value double, step int, feature string"
        )
        conditions = small_table(
            self._spark, conditions, f"{base_schema}, threshold double, at_most boolean"
        )

        def satisfies_condition(value: Column) -> Column:
            return (value <= F.col("threshold")) == F.col("at_most")

        is_numeric = F.col("feature").isin(list(features.numeric))
        conditions = conditions.withColumn(
            "unknown_passes",
            satisfies_condition(F.when(is_numeric, MISSING_SENTINEL).otherwise(0)),
        )
        if self.model.evidence is None:
            return conditions.withColumn("category", F.lit(None).cast("string"))
        category_woe = self.model.evidence.withColumnRenamed("value", "category")
        matching_categories = category_woe.join(F.broadcast(conditions), "feature")
        matching_categories = matching_categories.filter(
            satisfies_condition(F.expr(quantise_woe_sql("evidence")))
        )
        join_keys = ["tree_id", "leaf", "step"]
        with_categories = conditions.join(
            matching_categories.select(*join_keys, "category"), join_keys, "left"
        )
        numeric_only_columns = {
            name: F.when(is_numeric, F.col(name)) for name in ("threshold", "at_most")
        }
        return with_categories.withColumns(numeric_only_columns)

    def _with_contributions(self, df: DataFrame) -> DataFrame:
        inputs = self.model.features.inputs
        train_df = self.model.with_inputs(
            self.scored.filter(F.col("split") == splits.TRAIN)
        )
        if self._trees:
            return explain_trees(df, _recompute_covers(train_df, self._trees), inputs)
        if self.model.weights:
            *weights, intercept = self.model.weights
            means = [
                mean or 0.0 for mean in train_df.select(*map(F.avg, inputs)).first()
            ]
            terms = list(zip(weights, inputs, means, strict=True))
            contributions = [
                weight * (F.col(name) - mean) for weight, name, mean in terms
            ]
            base_value = F.lit(
                intercept + sum(weight * mean for weight, _, mean in terms)
            )
        else:
            contributions = [F.lit(0.0)] * len(inputs)
            score = F.col("prediction")
            base_value = (
                score
                if self.model.kind == DecisionTree.name
                else F.log(score / (1 - score))
            )
        return df.withColumns(
            {"contribution": F.array(*contributions), "base_value": base_value}
        )


def write_explanations(
    accounts: DataFrame, model_dir: str, output_dir: str
) -> DataFrame:
    """Write and return the ``contributions`` by account and feature, without refitting the model.

    Also writes each feature's mean absolute contribution as ``importance``, and ``paths``.
    """
    saved_model = SavedModel(accounts, model_dir)
    explained = saved_model.with_reasons(saved_model.scored).withColumn(
        "model", F.lit(saved_model.model.kind)
    )
    value_columns = (
        "feature_value",
        "category",
        "contribution",
        "base_value",
        "risk_score",
    )
    exploded = explained.drop(*saved_model.model.features.names).select(
        "*", F.inline("reasons")
    )
    output_df = exploded.select(KEY, "feature", "split", "model", *value_columns)
    contributions = write_table(output_df, f"{output_dir}/contributions.parquet")
    importance = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("importance")
    )
    write_table(importance, f"{output_dir}/importance.parquet")
    write_table(saved_model.decision_paths(), f"{output_dir}/paths.parquet")
    return contributions


def _recompute_covers(train_df: DataFrame, trees: Sequence[Tree]) -> list[Tree]:
    """Return the trees with covers recomputed from the training accounts' final encoding.

    The saved covers differ slightly because training used out-of-fold category encodings.
    """
    leaves = F.posexplode(F.array(*(predict_leaf(tree, "node") for tree in trees)))
    counts = (
        train_df.select(leaves.alias("tree", "leaf")).groupBy("tree", "leaf").count()
    )
    counts_by_leaf = {row[:2]: row[2] for row in counts.collect()}
    updated_trees = []
    for tree_index, tree in enumerate(trees):
        covers = Counter()
        for *split_nodes, leaf in tree.paths:
            n_accounts = counts_by_leaf.get(
                (tree_index, leaf.node), leaf.cover * _COVER_EPSILON
            )
            covers.update({node.node: n_accounts for node in (*split_nodes, leaf)})
        nodes = {
            node_id: node._replace(cover=covers[node_id])
            for node_id, node in tree.nodes.items()
        }
        updated_trees.append(Tree(tree.tree_id, tree.model_name, nodes))
    return updated_trees
