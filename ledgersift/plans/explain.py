"""Queries that explain risk scores."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.evaluation.cases import THRESHOLD
from ledgersift.explain import importance, jobs, rules, shapley
from ledgersift.features import splits
from ledgersift.models.classifiers import BoostedTrees
from ledgersift.models.inputs import Features
from ledgersift.models.linear import LinearModel
from ledgersift.models.training import TrainingSet
from ledgersift.models.trees import BOOSTED, SINGLE_TREE, load_trees
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import KEY, NUMERIC_COLUMNS
from ledgersift.sources.scratch import checkpoint, new_scratch_path


def linear_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values per account and feature for the saved linear model."""
    ledger = Ledger(spark, data_dir)
    model = LinearModel.from_table(ledger.table("model_weights"))
    return shapley.explode_contributions(shapley.explain_linear(ledger.master, model))


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values per account and feature for the saved boosted trees."""
    ledger = Ledger(spark, data_dir)
    trees = load_trees(ledger.table("model_trees"), BOOSTED)
    shap_df = shapley.explain_trees(ledger.master, trees)
    return shapley.explode_contributions(shap_df).drop("feature_value")


def shap_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of the saved linear and boosted models by SHAP importance."""
    ledger = Ledger(spark, data_dir)
    accounts = checkpoint(ledger.master.select(KEY, *NUMERIC_COLUMNS))
    linear_model = LinearModel.from_table(ledger.table("model_weights"))
    trees = load_trees(ledger.table("model_trees"), BOOSTED)
    return importance.shapley_importance(
        {
            "linear": shapley.explain_linear(accounts, linear_model),
            BOOSTED: shapley.explain_trees(accounts, trees),
        }
    )


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how SHAP values vary with feature values for the saved boosted model."""
    ledger = Ledger(spark, data_dir)
    trees = load_trees(ledger.table("model_trees"), BOOSTED)
    return importance.shapley_dependence(shapley.explain_trees(ledger.master, trees))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and measure the out-of-time ROC-AUC drop from permuting each feature."""
    accounts = Ledger(spark, data_dir).split_by_time(NUMERIC_COLUMNS)
    training_set = TrainingSet(
        splits.filter_split(accounts, splits.TRAIN), Features(NUMERIC_COLUMNS)
    )
    test_df = splits.filter_split(accounts, splits.TEST)
    return importance.permutation_importance(
        test_df, training_set.fit(BoostedTrees()), NUMERIC_COLUMNS
    )


def decision_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's decision path through the saved decision tree."""
    ledger = Ledger(spark, data_dir)
    return rules.decision_paths(
        ledger.master, load_trees(ledger.table("model_trees"), SINGLE_TREE)
    )


def leaf_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current accounts, total and positive, that match each saved leaf rule."""
    ledger = Ledger(spark, data_dir)
    trees = load_trees(ledger.table("model_trees"))
    return rules.leaf_rule_summary(ledger.with_labels(ledger.master), trees)


def review_reasons(
    spark: SparkSession, data_dir: str, min_score: float = THRESHOLD
) -> DataFrame:
    """Return the three features that most increase each high-risk account's score."""
    ledger = Ledger(spark, data_dir)
    trees = load_trees(ledger.table("model_trees"), BOOSTED)
    return shapley.review_reasons(ledger.master, trees, min_score)


def explain_trained_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train boosted trees, save the model for audit, and explain every account's score."""
    accounts = Ledger(spark, data_dir).split_by_time(NUMERIC_COLUMNS)
    target_dir = output_dir or new_scratch_path(spark, "explanation")
    return jobs.train_and_explain(accounts, NUMERIC_COLUMNS, BoostedTrees(), target_dir)
