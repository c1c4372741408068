"""Global feature importance and feature dependence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import ranking_metrics
from ledgersift.explain.shapley import COMPARISON_DECIMALS, explode_contributions
from ledgersift.features.splits import SEED, with_random_position
from ledgersift.functions.numeric import stable
from ledgersift.models.training import RiskModel
from ledgersift.operators.bins import aggregate_by_decile
from ledgersift.operators.reshape import union_all
from ledgersift.profiling.columns import fill_missing_feature_rows
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint


def _rank_by_importance(*by: str) -> Column:
    order = [F.round("importance", COMPARISON_DECIMALS).desc(), "feature"]
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))


def shapley_importance(explanations: dict[str, DataFrame]) -> DataFrame:
    """Rank each model's features by mean absolute contribution."""
    contributions = union_all(
        explode_contributions(explained).withColumn("model_name", F.lit(name))
        for name, explained in explanations.items()
    )
    total_importance = F.sum("importance").over(Window.partitionBy("model_name"))
    return (
        contributions.groupBy("model_name", "feature")
        .agg(F.avg(F.abs("contribution")).alias("importance"))
        .withColumn("share", F.try_divide("importance", total_importance))
        .withColumn("importance_rank", _rank_by_importance("model_name"))
    )


def shapley_dependence(explained: DataFrame) -> DataFrame:
    """Summarise each feature's contributions by value decile, with a separate bin for nulls.

    A wide range of contributions within one bin means that the feature interacts with others.
    """
    value_stats = (
        explode_contributions(explained)
        .groupBy("feature", stable("feature_value").alias("value"))
        .agg(
            F.count("*").alias("n"),
            F.sum("contribution").alias("total"),
            F.min("contribution").alias("lowest"),
            F.max("contribution").alias("highest"),
        )
    )
    return aggregate_by_decile(
        value_stats,
        ["feature"],
        F.sum("n").alias("n_accounts"),
        (F.sum("total") / F.sum("n")).alias("mean_contribution"),
        F.min("lowest").alias("min_contribution"),
        F.max("highest").alias("max_contribution"),
    )


def permutation_importance(
    held_out: DataFrame,
    model: RiskModel,
    features: Sequence[str],
    n_repeats: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in ROC-AUC on labelled, held-out accounts when each feature is permuted.

    Accounts are ordered pseudo-randomly, and repeat ``r`` applies a cyclic shift of ``r``
    positions to the feature's values. This is a true permutation and needs only one join. All
    features and repeats are scored in a single pass.
    """
    indexed = checkpoint(
        with_random_position(held_out.select(KEY, LABEL, *features), [], seed)
    )
    donors = indexed.select("position", F.struct(*features).alias("donor"))
    feature = F.col("feature")
    repeat = F.col("repeat")
    variants = (
        indexed.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(n_repeats))))
        .withColumn(
            "position", (F.col("position") - 1 + repeat) % F.col("group_size") + 1
        )
        .join(donors, "position")
        .withColumn("feature", F.explode(F.lit(list(features))))
        .withColumns(
            {
                name: F.when(feature == name, F.col("donor")[name]).otherwise(
                    F.col(name)
                )
                for name in features
            }
        )
        .drop("donor")
        .unionByName(indexed, allowMissingColumns=True)
    )
    aucs = checkpoint(
        ranking_metrics(model.score(variants, "score"), ["feature", "repeat"])
    )
    baseline_auc = aucs.filter(feature.isNull()).select(F.max("roc_auc")).scalar()
    auc_stats = aucs.groupBy("feature").agg(
        F.max(F.col("n_positive") + F.col("n_negative")).alias("n_accounts"),
        F.avg("roc_auc").alias("shuffled_auc"),
        F.stddev_samp("roc_auc").alias("sd_importance"),
    )
    return (
        fill_missing_feature_rows(auc_stats, features)
        .withColumn("baseline_auc", baseline_auc)
        .select(
            "feature",
            F.coalesce("n_accounts", F.lit(0)).alias("n_accounts"),
            "baseline_auc",
            "shuffled_auc",
            (F.col("baseline_auc") - F.col("shuffled_auc")).alias("importance"),
            "sd_importance",
        )
        .withColumn("importance_rank", _rank_by_importance())
    )
