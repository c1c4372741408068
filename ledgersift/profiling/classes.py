"""Class balance and feature comparisons between positive and negative accounts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import area_under_roc, class_counts
from ledgersift.functions.numeric import stable
from ledgersift.operators.bins import aggregate_by_decile
from ledgersift.operators.quantiles import quantile
from ledgersift.operators.reshape import unpivot_numeric
from ledgersift.preprocessing.labels import filter_labelled
from ledgersift.profiling.columns import fill_missing_feature_rows
from ledgersift.schema import LABEL
from ledgersift.sources.scratch import checkpoint


def class_balance(accounts: DataFrame) -> DataFrame:
    """Return the count and share of accounts per ``label``, including unlabelled accounts."""
    global_window = Window.partitionBy()
    n_accounts = F.col("n_accounts")
    n_labelled = F.when(F.col(LABEL).isNotNull(), n_accounts)
    return (
        accounts.groupBy(LABEL)
        .agg(F.count("*").alias("n_accounts"))
        .withColumn("share", n_accounts / F.sum(n_accounts).over(global_window))
        .withColumn(
            "share_of_labelled", n_labelled / F.sum(n_labelled).over(global_window)
        )
    )


def class_balance_by_segment(
    accounts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute the positive rate for each dimension value and its lift over the overall rate."""
    segments = checkpoint(
        filter_labelled(accounts)
        .unpivot(LABEL, list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("n_accounts"), F.sum(LABEL).alias("n_positive"))
    )
    overall_rate = segments.select(
        F.try_divide(F.sum("n_positive"), F.sum("n_accounts"))
    )
    rate = F.col("n_positive") / F.col("n_accounts")
    return segments.withColumns(
        {"positive_rate": rate, "lift": F.try_divide(rate, overall_rate.scalar())}
    )


def feature_contrast(accounts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class count, mean and exact median, and its univariate ROC-AUC.

    ``auc`` is above 0.5 when positive accounts tend to have larger values.
    """
    values = (
        unpivot_numeric(filter_labelled(accounts), [LABEL], features)
        .filter(F.col("value").isNotNull())
        .withColumn("value", stable("value"))
    )
    classes = ["positive", "negative"]
    counts = class_counts(values, ["feature"], "value")
    stats = counts.groupBy("feature").agg(
        *(F.sum(name).alias(f"n_{name}") for name in classes),
        *(
            F.try_divide(F.sum(F.col("value") * F.col(name)), F.sum(name)).alias(
                f"mean_{name}"
            )
            for name in classes
        ),
        *(quantile(0.5, weight=name).alias(f"median_{name}") for name in classes),
        area_under_roc().alias("auc"),
    )
    return fill_missing_feature_rows(stats, features).fillna(
        0, ["n_positive", "n_negative"]
    )


def weight_of_evidence(accounts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the weight of evidence (WoE) for each feature's decile bins and null bin.

    A positive WoE means mule accounts are overrepresented in the bin. Unlike ``feature_contrast``,
    this reveals non-monotonic risk. ``information_value`` is summed over a feature's bins. Counts
    are smoothed by adding 0.5 so that single-class bins have a finite WoE. WoE is null if either
    class is missing from the input.
    """
    counts = (
        unpivot_numeric(filter_labelled(accounts), [LABEL], features)
        .groupBy("feature", stable("value").alias("value"))
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_positive"))
    )
    aggs = F.expr("sum(n_positive) AS n_positive"), F.expr(
        "sum(n - n_positive) AS n_negative"
    )
    by_feature = Window.partitionBy("feature")

    def smoothed_share(count: Column) -> Column:
        smoothed = (count + 0.5) / F.sum(count + 0.5).over(by_feature)
        return F.when(F.sum(count).over(by_feature) > 0, smoothed)

    pos_share = smoothed_share(F.col("n_positive"))
    neg_share = smoothed_share(F.col("n_negative"))
    return (
        aggregate_by_decile(counts, ["feature"], *aggs)
        .withColumns(
            {"woe": F.log(pos_share / neg_share), "excess": pos_share - neg_share}
        )
        .withColumn(
            "information_value", F.sum(F.col("excess") * F.col("woe")).over(by_feature)
        )
        .drop("excess")
    )
