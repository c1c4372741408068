"""Exact classification metrics.

``cases`` must have a ``score`` and a 0/1 ``label``, and ``by`` lists the grouping columns that
identify each evaluation. Metrics with a zero denominator are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.evaluation.cases import THRESHOLD
from ledgersift.functions.numeric import sum_if
from ledgersift.operators.ordered import running_totals, with_positions
from ledgersift.schema import KEY, LABEL


def confusion_matrix(
    cases: DataFrame, by: Sequence[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at a threshold."""
    is_flagged = F.col("score") >= threshold
    is_positive = F.col(LABEL) == 1
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (
        cases.groupBy(*by)
        .agg(
            F.count_if(is_flagged & is_positive).alias("tp"),
            F.count_if(is_flagged & ~is_positive).alias("fp"),
            F.count_if(~is_flagged & is_positive).alias("fn"),
            F.count_if(~is_flagged & ~is_positive).alias("tn"),
        )
        .withColumns(
            {
                "precision": F.try_divide(tp, tp + fp),
                "recall": F.try_divide(tp, tp + fn),
                "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def class_counts(
    cases: DataFrame, by: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Count ``positive`` and ``negative`` cases per score, with running totals by ascending score."""
    counts = cases.groupBy(*by, score_col).agg(
        F.count_if(F.col(LABEL) == 1).alias("positive"),
        F.count_if(F.col(LABEL) == 0).alias("negative"),
    )
    return running_totals(counts, by, [score_col], ["positive", "negative"])


def count_at_or_above(class_col: str) -> Column:
    """Count ``positive`` or ``negative`` cases at or above each score in ``class_counts``."""
    total = F.col(f"total_{class_col}")
    cumulative = F.col(f"cum_{class_col}")
    return total - cumulative + F.col(class_col)


def area_under_roc() -> Column:
    """Aggregate ``class_counts`` to ROC-AUC, the fraction of concordant positive-negative pairs."""
    negatives_below = F.col("cum_negative") - F.col("negative") / 2
    n_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return F.try_divide(F.sum(F.col("positive") * negatives_below), n_pairs)


def average_precision() -> Column:
    """Aggregate ``class_counts`` to the mean precision at each positive, without interpolation."""
    tp = count_at_or_above("positive")
    fp = count_at_or_above("negative")
    return F.try_divide(F.sum(F.col("positive") * (tp / (tp + fp))), F.sum("positive"))


def ranking_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class sizes, base rate, ROC-AUC and PR-AUC. Tied scores share one threshold."""
    n_positive = F.sum("positive")
    n_negative = F.sum("negative")
    return (
        class_counts(cases, by)
        .groupBy(*by)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            F.try_divide(n_positive, n_positive + n_negative).alias("base_rate"),
            area_under_roc().alias("roc_auc"),
            average_precision().alias("pr_auc"),
        )
    )


def headline_metrics(cases: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return one summary row with precision and recall at the threshold, ROC-AUC and PR-AUC."""
    is_flagged = F.col("score") >= threshold
    n_cases = F.col("positive") + F.col("negative")
    tp = sum_if(is_flagged, "positive")
    return class_counts(cases, []).agg(
        F.coalesce(F.sum(n_cases), F.lit(0)).alias("n_cases"),
        F.try_divide(tp, sum_if(is_flagged, n_cases)).alias("precision"),
        F.try_divide(tp, F.sum("positive")).alias("recall"),
        area_under_roc().alias("roc_auc"),
        average_precision().alias("pr_auc"),
    )


def curves(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    tp = count_at_or_above("positive")
    fp = count_at_or_above("negative")
    return class_counts(cases, by).select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, "total_positive").alias("recall"),
        F.try_divide(fp, "total_negative").alias("false_positive_rate"),
    )


def lift_table(cases: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute lift and cumulative gain over ``n_bins`` bins in descending score order.

    Ties are broken by account key. Bin sizes differ by at most one, with the larger bins first.
    """
    index = F.col("position") - 1
    n = F.col("group_size")
    size, n_larger = F.floor(n / n_bins), n % n_bins
    bin_index = F.when(
        index < n_larger * (size + 1), F.floor(index / (size + 1))
    ).otherwise(F.floor(F.try_divide(index - n_larger, size)))
    bins = (
        with_positions(
            cases.select(*by, KEY, "score", LABEL), by, [-F.col("score"), KEY]
        )
        .groupBy(*by, (bin_index + 1).cast("int").alias("bin"))
        .agg(
            F.count("*").alias("n_cases"),
            F.sum(LABEL).alias("n_positive"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    group_window = Window.partitionBy(*by)
    n_positive = F.sum("n_positive").over(group_window)
    base_rate = n_positive / F.sum("n_cases").over(group_window)
    cum_positive = F.sum("n_positive").over(group_window.orderBy("bin"))
    return bins.withColumns(
        {
            "lift": F.try_divide(F.col("n_positive") / F.col("n_cases"), base_rate),
            "cumulative_gain": F.try_divide(cum_positive, n_positive),
        }
    )


def metrics_by_segment(
    cases: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute flag rates and ROC-AUC for each segment of each dimension, for fairness audits."""
    segments = cases.unpivot(
        [*by, "score", LABEL], list(dimensions), "dimension", "segment"
    )
    group_cols = [*by, "dimension", "segment"]
    is_flagged = F.col("score") >= threshold
    n_cases = F.col("positive") + F.col("negative")
    return (
        class_counts(segments, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(n_cases).alias("n_cases"),
            F.sum("positive").alias("n_positive"),
            sum_if(is_flagged, n_cases).alias("n_flagged"),
            F.try_divide(sum_if(is_flagged, "positive"), F.sum("positive")).alias(
                "recall"
            ),
            F.try_divide(sum_if(is_flagged, "negative"), F.sum("negative")).alias(
                "false_positive_rate"
            ),
            area_under_roc().alias("roc_auc"),
        )
    )
