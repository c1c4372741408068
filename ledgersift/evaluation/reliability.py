"""Score calibration and confidence intervals for evaluation metrics."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import (
    area_under_roc,
    count_at_or_above,
    class_counts,
)
from ledgersift.schema import LABEL

CONFIDENCE = 0.95


def _z_critical_value(confidence: float) -> float:
    """Return the critical z-value for a two-sided normal confidence interval."""
    return NormalDist().inv_cdf((1 + confidence) / 2)


def calibration_table(
    cases: DataFrame,
    by: Sequence[str],
    n_bands: int = 10,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Measure score calibration in ``n_bands`` equal-width bands, numbered from 1.

    A band ``is_calibrated`` if its mean score lies within the Wilson interval of its positive
    rate. ``brier_score`` is the mean squared error between score and label.
    """
    z = _z_critical_value(confidence)
    n = F.col("n_cases")
    rate = F.col("positive_rate")
    band = F.least(F.floor(F.col("score") * n_bands) + 1, F.lit(n_bands)).cast("int")
    centre = (n * rate + z**2 / 2) / (n + z**2)
    margin = z * F.sqrt(n * rate * (1 - rate) + z**2 / 4) / (n + z**2)
    return (
        cases.groupBy(*by, band.alias("band"))
        .agg(
            F.count("*").alias("n_cases"),
            F.avg("score").alias("mean_score"),
            F.avg((F.col("score") - F.col(LABEL)) ** 2).alias("brier_score"),
            F.avg(LABEL).alias("positive_rate"),
        )
        .withColumn("rate_low", F.when(rate == 0, 0.0).otherwise(centre - margin))
        .withColumn("rate_high", F.when(rate == 1, 1.0).otherwise(centre + margin))
        .withColumn(
            "is_calibrated", F.expr("mean_score BETWEEN rate_low AND rate_high")
        )
    )


def auc_intervals(
    cases: DataFrame, by: Sequence[str], confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute ROC-AUC with its standard error and confidence interval (DeLong et al., 1988).

    The standard error comes from the variance of each class's placement values: the fraction of
    the other class that a case is correctly ranked against. Cumulative counts give these without
    resampling. Requires at least two cases per class.
    """
    auc = area_under_roc()
    placements = {
        "positive": F.try_divide(
            F.col("cum_negative") - F.col("negative") / 2, "total_negative"
        ),
        "negative": F.try_divide(
            count_at_or_above("positive") - F.col("positive") / 2, "total_positive"
        ),
    }

    def variance_component(class_col: str) -> Column:
        n = F.col(class_col)
        placement = placements[class_col]
        mean_square = F.try_divide(F.sum(n * placement * placement), F.sum(n))
        variance = F.when(
            auc.isNotNull(), F.greatest(mean_square - auc * auc, F.lit(0.0))
        )
        return F.try_divide(variance, F.sum(n) - 1)

    standard_error = F.sqrt(
        variance_component("positive") + variance_component("negative")
    )
    margin = _z_critical_value(confidence) * F.col("standard_error")

    def clip_to_unit_interval(value: Column) -> Column:
        return F.when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)

    return (
        class_counts(cases, by)
        .groupBy(*by)
        .agg(auc.alias("roc_auc"), standard_error.alias("standard_error"))
        .withColumn("auc_low", clip_to_unit_interval(F.col("roc_auc") - margin))
        .withColumn("auc_high", clip_to_unit_interval(F.col("roc_auc") + margin))
    )
