"""Approximate ranking metrics for very large runs, computed without sorting the scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import (
    area_under_roc,
    count_at_or_above,
    class_counts,
)
from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.quantiles import evenly_spaced_quantiles
from ledgersift.schema import LABEL
from ledgersift.sources.scratch import checkpoint

_SEARCH_STEPS = 12
_N_EDGES = 2**_SEARCH_STEPS - 1
_THRESHOLD_ACCURACY = 2000


def estimate_ranking_metrics(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC and PR-AUC to within 0.01, along with the 99th percentile score.

    The first pass sketches quantiles of the positive cases' scores to use as bin edges. The second
    counts cases on and between those edges. Each edge gets its own bin, so frequent ties stay
    exact. Every other bin holds under 0.05% of the positives, regardless of score skew or class
    imbalance. Only the ordering within those bins is lost.
    """
    score = F.col("score")
    cases = checkpoint(cases.select(*by, "score", LABEL))
    sketches = checkpoint(
        cases.groupBy(*by).agg(
            F.count("*").alias("n_cases"),
            F.percentile_approx(score, 0.99, _THRESHOLD_ACCURACY).alias(
                "top_percent_threshold"
            ),
            F.array_distinct(
                evenly_spaced_quantiles(F.when(F.col(LABEL) == 1, score), _N_EDGES)
            ).alias("edges"),
        )
    )
    binned = _with_bins(lookup_join(cases, sketches.select(*by, "edges"), by))

    # For bins between edges, assume each positive ranks at the midpoint of its bin.
    fraction_below = F.when(F.col("bin") % 2 == 0, 0.5).otherwise(0.0)
    tp = count_at_or_above("positive") - fraction_below * (F.col("positive") - 1)
    fp = count_at_or_above("negative") - fraction_below * F.col("negative")
    pr_auc = F.try_divide(F.sum(F.col("positive") * tp / (tp + fp)), F.sum("positive"))
    auc_df = (
        class_counts(binned, by, "bin")
        .groupBy(*by)
        .agg(area_under_roc().alias("roc_auc"), pr_auc.alias("pr_auc"))
    )
    return sketches.join(auc_df, list(by)).select(
        *by, "n_cases", "roc_auc", "pr_auc", "top_percent_threshold"
    )


def _with_bins(cases: DataFrame) -> DataFrame:
    """Add ``bin`` using an unrolled binary search: odd on an edge, even between edges."""
    n_below = F.col("n_below")
    cases = cases.withColumn("n_below", F.lit(0))
    for stride in (2**step for step in reversed(range(_SEARCH_STEPS))):
        is_above_edge = F.get("edges", n_below + (stride - 1)) < F.col("score")
        cases = cases.withColumn(
            "n_below", n_below + F.when(is_above_edge, stride).otherwise(0)
        )
    is_on_edge = F.get("edges", n_below).eqNullSafe(F.col("score"))
    return cases.withColumn("bin", 2 * n_below + is_on_edge.cast("int"))
