"""Histograms binned by baseline deciles, and the population stability index (PSI) between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison
from ledgersift.operators.bins import NULL_BIN, N_BINS, decile_edges, with_bins
from ledgersift.operators.lookup import LookupTable

# Conventional PSI threshold above which a shift is considered actionable.
PSI_THRESHOLD = 0.1
# Lower bound on bin proportions, so an empty bin contributes a large but finite term.
MIN_SHARE = 1e-6


def psi_from_counts(baseline_counts: Column, window_counts: Column) -> Column:
    """Compute the PSI between two count arrays over the same bins, or null if either is empty."""

    def to_proportions(counts: Column) -> Column:
        total = _array_sum(counts)
        return F.when(
            total > 0,
            F.transform(counts, lambda n: F.greatest(n / total, F.lit(MIN_SHARE))),
        )

    return _array_sum(
        F.zip_with(
            to_proportions(baseline_counts),
            to_proportions(window_counts),
            lambda expected, actual: (actual - expected) * F.log(actual / expected),
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _build_histograms(
    counts: DataFrame, edges: LookupTable, key: Sequence[str]
) -> DataFrame:
    """Aggregate ``n_rows`` and a ``counts`` array per key: the null bin, then ascending bins."""
    bin_count_exprs = (
        f"sum(IF(bin = {bin_index}, n, 0))" for bin_index in range(NULL_BIN, N_BINS)
    )
    return (
        with_bins(counts, edges)
        .groupBy(*key)
        .agg(
            F.sum("n").alias("n_rows"),
            F.array(*map(F.expr, bin_count_exprs)).alias("counts"),
        )
    )


def population_stability(comparison: Comparison) -> DataFrame:
    """Compute each window's ``psi`` against the baseline, or null if it has no values to bin by."""
    by = list(comparison.by)
    key = comparison.window_key
    edges = decile_edges(comparison.baseline, comparison.by)
    expected = _build_histograms(comparison.baseline, edges, by).toDF(
        *by, "n_baseline", "expected"
    )
    has_values = F.col("n_baseline") > F.col("expected")[0]
    return (
        _build_histograms(comparison.windows, edges, key)
        .join(expected, by, "left")
        .select(
            *key,
            F.coalesce("n_baseline", F.lit(0)).alias("n_baseline"),
            F.col("n_rows").alias("n_window"),
            F.when(
                has_values, psi_from_counts(F.col("expected"), F.col("counts"))
            ).alias("psi"),
        )
    )


def histograms_over_time(comparison: Comparison) -> DataFrame:
    """Return row counts per window and bin, including empty bins. ``upper_edge`` is inclusive."""
    key = comparison.window_key
    edges = decile_edges(comparison.baseline, comparison.by)
    bins = F.sequence(F.lit(NULL_BIN), F.size("edges"))
    bin_count = F.col("counts")[F.col("bin") - NULL_BIN]
    return (
        edges.attach(_build_histograms(comparison.windows, edges, key), "inner")
        .withColumn("bin", F.explode(bins))
        .select(
            *key,
            "bin",
            F.get("edges", "bin").alias("upper_edge"),
            bin_count.alias("n_rows"),
            (bin_count / F.col("n_rows")).alias("share"),
        )
    )
