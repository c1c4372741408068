"""Two-sample tests: Kolmogorov-Smirnov (KS) for numeric and chi-squared for categorical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison
from ledgersift.functions.tails import chi_squared_tail, kolmogorov_tail
from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.ordered import running_totals
from ledgersift.operators.quantiles import evenly_spaced_quantiles
from ledgersift.operators.reshape import union_all
from ledgersift.sources.scratch import checkpoint

SIGNIFICANCE_LEVEL = 0.05

# Each sample's sketched CDF is accurate to 0.0019, so the KS statistic is accurate to 0.004.
SKETCH_POINTS = 400


def kolmogorov_smirnov(comparison: Comparison) -> DataFrame:
    """Compute the exact KS statistic between each window and the baseline, ignoring nulls.

    A window's empirical CDF is constant between its values, so the maximum distance occurs at or
    just below one of them. The baseline's cumulative count is only needed at those points, and
    it is shared across windows rather than replicated for each.
    """
    by, period = comparison.by, comparison.period
    is_baseline = F.col(period).isNull()
    n = F.expr("IF(value IS NULL, 0, n)")
    combined_counts = union_all(
        [comparison.windows, comparison.baseline], fill_missing=True
    ).select(
        *comparison.window_key,
        "value",
        F.when(is_baseline, n).otherwise(0).alias("baseline"),
        F.when(is_baseline, 0).otherwise(n).alias("window"),
    )
    cum_counts = running_totals(
        combined_counts, by, ["value"], ["baseline", "window"], {"window": [period]}
    )

    def cdf_distance(baseline_sql: str, window_sql: str) -> Column:
        diff_sql = f"try_divide({baseline_sql}, total_baseline) - try_divide({window_sql}, total_window)"
        return F.abs(F.expr(diff_sql))

    distance_at_value = cdf_distance("cum_baseline", "cum_window")
    distance_below_value = cdf_distance(
        "cum_baseline - tied_baseline", "cum_window - window"
    )
    n = F.col("n_baseline").cast("double")
    m = F.col("n_window")
    return (
        cum_counts.filter(~is_baseline)
        .groupBy(*comparison.window_key)
        .agg(
            F.max("total_baseline").alias("n_baseline"),
            F.sum("window").alias("n_window"),
            F.max(F.greatest(distance_at_value, distance_below_value)).alias(
                "statistic"
            ),
        )
        .withColumn("p_value", F.col("statistic") * F.sqrt(F.try_divide(n * m, n + m)))
        .withColumn("p_value", kolmogorov_tail(F.col("p_value")))
    )


def estimate_kolmogorov_smirnov(
    values_df: DataFrame, period: str, by: Sequence[str]
) -> DataFrame:
    """Approximate the KS statistic to within 0.01 using one quantile sketch per group and period.

    Only the sketches are shuffled, regardless of value cardinality. Rows with a null period form
    the baseline.
    """
    sketches = checkpoint(
        values_df.groupBy(*by, period).agg(
            F.count("value").alias("n_window"),
            evenly_spaced_quantiles(F.col("value"), SKETCH_POINTS).alias("points"),
        )
    )
    points = sketches.withColumn("value", F.explode_outer("points"))
    ks_df = kolmogorov_smirnov(Comparison.of(points, period, by)).select(
        *by, period, "statistic"
    )
    baseline_totals = sketches.filter(F.col(period).isNull()).select(
        *by, F.col("n_window").alias("n_baseline")
    )
    return (
        ks_df.join(sketches, [*by, period])
        .join(baseline_totals, list(by), "left")
        .select(*by, period, "n_baseline", "n_window", "statistic")
        .fillna(0, ["n_baseline"])
    )


def chi_squared(comparison: Comparison) -> DataFrame:
    """Run Pearson's chi-squared test for each window against the baseline.

    Null is treated as a category. Categories missing from a window contribute a term that depends
    only on their total count, which avoids a cross join of categories and windows.
    """
    by, key = comparison.by, comparison.window_key
    baseline_totals = comparison.baseline.groupBy(*by).agg(
        F.sum("n").alias("n_baseline"), F.count("*").alias("n_baseline_values")
    )
    window_totals = comparison.windows.groupBy(*key).agg(F.sum("n").alias("n_window"))
    totals = window_totals.join(baseline_totals, list(by), "left")
    baseline = comparison.baseline.withColumnRenamed("n", "in_baseline")
    cells = lookup_join(
        lookup_join(comparison.windows, baseline, [*by, "value"]), totals, key
    )

    n_baseline = F.col("n_baseline").cast("double")
    n_window = F.col("n_window").cast("double")
    baseline_freq = F.coalesce("in_baseline", F.lit(0))
    window_freq = F.col("n")
    deviation = baseline_freq * n_window - window_freq * n_baseline
    present_term = F.sum(deviation**2 / (baseline_freq + window_freq)) / (
        n_baseline * n_window
    )
    absent_term = (n_baseline - F.sum(baseline_freq)) * n_window / n_baseline
    n_values = F.col("n_baseline_values") + F.count_if(baseline_freq == 0)
    return (
        cells.groupBy(*key, "n_baseline", "n_window", "n_baseline_values")
        .agg(
            (present_term + absent_term).alias("statistic"),
            (n_values - 1).cast("int").alias("dof"),
        )
        .withColumn("p_value", chi_squared_tail(F.col("statistic"), F.col("dof")))
        .drop("n_baseline_values")
        .fillna(0, ["n_baseline"])
    )
