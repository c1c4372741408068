"""Label drift: changes in the mule rate among new accounts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.drift.comparison import period_after_baseline
from ledgersift.drift.significance import SIGNIFICANCE_LEVEL
from ledgersift.functions.tails import chi_squared_tail
from ledgersift.schema import LABEL


def label_drift(accounts: DataFrame, date_col: str, baseline_end: date) -> DataFrame:
    """Test the positive rate in each post-baseline quarter of ``date_col`` against the baseline.

    A shift in the rate preserves a model's ranking but invalidates its probabilities and
    thresholds. Uses Pearson's chi-squared test on labelled accounts. The statistic is null unless
    both classes and both periods are present.
    """
    quarterly_stats = (
        accounts.dropna(subset=[date_col])
        .groupBy(
            period_after_baseline(date_col, baseline_end, "quarter").alias("quarter")
        )
        .agg(
            F.count("*").alias("n_accounts"),
            F.count(LABEL).alias("n_labelled"),
            F.avg(LABEL).alias("positive_rate"),
        )
    )
    is_baseline = F.col("quarter").isNull()
    global_window = Window.partitionBy()
    n = F.col("n_labelled").cast("double")
    rate = F.col("positive_rate")
    m = F.col("n_baseline")
    baseline_rate = F.col("baseline_rate")
    pooled = F.try_divide(n * rate + m * baseline_rate, n + m)
    statistic = F.try_divide(
        (rate - baseline_rate) ** 2 * n * m, pooled * (1 - pooled) * (n + m)
    )
    return (
        quarterly_stats.withColumns(
            {
                "n_baseline": F.max(F.when(is_baseline, F.col("n_labelled"))).over(
                    global_window
                ),
                "baseline_rate": F.max(F.when(is_baseline, rate)).over(global_window),
            }
        )
        .filter(~is_baseline)
        .fillna(0, ["n_baseline"])
        .withColumn("statistic", statistic)
        .withColumn("p_value", chi_squared_tail(F.col("statistic"), F.lit(1)))
        .withColumn(
            "drifted", F.coalesce(F.col("p_value") < SIGNIFICANCE_LEVEL, F.lit(False))
        )
    )
