"""Score drift across a screener's runs. Does not require labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison
from ledgersift.drift.significance import kolmogorov_smirnov
from ledgersift.drift.stability import population_stability
from ledgersift.evaluation.cases import RUN_KEY, THRESHOLD
from ledgersift.functions.numeric import sum_if
from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.quantiles import count_values
from ledgersift.schema import KEY
from ledgersift.sources.scratch import checkpoint


def score_drift(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute each run's flagged and newly flagged counts, and its drift from the first run.

    ``scores`` is the output of ``get_valid_scores``.
    """
    run_key, value = list(RUN_KEY), F.col("value")
    counts = checkpoint(
        count_values(scores.withColumnRenamed("score", "value"), run_key)
    )
    run_stats = checkpoint(
        counts.groupBy(*run_key)
        .agg(
            F.sum("n").alias("n_scores"),
            (F.sum(value * F.col("n")) / F.sum("n")).alias("mean_score"),
            sum_if(value >= threshold, "n").alias("n_flagged"),
        )
        .withColumn("previous", _previous_run_date("screener"))
    )
    # A flag is a repeat if the account was last flagged in the screener's previous run.
    repeat_flag_counts = (
        scores.filter(F.col("score") >= threshold)
        .withColumn("previous", _previous_run_date("screener", KEY))
        .groupBy(*run_key, "previous")
        .agg(F.count("*").alias("n_again"))
    )
    is_first_run = F.col("previous").isNull()
    baseline_counts = lookup_join(
        counts, run_stats.filter(is_first_run).select(*run_key), run_key, "semi"
    )
    comparison = Comparison(
        baseline_counts.drop("scored_on"), counts, ["screener"], "scored_on"
    )
    n_new = F.when(~is_first_run, F.col("n_flagged") - F.coalesce("n_again", F.lit(0)))
    return (
        run_stats.join(repeat_flag_counts, [*run_key, "previous"], "left")
        .join(population_stability(comparison).select(*run_key, "psi"), run_key)
        .join(
            kolmogorov_smirnov(comparison).select(
                *run_key, F.col("statistic").alias("ks")
            ),
            run_key,
        )
        .select(
            *run_key,
            "n_scores",
            "mean_score",
            "n_flagged",
            n_new.alias("n_newly_flagged"),
            "psi",
            "ks"
        )
    )


def _previous_run_date(*by: str) -> Column:
    return F.lag("scored_on").over(Window.partitionBy(*by).orderBy("scored_on"))
