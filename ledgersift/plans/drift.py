"""Queries that monitor postings, account features and scores for drift."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.drift import labels, report, schedule, scores, significance, stability
from ledgersift.drift.comparison import Comparison, period_after_baseline
from ledgersift.evaluation.cases import get_valid_scores
from ledgersift.features.temporal import EARLY_LIFE_FEATURES
from ledgersift.models.inputs import Features
from ledgersift.operators.reshape import unpivot_numeric, unpivot_strings
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import KEY, TRAIN_END
from ledgersift.sources.scratch import new_scratch_path

POSTING_NUMERIC_FEATURES = ("abs_amount", "signed_amount", "value_lag")
POSTING_CATEGORICAL_FEATURES = ("tx_category", "tipoper", "tipprod")
ACCOUNT_CATEGORICAL_FEATURES = ("os", "device_brand", "tipo_de_documento")


def _monitored_postings(
    spark: SparkSession, data_dir: str, baseline_end: date
) -> DataFrame:
    """Load transactions with the monitored numeric features and ``month`` (null in the baseline)."""
    return Ledger(spark, data_dir).transactions.withColumns(
        {
            "abs_amount": F.abs("efecbruto"),
            "value_lag": F.datediff("fecvalor", "fecoper"),
            "month": period_after_baseline("fecoper", baseline_end, "month"),
        }
    )


def _monthly_numeric_comparison(
    spark: SparkSession, data_dir: str, baseline_end: date
) -> Comparison:
    postings = _monitored_postings(spark, data_dir, baseline_end)
    return Comparison.of(
        unpivot_numeric(postings, ["month"], POSTING_NUMERIC_FEATURES), "month"
    )


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    numeric: Sequence[str] = EARLY_LIFE_FEATURES,
    categorical: Sequence[str] = ACCOUNT_CATEGORICAL_FEATURES,
    baseline_end: date = TRAIN_END,
) -> DataFrame:
    """Write and return a feature drift report for new accounts in each quarter since training."""
    ledger = Ledger(spark, data_dir)
    accounts = ledger.early_life.join(ledger.accounts, KEY)
    target_dir = output_dir or new_scratch_path(spark, "drift")
    return report.write_drift_report(
        accounts, Features(numeric, categorical), baseline_end, target_dir
    )


def drift_ks(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Run exact KS tests of each month's amounts and settlement lags against the baseline."""
    return significance.kolmogorov_smirnov(
        _monthly_numeric_comparison(spark, data_dir, baseline_end)
    )


def drift_ks_approx(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Estimate the KS statistic of amounts against the baseline, by category and month."""
    postings = _monitored_postings(spark, data_dir, baseline_end)
    amounts = postings.withColumnRenamed("abs_amount", "value")
    return significance.estimate_kolmogorov_smirnov(amounts, "month", ["tx_category"])


def drift_psi(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Compute the PSI of each month's amounts and settlement lags against the baseline."""
    return stability.population_stability(
        _monthly_numeric_comparison(spark, data_dir, baseline_end)
    )


def drift_chi2(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Run monthly chi-squared tests of category, operation type and product against the baseline."""
    postings = _monitored_postings(spark, data_dir, baseline_end)
    long_df = unpivot_strings(postings, ["month"], POSTING_CATEGORICAL_FEATURES)
    return significance.chi_squared(Comparison.of(long_df, "month"))


def distribution_over_time(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Compute monthly histograms on shared bins for drift plots, including baseline months."""
    postings = _monitored_postings(spark, data_dir, baseline_end)
    postings_with_month = postings.withColumn("month", F.trunc("fecoper", "month"))
    long_df = unpivot_numeric(postings_with_month, ["month"], POSTING_NUMERIC_FEATURES)
    return stability.histograms_over_time(
        Comparison.of_all_periods(long_df, "month", baseline_end)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each screener's scores and flagged accounts change between runs."""
    return scores.score_drift(
        get_valid_scores(Ledger(spark, data_dir).table("screening_scores"))
    )


def label_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = TRAIN_END
) -> DataFrame:
    """Compare the mule rate of each quarter's newly active accounts with the training baseline."""
    ledger = Ledger(spark, data_dir)
    return labels.label_drift(
        ledger.with_labels(ledger.starts), "first_tx_date", baseline_end
    )


def retraining_schedule(
    spark: SparkSession, data_dir: str, psi_limit: float = stability.PSI_THRESHOLD
) -> DataFrame:
    """Identify the months in the year after training when amount drift triggers retraining."""
    amounts = Ledger(spark, data_dir).transactions.withColumn(
        "value", F.abs("efecbruto")
    )
    return schedule.retraining_schedule(
        amounts, "fecoper", TRAIN_END, psi_limit=psi_limit
    )
