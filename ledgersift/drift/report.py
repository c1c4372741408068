"""Drift report job: compare account features between the training period and later quarters."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison, period_after_baseline
from ledgersift.drift.significance import (
    SIGNIFICANCE_LEVEL,
    chi_squared,
    kolmogorov_smirnov,
)
from ledgersift.drift.stability import PSI_THRESHOLD, population_stability
from ledgersift.models.inputs import Features
from ledgersift.operators.reshape import unpivot_numeric, unpivot_strings, union_all
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import write_table


def drift_report(
    accounts: DataFrame,
    features: Features,
    baseline_end: date,
    date_col: str = "start_date",
) -> DataFrame:
    """Return one row per quarter, feature and drift test.

    Numeric features use ``ks`` and ``psi``; categorical features use ``chi2``. Accounts with
    ``date_col`` before ``baseline_end`` form the baseline. If there are none, the report is empty.
    """
    quarter = period_after_baseline(date_col, baseline_end, "quarter").alias("quarter")
    features_df = checkpoint(
        accounts.dropna(subset=[date_col]).select(quarter, *features.names)
    )

    results = {}
    if features.numeric:
        comparison = Comparison.of(
            unpivot_numeric(features_df, ["quarter"], features.numeric), "quarter"
        )
        results["ks"] = kolmogorov_smirnov(comparison)
        results["psi"] = population_stability(comparison).withColumns(
            {"statistic": F.col("psi"), "p_value": F.lit(None).cast("double")}
        )
    if features.categorical:
        categorical_df = unpivot_strings(features_df, ["quarter"], features.categorical)
        results["chi2"] = chi_squared(Comparison.of(categorical_df, "quarter"))

    metric_cols = ("n_baseline", "n_window", "statistic", "p_value")
    report = union_all(
        result.select(
            "quarter", "feature", F.lit(test_name).alias("test_name"), *metric_cols
        )
        for test_name, result in results.items()
    )
    is_unstable = (F.col("test_name") == "psi") & (F.col("statistic") > PSI_THRESHOLD)
    drifted = F.coalesce(
        is_unstable | (F.col("p_value") < SIGNIFICANCE_LEVEL), F.lit(False)
    )
    return report.filter(F.col("n_baseline") > 0).withColumn("drifted", drifted)


def write_drift_report(
    accounts: DataFrame,
    features: Features,
    baseline_end: date,
    output_dir: str,
    date_col: str = "start_date",
) -> DataFrame:
    """Store ``drift_report`` as ``drift_report.parquet``, replacing an older one, and return it."""
    report = drift_report(accounts, features, baseline_end, date_col)
    return write_table(report, f"{output_dir}/drift_report.parquet")
