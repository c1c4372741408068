"""Backtest of a monthly, drift-triggered retraining schedule."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.comparison import Comparison
from ledgersift.drift.stability import PSI_THRESHOLD, population_stability
from ledgersift.functions.dates import month_start
from ledgersift.operators.quantiles import count_values
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table

_SCHEMA = """
    month date, window_start date, n_window bigint, n_month bigint, psi double, retrain boolean
"""


def retraining_schedule(
    values_df: DataFrame,
    date_col: str,
    first_month: date,
    n_months: int = 12,
    window_months: int = 3,
    psi_limit: float = PSI_THRESHOLD,
) -> DataFrame:
    """Compare each month's ``value`` with the training window, advancing the window on drift.

    The initial window covers the months before ``first_month``. When a month drifts, the window
    moves to end with that month. The active window depends on all earlier decisions, so Spark
    computes the PSI for every month and candidate window in one job. Only these small aggregates
    are collected to the driver.
    """
    # Months are indexed from 0 at first_month. A window takes the index of the month after it.
    month = F.col("month")
    month_offset = (
        (F.year(date_col) - first_month.year) * 12
        + F.month(date_col)
        - first_month.month
    )
    in_range_df = values_df.withColumn("month", month_offset).filter(
        month.between(-window_months, n_months - 1)
    )
    counts = checkpoint(count_values(in_range_df, ["month"]))

    baselines = (
        counts.withColumn(
            "window", F.explode(F.sequence(month + 1, month + window_months))
        )
        .filter(F.col("window").between(0, n_months - 1))
        .groupBy("window", "value")
        .agg(F.sum("n").alias("n"))
    )
    months = counts.filter(month >= 0).withColumn(
        "window", F.explode(F.sequence(F.lit(0), month))
    )
    psi_df = population_stability(Comparison(baselines, months, ["window"], "month"))
    psi_by_window_month = {(row.window, row.month): row.psi for row in psi_df.collect()}
    count_by_month = dict(counts.groupBy("month").sum("n").collect())

    schedule, window_index = [], 0
    for month_index in range(n_months):
        psi = psi_by_window_month.get((window_index, month_index))
        retrain = psi is not None and psi > psi_limit
        train_months = range(window_index - window_months, window_index)
        n_window = sum(
            count_by_month.get(train_month, 0) for train_month in train_months
        )
        start_dates = month_start(first_month, month_index), month_start(
            first_month, train_months.start
        )
        schedule.append(
            (*start_dates, n_window, count_by_month.get(month_index, 0), psi, retrain)
        )
        if retrain:
            window_index = month_index + 1
    return small_table(values_df.sparkSession, schedule, _SCHEMA)
