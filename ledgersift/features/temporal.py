"""Temporal account features computed from the output of ``daily_activity``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.features.daily import account_day_window
from ledgersift.functions.dates import days_between
from ledgersift.functions.numeric import stable, sum_if
from ledgersift.operators.quantiles import median_of_sorted
from ledgersift.operators.reshape import alias_columns
from ledgersift.schema import AS_OF, BALANCE, KEY

EARLY_LIFE_DAYS = 30
EARLY_LIFE_FEATURES = (
    "n_transactions",
    "active_days",
    "n_tx_bizum",
    "n_tx_transfer",
    "total_credit",
    "total_debit",
    "max_abs_amount",
)


def rolling_sums(window_days: Sequence[int]) -> dict[str, Column]:
    """Return trailing count, credit and debit sums for each window size, e.g. ``credit_7d``."""
    source_columns = {
        "n": "n_transactions",
        "credit": "total_credit",
        "debit": "total_debit",
    }
    return {
        f"{prefix}_{days}d": F.sum(column).over(
            account_day_window().rangeBetween(1 - days, 0)
        )
        for days in window_days
        for prefix, column in source_columns.items()
    }


def rolling_features(
    daily_df: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute rolling transaction counts, credits and debits per account and active day."""
    return daily_df.select(KEY, "fecoper", *alias_columns(rolling_sums(window_days)))


def recency_aggregates(as_of: date) -> dict[str, Column]:
    """Return aggregate expressions for the days since the last transaction of each type."""
    count_columns = {
        "tx": "n_transactions",
        "credit": "n_credits",
        "debit": "n_debits",
        "salary": "n_tx_salary",
    }
    return {
        f"days_since_{tx_type}": days_between(
            F.max(F.when(F.col(count_column) > 0, F.col("fecoper"))), F.lit(as_of)
        )
        for tx_type, count_column in count_columns.items()
    }


def recency_features(
    daily_df: DataFrame, accounts: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute days since each account's last transaction, credit, debit and salary, if any."""
    recency = daily_df.groupBy(KEY).agg(*alias_columns(recency_aggregates(as_of)))
    return accounts.select(KEY).join(recency, KEY, "left")


def with_gaps(daily_df: DataFrame) -> DataFrame:
    """Add ``gap``, the days since the account's previous active day."""
    return daily_df.withColumn(
        "gap", days_between(F.lag("fecoper").over(account_day_window()), "fecoper")
    )


def gap_aggregates() -> dict[str, Column]:
    """Return aggregates of transaction inter-arrival times, in days, over ``with_gaps`` output.

    Each additional transaction on a day adds a gap of 0; these are counted rather than collected.
    ``burstiness`` follows Goh and Barabasi (2008): -1 for even spacing, near 1 for bursts.
    """
    gap = F.coalesce("gap", F.lit(0)).cast("double")
    n_gaps = F.sum("n_transactions") - 1
    n_zeros = F.sum("n_transactions") - F.count("*")
    mean = F.try_divide(F.sum(gap), n_gaps)
    stddev = F.try_divide(
        F.sqrt(n_gaps * F.sum(gap * gap) - F.sum(gap) * F.sum(gap)), n_gaps
    )
    same_day_gap = F.when(n_zeros > 0, 0)
    return {
        "n_gaps": n_gaps,
        "min_gap": F.coalesce(same_day_gap, F.min("gap")),
        "max_gap": F.coalesce(F.max("gap"), same_day_gap),
        "mean_gap": mean,
        "median_gap": median_of_sorted(F.sort_array(F.collect_list("gap")), n_zeros),
        "sd_gap": stddev,
        "burstiness": F.when(n_gaps >= 2, F.try_divide(stddev - mean, stddev + mean)),
    }


def inter_arrival(daily_df: DataFrame) -> DataFrame:
    """Compute the count, range, mean, median and standard deviation of each account's gaps."""
    return (
        with_gaps(daily_df)
        .groupBy(KEY)
        .agg(*alias_columns(gap_aggregates()))
        .drop("burstiness")
    )


def burstiness_features(daily_df: DataFrame) -> DataFrame:
    """Compute each account's burstiness and peak day, breaking ties by earliest date."""
    return (
        with_gaps(daily_df)
        .withColumn("peak", F.max("n_transactions").over(Window.partitionBy(KEY)))
        .groupBy(KEY)
        .agg(
            *alias_columns(gap_aggregates(), ["n_gaps", "burstiness"]),
            F.min(
                F.when(F.col("n_transactions") == F.col("peak"), F.col("fecoper"))
            ).alias("peak_day"),
            (F.max("peak") / F.sum("n_transactions")).alias("peak_day_share"),
        )
    )


def activity_bursts(daily_df: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionise account activity into bursts of transactions at most ``max_gap_days`` apart.

    Return one row per burst with its date range, totals and preceding idle days.
    """
    idle_days = F.when(F.col("gap") > max_gap_days, F.col("gap"))
    return (
        with_gaps(daily_df)
        .withColumn("burst", F.count(idle_days).over(account_day_window()))
        .groupBy(KEY, "burst")
        .agg(
            F.min("fecoper").alias("start_date"),
            F.max("fecoper").alias("end_date"),
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("total_credit").alias("total_credit"),
            F.sum("total_debit").alias("total_debit"),
            F.max(idle_days).alias("idle_days_before"),
        )
        .drop("burst")
    )


def early_life_features(
    daily_df: DataFrame, as_of: date = AS_OF, window_days: int = EARLY_LIFE_DAYS
) -> DataFrame:
    """Compute ``EARLY_LIFE_FEATURES`` over ``window_days`` from each account's first transaction.

    Accounts whose window ends after ``as_of`` are excluded.
    """
    window_end = F.date_add("start_date", window_days - 1)
    return (
        daily_df.withColumn(
            "start_date", F.min("fecoper").over(Window.partitionBy(KEY))
        )
        .filter((F.col("fecoper") <= window_end) & (window_end <= F.lit(as_of)))
        .groupBy(KEY, "start_date")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.count("*").alias("active_days"),
            F.sum("n_tx_bizum").alias("n_tx_bizum"),
            F.sum("n_tx_transfer").alias("n_tx_transfer"),
            F.round(F.sum("total_credit"), 2).alias("total_credit"),
            F.round(F.sum("total_debit"), 2).alias("total_debit"),
            F.max("max_abs_amount").alias("max_abs_amount"),
        )
    )


def daily_balances(daily_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reconstruct end-of-day balances by subtracting later net flows from the snapshot balance.

    The snapshot must have been taken after the last activity in ``daily_df``.
    """
    later_days_window = (
        Window.partitionBy(KEY)
        .orderBy(F.desc("fecoper"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_net_flow = F.coalesce(F.sum("net_amount").over(later_days_window), F.lit(0.0))
    return (
        daily_df.withColumn("net_amount", F.col("total_credit") + F.col("total_debit"))
        .join(accounts.select(KEY, BALANCE), KEY)
        .select(
            KEY,
            "fecoper",
            "net_amount",
            (F.col(BALANCE) - later_net_flow).alias("closing_balance"),
        )
    )


def balance_features(balances: DataFrame, as_of: date, low_balance: float) -> DataFrame:
    """Summarise ``daily_balances`` over every day from an account's first transaction to ``as_of``.

    Each balance is weighted by the number of days it was held. Pass-through accounts spend most
    days below ``low_balance``. Accounts with a null balance are excluded.
    """
    window = Window.partitionBy(KEY).orderBy("fecoper")
    next_change_date = F.coalesce(
        F.lead("fecoper").over(window), F.date_add(F.lit(as_of), 1)
    )
    balance, days = F.col("balance"), F.col("days")
    return (
        balances.withColumns(
            {
                "balance": stable("closing_balance"),
                "days": days_between("fecoper", next_change_date),
            }
        )
        .groupBy(KEY)
        .agg(
            F.sum(days).alias("n_days"),
            F.min(balance).alias("min_balance"),
            F.max(balance).alias("max_balance"),
            (F.sum(balance * days) / F.sum(days)).alias("mean_balance"),
            (sum_if(balance < low_balance, days) / F.sum(days)).alias(
                "low_balance_share"
            ),
        )
        .dropna(subset=["mean_balance"])
    )
