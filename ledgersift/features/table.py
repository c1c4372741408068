"""Build the feature table: static, behavioural and temporal features, one row per account."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.features.behaviour import usage_ratios
from ledgersift.features.daily import account_day_window, daily_activity
from ledgersift.features.static import (
    KYC_FEATURES,
    with_device_features,
    with_kyc_features,
)
from ledgersift.features.temporal import (
    gap_aggregates,
    recency_aggregates,
    rolling_sums,
    with_gaps,
)
from ledgersift.operators.reshape import alias_columns
from ledgersift.preprocessing.labels import with_labels
from ledgersift.schema import (
    ACCOUNT_COLUMNS,
    AS_OF,
    CATEGORY_COUNTS,
    DEVICE_COLUMNS,
    HOLDER,
    KEY,
    LABEL,
)
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import write_table

POSTING_FEATURES = (
    "n_transactions",
    "active_days",
    "debit_credit_ratio",
    "sd_amount",
    "share_bizum",
    "share_transfer",
    "days_since_credit",
    "days_since_debit",
    "mean_gap",
    "burstiness",
    "peak_n_7d",
    "peak_credit_30d",
)
FEATURES = (*KYC_FEATURES, "device_missing", "n_device_accounts", *POSTING_FEATURES)
CATEGORICAL_FEATURES = ("age_band", "profession")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def posting_features(transactions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute ``POSTING_FEATURES`` for each active account in one pass over the transactions."""
    n = F.col("n_transactions")
    account_window = account_day_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    mean_amount = F.sum("gross_volume").over(account_window) / F.sum(n).over(
        account_window
    )
    # An account's total sum of squares is its within-day plus its between-day sum of squares.
    squared_error = n * (
        F.col("amount_variance") + (F.col("gross_volume") / n - mean_amount) ** 2
    )
    sum_columns = ("n_transactions", "total_credit", "total_debit", *CATEGORY_COUNTS)
    return (
        with_gaps(daily_activity(transactions, as_of))
        .withColumns({**rolling_sums([7, 30]), "squared_error": squared_error})
        .groupBy(KEY)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *alias_columns(recency_aggregates(as_of)),
            *alias_columns(gap_aggregates(), ["mean_gap", "burstiness"]),
            F.count("*").alias("active_days"),
            F.sqrt(F.sum("squared_error") / F.sum(n)).alias("sd_amount"),
            F.max("n_7d").alias("peak_n_7d"),
            F.max("credit_30d").alias("peak_credit_30d"),
        )
        .withColumns(usage_ratios())
        .select(KEY, *POSTING_FEATURES)
    )


def build_unlabelled_features(
    accounts: DataFrame, transactions: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute ``FEATURES`` for every cleaned account with a non-null key."""
    valid_accounts = accounts.filter(F.col(KEY).isNotNull()).select(*ACCOUNT_COLUMNS)
    # Checkpoint so the device aggregation and the join do not each recompute account cleaning.
    kyc_df = with_kyc_features(valid_accounts).select(
        KEY, HOLDER, *DEVICE_COLUMNS, *KYC_FEATURES
    )
    return (
        with_device_features(checkpoint(kyc_df))
        .join(posting_features(transactions, as_of), KEY, "left")
        .select(KEY, *FEATURES)
        .fillna(0, ["n_transactions", "active_days", "peak_n_7d", "peak_credit_30d"])
    )


def build_feature_table(
    accounts: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the output of ``build_unlabelled_features`` with each account's ``label``."""
    features = build_unlabelled_features(accounts, transactions, as_of)
    return with_labels(features, reviews).select(KEY, LABEL, *FEATURES)


def write_feature_table(
    accounts: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the feature table, overwrite ``features.parquet`` with it and return it."""
    features = build_feature_table(accounts, transactions, reviews, as_of)
    return write_table(features, f"{output_dir}/features.parquet")
