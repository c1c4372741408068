"""Queries that build, split and prepare account features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.features import (
    behaviour,
    preparation,
    rings,
    snapshots,
    splits,
    static,
    table,
    temporal,
)
from ledgersift.functions.dates import month_ends
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import AS_OF, BALANCE, KEY, TRAIN_END, VALIDATION_END
from ledgersift.sources.scratch import checkpoint, new_scratch_path
from ledgersift.sources.tables import write_table

FILL_RULES = preparation.ImputationRules(
    median=("age_years", "mean_abs_amount"),
    mean=(BALANCE,),
    mode=("provincia_ok",),
    constant={"os": "unknown"},
)
ENCODED_FEATURES = ("tipo_de_documento", "provincia_ok", "os", "device_brand")
SCALED_FEATURES = ("age_years", BALANCE, "n_transactions", "gross_volume")


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row of static, behavioural and temporal features per account."""
    ledger = Ledger(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "features")
    return table.write_feature_table(
        ledger.accounts, ledger.postings, ledger.reviews, target_dir
    )


def kyc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk features from the KYC data declared at account opening."""
    accounts = Ledger(spark, data_dir).accounts
    return static.with_kyc_features(accounts).select(KEY, *static.KYC_FEATURES)


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown devices and count the accounts and holders sharing each account's device."""
    accounts = Ledger(spark, data_dir).accounts
    return static.with_device_features(accounts).select(KEY, *static.DEVICE_FEATURES)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared holders or devices, to review a fraud ring as a whole."""
    ledger = Ledger(spark, data_dir)
    return rings.linked_account_features(ledger.with_labels(ledger.accounts))


def income_consistency(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Compare each account's annual inflow with its declared income and same-profession peers."""
    ledger = Ledger(spark, data_dir)
    return static.income_consistency(ledger.accounts, ledger.postings, year)


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's flows, amount dispersion, active days and category shares."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(behaviour.behaviour_features(ledger.postings))


def pass_through_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an account's inflows are followed by a near-equal outflow within days."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(behaviour.pass_through_features(ledger.postings))


def amount_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often an account's amounts are repeated, round or just below a monitored limit."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(behaviour.amount_pattern_features(ledger.postings))


def funds_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long funds stay in each account, using FIFO matching."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(behaviour.funds_dwell_time(ledger.postings))


def rolling_features(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute trailing-window counts and flows for each account and active day."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(temporal.rolling_features(ledger.daily, lengths))


def recency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each account's last posting, credit, debit and salary."""
    ledger = Ledger(spark, data_dir)
    return temporal.recency_features(ledger.daily, ledger.accounts)


def inter_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-arrival time statistics for each account's postings."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(temporal.inter_arrival(ledger.daily))


def burstiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how bursty or regular each account's activity is."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(temporal.burstiness_features(ledger.daily))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's activity bursts, which reveal sudden reactivation after dormancy."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(temporal.activity_bursts(ledger.daily))


def early_life_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over each account's first 30 days, so old and new accounts are comparable."""
    return Ledger(spark, data_dir).early_life


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct historical end-of-day balances from the year-end snapshot."""
    ledger = Ledger(spark, data_dir)
    return temporal.daily_balances(ledger.daily, ledger.accounts)


def balance_features(
    spark: SparkSession, data_dir: str, low_balance: float = 100.0
) -> DataFrame:
    """Compute each account's balance range, mean daily balance and low-balance frequency."""
    return temporal.balance_features(
        daily_balances(spark, data_dir), AS_OF, low_balance
    )


def month_end_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = AS_OF.year,
) -> DataFrame:
    """Write and return point-in-time account aggregates for each month end of ``year``."""
    path = f"{output_dir or new_scratch_path(spark, 'snapshots')}/month_end_features.parquet"
    ledger = Ledger(spark, data_dir)
    return snapshots.backfill_month_ends(
        ledger.postings, month_ends(year), path, ledger.keys
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = splits.SPLIT_PERCENTAGES,
    seed: int = splits.SEED,
) -> DataFrame:
    """Randomly split labelled accounts, with exact proportions in each class."""
    ledger = Ledger(spark, data_dir)
    return splits.stratified_split(ledger.with_labels(ledger.keys), percentages, seed)


def time_split(
    spark: SparkSession,
    data_dir: str,
    train_end: date = TRAIN_END,
    validation_end: date = VALIDATION_END,
) -> DataFrame:
    """Split accounts by first transaction date for out-of-time evaluation."""
    ledger = Ledger(spark, data_dir)
    accounts = ledger.with_labels(ledger.starts)
    return splits.time_split(accounts, "first_tx_date", train_end, validation_end)


def _all_and_training_accounts(
    ledger: Ledger, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint the given master columns and return all accounts and the training subset."""
    df = checkpoint(splits.time_split(ledger.master).select(KEY, *columns, "split"))
    return df.drop("split"), df.filter(F.col("split") == splits.TRAIN)


def impute_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an imputer on training accounts, save its fill values, and impute all accounts."""
    columns = [
        *FILL_RULES.median,
        *FILL_RULES.mean,
        *FILL_RULES.mode,
        *FILL_RULES.constant,
    ]
    df, train_df = _all_and_training_accounts(Ledger(spark, data_dir), columns)
    path = f"{output_dir or new_scratch_path(spark, 'preparation')}/fills.parquet"
    return preparation.impute(
        df, write_table(preparation.fit_imputer(train_df, FILL_RULES), path)
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit vocabularies on training accounts, save them, and apply index and one-hot encoding."""
    df, train_df = _all_and_training_accounts(Ledger(spark, data_dir), ENCODED_FEATURES)
    path = (
        f"{output_dir or new_scratch_path(spark, 'preparation')}/vocabularies.parquet"
    )
    vocabularies = write_table(
        preparation.fit_vocabularies(train_df, ENCODED_FEATURES), path
    )
    return preparation.encode(df, KEY, ENCODED_FEATURES, vocabularies)


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit standard, min-max and robust scalers on training accounts, then save and apply them."""
    df, train_df = _all_and_training_accounts(Ledger(spark, data_dir), SCALED_FEATURES)
    path = f"{output_dir or new_scratch_path(spark, 'preparation')}/scales.parquet"
    scales = write_table(preparation.fit_scales(train_df, SCALED_FEATURES), path)
    return preparation.scale(df, KEY, SCALED_FEATURES, scales)
