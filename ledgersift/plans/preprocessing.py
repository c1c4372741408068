"""Queries that read, validate and clean the raw exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.plans.ledger import Ledger
from ledgersift.preprocessing import accounts, aggregates, jobs, quality, transactions
from ledgersift.schema import ACCOUNTS, MASTER_COLUMNS, MOVEMENTS, Layout
from ledgersift.sources import deliveries, quarantine
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import write_table


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, normalised row per account."""
    return Ledger(spark, data_dir).all_accounts


def clean_transactions(
    spark: SparkSession, data_dir: str, known_only: bool = True
) -> DataFrame:
    """Return typed, signed and categorised postings, by default only for known accounts."""
    ledger = Ledger(spark, data_dir)
    return ledger.transactions if known_only else ledger.postings


def account_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, totals, date ranges and category counts for each active account."""
    ledger = Ledger(spark, data_dir)
    return ledger.of_known_accounts(aggregates.account_aggregates(ledger.postings))


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling table: all accounts, including inactive ones, with their aggregates."""
    return Ledger(spark, data_dir).full_master


def preprocess_run_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three cleaned tables as CSV, then read back and return the transactions."""
    ledger = Ledger(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "cleaned-csv")
    tables = jobs.preprocess_tables(
        ledger.raw_accounts, ledger.raw_movements, target_dir, "csv"
    )
    return tables.transactions.rows


def preprocess_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three cleaned tables from the delivered files and return the master table."""
    files_df = Ledger(spark, data_dir).table("export_files")
    tables = jobs.preprocess_deliveries(
        files_df, output_dir or new_scratch_path(spark, "cleaned")
    )
    return tables.master.rows.select(*MASTER_COLUMNS)


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's validation status, including the reason for any failure."""
    return deliveries.validate_files(Ledger(spark, data_dir).table("export_files"))


def quarantine_malformed_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the valid records from the delivered files and return the quarantined records."""
    files_df = Ledger(spark, data_dir).table("export_files")
    return quarantine.load_deliveries(
        files_df, output_dir or new_scratch_path(spark, "loaded"), strict
    )


def _scan_files(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    records_df = deliveries.scan_records(
        Ledger(spark, data_dir).table("export_files"), layout
    )
    return records_df.withColumn("extras", deliveries.extras_as_text(F.col("extras")))


def scan_account_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text records of all valid account files, numbered in file order."""
    return _scan_files(spark, data_dir, ACCOUNTS)


def scan_movement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text records of all valid posting files, numbered in file order."""
    return _scan_files(spark, data_dir, MOVEMENTS)


def normalize_movement_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace and repair encoding errors in each posting's text columns."""
    return transactions.normalize_text(Ledger(spark, data_dir).raw_movements)


def parse_movement_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's dates, amount and direction, returning null for invalid values."""
    return transactions.parse_values(Ledger(spark, data_dir).raw_movements)


def categorize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct description with its category and posting count."""
    return transactions.categorize_descriptions(Ledger(spark, data_dir).raw_movements)


def null_placeholders(
    spark: SparkSession,
    data_dir: str,
    extra_tokens: Sequence[str] = ("Unknown", "Desconocido", "Sin Datos"),
) -> DataFrame:
    """Return each account record's location and device columns with placeholders set to null."""
    raw_df = Ledger(spark, data_dir).raw_accounts.select(
        "line_no", *accounts.PLACEHOLDER_COLUMNS
    )
    return accounts.null_placeholders(raw_df, extra_tokens=extra_tokens)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows read, dropped (by reason) and written."""
    ledger = Ledger(spark, data_dir)
    return quality.cleaning_audit(ledger.raw_accounts, ledger.raw_movements)


def rejected_movements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine postings that fail validation, with their raw values and rejection reason."""
    ledger = Ledger(spark, data_dir)
    account_lookup = transactions.known_accounts(ledger.keys)
    rejected_df = transactions.rejected_postings(
        transactions.validate_postings(ledger.raw_movements, account_lookup)
    )
    target_dir = output_dir or new_scratch_path(spark, "quarantine")
    return write_table(rejected_df, f"{target_dir}/rejected_movements.parquet")


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate account keys and the columns where their records conflict."""
    return quality.duplicate_accounts(Ledger(spark, data_dir).raw_accounts)


def validate_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations in both raw exports, by column and check."""
    ledger = Ledger(spark, data_dir)
    return quality.validate_raw_values(ledger.raw_accounts, ledger.raw_movements)
