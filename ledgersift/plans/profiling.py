"""Queries that profile the cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.ledger import Ledger
from ledgersift.profiling import activity, classes, columns
from ledgersift.schema import KEY, NUMERIC_COLUMNS

SEGMENT_DIMENSIONS = (
    "tipo_de_persona_titular",
    "tipo_de_documento",
    "pais_residencia_ok",
    "provincia_ok",
    "os",
    "device_brand",
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, range, moments and exact quartiles for each numeric master column."""
    return columns.profile_columns(Ledger(spark, data_dir).full_master, NUMERIC_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations between numeric master columns."""
    return columns.feature_correlations(
        Ledger(spark, data_dir).full_master, KEY, NUMERIC_COLUMNS
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and unlabelled accounts."""
    ledger = Ledger(spark, data_dir)
    return classes.class_balance(ledger.with_labels(ledger.accounts))


def class_balance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance by holder type, document type, location and device."""
    ledger = Ledger(spark, data_dir)
    return classes.class_balance_by_segment(
        ledger.with_labels(ledger.accounts), SEGMENT_DIMENSIONS
    )


def feature_contrast_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric master column separates positive from negative accounts."""
    ledger = Ledger(spark, data_dir)
    return classes.feature_contrast(ledger.with_labels(ledger.master), NUMERIC_COLUMNS)


def weight_of_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence for the mule label per bin of each numeric master column."""
    ledger = Ledger(spark, data_dir)
    return classes.weight_of_evidence(
        ledger.with_labels(ledger.master), NUMERIC_COLUMNS
    )


def monthly_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate postings, active accounts and amounts by month and category, with subtotals."""
    return activity.monthly_category_flows(Ledger(spark, data_dir).transactions)


def amount_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles and distinct description counts per category."""
    return activity.amount_profile(Ledger(spark, data_dir).transactions)


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing three-month and cumulative active account counts."""
    return activity.active_accounts(Ledger(spark, data_dir).transactions)


def uncategorized_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words in uncategorised postings to help identify missing category keywords."""
    return activity.uncategorized_words(Ledger(spark, data_dir).transactions)
