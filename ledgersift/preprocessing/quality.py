"""Data quality reports and cleaning audits for the raw exports."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import sum_if
from ledgersift.functions.parsing import parse_compact_date, parse_number
from ledgersift.functions.text import is_blank, tidy
from ledgersift.operators.reshape import union_all
from ledgersift.preprocessing.accounts import account_keys, clean_account_records
from ledgersift.preprocessing.transactions import (
    ORPHAN,
    known_accounts,
    validate_postings,
)
from ledgersift.schema import ACCOUNTS, ACCOUNT_COLUMNS, BALANCE, KEY, MOVEMENTS, Layout
from ledgersift.sources.exports import conform_to_layout, normalize_header

# Parsers for the typed columns. Each returns null for invalid input.
_PARSERS: dict[str, Callable[[str], Column]] = {
    "fecha_de_nacimiento": parse_compact_date,
    "fecoper": parse_compact_date,
    "fecvalor": parse_compact_date,
    BALANCE: parse_number,
    "efecbruto": parse_number,
    "indcarabo": lambda column: F.when(tidy(column).isin("+", "-"), True),
}


def _compute_counts_long(
    df: DataFrame, counts: Mapping[tuple[str, ...], Column]
) -> DataFrame:
    """Compute all counts in one pass and return one row per count, with its labels first."""
    entries = [F.struct(*map(F.lit, labels), count) for labels, count in counts.items()]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def _value_violations(raw_df: DataFrame, layout: Layout) -> DataFrame:
    counts = {}
    for name in layout.required:
        labels = (
            f"raw_{layout.kind}",
            normalize_header(layout.header_of(name), layout),
        )
        counts[(*labels, "missing")] = F.count_if(is_blank(name))
        if name in _PARSERS:
            is_invalid = _PARSERS[name](name).isNull() & ~is_blank(name)
            counts[(*labels, "invalid")] = F.count_if(is_invalid)
    return _compute_counts_long(conform_to_layout(raw_df, layout), counts)


def validate_raw_values(
    raw_accounts_df: DataFrame, raw_movements_df: DataFrame
) -> DataFrame:
    """Count missing and unparseable values in each required column, and duplicate account keys."""
    keyed_df = conform_to_layout(raw_accounts_df, ACCOUNTS).filter(~is_blank(KEY))
    n_duplicates = F.count("*") - F.count_distinct(tidy(KEY))
    reports = [
        _value_violations(raw_accounts_df, ACCOUNTS),
        _value_violations(raw_movements_df, MOVEMENTS),
        _compute_counts_long(
            keyed_df, {("raw_accounts", KEY, "duplicate_key"): n_duplicates}
        ),
    ]
    return union_all(reports).toDF(
        "table_name", "column_name", "check_name", "n_violations"
    )


def _account_versions(raw_accounts_df: DataFrame, order_col: str) -> DataFrame:
    """Return each distinct cleaned record with its occurrence count and first position."""
    return (
        clean_account_records(raw_accounts_df)
        .groupBy(*ACCOUNT_COLUMNS)
        .agg(F.count("*").alias("n_copies"), F.min(order_col).alias(order_col))
    )


def duplicate_accounts(
    raw_accounts_df: DataFrame, order_col: str = "line_no"
) -> DataFrame:
    """Report duplicate account keys and the columns whose values still conflict after cleaning."""

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    value_cols = sorted(name for name in ACCOUNT_COLUMNS if name != KEY)
    conflicts = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in value_cols)
    )
    return (
        _account_versions(raw_accounts_df, order_col)
        .groupBy(KEY)
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min(order_col).alias(f"kept_{order_col}"),
            F.when(F.count("*") > 1, conflicts).alias("conflicts"),
        )
        .filter(F.col("n_rows") > 1)
    )


def posting_audit_counts() -> dict[str, Column]:
    """Return aggregates over validated postings that count rows read, dropped and written."""
    reason = F.col("reason")
    return {
        "read": F.count("*"),
        "orphan": F.count(F.when(reason == ORPHAN, 1)),
        "incomplete": F.count(F.when(reason != ORPHAN, 1)),
        "written": F.count("*") - F.count(reason),
    }


def cleaning_audit(
    raw_accounts_df: DataFrame, raw_movements_df: DataFrame, order_col: str = "line_no"
) -> DataFrame:
    """Reconcile row counts: rows read equal rows written plus rows dropped for each reason."""
    key_counts_df = (
        _account_versions(raw_accounts_df, order_col)
        .groupBy(KEY)
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions"))
    )
    n_rows, n_versions = (
        sum_if(F.lit(True), name) for name in ("n_rows", "n_versions")
    )
    account_counts = {
        ("accounts", "read"): n_rows,
        ("accounts", "exact_duplicate"): n_rows - n_versions,
        ("accounts", "repeated_key"): n_versions - F.count("*"),
        ("accounts", "written"): F.count("*"),
        ("master", "written"): F.count("*"),
    }
    validated_df = validate_postings(
        raw_movements_df, known_accounts(account_keys(raw_accounts_df))
    )
    posting_counts = {
        ("transactions", stage): count
        for stage, count in posting_audit_counts().items()
    }
    reports = [
        _compute_counts_long(key_counts_df, account_counts),
        _compute_counts_long(validated_df, posting_counts),
    ]
    return union_all(reports).toDF("table_name", "stage", "n_rows")
