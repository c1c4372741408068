"""Cleaning and deduplication of the account export."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.parsing import parse_compact_date, parse_number
from ledgersift.functions.text import null_if_placeholder, tidy
from ledgersift.operators.ordered import first_per_key
from ledgersift.schema import (
    ACCOUNTS,
    AS_OF,
    BALANCE,
    DEVICE_COLUMNS,
    HOLDER,
    KEY,
    PLACE_COLUMNS,
)
from ledgersift.sources.exports import conform_to_layout

PLACEHOLDER_COLUMNS = (*PLACE_COLUMNS, *DEVICE_COLUMNS)
NORMALIZED_COLUMNS = (
    KEY,
    HOLDER,
    "tipo_de_persona_titular",
    "tipo_de_documento",
    *PLACEHOLDER_COLUMNS,
)

# Known misspellings of identity document types.
DOCUMENT_TYPOS = {"NF-DNI": "NIF-DNI"}

# An age outside these bounds, in years, indicates an invalid birth date.
YOUNGEST, OLDEST = 14, 110
DAYS_PER_YEAR = 365.25


def plausible_age(birth_date: Column, as_of: date = AS_OF) -> Column:
    """Return age in years to two decimal places, or null if outside the plausible range."""
    age = F.round(F.datediff(F.lit(as_of), birth_date) / DAYS_PER_YEAR, 2)
    return F.when(age.between(YOUNGEST, OLDEST), age)


def clean_account_records(raw_df: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Normalise and parse every record in the export without dropping any rows."""
    return (
        conform_to_layout(raw_df, ACCOUNTS)
        .withColumns({name: tidy(name) for name in NORMALIZED_COLUMNS})
        .withColumns(
            {
                **{name: null_if_placeholder(name) for name in PLACEHOLDER_COLUMNS},
                "tipo_de_documento": _apply_corrections(
                    F.col("tipo_de_documento"), DOCUMENT_TYPOS
                ),
                "fecha_de_nacimiento": parse_compact_date("fecha_de_nacimiento"),
                BALANCE: parse_number(BALANCE),
            }
        )
        .withColumn("age_years", plausible_age(F.col("fecha_de_nacimiento"), as_of))
    )


def _apply_corrections(text: Column, corrections: dict[str, str]) -> Column:
    return F.coalesce(
        *(F.when(text == typo, fix) for typo, fix in corrections.items()), text
    )


def deduplicate_accounts(
    raw_df: DataFrame, order_col: str = "line_no", as_of: date = AS_OF
) -> DataFrame:
    """Return each key's first cleaned record, with ``order_col`` and the key's ``n_records``."""
    cleaned_df = clean_account_records(raw_df, as_of)
    return first_per_key(cleaned_df, KEY, order_col, F.count("*").alias("n_records"))


def clean_accounts(
    raw_df: DataFrame, order_col: str = "line_no", as_of: date = AS_OF
) -> DataFrame:
    """Clean and deduplicate accounts, keeping the first record per key in export order."""
    return deduplicate_accounts(raw_df, order_col, as_of).drop(order_col, "n_records")


def account_keys(raw_df: DataFrame) -> DataFrame:
    """Return the keys of ``clean_accounts``, for jobs that need no other account columns."""
    return conform_to_layout(raw_df, ACCOUNTS).select(tidy(KEY).alias(KEY)).distinct()


def null_placeholders(
    df: DataFrame,
    columns: Sequence[str] = PLACEHOLDER_COLUMNS,
    extra_tokens: Iterable[str] = (),
) -> DataFrame:
    """Normalise ``columns``, set placeholders to null and count them per row in ``n_nulled``."""
    extra_tokens = list(extra_tokens)
    n_non_null = sum(F.col(name).isNotNull().cast("int") for name in columns)
    return (
        df.withColumn("n_nulled", n_non_null)
        .withColumns({name: tidy(name) for name in columns})
        .withColumns(
            {name: null_if_placeholder(name, extra_tokens) for name in columns}
        )
        .withColumn("n_nulled", F.col("n_nulled") - n_non_null)
    )
