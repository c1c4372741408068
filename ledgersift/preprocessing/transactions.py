"""Validation and cleaning of the postings export."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.parsing import parse_compact_date, parse_number
from ledgersift.functions.text import first_matching_rule, tidy, tidy_and_repair
from ledgersift.operators.lookup import LookupTable
from ledgersift.operators.reshape import with_columns_no_pushdown
from ledgersift.schema import CATEGORY_RULES, KEY, MOVEMENTS, OTHER_CATEGORY
from ledgersift.sources.exports import conform_to_layout

TEXT_COLUMNS = (KEY, "indcarabo", "desmovefec", "tipoper", "observac", "tipprod")

ORPHAN = "orphan"
BAD_DATE = "bad_date"
BAD_AMOUNT = "bad_amount"

# Validation preserves the raw columns and stores the parsed values in these temporary columns.
_PARSED_COLUMN_NAMES = {KEY: "_key", "fecoper": "_day", "efecbruto": "_amount"}

Rules = Mapping[str, Sequence[str]]


def known_accounts(accounts_df: DataFrame) -> LookupTable:
    """Build a reusable lookup table of cleaned account keys for validating postings."""
    return LookupTable(accounts_df.select(KEY).distinct(), [KEY])


def validate_postings(
    raw_df: DataFrame, account_lookup: LookupTable | None = None
) -> DataFrame:
    """Add a rejection ``reason`` to each raw posting, or null if the posting is valid.

    Split the result with ``accepted_postings`` and ``rejected_postings``. The orphan check is
    skipped if ``account_lookup`` is not provided.
    """
    df = conform_to_layout(raw_df, MOVEMENTS).withColumn("_key", tidy_and_repair(KEY))
    if account_lookup is None:
        df = df.withColumn("_known", F.lit(True))
    else:
        df = account_lookup.with_membership(df, ["_key"], "_known")
    parse_exprs = {
        "_day": parse_compact_date("fecoper"),
        "_amount": parse_number("efecbruto"),
    }
    df = with_columns_no_pushdown(df, {"_key": F.col("_key"), **parse_exprs})
    reason = F.expr(f"""
        CASE
            WHEN NOT _known THEN '{ORPHAN}'
            WHEN _day IS NULL THEN '{BAD_DATE}'
            WHEN _amount IS NULL THEN '{BAD_AMOUNT}'
        END
    """)
    return df.withColumn("reason", reason).drop("_known")


def rejected_postings(validated_df: DataFrame) -> DataFrame:
    """Return the invalid postings with their raw values and rejection ``reason``."""
    return validated_df.filter(F.col("reason").isNotNull()).drop(
        *_PARSED_COLUMN_NAMES.values()
    )


def accepted_postings(
    validated_df: DataFrame, rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """Return the valid postings with typed columns, signed amounts and categories."""
    clean_exprs = {name: tidy_and_repair(name) for name in TEXT_COLUMNS if name != KEY}
    clean_exprs |= {
        name: F.col(parsed_name) for name, parsed_name in _PARSED_COLUMN_NAMES.items()
    }
    clean_exprs["fecvalor"] = parse_compact_date("fecvalor")
    accepted_df = validated_df.filter(F.col("reason").isNull()).withColumns(clean_exprs)
    return with_category(
        with_direction(accepted_df.drop("reason", *_PARSED_COLUMN_NAMES.values())),
        rules,
    )


def clean_transactions(
    raw_df: DataFrame,
    accounts_df: DataFrame | None = None,
    rules: Rules = CATEGORY_RULES,
) -> DataFrame:
    """Return typed, signed and categorised postings that have a valid date and amount.

    If the cleaned ``accounts_df`` is provided, orphan postings are also dropped. Postings have no
    unique ID, so identical rows are not deduplicated.
    """
    account_lookup = None if accounts_df is None else known_accounts(accounts_df)
    return accepted_postings(validate_postings(raw_df, account_lookup), rules)


def with_direction(postings_df: DataFrame) -> DataFrame:
    """Add ``signed_amount``, ``is_credit`` and ``is_debit``.

    The sign comes from the credit/debit indicator because the raw amount's sign is unreliable.
    A posting with an unknown direction gets a ``signed_amount`` of zero.
    """
    flags = {
        "is_credit": F.expr("indcarabo <=> '+'"),
        "is_debit": F.expr("indcarabo <=> '-'"),
    }
    # Adding zero normalises -0.0 to 0.0.
    signed_amount_sql = "CASE indcarabo WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END * abs(efecbruto) + 0D"
    return postings_df.withColumns(
        {"signed_amount": F.expr(signed_amount_sql), **flags}
    )


def with_category(postings_df: DataFrame, rules: Rules = CATEGORY_RULES) -> DataFrame:
    """Add ``tx_category`` from the first rule with a keyword in the description, ignoring case."""
    uppercase_rules = {
        name: [word.upper() for word in keywords] for name, keywords in rules.items()
    }
    return postings_df.withColumn("tx_category", F.upper("desmovefec")).withColumn(
        "tx_category",
        first_matching_rule("tx_category", uppercase_rules, OTHER_CATEGORY),
    )


def normalize_text(
    raw_df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Normalise whitespace and repair encoding in ``columns``, counting repaired values per row."""
    comparison_df = raw_df.select(
        *(F.col(name).alias(f"_raw_{name}") for name in columns),
        *(tidy_and_repair(name).alias(name) for name in columns),
    )
    n_repaired = 0
    for name in columns:
        raw_name, cleaned = f"_raw_{name}", F.col(name)
        n_repaired += F.when(
            (cleaned != F.col(raw_name)) & (cleaned != tidy(raw_name)), 1
        ).otherwise(0)
    return comparison_df.select(*columns, n_repaired.alias("n_repaired"))


def parse_values(raw_df: DataFrame) -> DataFrame:
    """Parse each posting's dates, amount and direction, returning null for invalid values."""
    parsed_df = raw_df.select(
        KEY,
        parse_compact_date("fecoper").alias("fecoper"),
        parse_compact_date("fecvalor").alias("fecvalor"),
        parse_number("efecbruto").alias("efecbruto"),
        tidy("indcarabo").alias("indcarabo"),
    )
    return with_direction(parsed_df).drop("indcarabo")


def categorize_descriptions(
    raw_df: DataFrame, rules: Rules = CATEGORY_RULES
) -> DataFrame:
    """Return each distinct cleaned description with its category and posting count."""
    description = tidy_and_repair("desmovefec").alias("desmovefec")
    counts_df = raw_df.groupBy(description).agg(F.count("*").alias("n_rows"))
    return with_category(counts_df, rules).select("desmovefec", "tx_category", "n_rows")
