"""Per-account transaction aggregates and the master table built from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.dates import days_between
from ledgersift.functions.expressions import quoted, temp_column_name, sql_literal
from ledgersift.schema import AGGREGATE_COLUMNS, AS_OF, CATEGORIES, CATEGORY_COUNTS, KEY

# Aggregates that are undefined for an account without postings. All others default to 0.
_NULL_WHEN_INACTIVE = (
    "mean_abs_amount",
    "max_abs_amount",
    "first_tx_date",
    "last_tx_date",
    "tx_window_days",
    "days_since_last_tx",
)


def flow_measures() -> list[Column]:
    """Return aggregates for transaction count, total credits and total debits (as a negative)."""
    return [
        F.expr("count(*) AS n_transactions"),
        F.expr("sum(greatest(signed_amount, 0)) AS total_credit"),
        F.expr("sum(least(signed_amount, 0)) AS total_debit"),
    ]


def category_counts(categories: Sequence[str] = CATEGORIES) -> list[Column]:
    """Return an ``n_tx_<category>`` aggregate per category, even if it has no transactions."""
    return [
        F.expr(
            f"count_if(tx_category = {sql_literal(name)}) AS {quoted(f'n_tx_{name}')}"
        )
        for name in categories
    ]


def mergeable_measures(categories: Sequence[str] = CATEGORIES) -> list[Column]:
    """Return the aggregates that can be merged across disjoint sets of transactions."""
    return [
        *flow_measures(),
        F.expr("count_if(is_credit) AS n_credits"),
        F.expr("count_if(is_debit) AS n_debits"),
        F.expr("sum(abs(efecbruto)) AS gross_volume"),
        F.expr("max(abs(efecbruto)) AS max_abs_amount"),
        F.expr("min(fecoper) AS first_tx_date"),
        F.expr("max(fecoper) AS last_tx_date"),
        *category_counts(categories),
    ]


def derived_measures(as_of: date = AS_OF) -> dict[str, Column]:
    """Return expressions for the measures derived from ``mergeable_measures``."""
    return {
        "mean_abs_amount": F.try_divide("gross_volume", "n_transactions"),
        "net_flow": F.expr("total_credit + total_debit"),
        "tx_window_days": days_between("first_tx_date", "last_tx_date"),
        "days_since_last_tx": days_between("last_tx_date", F.lit(as_of)),
    }


def account_aggregates(
    transactions_df: DataFrame,
    as_of: date = AS_OF,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute counts, totals, date ranges and category counts for each account with transactions.

    ``as_of`` is only the reference date for recency; later transactions are still included.
    Pre-aggregating by description reduces skew by spreading high-volume accounts across tasks.
    The description determines the category, so category counts are added after that first,
    larger shuffle.
    """
    base_cols = [name for name in AGGREGATE_COLUMNS if name not in CATEGORY_COUNTS]
    partials_df = with_category_counts(
        totals_by_description(transactions_df), categories
    )
    partials_df = partials_df.withColumn(
        "n_unique_descriptions", F.expr("int(desmovefec IS NOT NULL)")
    )
    return combine_aggregates(
        partials_df, as_of, [*base_cols, *(f"n_tx_{name}" for name in categories)]
    )


def totals_by_description(transactions_df: DataFrame) -> DataFrame:
    """Compute non-category ``mergeable_measures`` by account, description and category."""
    keyed_df = transactions_df.filter(F.col(KEY).isNotNull())
    return keyed_df.groupBy(KEY, "desmovefec", "tx_category").agg(
        *mergeable_measures(categories=())
    )


def with_category_counts(
    totals_df: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Add ``n_tx_<category>`` to rows that each hold the totals of one category."""
    count_exprs = (
        f"IF(tx_category = {sql_literal(name)}, n_transactions, 0) AS {quoted(f'n_tx_{name}')}"
        for name in categories
    )
    return totals_df.selectExpr("*", *count_exprs)


def combine_aggregates(
    partials_df: DataFrame,
    as_of: date = AS_OF,
    columns: Sequence[str] = AGGREGATE_COLUMNS,
) -> DataFrame:
    """Merge partial aggregates over disjoint sets of transactions into one row per account.

    ``n_unique_descriptions`` is summed, so each of an account's descriptions must be counted in
    only one partial aggregate.
    """
    derived_exprs = derived_measures(as_of)
    agg_funcs = {"max_abs_amount": "max", "first_tx_date": "min", "last_tx_date": "max"}
    agg_exprs = [
        F.expr(f"{agg_funcs.get(name, 'sum')}({quoted(name)}) AS {quoted(name)}")
        for name in columns
        if name not in derived_exprs
    ]
    return (
        partials_df.groupBy(KEY)
        .agg(*agg_exprs)
        .withColumns(derived_exprs)
        .select(KEY, *map(quoted, columns))
    )


def build_master(accounts_df: DataFrame, aggregates_df: DataFrame) -> DataFrame:
    """Left join accounts to their aggregates, with zero counts and totals for inactive accounts.

    The join drops aggregates of unknown accounts, so orphan postings need not be filtered out
    first, which would require a join on the largest table.
    """
    zero_fill_cols = [
        name
        for name in aggregates_df.columns
        if name not in (KEY, *_NULL_WHEN_INACTIVE)
    ]
    return accounts_df.join(aggregates_df, KEY, "left").fillna(0, subset=zero_fill_cols)


def add_to_master(
    master_df: DataFrame, updates_df: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Merge incremental aggregates into the matching master rows and return only those rows.

    ``n_unique_descriptions`` in ``updates_df`` must exclude descriptions already counted in the
    master. As in ``build_master``, ``net_flow`` is zero if credit and debit totals both overflow.
    """
    derived_exprs = derived_measures(as_of)
    temp_cols = {
        name: temp_column_name()
        for name in AGGREGATE_COLUMNS
        if name not in derived_exprs
    }
    merge_funcs = {
        "max_abs_amount": "greatest",
        "first_tx_date": "least",
        "last_tx_date": "greatest",
    }
    merge_exprs = {
        name: F.expr(f"{name} + {temp_col}") for name, temp_col in temp_cols.items()
    }
    merge_exprs |= {
        name: F.expr(f"{func}({name}, {temp_cols[name]})")
        for name, func in merge_funcs.items()
    }
    joined_df = master_df.join(
        updates_df.select(KEY, *temp_cols).withColumnsRenamed(temp_cols), KEY
    )
    merged_df = joined_df.withColumns(merge_exprs).drop(*temp_cols.values())
    return merged_df.withColumns(derived_exprs).fillna(0, subset=["net_flow"])
