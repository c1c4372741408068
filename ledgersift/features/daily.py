"""Daily aggregates with one row per account and active day, used by all temporal features.

Transactions have only a date, so daily totals lose no time resolution. They also limit each
account's window partition to one row per calendar day, even for heavily skewed accounts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgersift.operators.spread import repartition_by_input_size
from ledgersift.preprocessing.aggregates import mergeable_measures
from ledgersift.schema import AS_OF, KEY


def filter_transactions_as_of(
    transactions: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return transactions with a non-null key, dated on or before the feature cutoff ``as_of``."""
    return transactions.filter(
        F.col(KEY).isNotNull() & (F.col("fecoper") <= F.lit(as_of))
    )


def aggregate_by_account_and_day(
    transactions: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` by account and ``fecoper`` for use with ``account_day_window``."""
    daily_aggregates = transactions.groupBy(KEY, "fecoper").agg(*measures)
    return repartition_by_input_size(daily_aggregates, KEY).withColumn(
        "day_number", F.unix_date("fecoper")
    )


def daily_activity(transactions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return daily counts and totals up to ``as_of``. Spark prunes unused aggregates."""
    variance = F.var_pop(F.abs("efecbruto")).alias("amount_variance")
    return aggregate_by_account_and_day(
        filter_transactions_as_of(transactions, as_of), *mergeable_measures(), variance
    )


def account_day_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by day; range frames use calendar days."""
    return Window.partitionBy(KEY).orderBy("day_number")
