"""Quantiles that scale to very large groups.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
counts the values, accumulates the counts in parallel, and derives exact quantiles from the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import array_literal
from ledgersift.operators.lookup import LookupTable, lookup_join
from ledgersift.operators.ordered import running_totals
from ledgersift.sources.scratch import checkpoint_and_measure

MAX_VALUES_IN_MEMORY = 100_000


def count_values(
    df: DataFrame, group_cols: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return the row count ``n`` for each group and value, including nulls."""
    return df.groupBy(*group_cols, value).agg(F.count("*").alias("n"))


def cumulative_counts(
    df: DataFrame, group_cols: Sequence[str], value: str = "value"
) -> DataFrame:
    """Return ``n``, ``cum_n`` and ``total_n`` for each group and non-null value."""
    counts = count_values(df.filter(F.col(value).isNotNull()), group_cols, value)
    return running_totals(counts, group_cols, [value], ["n"])


def quantile(p: float, value: str = "value", weight: str = "n") -> Column:
    """Aggregate running totals into the linearly interpolated value at position ``p (n - 1)``."""
    position = (F.col(f"total_{weight}") - 1) * p

    def value_at(index: Column) -> Column:
        return F.min(
            F.when((F.col(weight) > 0) & (F.col(f"cum_{weight}") > index), F.col(value))
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def evenly_spaced_quantiles(value: Column, n_points: int) -> Column:
    """Aggregate a group into a sorted array of approximate quantiles, one per equal-frequency bin.

    Uses a deterministic sketch. Each point's rank error is at most a quarter of a bin.
    """
    probabilities = array_literal((i + 0.5) / n_points for i in range(n_points))
    return F.percentile_approx(value, probabilities, 4 * n_points)


def median_of_sorted(values: Column, leading_zeros: Column | int = 0) -> Column:
    """Return the median of a sorted array, treated as left-padded with ``leading_zeros`` zeros."""
    n = F.size(values) + leading_zeros

    def value_at(position: Column) -> Column:
        index = F.floor(position) - leading_zeros
        return F.when(index < 0, 0).otherwise(F.get(values, index.try_cast("int")))

    return F.when(n > 0, value_at((n - 1) / 2) / 2 + value_at(n / 2) / 2)


def aggregate_with_median(
    df: DataFrame,
    key: str,
    value: str,
    agg_exprs: Sequence[Column] = (),
    max_in_memory: int = MAX_VALUES_IN_MEMORY,
) -> DataFrame:
    """Compute ``agg_exprs`` and the exact ``median_<value>`` by a high-cardinality ``key``.

    Group sizes are counted first. Groups of up to ``max_in_memory`` rows, usually nearly all, are
    sorted in memory in the main aggregation; only larger ones use the slower cumulative counts.
    """
    median_col = f"median_{value}"
    group_sizes = df.groupBy(key).count()
    hot_keys, n_hot_keys = checkpoint_and_measure(
        group_sizes.filter(F.col("count") > max_in_memory).select(key), F.count("*")
    )
    if n_hot_keys:
        large_groups_df = LookupTable(hot_keys, [key], is_stored=True).matching(df)
        counts = cumulative_counts(large_groups_df, [key], value)
        df = lookup_join(
            df, counts.groupBy(key).agg(quantile(0.5, value).alias(median_col)), [key]
        )
    else:
        df = df.withColumn(median_col, F.lit(None).cast("double"))
    sorted_values = F.sort_array(
        F.collect_list(F.when(F.col(median_col).isNull(), F.col(value)))
    )
    median = F.coalesce(F.max(median_col), median_of_sorted(sorted_values))
    return df.groupBy(key).agg(*agg_exprs, median.alias(median_col))
