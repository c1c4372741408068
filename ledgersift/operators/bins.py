"""Exact decile binning for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.lookup import LookupTable
from ledgersift.operators.ordered import running_totals
from ledgersift.sources.scratch import checkpoint

N_BINS = 10
NULL_BIN = -1


def decile_edges(counts_df: DataFrame, group_cols: Sequence[str]) -> LookupTable:
    """Compute each group's decile ``edges`` from the count ``n`` of each ``value``.

    A value spanning several decile boundaries yields one edge, so ties are never split across bins.
    """

    def decile_sql(count_expr: str) -> str:
        return f"least(({count_expr}) * {N_BINS} div total_n, {N_BINS - 1})"

    counts_df = counts_df.select(*group_cols, "value", "n").filter("value IS NOT NULL")
    edges_df = (
        running_totals(counts_df, group_cols, ["value"], ["n"])
        .filter(f"{decile_sql('cum_n')} > {decile_sql('cum_n - n')}")
        .groupBy(*group_cols)
        .agg(F.sort_array(F.collect_list("value")).alias("edges"))
    )
    return LookupTable(edges_df, group_cols)


def with_bins(df: DataFrame, edges: LookupTable) -> DataFrame:
    """Add the zero-based ``bin`` of each ``value``. Upper bin edges are inclusive."""
    n_edges_below = " + ".join(
        f"IF(get(edges, {i}) < value, 1, 0)" for i in range(N_BINS - 1)
    )
    bin_index = F.expr(f"IF(value IS NULL, {NULL_BIN}, {n_edges_below})")
    return edges.attach(df).withColumn("bin", bin_index).drop("edges")


def aggregate_by_decile(
    counts_df: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate counts ``n`` of each ``value`` by decile ``bin``, with its min and max value."""
    counts_df = checkpoint(counts_df)
    return (
        with_bins(counts_df, decile_edges(counts_df, group_cols))
        .groupBy(*group_cols, "bin")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *agg_exprs,
        )
    )
