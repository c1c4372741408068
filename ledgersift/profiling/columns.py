"""Exact summary statistics and pairwise correlations for numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import array_literal
from ledgersift.functions.numeric import stable, sum_if
from ledgersift.operators.lookup import LookupTable
from ledgersift.operators.ordered import running_totals
from ledgersift.operators.quantiles import count_values, cumulative_counts, quantile
from ledgersift.operators.reshape import unpivot_numeric
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table


def fill_missing_feature_rows(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``stats`` for each ``feature``, adding a row of nulls for any missing feature."""
    names = small_table(
        stats.sparkSession, [(name,) for name in features], "feature string"
    )
    return names.join(stats, "feature", "left")


def describe_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature`` with counts, range, mean, quartiles and ``squared_error``.

    ``squared_error`` is the sum of squared deviations from the mean, from which the sample or
    population standard deviation can be derived.
    """
    value, n = F.col("value"), F.col("n")
    counts = count_values(unpivot_numeric(df, [], features), ["feature"]).selectExpr(
        "feature",
        "value",
        "n AS n_rows",
        "IF(value IS NULL, 0, n) AS n",
        "IF(value IS NULL, 0, n * value) AS amount",
    )
    squared_error = F.sum(n * (value - F.try_divide("total_amount", "total_n")) ** 2)
    # Use a constant column's value as its mean to avoid floating-point rounding error.
    is_constant = F.min(value) == F.max(value)
    mean = F.when(is_constant, F.min(value)).otherwise(
        F.try_divide(F.sum("amount"), F.sum(n))
    )
    stats = (
        running_totals(counts, ["feature"], ["value"], ["n", "amount"])
        .groupBy("feature")
        .agg(
            F.sum(n).alias("n_values"),
            sum_if(value.isNull(), "n_rows").alias("n_nulls"),
            F.count_distinct(stable("value")).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            mean.alias("mean"),
            F.when(is_constant, 0.0).otherwise(squared_error).alias("squared_error"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    return fill_missing_feature_rows(stats, features).fillna(
        0, ["n_values", "n_nulls", "n_distinct"]
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null/distinct counts, range, mean, sample standard deviation and exact quartiles."""
    stddev = F.sqrt(F.try_divide("squared_error", F.col("n_values") - 1))
    return (
        describe_features(df, columns)
        .withColumn("squared_error", stddev)
        .withColumnsRenamed({"feature": "column_name", "squared_error": "sd"})
    )


def _values_and_ranks(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Return each row's feature ``values`` and their average ``ranks`` as array columns."""
    values = F.array(*(stable(name) for name in features))
    exploded = checkpoint(df.select(key, values.alias("values"))).select(
        key, F.posexplode("values").alias("place", "value")
    )
    ranks = cumulative_counts(exploded, ["place"]).select(
        "place", "value", (F.col("cum_n") - (F.col("n") - 1) / 2).alias("rank")
    )

    def collect_array(name: str) -> Column:
        element_exprs = (
            f"max(IF(place = {i}, {name}, NULL))" for i in range(len(features))
        )
        return F.array(*map(F.expr, element_exprs)).alias(f"{name}s")

    rank_lookup = LookupTable(ranks, ["place", "value"])
    ranked = rank_lookup.attach(exploded, "inner")
    if not rank_lookup.is_small:
        # The shuffle join spreads each key's values across partitions. Without repartitioning,
        # partial aggregation would hold two mostly null arrays for almost every key in every task.
        ranked = ranked.repartition(key)
    return ranked.groupBy(key).agg(collect_array("value"), collect_array("rank"))


def feature_correlations(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Compute Pearson and rank correlations per feature pair, over rows where both are non-null.

    Each feature is ranked once over all its values, with ties given their average rank. A
    correlation is null if either feature is constant. ``key`` must uniquely identify a row.
    """
    features = sorted(features)
    n_cols = len(features)
    pairs = {
        a * n_cols + b: (features[a], features[b])
        for a, b in combinations(range(n_cols), 2)
    }
    index_a = (F.col("pair") / n_cols).cast("int")
    index_b = F.col("pair") % n_cols
    both_vary = (F.min("rank_a") < F.max("rank_a")) & (
        F.min("rank_b") < F.max("rank_b")
    )

    def correlation(a: str, b: str) -> Column:
        stddev_product = F.stddev_pop(a) * F.stddev_pop(b)
        return F.when(both_vary, F.try_divide(F.covar_pop(a, b), stddev_product))

    correlations = (
        _values_and_ranks(df, key, features)
        .withColumn("pair", F.explode(array_literal(pairs)))
        .select(
            "pair",
            F.col("values")[index_a].alias("a"),
            F.col("values")[index_b].alias("b"),
            F.col("ranks")[index_a].alias("rank_a"),
            F.col("ranks")[index_b].alias("rank_b"),
        )
        .dropna(subset=["a", "b"])
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_rows"),
            correlation("a", "b").alias("pearson"),
            correlation("rank_a", "rank_b").alias("rank_correlation"),
        )
    )
    pair_names = small_table(
        df.sparkSession,
        [(pair_id, *names) for pair_id, names in pairs.items()],
        "pair int, feature_a string, feature_b string",
    )
    return (
        pair_names.join(correlations, "pair", "left").drop("pair").fillna(0, ["n_rows"])
    )
