"""Feature imputation, encoding and scaling.

Each step has a ``fit_`` function that computes a parameter table from training data, and a
transform that applies it. Persist these tables to preprocess new data consistently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.ordered import with_positions
from ledgersift.operators.quantiles import count_values
from ledgersift.operators.reshape import unpivot_numeric, unpivot_strings, union_all
from ledgersift.profiling.columns import describe_features
from ledgersift.sources.tables import small_table


@dataclass(frozen=True)
class ImputationRules:
    """Columns to impute, grouped by imputation strategy."""

    median: Sequence[str] = ()
    mean: Sequence[str] = ()
    mode: Sequence[str] = ()
    constant: Mapping[str, str | float] = field(default_factory=dict)


def fit_imputer(train_df: DataFrame, rules: ImputationRules) -> DataFrame:
    """Return one row per ``feature`` with its ``fill`` value as a string.

    Features with no values to compute a statistic from are omitted. Medians are exact, and ties
    for the mode resolve to the smallest value.
    """
    constants = [(name, str(value)) for name, value in rules.constant.items()]
    fill_dfs = [
        small_table(train_df.sparkSession, constants, "feature string, fill string")
    ]
    if rules.median or rules.mean:
        statistic = F.when(F.col("feature").isin(list(rules.median)), F.col("median"))
        fill = statistic.otherwise(F.col("mean")).cast("string").alias("fill")
        fill_dfs.append(
            describe_features(train_df, [*rules.median, *rules.mean]).select(
                "feature", fill
            )
        )
    if rules.mode:
        counts = count_values(
            unpivot_strings(train_df, [], rules.mode).dropna(), ["feature"]
        )
        mode = F.min_by("value", F.struct(-F.col("n"), "value"))
        fill_dfs.append(counts.groupBy("feature").agg(mode.alias("fill")))
    return union_all(fill_dfs).dropna()


def impute(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Fill nulls using the output of ``fit_imputer`` and count them per row in ``n_imputed``."""
    dtypes = dict(df.dtypes)
    n_imputed, imputed_columns = F.lit(0), {}
    for name, fill_value in fill_values.select("feature", "fill").collect():
        n_imputed += F.col(name).isNull().cast("int")
        is_integer = dtypes[name] in ("int", "bigint")
        imputed_columns[name] = F.coalesce(
            name, F.lit(fill_value).cast("double" if is_integer else dtypes[name])
        )
    return df.withColumns({**imputed_columns, "n_imputed": n_imputed})


def fit_vocabularies(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each distinct ``feature`` and ``category`` with a 0-based ``code`` in sort order."""
    categories = unpivot_strings(train_df, [], features).dropna().distinct()
    return with_positions(categories, ["feature"], ["value"]).select(
        "feature",
        F.col("value").alias("category"),
        (F.col("position") - 1).cast("int").alias("code"),
    )


def encode(
    df: DataFrame, key: str, features: Sequence[str], vocabularies: DataFrame
) -> DataFrame:
    """Return one row per input row and feature with its ordinal ``code`` and one-hot ``slot``.

    Null and unseen values share one extra code at the end of each feature's vocabulary. One-hot
    slots are concatenated in the order of ``features``, for a total width of ``n_slots``.
    """
    vocab_sizes = dict(vocabularies.groupBy("feature").count().collect())
    layout, n_slots = [], 0
    for name in features:
        layout.append((name, vocab_sizes.get(name, 0), n_slots))
        n_slots += vocab_sizes.get(name, 0) + 1
    slots = small_table(
        df.sparkSession, layout, "feature string, unseen int, first_slot int"
    )

    long_df = unpivot_strings(df, [key], features).withColumnRenamed(
        "value", "category"
    )
    code = F.coalesce("code", "unseen")
    return (
        lookup_join(long_df, vocabularies, ["feature", "category"])
        .join(F.broadcast(slots), "feature")
        .select(
            key,
            "feature",
            "category",
            code.alias("code"),
            (F.col("first_slot") + code).alias("slot"),
            F.lit(n_slots).alias("n_slots"),
        )
    )


def fit_scales(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, population ``sd``, range and exact quartiles of each ``feature``."""
    stddev = F.sqrt(F.try_divide("squared_error", "n_values"))
    return describe_features(train_df, features).select(
        "feature",
        "mean",
        stddev.alias("sd"),
        "min_value",
        "max_value",
        "q1",
        "median",
        "q3",
    )


def scale(
    df: DataFrame, key: str, features: Sequence[str], scaler_stats: DataFrame
) -> DataFrame:
    """Apply standard, min-max and robust scaling, returning one row per input row and feature.

    A spread of 0 is replaced with 1 to avoid division by zero.
    """

    def rescale(centre: str, spread: Column) -> Column:
        return (F.col("value") - F.col(centre)) / F.when(spread == 0, 1.0).otherwise(
            spread
        )

    return lookup_join(
        unpivot_numeric(df, [key], features), scaler_stats, ["feature"]
    ).select(
        key,
        "feature",
        F.col("value").alias("raw_value"),
        rescale("mean", F.col("sd")).alias("standard_value"),
        rescale("min_value", F.col("max_value") - F.col("min_value")).alias(
            "minmax_value"
        ),
        rescale("median", F.col("q3") - F.col("q1")).alias("robust_value"),
    )
