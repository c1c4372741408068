"""Persistable pipeline stages that convert account features into a classifier's input vector.

Fitted numeric statistics are inlined into one SQL statement, so imputation and scaling cost
a single projection. Categorical features use the WoE encodings joined by ``models.categories``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted
from ledgersift.functions.numeric import ROUNDING_DECIMALS
from ledgersift.models.categories import woe_column_name
from ledgersift.operators.reshape import unpivot_numeric

# Replaces nulls for tree models. Low enough that a split can separate it from all real values.
MISSING_SENTINEL = -1e300


@dataclass(frozen=True)
class Features:
    """A model's feature columns. Booleans are treated as numeric."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def inputs(self) -> list[str]:
        """The preprocessed input column for each feature in ``names``."""
        return [f"_input_{index}" for index in range(len(self.names))]


def fit_input_stages(
    train_df: DataFrame, features: Features, standardise: bool
) -> list[Transformer]:
    """Fit the stages that add the ``features`` vector, with one element per feature, in order.

    For linear models, numeric features are log-transformed and standardised, and nulls are imputed
    with the training mean. Tree models get unscaled values, with ``MISSING_SENTINEL`` for null.
    """
    dtypes = dict(train_df.dtypes)
    numeric_exprs = {
        name: (
            f"round({quoted(name)}, {ROUNDING_DECIMALS})"
            if dtypes[name] == "double"
            else f"double({quoted(name)})"
        )
        for name in features.numeric
    }
    if standardise:
        input_exprs = _standardise_sql(train_df, numeric_exprs)
    else:
        input_exprs = [
            f"coalesce({sql}, {MISSING_SENTINEL!r}D)" for sql in numeric_exprs.values()
        ]
    for index in range(len(features.categorical)):
        woe_expr = f"coalesce({woe_column_name(index)}, 0D)"
        input_exprs.append(woe_expr if standardise else quantise_woe_sql(woe_expr))

    input_cols = features.inputs
    projection = ", ".join(
        f"{sql} AS {name}" for sql, name in zip(input_exprs, input_cols, strict=True)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


def quantise_woe_sql(woe_expr: str) -> str:
    """Return SQL that quantises a weight of evidence (WoE) to 31 levels in steps of 0.25.

    With more distinct values, trees split only at quantiles and cannot isolate a rare risky one.
    """
    return f"greatest(least(round(4 * {woe_expr}), 15), -15) / 4"


def _standardise_sql(train_df: DataFrame, numeric_exprs: dict[str, str]) -> list[str]:
    """Return SQL for the z-score of ``sign(x) ln(1 + |x|)``; 0 for nulls and constant features."""
    if not numeric_exprs:
        return []
    log_exprs = {
        name: f"signum({sql}) * log1p(abs({sql}))"
        for name, sql in numeric_exprs.items()
    }
    log_df = train_df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in log_exprs.items())
    )
    stats_df = (
        unpivot_numeric(log_df, [], list(log_exprs))
        .groupBy("feature")
        .agg(
            F.avg("value"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")),
        )
        .dropna()
    )
    zscore_exprs = dict.fromkeys(log_exprs, "0D")
    for name, mean, stddev in stats_df.collect():
        zscore_exprs[name] = (
            f"coalesce(({log_exprs[name]} - {mean!r}D) / {stddev!r}D, 0D)"
        )
    return list(zscore_exprs.values())
