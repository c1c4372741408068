"""Weight-of-evidence (WoE) encoding for categorical features of any cardinality.

A category's WoE is the log-odds of a mule among its training accounts minus the log-odds across
all training accounts. The fitted table is stored with the model and joined, never collected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted
from ledgersift.operators.lookup import LookupTable
from ledgersift.operators.reshape import unpivot_strings
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint

# Smoothing pseudo-count added to every category, which shrinks rare ones towards the base rate.
PRIOR_ACCOUNTS = 20
N_FOLDS = 5

_NO_FOLD = -1


def fit_woe_encoding(
    train_df: DataFrame, categorical_cols: Sequence[str], base_rate: float
) -> DataFrame:
    """Compute out-of-fold WoE (``evidence``) per ``feature``, ``value`` and ``fold``.

    Null counts as a category. Each training account is encoded from the other folds to prevent
    target leakage, which would make a model overfit to values that only one account has.
    """
    counts = (
        unpivot_strings(
            train_df.withColumn("_fold", _fold_id()), ["_fold", LABEL], categorical_cols
        )
        .groupBy("feature", "value", F.col("_fold").alias("fold"))
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("n_positive"))
    )
    no_fold_rows = counts.selectExpr(
        "feature", "value", str(_NO_FOLD), "0L", "0L"
    ).distinct()
    n, n_positive = (
        F.sum(name).over(Window.partitionBy("feature", "value")) - F.col(name)
        for name in ("n", "n_positive")
    )
    smoothed_rate = (n_positive + PRIOR_ACCOUNTS * base_rate) / (n + PRIOR_ACCOUNTS)
    woe = F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    woe_df = counts.union(no_fold_rows).withColumn("evidence", F.when(n > 0, woe))
    return checkpoint(woe_df.drop("n", "n_positive").dropna(subset=["evidence"]))


def woe_for_scoring(woe_df: DataFrame) -> DataFrame:
    """Return the ``fit_woe_encoding`` rows needed for scoring: those fitted on all folds."""
    return woe_df.filter(F.col("fold") == _NO_FOLD)


def woe_column_name(index: int) -> str:
    """Return the ``with_woe_encoding`` output column for the categorical feature at ``index``."""
    return f"_evidence_{index}"


def with_woe_encoding(
    accounts: DataFrame,
    categorical_cols: Sequence[str],
    woe_df: DataFrame,
    is_training: bool = False,
) -> DataFrame:
    """Add a WoE column for each feature. Values not seen in training are encoded as null."""
    fold = _fold_id() if is_training else F.lit(_NO_FOLD)
    for index, name in enumerate(categorical_cols):
        feature_woe = woe_df.filter(F.col("feature") == name).select(
            "value", "fold", F.col("evidence").alias(woe_column_name(index))
        )
        join_keys = {"_value": F.expr(f"string({quoted(name)})"), "_fold": fold}
        lookup = LookupTable(feature_woe, ["value", "fold"], is_stored=True)
        accounts = lookup.attach(
            accounts.withColumns(join_keys), on=list(join_keys)
        ).drop(*join_keys)
    return accounts


def _fold_id() -> Column:
    return F.pmod(F.hash(KEY), N_FOLDS)
