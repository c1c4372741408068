"""Exact feature contributions to each account's score, in log-odds.

``explain_linear`` and ``explain_trees`` add three parallel arrays, ``feature``,
``feature_value`` and ``contribution``, and the ``base_value`` that contributions are relative to.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.explain import leaf_games
from ledgersift.explain.leaf_games import (
    FeatureCondition,
    LeafPath,
    compute_shapley_values,
)
from ledgersift.models.linear import LinearModel
from ledgersift.models.trees import (
    Node,
    Tree,
    feature_array,
    split_features,
    with_risk_score,
)
from ledgersift.schema import KEY
from ledgersift.sources.scratch import checkpoint

# Pickle by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(leaf_games)

# Round scores and contributions before comparing, so floating-point noise does not break ties.
COMPARISON_DECIMALS = 9

_ARRAY_COLUMNS = ("feature", "feature_value", "contribution")


def _with_explanation_columns(
    accounts: DataFrame,
    features: Sequence[str],
    contribution: Column,
    base_value: float,
) -> DataFrame:
    return accounts.withColumns(
        {
            "feature": F.lit(list(features)).cast("array<string>"),
            "feature_value": feature_array(features),
            "contribution": contribution.cast("array<double>"),
            "base_value": F.lit(base_value),
        }
    )


def explain_linear(accounts: DataFrame, model: LinearModel) -> DataFrame:
    """Compute Shapley values relative to the mean of ``accounts``, assuming independent features."""
    features = [term.feature for term in model.terms]
    features_df = checkpoint(accounts.select(KEY, *features))
    n_rows, *sums = features_df.agg(
        F.count("*"), *(F.sum(term.standardised()) for term in model.terms)
    ).first()
    means = [total / n_rows if n_rows else 0.0 for total in sums]
    term_means = list(zip(model.terms, means, strict=True))
    contributions = [
        term.weight * (term.standardised() - mean) for term, mean in term_means
    ]
    base_value = model.intercept + sum(term.weight * mean for term, mean in term_means)
    return _with_explanation_columns(
        features_df, features, F.array(*contributions), base_value
    )


def _merge_path_conditions(
    path: Sequence[Node], features: Sequence[str]
) -> list[FeatureCondition]:
    """Merge a path's split conditions by feature, so each counts once in the Shapley calculation."""
    merged: dict[str, FeatureCondition] = {}
    for parent, child in pairwise(path):
        condition = merged.get(
            parent.feature, FeatureCondition(features.index(parent.feature))
        )
        is_left_child = child.node == parent.left_node
        merged[parent.feature] = condition._replace(
            above=(
                condition.above
                if is_left_child
                else max(condition.above, parent.threshold)
            ),
            up_to=(
                min(condition.up_to, parent.threshold)
                if is_left_child
                else condition.up_to
            ),
            allows_null=condition.allows_null and is_left_child == parent.null_left,
            cover_share=condition.cover_share * child.cover / parent.cover,
        )
    return list(merged.values())


def explain_trees(
    accounts: DataFrame, trees: Sequence[Tree], features: Sequence[str] | None = None
) -> DataFrame:
    """Compute path-dependent TreeSHAP values, weighting branches by cover for absent features.

    ``features`` defaults to the features used in splits. Any additional features contribute 0.
    """
    features = list(features or split_features(trees))
    paths = [path for tree in trees for path in tree.paths]
    base_value = sum(
        (path[-1].leaf_value * path[-1].cover / path[0].cover for path in paths), 0.0
    )
    leaf_paths = [
        LeafPath(path[-1].leaf_value, _merge_path_conditions(path, features))
        for path in paths
        if path[1:]
    ]
    n_features = len(features)

    @F.arrow_udf("array<double>")
    def shapley_values(batch: pa.Array) -> pa.Array:
        values = (
            batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), n_features)
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_features
        return pa.ListArray.from_arrays(
            offsets, compute_shapley_values(values, leaf_paths).ravel()
        )

    return _with_explanation_columns(
        accounts, features, shapley_values(feature_array(features)), base_value
    )


def explode_contributions(explained: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode explanations into one row per account and feature, retaining ``extra_columns``."""
    return explained.select(
        KEY, F.inline(F.arrays_zip(*_ARRAY_COLUMNS)), "base_value", *extra_columns
    )


def review_reasons(
    accounts: DataFrame, trees: Sequence[Tree], min_score: float, n_reasons: int = 3
) -> DataFrame:
    """Return the top positive contributions for each account scoring at least ``min_score``.

    Accounts are scored in the JVM first, so Shapley values are computed only for flagged accounts.
    """
    flagged = with_risk_score(accounts, trees).filter(
        F.round("risk_score", COMPARISON_DECIMALS) >= min_score
    )

    def add_sort_key(reason: Column) -> Column:
        sort_key = -F.round(reason["contribution"], COMPARISON_DECIMALS)
        return F.struct(
            sort_key.alias("order"),
            *(reason[name].alias(name) for name in _ARRAY_COLUMNS)
        )

    reasons = F.transform(F.arrays_zip(*_ARRAY_COLUMNS), add_sort_key)
    positive_reasons = F.sort_array(
        F.filter(reasons, lambda reason: reason["order"] < 0)
    )
    top_reasons = F.posexplode(F.slice(positive_reasons, 1, n_reasons)).alias(
        "index", "reason"
    )
    return (
        explain_trees(flagged, trees)
        .select(KEY, top_reasons, "risk_score")
        .select(
            KEY, (F.col("index") + 1).alias("reason_rank"), "reason.*", "risk_score"
        )
        .drop("order")
    )
