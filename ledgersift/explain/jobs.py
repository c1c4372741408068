"""Job that trains boosted trees and explains their scores with Shapley values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.explain.importance import shapley_importance
from ledgersift.explain.shapley import explain_trees, explode_contributions
from ledgersift.functions.numeric import stable
from ledgersift.models.classifiers import BoostedTrees
from ledgersift.models.jobs import fit_auditable_trees
from ledgersift.models.trees import BOOSTED
from ledgersift.schema import KEY
from ledgersift.sources.tables import write_table


def train_and_explain(
    accounts: DataFrame,
    features: Sequence[str],
    settings: BoostedTrees,
    output_dir: str,
) -> DataFrame:
    """Fit boosted trees on the train split and return each account's contribution per feature.

    Writes the ``model``, its ``trees`` with split conditions, covers and leaf values, the
    ``explanations`` and each feature's ``importance``.
    """
    model, trees = fit_auditable_trees(accounts, features, settings, output_dir)
    rounded = accounts.select(KEY, *(stable(name).alias(name) for name in features))
    explained = explain_trees(model.score(rounded), trees, features).drop(*features)
    explained = write_table(explained, f"{output_dir}/explanations.parquet")
    write_table(
        shapley_importance({BOOSTED: explained}), f"{output_dir}/importance.parquet"
    )
    return explode_contributions(explained, "risk_score")
