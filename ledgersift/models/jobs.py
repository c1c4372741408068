"""Jobs for training, saving and scoring with models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.evaluation.cases import THRESHOLD
from ledgersift.evaluation.metrics import headline_metrics, ranking_metrics
from ledgersift.explain.rules import with_leaves
from ledgersift.features import splits
from ledgersift.features.table import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    build_unlabelled_features,
)
from ledgersift.functions.numeric import stable
from ledgersift.models.classifiers import (
    BoostedTrees,
    Classifier,
    DecisionTree,
    Logistic,
)
from ledgersift.models.export import export_trees
from ledgersift.models.inputs import Features
from ledgersift.models.linear import INTERCEPT
from ledgersift.models.training import (
    RiskModel,
    TrainingSet,
    score_models_long,
    run_in_parallel,
)
from ledgersift.models.trees import Tree, trees_table
from ledgersift.preprocessing.jobs import preprocess_deliveries
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table, write_table

TABLE_FEATURES = Features(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
DEFAULT_CANDIDATES = (Logistic(), BoostedTrees())


def train_model(
    accounts: DataFrame,
    features: Features,
    output_dir: str,
    candidates: Sequence[Classifier] = DEFAULT_CANDIDATES,
    split_percentages: Sequence[int] = splits.SPLIT_PERCENTAGES,
    seed: int = splits.SEED,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Split a feature table, fit the candidates, and select the best on the validation set.

    Writes the ``model``, its ``test_metrics`` and each labelled account's ``split``, which is
    also returned. The test set is used only for those metrics.
    """
    features_df = accounts.select(KEY, LABEL, *features.names)
    split_df = checkpoint(splits.stratified_split(features_df, split_percentages, seed))
    train_set = TrainingSet(splits.filter_split(split_df, splits.TRAIN), features)
    fitted_models = run_in_parallel(train_set.spark, train_set.fit, candidates)
    models = dict(zip(map(repr, candidates), fitted_models, strict=True))
    best_name = _select_best_model(
        splits.filter_split(split_df, splits.VALIDATION), models
    )
    models[best_name].save(f"{output_dir}/model")

    test_df = models[best_name].score(
        splits.filter_split(split_df, splits.TEST), "score"
    )
    metrics_df = headline_metrics(test_df, threshold).select(
        F.lit(best_name).alias("classifier"), "*"
    )
    write_table(metrics_df, f"{output_dir}/test_metrics.parquet")
    return write_table(
        split_df.select(KEY, LABEL, "split"), f"{output_dir}/split.parquet"
    )


def _select_best_model(validation_df: DataFrame, models: dict[str, RiskModel]) -> str:
    """Return the name of the model with the highest ROC-AUC, or the first if tied or undefined."""
    auc = {}
    if len(models) > 1:
        scores_df = score_models_long(validation_df, models, [LABEL], "model")
        auc = dict(
            ranking_metrics(scores_df, ["model"]).select("model", "roc_auc").collect()
        )
    return max(models, key=lambda name: auc.get(name) or 0.0)


def score_accounts(accounts: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Load the model saved by ``train_model``, then write and return every account's score."""
    scored_df = RiskModel.load(f"{model_dir}/model").score(accounts)
    return write_table(
        scored_df.select(KEY, "risk_score"), f"{output_dir}/scores.parquet"
    )


def score_deliveries(files: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score the accounts in delivered CSV files with a saved model; no labels are needed.

    Writes the outputs of ``preprocess_deliveries``, including rejected files. Also writes and
    returns ``delivered_scores``: each account's score and features, built from these files only.
    """
    model = RiskModel.load(f"{model_dir}/model")
    tables = preprocess_deliveries(files, output_dir)
    features_df = build_unlabelled_features(
        tables.accounts.rows, tables.transactions.rows
    )
    return write_table(
        model.score(features_df), f"{output_dir}/delivered_scores.parquet"
    )


def fit_on_train_split(
    accounts: DataFrame, features: Features, classifier: Classifier, output_dir: str
) -> tuple[TrainingSet, RiskModel]:
    """Fit on the labelled accounts whose ``split`` is train, and save the ``model``."""
    train_set = TrainingSet(splits.filter_split(accounts, splits.TRAIN), features)
    model = train_set.fit(classifier)
    model.save(f"{output_dir}/model")
    return train_set, model


def logistic_coefficients(
    accounts: DataFrame, features: Sequence[str], penalty: float
) -> DataFrame:
    """Fit a penalised logistic regression and return its coefficients.

    Each is in log-odds per standard deviation of the log-transformed feature. The result is empty
    unless both classes are present.
    """
    train_set = TrainingSet(accounts, Features(features))
    coefficients = {}
    if train_set.has_both_classes:
        model = train_set.solve(Logistic(penalty, tolerance=1e-9))
        coefficients = dict(zip(features, model.coefficients.toArray(), strict=True))
        coefficients[INTERCEPT] = model.intercept
    rows = [(term, value, train_set.n_accounts) for term, value in coefficients.items()]
    return small_table(
        accounts.sparkSession, rows, "term string, coefficient double, n_train bigint"
    )


def fit_auditable_trees(
    accounts: DataFrame,
    features: Sequence[str],
    classifier: DecisionTree | BoostedTrees,
    output_dir: str,
) -> tuple[RiskModel, list[Tree]]:
    """Run ``fit_on_train_split`` and write every tree split, cover and leaf value to ``trees``."""
    train_set, model = fit_on_train_split(
        accounts, Features(features), classifier, output_dir
    )
    trees = export_trees(train_set, classifier, model, f"{output_dir}/model")
    write_table(trees_table(train_set.spark, trees), f"{output_dir}/trees.parquet")
    return model, trees


def score_with_rules(
    accounts: DataFrame,
    features: Sequence[str],
    classifier: DecisionTree,
    output_dir: str,
) -> DataFrame:
    """Fit one tree on the train split; add each account's ``leaf``, ``rule`` and ``risk_score``."""
    _, trees = fit_auditable_trees(accounts, features, classifier, output_dir)
    rounded_df = accounts.withColumns({name: stable(name) for name in features})
    return with_leaves(rounded_df, trees).select(
        *accounts.columns,
        F.col("leaf_node").alias("leaf"),
        "rule",
        F.col("leaf_value").alias("risk_score"),
    )
