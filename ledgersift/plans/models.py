"""Queries that train, compare and apply risk models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgersift.explain.handover import CAPACITY_PERCENT, export_review_queue
from ledgersift.explain.saved import write_explanations
from ledgersift.features import splits, table
from ledgersift.functions.dates import month_start
from ledgersift.models import backtest, comparison, jobs
from ledgersift.models.classifiers import (
    BoostedTrees,
    Classifier,
    DecisionTree,
    Logistic,
)
from ledgersift.models.inputs import Features
from ledgersift.models.linear import LinearModel
from ledgersift.models.renewal import ModelRetrainer
from ledgersift.models.trees import load_trees, score_each_model
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import BALANCE, KEY, LABEL, NUMERIC_COLUMNS, TRAIN_END
from ledgersift.sources.scratch import new_scratch_path

MASTER_FEATURES = Features(NUMERIC_COLUMNS)
AUDITED_FEATURES = (
    "age_years",
    BALANCE,
    "n_credits",
    "n_debits",
    "gross_volume",
    "mean_abs_amount",
    "n_tx_bizum",
    "n_tx_transfer",
    "n_tx_salary",
)


def _quarters_after_training(n_quarters: int) -> list[date]:
    return [month_start(TRAIN_END, 3 * quarter) for quarter in range(n_quarters)]


def train_and_score_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features, train and save a model, reload it, and score every account for review."""
    ledger = Ledger(spark, data_dir)
    model_dir = output_dir or new_scratch_path(spark, "model")
    features_df = table.write_feature_table(
        ledger.accounts, ledger.postings, ledger.reviews, model_dir
    )
    split_df = jobs.train_model(features_df, jobs.TABLE_FEATURES, model_dir)
    scores_df = jobs.score_accounts(features_df, model_dir, model_dir)
    return scores_df.join(split_df, KEY, "left").select(
        KEY, LABEL, "split", "risk_score"
    )


def _build_features_and_train(
    ledger: Ledger, output_dir: str | None
) -> tuple[DataFrame, str]:
    """Train as in ``train_and_score_accounts`` and return the feature table and model directory."""
    model_dir = output_dir or new_scratch_path(ledger.spark, "model")
    features_df = table.write_feature_table(
        ledger.accounts, ledger.postings, ledger.reviews, model_dir
    )
    jobs.train_model(features_df, jobs.TABLE_FEATURES, model_dir)
    return features_df, model_dir


def explain_chosen_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return per-account feature contributions for the model selected during training."""
    features_df, model_dir = _build_features_and_train(
        Ledger(spark, data_dir), output_dir
    )
    return write_explanations(features_df, model_dir, model_dir)


def compliance_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity_percent: float = CAPACITY_PERCENT,
) -> DataFrame:
    """Tune the model's threshold to review capacity and export ranked cases with their reasons."""
    ledger = Ledger(spark, data_dir)
    features_df, model_dir = _build_features_and_train(ledger, output_dir)
    return export_review_queue(
        features_df, ledger.reviews, model_dir, model_dir, capacity_percent
    )


def score_delivered_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the accounts in the delivered files with the model trained on the bank's tables."""
    ledger = Ledger(spark, data_dir)
    _, model_dir = _build_features_and_train(ledger, output_dir)
    return jobs.score_deliveries(ledger.table("export_files"), model_dir, model_dir)


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Fit the logistic baseline to convergence on the train split and return its coefficients."""
    accounts_df = Ledger(spark, data_dir).split_by_time(AUDITED_FEATURES)
    train_df = splits.filter_split(accounts_df, splits.TRAIN)
    return jobs.logistic_coefficients(train_df, AUDITED_FEATURES, penalty)


def _fit_and_score(
    spark: SparkSession, data_dir: str, classifier: Classifier, output_dir: str | None
) -> DataFrame:
    accounts_df = Ledger(spark, data_dir).split_by_time(NUMERIC_COLUMNS)
    model_dir = output_dir or new_scratch_path(spark, "model")
    _, model = jobs.fit_on_train_split(
        accounts_df, MASTER_FEATURES, classifier, model_dir
    )
    return model.score(accounts_df).drop(*NUMERIC_COLUMNS)


def logistic_regression_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic regression using a time-based split, then score all accounts."""
    return _fit_and_score(spark, data_dir, Logistic(), output_dir)


def gradient_boosting_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees using a time-based split, then score all accounts."""
    return _fit_and_score(spark, data_dir, BoostedTrees(), output_dir)


def decision_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a shallow tree, then return each account's score and decision rule."""
    accounts_df = Ledger(spark, data_dir).split_by_time(NUMERIC_COLUMNS)
    model_dir = output_dir or new_scratch_path(spark, "model")
    scores_df = jobs.score_with_rules(
        accounts_df, NUMERIC_COLUMNS, DecisionTree(), model_dir
    )
    return scores_df.drop(*NUMERIC_COLUMNS)


def compare_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate logistic regression, a decision tree and boosted trees, two settings each."""
    ledger = Ledger(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "comparison")
    return comparison.compare_models(
        ledger.with_labels(ledger.master), MASTER_FEATURES, target_dir
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, n_quarters: int = 4
) -> DataFrame:
    """Backtest a model retrained each quarter against a frozen baseline."""
    ledger = Ledger(spark, data_dir)
    quarters = _quarters_after_training(n_quarters)
    return backtest.walk_forward_backtest(ledger.early_life, ledger.reviews, quarters)


def retraining_windows(
    spark: SparkSession,
    data_dir: str,
    n_quarters: int = 4,
    window_months: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Compare training window lengths for each quarter's model."""
    ledger = Ledger(spark, data_dir)
    return backtest.compare_training_windows(
        ledger.early_life,
        ledger.reviews,
        _quarters_after_training(n_quarters),
        window_months,
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_quarters: int = 5,
) -> DataFrame:
    """Check the production model each quarter, retrain on drift, and return the log of checks."""
    ledger = Ledger(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark, "renewal")
    retrainer = ModelRetrainer(ledger.early_life, ledger.reviews, target_dir)
    return retrainer.run(_quarters_after_training(n_quarters))


def score_stored_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with the stored linear model."""
    ledger = Ledger(spark, data_dir)
    model = LinearModel.from_table(ledger.table("model_weights"))
    return model.score(ledger.master).select(KEY, "margin", "risk_score")


def score_stored_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with each stored tree model."""
    ledger = Ledger(spark, data_dir)
    return score_each_model(ledger.master, load_trees(ledger.table("model_trees")))
