"""Point-in-time backtesting, using only the data available at each training date."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import ranking_metrics
from ledgersift.features.temporal import EARLY_LIFE_DAYS, EARLY_LIFE_FEATURES
from ledgersift.functions.dates import month_start
from ledgersift.models.classifiers import Classifier, Logistic
from ledgersift.models.inputs import Features
from ledgersift.models.training import (
    RiskModel,
    TrainingSet,
    score_models_long,
    run_in_parallel,
)
from ledgersift.operators.reshape import union_all
from ledgersift.preprocessing.labels import (
    account_labels,
    label_known_before,
    filter_labelled,
)
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table

FEATURES = Features(EARLY_LIFE_FEATURES)


def with_review_labels(early_life: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join account labels and verdict dates to early-life features and checkpoint the result."""
    return checkpoint(early_life.join(account_labels(reviews), KEY, "left"))


def labelled_accounts_before(
    accounts: DataFrame, cutoff: date, n_months: int | None = None
) -> DataFrame:
    """Return accounts whose early-life window ended before ``cutoff``, labelled as of that date.

    Expects the output of ``with_review_labels``. If ``n_months`` is set, keeps only accounts whose
    window ended within that lookback period.
    """
    maturity_date = F.date_add("start_date", EARLY_LIFE_DAYS)
    if n_months is not None:
        accounts = accounts.filter(
            maturity_date > F.lit(month_start(cutoff, -n_months))
        )
    mature_accounts = accounts.filter(maturity_date <= F.lit(cutoff))
    return mature_accounts.withColumn(LABEL, label_known_before(F.lit(cutoff)))


def _retrain(accounts: DataFrame, classifier: Classifier) -> tuple[int, RiskModel]:
    train = TrainingSet(accounts, FEATURES)
    return train.n_accounts, train.fit(classifier)


def _evaluate_on_new_accounts(
    accounts: DataFrame, models_by_quarter: Mapping[date, dict[str, RiskModel]]
) -> DataFrame:
    """Compute the ROC-AUC of each quarter's models on the accounts that started in that quarter."""
    test_df = filter_labelled(accounts).withColumn(
        "quarter", F.trunc("start_date", "quarter")
    )
    keep_cols = ["quarter", LABEL]
    scores = union_all(
        score_models_long(
            test_df.filter(F.col("quarter") == F.lit(quarter)),
            models,
            keep_cols,
            "model",
        )
        for quarter, models in models_by_quarter.items()
    )
    return ranking_metrics(scores, ["quarter", "model"]).selectExpr(
        "quarter", "model", "n_positive + n_negative AS n_test", "n_positive", "roc_auc"
    )


def walk_forward_backtest(
    early_life: DataFrame,
    reviews: DataFrame,
    quarters: Sequence[date],
    classifier: Classifier = Logistic(),
) -> DataFrame:
    """Compare the ROC-AUC of a retrained and a frozen model on each quarter's new accounts.

    The retrained model is fitted on all data available at the start of the quarter. The frozen
    model is the one fitted for the first quarter.
    """
    spark = early_life.sparkSession
    accounts = with_review_labels(early_life, reviews)

    def retrain(quarter: date) -> tuple[int, RiskModel]:
        return _retrain(labelled_accounts_before(accounts, quarter), classifier)

    train_sizes, models = zip(*run_in_parallel(spark, retrain, quarters), strict=True)
    models_by_quarter = {
        quarter: {"frozen": models[0], "retrained": model}
        for quarter, model in zip(quarters, models, strict=True)
    }
    results = (
        _evaluate_on_new_accounts(accounts, models_by_quarter)
        .groupBy("quarter")
        .agg(
            F.max("n_test").alias("n_test"),
            F.max("n_positive").alias("n_positive"),
            *(
                F.max(F.when(F.col("model") == name, F.col("roc_auc"))).alias(
                    f"auc_{name}"
                )
                for name in ("frozen", "retrained")
            ),
        )
    )
    sizes_df = small_table(
        spark, zip(quarters, train_sizes, strict=True), "quarter date, n_train bigint"
    )
    return sizes_df.join(results, "quarter", "left").fillna(0, ["n_test", "n_positive"])


def compare_training_windows(
    early_life: DataFrame,
    reviews: DataFrame,
    quarters: Sequence[date],
    window_months: Sequence[int],
    classifier: Classifier = Logistic(),
) -> DataFrame:
    """Compare training window lengths by ROC-AUC on each quarter's new accounts.

    A short window adapts to drift faster, while a long one has more labels. ``auc_shortfall`` is
    the gap between a window's ROC-AUC and the best for that quarter.
    """
    spark = early_life.sparkSession
    accounts = with_review_labels(early_life, reviews)
    trials = [
        (quarter, months)
        for quarter in quarters
        for months in sorted(set(window_months))
    ]

    def retrain(trial: tuple[date, int]) -> tuple[int, RiskModel]:
        return _retrain(labelled_accounts_before(accounts, *trial), classifier)

    train_sizes = []
    models_by_quarter = {quarter: {} for quarter in quarters}
    fitted = run_in_parallel(spark, retrain, trials)
    for (quarter, months), (n_train, model) in zip(trials, fitted, strict=True):
        train_sizes.append((quarter, months, n_train))
        models_by_quarter[quarter][str(months)] = model

    results = _evaluate_on_new_accounts(accounts, models_by_quarter)
    results = results.withColumn("window_months", F.col("model").cast("int")).drop(
        "model"
    )
    best_auc = F.max("roc_auc").over(Window.partitionBy("quarter"))
    return (
        small_table(
            spark, train_sizes, "quarter date, window_months int, n_train bigint"
        )
        .join(results, ["quarter", "window_months"], "left")
        .fillna(0, ["n_test", "n_positive"])
        .withColumn("auc_shortfall", best_auc - F.col("roc_auc"))
    )
