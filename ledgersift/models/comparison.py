"""Model selection by stratified cross-validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import ranking_metrics
from ledgersift.features.splits import SEED, stratified_folds
from ledgersift.models.classifiers import (
    BoostedTrees,
    Classifier,
    DecisionTree,
    Logistic,
)
from ledgersift.models.inputs import Features
from ledgersift.models.training import TrainingSet, score_models_long, run_in_parallel
from ledgersift.operators.reshape import union_all
from ledgersift.schema import KEY, LABEL
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table, write_table

# Maps each candidate classifier to the name used for its hyperparameters in reports.
CANDIDATES = {
    Logistic(penalty=0.001): "weak_penalty",
    Logistic(penalty=0.1): "strong_penalty",
    DecisionTree(max_depth=3): "depth_3",
    DecisionTree(max_depth=5): "depth_5",
    BoostedTrees(max_depth=2): "depth_2",
    BoostedTrees(max_depth=3): "depth_3",
}


def compare_models(
    accounts: DataFrame,
    features: Features,
    output_dir: str,
    candidates: Mapping[Classifier, str] = CANDIDATES,
    n_folds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return the mean and standard deviation of each candidate's ROC-AUC and flag the best one.

    All candidates use the same folds, and preprocessing is refitted on each training split. Writes
    fold assignments to ``folds.parquet`` and per-fold metrics to ``fold_metrics.parquet``.
    """
    spark = accounts.sparkSession
    folds_df = checkpoint(
        stratified_folds(accounts.select(KEY, LABEL, *features.names), n_folds, seed)
    )
    write_table(folds_df.select(KEY, LABEL, "fold"), f"{output_dir}/folds.parquet")

    def score_fold(fold: int) -> DataFrame:
        train = TrainingSet(folds_df.filter(F.col("fold") != fold), features)
        models = {repr(candidate): train.fit(candidate) for candidate in candidates}
        validation_df = folds_df.filter(F.col("fold") == fold)
        return checkpoint(
            score_models_long(validation_df, models, ["fold", LABEL], "candidate")
        )

    scores = union_all(run_in_parallel(spark, score_fold, range(n_folds)))
    fold_metrics = write_table(
        ranking_metrics(scores, ["candidate", "fold"]),
        f"{output_dir}/fold_metrics.parquet",
    )

    candidates_df = small_table(
        spark,
        [
            (repr(candidate), candidate.name, setting)
            for candidate, setting in candidates.items()
        ],
        "candidate string, model string, setting string",
    )
    has_all_folds = F.count("roc_auc") == n_folds
    rank = F.row_number().over(Window.orderBy(F.desc("mean_auc"), "model", "setting"))
    return (
        candidates_df.join(fold_metrics, "candidate", "left")
        .groupBy("model", "setting")
        .agg(
            F.sum(F.col("n_positive") + F.col("n_negative")).alias("n_accounts"),
            F.sum("n_positive").alias("n_positive"),
            F.when(has_all_folds, F.avg("roc_auc")).alias("mean_auc"),
            F.when(has_all_folds, F.stddev_samp("roc_auc")).alias("sd_auc"),
        )
        .fillna(0, ["n_accounts", "n_positive"])
        .withColumn("is_best", (rank == 1) & F.col("mean_auc").isNotNull())
    )
