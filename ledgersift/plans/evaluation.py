"""Queries that evaluate screening scores against review outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift.evaluation import estimates, metrics, reliability, review
from ledgersift.evaluation.cases import RUN_KEY, THRESHOLD, get_labelled_cases
from ledgersift.features.static import with_kyc_features
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import KEY
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import write_table

AUDITED_DIMENSIONS = ("age_band", "tipo_de_documento", "provincia_ok")


def _load_labelled_cases(ledger: Ledger) -> DataFrame:
    return get_labelled_cases(ledger.table("screening_scores"), ledger.reviews)


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each scoring run."""
    return metrics.confusion_matrix(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY, threshold
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall and ROC curves for each scoring run."""
    return metrics.curves(_load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC-AUC of each scoring run."""
    metrics_df = metrics.ranking_metrics(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY
    )
    return metrics_df.select(*RUN_KEY, "n_positive", "n_negative", "roc_auc")


def roc_auc_intervals(
    spark: SparkSession, data_dir: str, confidence: float = reliability.CONFIDENCE
) -> DataFrame:
    """Compute each run's ROC-AUC with a confidence interval, to separate real change from noise."""
    return reliability.auc_intervals(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY, confidence
    )


def score_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare each run's scores with the observed positive rate in each score band."""
    return reliability.calibration_table(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY, n_bands
    )


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's average precision, a ranking metric suited to rare positives."""
    metrics_df = metrics.ranking_metrics(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY
    )
    return metrics_df.select(*RUN_KEY, "n_positive", "base_rate", "pr_auc")


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC-AUC, PR-AUC and top-percent threshold of each scoring run."""
    return estimates.estimate_ranking_metrics(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY
    )


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and cumulative gain by score decile for each scoring run."""
    return metrics.lift_table(_load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY)


def capacity_threshold(
    spark: SparkSession, data_dir: str, capacities: Sequence[int] = (25, 250, 2500)
) -> DataFrame:
    """Find the score threshold that fits each review capacity, per scoring run."""
    return review.capacity_thresholds(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY, capacities
    )


def cost_threshold(
    spark: SparkSession, data_dir: str, miss_costs: Sequence[int] = (5, 20, 100)
) -> DataFrame:
    """Find each run's minimum-cost threshold per false negative cost, measured in reviews."""
    return review.cost_thresholds(
        _load_labelled_cases(Ledger(spark, data_dir)), RUN_KEY, miss_costs
    )


def review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, size: int = 100
) -> DataFrame:
    """Write and return the highest-risk unconfirmed accounts, with details for reviewers."""
    ledger = Ledger(spark, data_dir)
    scores = ledger.table("screening_scores")
    queue = review.review_queue(
        scores, ledger.keys, ledger.postings, ledger.reviews, size
    )
    return write_table(
        queue, f"{output_dir or new_scratch_path(spark, 'review')}/review_queue.parquet"
    )


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification and ranking metrics by age band, document type and province."""
    ledger = Ledger(spark, data_dir)
    segments = with_kyc_features(ledger.accounts).select(KEY, *AUDITED_DIMENSIONS)
    return metrics.metrics_by_segment(
        _load_labelled_cases(ledger).join(segments, KEY), RUN_KEY, AUDITED_DIMENSIONS
    )
