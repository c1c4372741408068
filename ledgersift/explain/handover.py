"""Export a review queue from a saved model, with a capacity-based threshold and reason codes."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.evaluation.metrics import confusion_matrix, lift_table
from ledgersift.evaluation.review import capacity_thresholds
from ledgersift.explain.saved import SavedModel
from ledgersift.explain.shapley import COMPARISON_DECIMALS
from ledgersift.features import splits
from ledgersift.operators.ordered import with_positions
from ledgersift.preprocessing.labels import account_labels
from ledgersift.schema import AS_OF, KEY, LABEL
from ledgersift.sources.scratch import checkpoint_and_measure
from ledgersift.sources.tables import small_table, write_table

CAPACITY_PERCENT = 10
N_REASONS = 3


def export_review_queue(
    accounts: DataFrame,
    reviews: DataFrame,
    model_dir: str,
    output_dir: str,
    capacity_percent: float = CAPACITY_PERCENT,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score a feature table with a saved model, write the review queue and return all accounts.

    The ``threshold`` is the lowest score that flags at most ``capacity_percent`` of the validation
    accounts, or null if there is none. The ``queue`` ranks every flagged account that was not
    confirmed as a mule by ``as_of``, with its top positive feature contributions. Both tables are
    written, along with ``test_confusion`` at that threshold and ``test_lift`` for the test split.
    """

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{output_dir}/{name}.parquet")

    saved_model = SavedModel(accounts, model_dir)
    scored, n_validation = checkpoint_and_measure(
        saved_model.scored.join(account_labels(reviews), KEY, "left"),
        F.count_if(F.col("split") == splits.VALIDATION),
    )
    cases = scored.withColumnRenamed("risk_score", "score")
    capacity = int(n_validation * capacity_percent // 100)
    threshold_row = capacity_thresholds(
        splits.filter_split(cases, splits.VALIDATION), [], [capacity]
    ).first()
    threshold = threshold_row and threshold_row.threshold
    metadata_rows = [
        (threshold, capacity, n_validation, saved_model.model.kind, model_dir)
    ]
    schema = "threshold double, capacity long, n_validation long, model string, model_dir string"
    write_output("threshold", small_table(accounts.sparkSession, metadata_rows, schema))

    cutoff = math.inf if threshold is None else threshold
    test_cases = splits.filter_split(cases, splits.TEST)
    write_output("test_confusion", confusion_matrix(test_cases, [], cutoff))
    write_output("test_lift", lift_table(test_cases, ["split"]).drop("split"))

    status_columns = {
        "threshold": F.lit(threshold).cast("double"),
        "flagged": (F.col("risk_score") >= cutoff).eqNullSafe(True),
        "confirmed": (F.col("confirmed_on") <= as_of).eqNullSafe(True),
    }
    classified = scored.withColumns(status_columns)
    pending_review = classified.filter("flagged AND NOT confirmed")
    ranked = with_positions(pending_review, [], [-F.col("risk_score"), KEY])
    positive_reasons = F.filter(
        "reasons", lambda reason: F.round(reason.contribution, COMPARISON_DECIMALS) > 0
    )
    top_reasons = F.slice(positive_reasons, 1, N_REASONS).alias("reasons")
    rank = F.col("position").alias("queue_rank")
    queue = write_output(
        "queue",
        saved_model.with_reasons(ranked).select(rank, KEY, "risk_score", top_reasons),
    )

    reason_exprs = (
        f"get(reasons, {index}).feature AS reason_{index + 1}"
        for index in range(N_REASONS)
    )
    return classified.join(queue.drop("risk_score"), KEY, "left").selectExpr(
        KEY, LABEL, "split", "risk_score", *status_columns, "queue_rank", *reason_exprs
    )
