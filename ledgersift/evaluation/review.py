"""Score thresholds and review queues based on a compliance team's review capacity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.evaluation.cases import RUN_KEY, get_valid_scores
from ledgersift.evaluation.metrics import count_at_or_above, class_counts
from ledgersift.functions.numeric import sum_if
from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.ordered import top_per_group
from ledgersift.preprocessing.aggregates import account_aggregates, build_master
from ledgersift.preprocessing.labels import account_labels
from ledgersift.schema import KEY
from ledgersift.sources.scratch import checkpoint

QUEUE_SUMMARY_COLUMNS = (
    "n_transactions",
    "total_credit",
    "total_debit",
    "last_tx_date",
)


def capacity_thresholds(
    cases: DataFrame, by: Sequence[str], capacities: Sequence[int]
) -> DataFrame:
    """Return, for each capacity, the lowest threshold that flags at most that many cases.

    Ties are never split, so the threshold is null if the top score alone exceeds the capacity.
    """
    within_capacity = count_at_or_above("positive") + count_at_or_above(
        "negative"
    ) <= F.col("capacity")
    n_flagged = sum_if(within_capacity, F.col("positive") + F.col("negative"))
    tp = sum_if(within_capacity, "positive")
    return (
        class_counts(cases, by)
        .withColumn("capacity", F.explode(F.lit(sorted(set(capacities)))))
        .groupBy(*by, "capacity")
        .agg(
            F.min(F.when(within_capacity, F.col("score"))).alias("threshold"),
            n_flagged.alias("n_flagged"),
            tp.alias("tp"),
            F.try_divide(tp, n_flagged).alias("precision"),
            F.try_divide(tp, F.sum("positive")).alias("recall"),
        )
    )


def cost_thresholds(
    cases: DataFrame, by: Sequence[str], miss_costs: Sequence[int]
) -> DataFrame:
    """Return the minimum-cost threshold for each false negative cost in ``miss_costs``.

    Each review costs 1, and ``n_flagged`` is the optimal review capacity. Ties go to the highest
    threshold. The threshold is null if flagging no cases costs the same or less.
    """
    n_positive = F.col("total_positive")
    miss_cost = F.col("miss_cost")

    def build_candidate(
        threshold: Column, n_flagged: Column, n_missed: Column
    ) -> Column:
        return F.struct(
            (n_flagged + miss_cost * n_missed).alias("total_cost"),
            n_flagged.cast("long").alias("n_flagged"),
            n_missed.alias("n_missed"),
            threshold.cast("double").alias("threshold"),
        )

    tp = count_at_or_above("positive")
    fp = count_at_or_above("negative")
    score_candidate = build_candidate(F.col("score"), tp + fp, n_positive - tp)
    no_review_candidate = build_candidate(F.lit(None), F.lit(0), n_positive)
    output_columns = ("threshold", "n_flagged", "n_missed", "total_cost")
    return (
        class_counts(cases, by)
        .withColumn("miss_cost", F.explode(F.lit(sorted(set(miss_costs)))))
        .groupBy(*by, "miss_cost")
        .agg(F.min(F.least(score_candidate, no_review_candidate)).alias("best"))
        .select(*by, "miss_cost", *(f"best.{name}" for name in output_columns))
    )


def review_queue(
    score_feed: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    size: int,
) -> DataFrame:
    """Return the top ``size`` accounts by score from each screener's latest run.

    Accounts confirmed on or before the run date are excluded. ``QUEUE_SUMMARY_COLUMNS`` are
    aggregated for the queued accounts only and added to the result.
    """
    scores = get_valid_scores(score_feed)
    latest_runs = scores.groupBy("screener").agg(F.max("scored_on").alias("scored_on"))
    is_confirmed = F.coalesce(F.col("confirmed_on") <= F.col("scored_on"), F.lit(False))
    candidates = (
        lookup_join(scores, latest_runs, RUN_KEY, "semi")
        .join(accounts, KEY, "semi")
        .join(account_labels(reviews), KEY, "left")
        .filter(~is_confirmed)
    )
    columns = ["screener", "queue_rank", KEY, "scored_on", "score"]
    ranked = top_per_group(
        candidates, ["screener"], [F.desc("score"), KEY], size, "queue_rank"
    )
    queue = checkpoint(ranked.select(*columns))
    queue_transactions = lookup_join(
        transactions, queue.select(KEY).distinct(), [KEY], "semi"
    )
    return build_master(queue, account_aggregates(queue_transactions)).select(
        *columns, *QUEUE_SUMMARY_COLUMNS
    )
