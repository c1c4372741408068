"""Behavioural features derived from account inflows and outflows."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.features.daily import (
    account_day_window,
    aggregate_by_account_and_day,
    filter_transactions_as_of,
)
from ledgersift.functions.dates import days_between
from ledgersift.functions.numeric import negative_part, positive_part, sum_if, to_cents
from ledgersift.operators.quantiles import aggregate_with_median
from ledgersift.operators.reshape import alias_columns
from ledgersift.preprocessing.aggregates import category_counts, flow_measures
from ledgersift.schema import AS_OF, CATEGORIES, KEY
from ledgersift.sources.scratch import checkpoint

# Amounts in euros that commonly trigger a check. Structuring keeps payments just below them.
MONITORED_THRESHOLDS = (1_000, 3_000, 10_000)

# Size in days of the time buckets used to join outflows to inflows.
_BLOCK_DAYS = 16
# Narrows amount buckets and widens their join range to absorb floating-point error in logarithms.
_ROUNDING_MARGIN = 1e-6


def usage_ratios() -> dict[str, Column]:
    """Build debit-to-credit ratio and transaction category share expressions over account totals."""
    shares = {
        f"share_{name}": F.try_divide(f"n_tx_{name}", "n_transactions")
        for name in CATEGORIES
    }
    return {
        "debit_credit_ratio": F.try_divide(F.abs("total_debit"), "total_credit"),
        **shares,
    }


def behaviour_features(transactions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute active days, debit-to-credit ratio, amount median and stddev, and category shares.

    An exact median takes multiple passes, so the required columns are checkpointed first and the
    transactions are read and cleaned only once.
    """
    filtered_transactions = filter_transactions_as_of(transactions, as_of).select(
        KEY,
        "fecoper",
        "efecbruto",
        "signed_amount",
        "is_credit",
        "is_debit",
        "tx_category",
    )
    totals = aggregate_with_median(
        checkpoint(filtered_transactions).withColumn("amount", F.abs("efecbruto")),
        KEY,
        "amount",
        [
            *flow_measures(),
            *category_counts(),
            F.size(F.collect_set("fecoper")).cast("long").alias("active_days"),
            F.stddev_pop("amount").alias("sd_amount"),
        ],
    )
    ratio, *shares = alias_columns(usage_ratios())
    return totals.select(
        KEY,
        "n_transactions",
        "active_days",
        ratio,
        "median_amount",
        "sd_amount",
        *shares,
    )


def pass_through_features(
    transactions: DataFrame,
    as_of: date = AS_OF,
    max_days: int = 3,
    min_percent: int = 90,
) -> DataFrame:
    """Compute the count, amount and share of pass-through inflows for each account.

    An inflow is pass-through if an outflow of ``min_percent`` to 100 percent of it follows within
    ``max_days``. To avoid a pairwise join, amounts are grouped into log-scale buckets narrower
    than the accepted range: if any outflow in a bucket is in range, so is the bucket's minimum or
    maximum. Daily outflows therefore reduce to two values per bucket, and each inflow is compared
    with at most a few dozen values, regardless of the account's transaction volume.
    """
    if not 0 < min_percent < 100:
        raise ValueError("min_percent must lie between 0 and 100")
    log_range = math.log(100 / min_percent)

    def to_amount_bucket(amount: Column, log_shift: float = 0.0) -> Column:
        return F.floor(
            (F.log(amount) + log_shift) / (log_range * (1 - _ROUNDING_MARGIN))
        )

    def to_time_bucket(day: Column) -> Column:
        return F.floor(day / _BLOCK_DAYS)

    cents = F.col("cents")
    day = F.col("day")
    out_day = F.col("out_day")
    min_outflow = F.col("smallest")
    max_outflow = F.col("largest")
    flows = checkpoint(
        filter_transactions_as_of(transactions, as_of)
        .groupBy(
            KEY,
            F.unix_date("fecoper").alias("day"),
            to_cents("signed_amount").alias("cents"),
        )
        .agg(F.count("*").alias("n"))
    )
    inflows = flows.filter(cents > 0)
    debits = flows.filter(cents < 0)
    max_inflow_bucket = to_amount_bucket(
        max_outflow, log_range * (1 + _ROUNDING_MARGIN)
    )
    outflows = (
        debits.groupBy(
            F.col(KEY).alias("out_key"), day.alias("out_day"), to_amount_bucket(-cents)
        )
        .agg(F.min(-cents).alias("smallest"), F.max(-cents).alias("largest"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(to_time_bucket(out_day - max_days), to_time_bucket(out_day))
            ),
        )
        .withColumn(
            "band",
            F.explode(F.sequence(to_amount_bucket(min_outflow), max_inflow_bucket)),
        )
    )

    inflow, in_day = cents.outer(), day.outer()

    def in_range(outflow: Column) -> Column:
        return (outflow <= inflow) & (outflow * 100 >= inflow * min_percent)

    has_matching_outflow = outflows.filter(
        (F.col("out_key") == F.col(KEY).outer())
        & (F.col("block") == to_time_bucket(in_day))
        & (F.col("band") == to_amount_bucket(inflow))
        & (out_day >= in_day)
        & (out_day <= in_day + max_days)
        & (in_range(min_outflow) | in_range(max_outflow))
    ).exists()
    total_cents = cents * F.col("n")
    is_pass_through = F.col("passed")
    return (
        inflows.withColumn("passed", has_matching_outflow)
        .groupBy(KEY)
        .agg(
            F.sum("n").alias("n_inflows"),
            sum_if(is_pass_through, "n").alias("n_passed"),
            (sum_if(is_pass_through, total_cents) / 100).alias("passed_amount"),
            (sum_if(is_pass_through, total_cents) / F.sum(total_cents)).alias(
                "passed_share"
            ),
        )
    )


def amount_pattern_features(
    transactions: DataFrame,
    as_of: date = AS_OF,
    round_step: int = 50,
    limits: Sequence[int] = MONITORED_THRESHOLDS,
    near_percent: int = 90,
) -> DataFrame:
    """Compute per-account indicators of manually chosen rather than billed amounts.

    These are the shares of transactions with the account's most frequent amount, with a multiple
    of ``round_step`` euros, and with at least ``near_percent`` of a limit but less than the limit.
    """

    def share_if(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, n, 0)) / sum(n)")

    near_limit_conditions = (
        f"cents >= {limit * near_percent} AND cents < {limit * 100}" for limit in limits
    )
    return (
        filter_transactions_as_of(transactions, as_of)
        .groupBy(KEY, F.abs(to_cents("efecbruto")).alias("cents"))
        .agg(F.count("*").alias("n"))
        .groupBy(KEY)
        .agg(
            F.sum("n").alias("n_transactions"),
            F.count("*").alias("n_distinct_amounts"),
            (F.max("n") / F.sum("n")).alias("top_amount_share"),
            share_if(f"cents > 0 AND cents % {round_step * 100} = 0").alias(
                "round_share"
            ),
            share_if(" OR ".join(near_limit_conditions) or "false").alias(
                "near_limit_share"
            ),
        )
    )


def daily_cents(transactions: DataFrame) -> DataFrame:
    """Aggregate ``n_inflows`` and unsigned ``cents_in`` and ``cents_out`` by account and day."""
    return aggregate_by_account_and_day(
        transactions.withColumn("cents", to_cents("signed_amount")),
        F.count_if(F.col("cents") > 0).alias("n_inflows"),
        F.sum(positive_part("cents")).alias("cents_in"),
        F.abs(F.sum(negative_part("cents"))).alias("cents_out"),
    )


def funds_dwell_time(
    transactions: DataFrame, as_of: date = AS_OF, quick_days: int = 3
) -> DataFrame:
    """Compute the dwell time of funds in each account using first-in, first-out (FIFO) matching.

    Cumulative sums avoid matching individual amounts. The matched balance after each day is the
    difference between cumulative inflow and outflow, and total dwell time is its sum over time.
    The part of a day's inflow not covered by cumulative outflow ``quick_days`` later counts as slow.
    """
    cumulative_window = account_day_window()
    full_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, quick_days
    )
    daily_flows = daily_cents(
        filter_transactions_as_of(transactions, as_of)
    ).withColumns(
        {
            "in_so_far": F.sum("cents_in").over(cumulative_window),
            "out_so_far": F.sum("cents_out").over(cumulative_window),
            "out_soon": F.sum("cents_out").over(lookahead_window),
            "out_ever": F.sum("cents_out").over(full_window),
            "days_to_next": days_between(
                "fecoper", F.lead("fecoper").over(cumulative_window)
            ),
        }
    )
    cumulative_matched = F.least("in_so_far", "out_ever")
    matched_balance = positive_part(cumulative_matched - F.col("out_so_far"))
    prior_or_quick_cents = F.greatest(
        F.col("in_so_far") - F.col("cents_in"), "out_soon"
    )
    slow_cents = positive_part(cumulative_matched - prior_or_quick_cents)
    matched_cents = F.max(cumulative_matched)
    cent_days = sum_if(matched_balance > 0, matched_balance * F.col("days_to_next"))
    return (
        daily_flows.groupBy(KEY)
        .agg(
            (matched_cents / 100).alias("matched_amount"),
            F.try_divide(cent_days, matched_cents).alias("mean_dwell_days"),
            F.try_divide(matched_cents - F.sum(slow_cents), matched_cents).alias(
                "quick_share"
            ),
        )
        .filter(F.col("matched_amount") > 0)
    )
