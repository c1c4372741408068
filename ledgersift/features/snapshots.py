"""Point-in-time account aggregates at month ends, for training without data leakage."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgersift.functions.dates import days_between
from ledgersift.functions.expressions import array_literal, sql_literal
from ledgersift.preprocessing.aggregates import flow_measures
from ledgersift.schema import KEY
from ledgersift.sources.tables import read_table, write_table


def month_end_features(
    transactions: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Aggregate each account's transactions dated and delivered on or before each snapshot date.

    Each transaction is counted once, at the first snapshot where it is available, and carried
    forward in running totals. Each distinct description of an account is counted the same way.
    If ``delivered_on`` is absent, as in CSV exports, it defaults to the transaction date.
    """
    if "delivered_on" not in transactions.columns:
        transactions = transactions.withColumn("delivered_on", F.col("fecoper"))
    transactions = transactions.withColumn(
        "delivered_on", F.col("delivered_on").try_cast("date")
    )
    dates = sorted(set(month_ends))
    after_cutoff_flags = (
        f"int(greatest(fecoper, delivered_on) > {sql_literal(day)})" for day in dates
    )

    def get_snapshot_date(index: Column) -> Column:
        return array_literal(dates)[index]

    step = F.col("step")
    available_df = transactions.withColumn(
        "step", F.expr(" + ".join(after_cutoff_flags))
    ).filter(
        F.col(KEY).isNotNull()
        & (F.greatest("fecoper", "delivered_on") <= F.lit(dates[-1]))
    )
    totals = available_df.groupBy(KEY, "step").agg(
        *flow_measures(),
        F.max(F.abs("efecbruto")).alias("max_abs_amount"),
        F.max("fecoper").alias("last_tx_date"),
        F.count_if(F.last_day("fecoper") == get_snapshot_date(step)).alias(
            "n_in_month"
        ),
    )
    new_descriptions = (
        available_df.groupBy(KEY, "desmovefec")
        .agg(F.min("step").alias("step"))
        .groupBy(KEY, "step")
        .agg(F.count("desmovefec").alias("n_unique_descriptions"))
    )

    window = Window.partitionBy(KEY).orderBy("step")
    sum_columns = (
        "n_transactions",
        "total_credit",
        "total_debit",
        "n_unique_descriptions",
    )
    # Total and description rows with the same step are peers in the range frame, so both get
    # that step's full aggregates. The next_step filter below keeps only the last of them.
    running_totals = totals.unionByName(
        new_descriptions, allowMissingColumns=True
    ).withColumns(
        {
            **{name: F.sum(name).over(window) for name in sum_columns},
            **{
                name: F.max(name).over(window)
                for name in ("max_abs_amount", "last_tx_date")
            },
            "n_in_month": F.sum("n_in_month").over(window.rangeBetween(0, 0)),
            "next_step": F.lead("step", default=len(dates)).over(window),
        }
    )
    snapshot_index = F.col("snapshot")
    return (
        running_totals.filter(F.col("next_step") > step)
        .withColumn("snapshot", F.explode(F.sequence(step, F.col("next_step") - 1)))
        .select(
            KEY,
            get_snapshot_date(snapshot_index).alias("snapshot_date"),
            "n_transactions",
            "total_credit",
            "total_debit",
            "max_abs_amount",
            "n_unique_descriptions",
            F.when(snapshot_index == step, F.col("n_in_month"))
            .otherwise(0)
            .alias("n_in_month"),
            days_between("last_tx_date", get_snapshot_date(snapshot_index)).alias(
                "days_since_last_tx"
            ),
        )
    )


def backfill_month_ends(
    transactions: DataFrame,
    month_ends: Sequence[date],
    path: str,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the ``snapshot_date`` partitions for ``month_ends`` and return the full table.

    Other partitions are preserved. If ``accounts`` is given, only snapshots for those accounts
    are written, which is cheaper than filtering the transactions.
    """
    snapshots = month_end_features(transactions, month_ends)
    if accounts is not None:
        snapshots = snapshots.join(accounts, KEY, "semi")
    observation = Observation()
    (
        snapshots.observe(observation, F.min("snapshot_date").alias("first"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(path)
    )
    # Dynamic partition overwrite skips empty snapshots, so clear their stale rows explicitly.
    first_nonempty_date = observation.get["first"] or date.max
    for day in month_ends:
        if day < first_nonempty_date:
            write_table(
                snapshots.drop("snapshot_date").limit(0), f"{path}/snapshot_date={day}"
            )
    return read_table(snapshots.sparkSession, path, snapshots.schema).select(
        *snapshots.columns
    )
