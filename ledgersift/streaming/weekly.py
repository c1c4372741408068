"""Streaming jobs that incrementally update weekly totals and drift metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.drift.stability import PSI_THRESHOLD, psi_from_counts
from ledgersift.functions.dates import days_between, week_start
from ledgersift.functions.expressions import array_literal
from ledgersift.functions.numeric import negative_part, positive_part, sum_if
from ledgersift.preprocessing.aggregates import category_counts
from ledgersift.schema import CATEGORY_COUNTS, TRAIN_END
from ledgersift.sources.batches import TotalsTable
from ledgersift.streaming.job import PostingStreamJob


class WeeklyFlowStream(PostingStreamJob):
    """Aggregates postings by operation week and category into ``weekly_flows``.

    A posting delivered more than ``max_delay_days`` after its operation date counts only towards
    ``n_late``. Lateness is evaluated per row, so a mistyped future date cannot make others late.
    """

    def __init__(self, accounts: DataFrame, output_dir: str, max_delay_days: int = 14):
        super().__init__(accounts, output_dir)
        keys = ["week_start", "tx_category"]
        self.table = TotalsTable(self.spark, f"{output_dir}/weekly_flows", keys)
        self._max_delay_days = max_delay_days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = days_between("fecoper", "delivered_on") <= self._max_delay_days
        totals = (
            self.cleaned(batch_df)
            .groupBy(week_start("fecoper").alias("week_start"), "tx_category")
            .agg(
                F.count_if(is_on_time).alias("n_transactions"),
                F.count_if(~is_on_time).alias("n_late"),
                sum_if(is_on_time, positive_part("signed_amount")).alias(
                    "total_credit"
                ),
                sum_if(is_on_time, negative_part("signed_amount")).alias("total_debit"),
            )
        )
        self.table.write(self.table.plus(totals, batch_id), batch_id)


class DriftMonitorStream(PostingStreamJob):
    """Compares each delivery week's category distribution with the training baseline using PSI.

    The baseline is built from the raw postings in ``history`` delivered before ``baseline_end``.
    Streamed postings from that period are excluded from monitoring.
    """

    def __init__(
        self,
        accounts: DataFrame,
        output_dir: str,
        history: DataFrame,
        baseline_end: date = TRAIN_END,
        psi_limit: float = PSI_THRESHOLD,
    ):
        super().__init__(accounts, output_dir)
        self.table = TotalsTable(
            self.spark, f"{output_dir}/weekly_drift", ["week_start"]
        )
        self._in_baseline = F.col("delivered_on") < F.lit(baseline_end)
        baseline = self.cleaned(history.filter(self._in_baseline))
        self._expected = baseline.select(*category_counts()).first()
        self._psi_limit = psi_limit

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            self.cleaned(batch_df.filter(~self._in_baseline))
            .groupBy(week_start("delivered_on").alias("week_start"))
            .agg(F.count("*").alias("n_rows"), *category_counts())
        )
        psi = psi_from_counts(array_literal(self._expected), F.array(*CATEGORY_COUNTS))
        weekly_psi = self.table.plus(counts, batch_id).withColumn("psi", psi)
        self.table.write(
            weekly_psi.withColumn("drifted", F.col("psi") > self._psi_limit), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(*CATEGORY_COUNTS)
