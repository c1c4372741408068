"""Velocity alerts for accounts that receive many payments and quickly transfer the funds out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.features.behaviour import daily_cents
from ledgersift.features.daily import account_day_window, aggregate_by_account_and_day
from ledgersift.preprocessing.transactions import clean_transactions
from ledgersift.schema import KEY
from ledgersift.sources.batches import KeyedTable
from ledgersift.sources.scratch import checkpoint
from ledgersift.streaming.job import (
    POSTINGS_SCHEMA,
    StreamJob,
    create_account_key_table,
)

WINDOW_DAYS = 7

_DAY_KEY = [KEY, "fecoper"]
_WEEK_BUCKET_KEY = [KEY, f"floor(unix_date(fecoper) / {WINDOW_DAYS})"]
_TOTAL_COLUMNS = ("n_inflows", "cents_in", "cents_out")


class VelocityAlertStream(StreamJob):
    """Flags each account and day whose trailing week has a high inflow count and outflow ratio.

    Each batch updates ``daily_totals`` and re-evaluates every window containing a changed day, so
    a late posting can raise, update or retract a past alert. Retracted alerts remain in ``alerts``
    with ``is_open`` set to false.
    """

    schema = POSTINGS_SCHEMA

    def __init__(
        self,
        accounts: DataFrame,
        output_dir: str,
        min_inflows: int = 5,
        min_outflow_percent: int = 90,
    ):
        super().__init__(accounts.sparkSession, output_dir)
        self._known = create_account_key_table(accounts)
        self.table = KeyedTable(self.spark, f"{output_dir}/alerts", _DAY_KEY)
        self._days = KeyedTable(
            self.spark, f"{output_dir}/daily_totals", _DAY_KEY, _WEEK_BUCKET_KEY
        )
        self._min_inflows = min_inflows
        self._min_outflow_percent = min_outflow_percent

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        week_window = account_day_window().rangeBetween(1 - WINDOW_DAYS, 0)
        rolling_totals = self._days_around_changes(batch_df, batch_id).select(
            *_DAY_KEY,
            *_TOTAL_COLUMNS,
            F.struct(
                *(F.sum(name).over(week_window).alias(name) for name in _TOTAL_COLUMNS)
            ).alias("week"),
            F.max("changed").over(week_window).alias("changed"),
        )
        updated_days = self._days.write(
            rolling_totals.filter("changed").drop("changed"), batch_id
        )

        # Inflow counts never decrease, so a window below the threshold has no earlier alert.
        meets_min_inflows = F.col("n_inflows") >= self._min_inflows
        candidates = updated_days.select(*_DAY_KEY, "week.*").filter(meets_min_inflows)
        is_open = (
            F.col("cents_out") * 100 >= F.col("cents_in") * self._min_outflow_percent
        )
        self.table.write(candidates.withColumn("is_open", is_open), batch_id)

    def _days_around_changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return daily totals for the batch's days, flagged ``changed``, and nearby stored days.

        The rest of an account's history cannot share a window with those days and is not read.
        """
        batch_totals = checkpoint(daily_cents(clean_transactions(batch_df)))
        known_keys = self._known.read(like=batch_totals)
        changed = batch_totals.join(known_keys, KEY, "semi").withColumn(
            "changed", F.lit(True)
        )
        if self._days.is_empty(batch_id):
            return changed

        shifted_dates = (
            F.date_add("fecoper", offset) for offset in (-WINDOW_DAYS, 0, WINDOW_DAYS)
        )
        lookup_keys = batch_totals.select(
            KEY, F.explode(F.array(*shifted_dates)).alias("fecoper")
        )
        changed = changed.drop("day_number")
        existing = self._days.read(batch_id, like=lookup_keys)
        unchanged = existing.select(
            *_DAY_KEY, *_TOTAL_COLUMNS, F.lit(False).alias("changed")
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.max("changed").alias("changed"),
        ]
        return aggregate_by_account_and_day(changed.unionByName(unchanged), *agg_exprs)

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .filter("is_open")
            .select(
                *_DAY_KEY,
                "n_inflows",
                (F.col("cents_in") / 100).alias("inflow"),
                (F.col("cents_out") / 100).alias("outflow"),
            )
        )
