"""Streaming jobs that incrementally update per-account aggregates and risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.models.trees import Tree, with_risk_score
from ledgersift.preprocessing.transactions import clean_transactions
from ledgersift.schema import KEY, NUMERIC_COLUMNS
from ledgersift.sources.batches import KeyedTable
from ledgersift.sources.scratch import checkpoint
from ledgersift.streaming.job import (
    POSTINGS_SCHEMA,
    StreamJob,
    create_account_key_table,
)
from ledgersift.streaming.running import RunningAggregates


class AggregateStream(StreamJob):
    """Upserts the lifetime aggregates of the accounts in each batch into ``aggregates``."""

    schema = POSTINGS_SCHEMA

    def __init__(self, accounts: DataFrame, output_dir: str):
        super().__init__(accounts.sparkSession, output_dir)
        self.table = KeyedTable(self.spark, f"{output_dir}/aggregates", [KEY])
        self._running = RunningAggregates(
            self.table, known=create_account_key_table(accounts)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(
            self._running.changed_aggregates(clean_transactions(batch_df), batch_id),
            batch_id,
        )


class RiskScoreStream(StreamJob):
    """Scores all accounts in the first batch, then rescores only those in each later batch.

    The ``scores`` table stores each score with its input features.
    """

    schema = POSTINGS_SCHEMA

    def __init__(self, accounts: DataFrame, output_dir: str, trees: Sequence[Tree]):
        super().__init__(accounts.sparkSession, output_dir)
        self.table = KeyedTable(self.spark, f"{output_dir}/scores", [KEY])
        self._running = RunningAggregates(self.table)
        self._trees = trees
        feature_cols = [name for name in accounts.columns if name in NUMERIC_COLUMNS]
        self._accounts = checkpoint(
            accounts.select(KEY, *feature_cols).dropna(subset=[KEY])
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self._running.changed_master(
            self._accounts, clean_transactions(batch_df), batch_id
        )
        self.table.write(with_risk_score(updates, self._trees), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(KEY, "n_transactions", "risk_score")
