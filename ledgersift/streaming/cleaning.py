"""Streaming jobs that incrementally update the cleaned account and transaction tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.preprocessing.accounts import deduplicate_accounts
from ledgersift.preprocessing.transactions import (
    accepted_postings,
    rejected_postings,
    validate_postings,
)
from ledgersift.schema import ACCOUNT_COLUMNS, KEY
from ledgersift.sources.batches import BatchedTable, KeyedTable
from ledgersift.streaming.job import ACCOUNT_RECORDS_SCHEMA, PostingStreamJob, StreamJob


class TransactionStream(PostingStreamJob):
    """Appends cleaned postings to ``transactions`` and rejected postings to ``quarantine``."""

    def __init__(self, accounts: DataFrame, output_dir: str):
        super().__init__(accounts, output_dir)
        self.table = BatchedTable(self.spark, f"{output_dir}/transactions")
        self.quarantine = BatchedTable(self.spark, f"{output_dir}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_postings(batch_df, self.known)
        self.quarantine.write(rejected_postings(validated), batch_id)
        self.table.write(accepted_postings(validated), batch_id)


class AccountStream(StreamJob):
    """Deduplicates accounts, keeping the lowest ``line_no`` regardless of arrival order.

    Runs the batch deduplication as a stateful streaming aggregation and upserts the accounts
    updated by each batch into ``accounts``.
    """

    schema = ACCOUNT_RECORDS_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(spark, f"{output_dir}/accounts", [KEY])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_accounts(stream_df).select(
            *ACCOUNT_COLUMNS, "line_no", "n_records"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)
