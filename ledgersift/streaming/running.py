"""Incremental updates to account aggregates and the master table, using only new postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted
from ledgersift.operators.lookup import LookupTable
from ledgersift.operators.reshape import union_all
from ledgersift.preprocessing.aggregates import (
    add_to_master,
    build_master,
    combine_aggregates,
    mergeable_measures,
)
from ledgersift.preprocessing.transactions import clean_transactions
from ledgersift.schema import AGGREGATE_COLUMNS, AS_OF, KEY
from ledgersift.sources.batches import BatchedTable, KeyedTable
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import small_table, write_table

_DESCRIPTION_KEY = [KEY, "desmovefec"]
_AGGREGATE_INPUT_COLUMNS = [
    "fecoper",
    "efecbruto",
    "signed_amount",
    "is_credit",
    "is_debit",
    "tx_category",
]


class RunningAggregates:
    """Computes incremental updates to a ``table`` of account aggregates from new transactions.

    Counts, sums, minimums and maximums merge directly. An exact distinct count of descriptions
    does not, so a separate state table holds one row per account and description. A batch reads
    only the pages of each table that may contain its keys. If ``known`` is given, transactions
    for accounts missing from it are filtered out.
    """

    def __init__(
        self, table: KeyedTable, as_of: date = AS_OF, known: KeyedTable | None = None
    ):
        self._table, self._known = table, known
        self._seen = KeyedTable(
            table.spark, f"{table.path}_descriptions", _DESCRIPTION_KEY
        )
        self._as_of = as_of

    def changed_aggregates(self, transactions: DataFrame, batch_id: int) -> DataFrame:
        """Return lifetime aggregates as of ``batch_id`` for the accounts in that batch."""
        totals, new_description_counts = self._changes(transactions, batch_id)
        if self._table.is_empty(batch_id):
            return self._combined(totals, new_description_counts)
        existing = self._table.read(batch_id, like=totals)
        return self._combined(
            totals, existing.select(KEY, *AGGREGATE_COLUMNS), new_description_counts
        )

    def changed_master(
        self, accounts: DataFrame, transactions: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the master rows to upsert for ``batch_id``.

        The first batch initializes the table with all ``accounts``. Later batches get the account
        columns and previous aggregates from the table in a single read.
        """
        totals, new_description_counts = self._changes(transactions, batch_id)
        increments = self._combined(totals, new_description_counts)
        if self._table.is_empty(batch_id):
            return build_master(accounts, increments)
        existing = self._table.read(batch_id, like=totals, exact=False)
        master = existing.select(*map(quoted, accounts.columns), *AGGREGATE_COLUMNS)
        return add_to_master(master, increments, self._as_of)

    def _combined(self, *partial_aggregates: DataFrame) -> DataFrame:
        return combine_aggregates(
            union_all(partial_aggregates, fill_missing=True), self._as_of
        )

    def _changes(
        self, transactions: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Store new descriptions and return per-account batch totals and new-description counts."""
        totals, descriptions = self._summaries(transactions)
        if not self._table.is_empty(batch_id):
            descriptions = self._seen.new_keys(descriptions, batch_id)
        new_descriptions = self._seen.write(descriptions.distinct(), batch_id)
        new_description_counts = new_descriptions.groupBy(KEY).agg(
            F.count("*").alias("n_unique_descriptions")
        )
        return (
            totals.withColumn("n_unique_descriptions", F.lit(0)),
            new_description_counts,
        )

    def _summaries(self, transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-account batch totals and each posting's (account, description) pair.

        The two are shuffled separately so that description rows do not carry the totals. Unknown
        accounts are identified from the totals and are usually few enough to broadcast.
        """
        keyed = transactions.filter(F.col(KEY).isNotNull())
        postings = checkpoint(
            keyed.select(*_DESCRIPTION_KEY, *_AGGREGATE_INPUT_COLUMNS)
        )
        totals = checkpoint(postings.groupBy(KEY).agg(*mergeable_measures()))
        descriptions = postings.select(*_DESCRIPTION_KEY).dropna()
        if self._known is not None:
            unknown_keys = totals.select(KEY).join(
                self._known.read(like=totals), KEY, "anti"
            )
            unknown_lookup = LookupTable(unknown_keys, [KEY])
            totals, descriptions = (
                unknown_lookup.attach(df, "anti") for df in (totals, descriptions)
            )
        return totals, descriptions


class IncrementalMasterTable:
    """A master table under ``base_dir``, updated by merging named deliveries of raw postings.

    A merge commits by writing the delivery name to the log as its last step. Uncommitted output
    from an interrupted merge is invisible to readers and is overwritten by the next merge.
    """

    def __init__(self, spark: SparkSession, base_dir: str, as_of: date = AS_OF):
        self._spark = spark
        self._accounts_path = f"{base_dir}/accounts.parquet"
        self._master = KeyedTable(spark, f"{base_dir}/master", [KEY])
        self._log = BatchedTable(spark, f"{base_dir}/deliveries")
        self._running = RunningAggregates(self._master, as_of)

    def create(self, accounts: DataFrame, raw_postings: DataFrame) -> None:
        """Write the cleaned accounts and build the initial master table, if not yet initialized."""
        if self._log.is_empty():
            write_table(accounts, self._accounts_path)
            self.merge("initial", raw_postings)

    def merge(self, delivery_name: str, raw_postings: DataFrame) -> bool:
        """Merge a delivery's postings idempotently. Return False if it was already merged."""
        batch_id = len(self._log.batches())
        if (
            batch_id
            and not self.deliveries()
            .filter(F.col("delivery") == delivery_name)
            .isEmpty()
        ):
            return False
        accounts = self._spark.read.parquet(self._accounts_path)
        updates = self._running.changed_master(
            accounts, clean_transactions(raw_postings), batch_id
        )
        self._master.write(updates, batch_id)
        self._log.write(
            small_table(self._spark, [(delivery_name,)], "delivery string"), batch_id
        )
        return True

    def deliveries(self) -> DataFrame:
        """Return the names of all committed deliveries."""
        return self._log.read()

    def read(self) -> DataFrame:
        """Read the master table as of the last committed delivery."""
        return self._master.read(before=len(self._log.batches()))
