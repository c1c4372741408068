"""Preprocessing jobs that build the account, transaction and master tables from raw exports."""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgersift.operators.lookup import LookupTable
from ledgersift.preprocessing.accounts import deduplicate_accounts
from ledgersift.preprocessing.aggregates import account_aggregates, build_master
from ledgersift.preprocessing.quality import posting_audit_counts
from ledgersift.preprocessing.transactions import (
    accepted_postings,
    clean_transactions,
    validate_postings,
)
from ledgersift.schema import ACCOUNTS, AS_OF, KEY, MOVEMENTS
from ledgersift.sources import deliveries
from ledgersift.sources.exports import (
    ACCOUNTS_EXPORT,
    MOVEMENTS_EXPORT,
    conform_to_layout,
    read_export,
)
from ledgersift.sources.records import POSITION
from ledgersift.sources.scratch import checkpoint_and_measure
from ledgersift.sources.tables import resolve_format, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WrittenTable:
    """An output table's path, stored rows, written row count and dropped row counts by reason."""

    path: str
    rows: DataFrame
    n_written: int
    n_dropped: dict[str, int]

    def also_dropping(self, reason: str, n_rows: int) -> "WrittenTable":
        """Return a copy that also counts rows dropped before cleaning."""
        return replace(self, n_dropped={reason: n_rows, **self.n_dropped})

    def __str__(self) -> str:
        drop_summary = "".join(
            f", {n} dropped as {reason}" for reason, n in self.n_dropped.items()
        )
        return f"{self.path}: {self.n_written} rows written{drop_summary}"


@dataclass(frozen=True)
class CleanedTables:
    """The three outputs of preprocessing."""

    accounts: WrittenTable
    transactions: WrittenTable
    master: WrittenTable

    def __str__(self) -> str:
        return f"{self.accounts}\n{self.transactions}\n{self.master}"


def preprocess_tables(
    raw_accounts_df: DataFrame,
    raw_movements_df: DataFrame,
    output_dir: str,
    table_format: str = "auto",
    order_col: str = "line_no",
    as_of: date = AS_OF,
) -> CleanedTables:
    """Clean both exports and write ``accounts``, ``transactions`` and ``master``.

    Each table is fully overwritten, so an interrupted job is safe to rerun. Both inputs are
    checked for their required columns before anything is overwritten.
    """
    table_format = resolve_format(table_format)
    raw_movements_df = conform_to_layout(raw_movements_df, MOVEMENTS)

    def write_output(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        path = f"{output_dir}/{name}.{table_format}"
        return path, write_table(df, path, table_format)

    deduped_df, (n_accounts, n_duplicates) = checkpoint_and_measure(
        deduplicate_accounts(raw_accounts_df, order_col, as_of).drop(order_col),
        F.struct(F.count("*"), F.sum(F.col("n_records") - 1)),
    )
    accounts_df = deduped_df.drop("n_records")
    accounts = WrittenTable(
        *write_output("accounts", accounts_df),
        n_accounts,
        {"repeated": n_duplicates or 0},
    )

    observation = Observation()
    account_lookup = LookupTable(accounts_df.select(KEY), [KEY], is_stored=True)
    validated_df = validate_postings(raw_movements_df, account_lookup).observe(
        observation,
        *(count.alias(stage) for stage, count in posting_audit_counts().items()),
    )
    path, stored_df = write_output("transactions", accepted_postings(validated_df))
    audit_counts = observation.get
    drop_counts = {reason: audit_counts[reason] for reason in ("orphan", "incomplete")}
    transactions = WrittenTable(path, stored_df, audit_counts["written"], drop_counts)

    # CSV loses the distinction between null and empty strings, which the aggregates need.
    postings_df = (
        stored_df if table_format == "parquet" else clean_transactions(raw_movements_df)
    )
    master_df = build_master(accounts_df, account_aggregates(postings_df, as_of))
    master = WrittenTable(*write_output("master", master_df), n_accounts, {})

    for table in (accounts, transactions, master):
        logger.info("%s", table)
    return CleanedTables(accounts, transactions, master)


def preprocess_exports(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    table_format: str = "auto",
    as_of: date = AS_OF,
    multi_line: bool = True,
    overlong: str = "refuse",
) -> CleanedTables:
    """Preprocess the two CSV exports in ``raw_dir``, deduplicating accounts in file order.

    A malformed export fails the job before anything is overwritten. If ``overlong`` is
    ``quarantine``, records with too many fields are instead counted as dropped and written to
    ``overlong_records.parquet``. In both modes, every record read is written or counted.
    """
    accounts = read_export(
        spark, f"{raw_dir}/{ACCOUNTS_EXPORT}", multi_line, True, overlong
    )
    movements = read_export(
        spark, f"{raw_dir}/{MOVEMENTS_EXPORT}", multi_line, False, overlong
    )
    tables = preprocess_tables(
        accounts.rows, movements.rows, output_dir, table_format, POSITION, as_of
    )
    if overlong == "refuse":
        return tables

    quarantined_df = accounts.overlong.withColumn(
        "export", F.lit(ACCOUNTS_EXPORT)
    ).union(movements.overlong.withColumn("export", F.lit(MOVEMENTS_EXPORT)))
    write_table(quarantined_df, f"{output_dir}/overlong_records.parquet")
    return CleanedTables(
        tables.accounts.also_dropping("overlong", accounts.n_overlong),
        tables.transactions.also_dropping("overlong", movements.n_overlong),
        tables.master,
    )


def preprocess_deliveries(
    files_df: DataFrame,
    output_dir: str,
    table_format: str = "auto",
    as_of: date = AS_OF,
) -> CleanedTables:
    """Preprocess a batch of delivered CSV files with varying headers.

    Unreadable files are rejected in full and written to ``refused_files.parquet`` with their
    status. Deduplication keeps each account's first record in delivery order.
    """
    files_df = deliveries.inspect_and_checkpoint(files_df)
    rejected_df = deliveries.validate_files(files_df, keep_text=True).filter(
        F.col("status") != deliveries.OK
    )
    write_table(rejected_df.drop("n_records"), f"{output_dir}/refused_files.parquet")

    accounts_df, movements_df = (
        deliveries.scan_with_unknown_columns(files_df, layout)
        for layout in (ACCOUNTS, MOVEMENTS)
    )
    accounts_df = accounts_df.withColumn(POSITION, F.struct("file_id", "record_no"))
    accounts_df, movements_df = (
        df.drop("file_id", "record_no") for df in (accounts_df, movements_df)
    )
    return preprocess_tables(
        accounts_df, movements_df, output_dir, table_format, POSITION, as_of
    )
