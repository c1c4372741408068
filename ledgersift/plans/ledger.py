"""The bank's stored tables and the lazy views that most queries start from."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.features.daily import daily_activity
from ledgersift.features.splits import time_split
from ledgersift.features.temporal import early_life_features
from ledgersift.preprocessing.accounts import (
    account_keys,
    clean_accounts,
    plausible_age,
)
from ledgersift.preprocessing.aggregates import (
    account_aggregates,
    build_master,
    derived_measures,
)
from ledgersift.preprocessing.labels import with_labels
from ledgersift.preprocessing.transactions import clean_transactions
from ledgersift.schema import AS_OF, KEY, LABEL
from ledgersift.sources.scratch import checkpoint
from ledgersift.sources.tables import glob_paths


@dataclass(frozen=True)
class Ledger:
    """Reader for a directory that stores each table as ``<name>.parquet``.

    Raw tables are cleaned on read. A directory without raw tables may instead contain the three
    preprocessing outputs, which lets downstream jobs skip cleaning.
    """

    spark: SparkSession
    data_dir: str
    as_of: date = AS_OF

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def is_preprocessed(self) -> bool:
        has_raw, has_master = (
            bool(glob_paths(self.spark, self.path(name)))
            for name in ("raw_*", "master")
        )
        return has_master and not has_raw

    @cached_property
    def raw_accounts(self) -> DataFrame:
        return self.table("raw_accounts")

    @cached_property
    def raw_movements(self) -> DataFrame:
        return self.table("raw_movements")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("account_labels")

    @cached_property
    def all_accounts(self) -> DataFrame:
        """The cleaned accounts, including the null-key account."""
        if self.is_preprocessed:
            return self._aged(self.table("accounts"))
        return clean_accounts(self.raw_accounts, as_of=self.as_of)

    @cached_property
    def accounts(self) -> DataFrame:
        """The cleaned accounts with a non-null key."""
        return self.all_accounts.filter(F.col(KEY).isNotNull())

    @cached_property
    def keys(self) -> DataFrame:
        if self.is_preprocessed:
            return self.all_accounts.select(KEY).distinct()
        return account_keys(self.raw_accounts)

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned postings of known accounts."""
        if self.is_preprocessed:
            return self.table("transactions")
        return clean_transactions(self.raw_movements, self.keys)

    @cached_property
    def postings(self) -> DataFrame:
        """The cleaned postings, which may include postings for unknown accounts.

        Queries that group by account start here and apply ``of_known_accounts`` to their result,
        which is far smaller than the postings and already partitioned by account.
        """
        return (
            self.transactions
            if self.is_preprocessed
            else clean_transactions(self.raw_movements)
        )

    def of_known_accounts(self, aggregated_df: DataFrame) -> DataFrame:
        """Filter ``aggregated_df`` to rows whose key exists in the accounts table.

        Spark would push a semi join below the aggregation, sending all postings for the busiest
        account to one task and causing skew. An inner join is not pushed down.
        """
        return aggregated_df.join(self.keys, KEY)

    @cached_property
    def full_master(self) -> DataFrame:
        """The master table, including the null-key account."""
        if self.is_preprocessed:
            return self._aged(self.table("master")).withColumns(
                derived_measures(self.as_of)
            )
        return build_master(
            self.all_accounts, account_aggregates(self.postings, self.as_of)
        )

    @cached_property
    def master(self) -> DataFrame:
        """The master table rows with a non-null key."""
        return self.full_master.filter(F.col(KEY).isNotNull())

    @cached_property
    def starts(self) -> DataFrame:
        """Each account's ``first_tx_date``, obtained without reading transaction descriptions."""
        if self.is_preprocessed:
            return self.master.select(KEY, "first_tx_date")
        first_tx_dates = self.postings.groupBy(KEY).agg(
            F.min("fecoper").alias("first_tx_date")
        )
        return self.accounts.select(KEY).join(first_tx_dates, KEY, "left")

    @cached_property
    def daily(self) -> DataFrame:
        """``postings`` up to ``as_of``, aggregated by account and day."""
        return daily_activity(self.postings, self.as_of)

    @cached_property
    def early_life(self) -> DataFrame:
        return self.of_known_accounts(early_life_features(self.daily, self.as_of))

    def with_labels(self, accounts: DataFrame) -> DataFrame:
        return with_labels(accounts, self.reviews)

    def split_by_time(self, features: Sequence[str]) -> DataFrame:
        """Checkpoint each account's label, time split and master ``features`` for modelling."""
        accounts = time_split(self.with_labels(self.master))
        return checkpoint(accounts.select(KEY, LABEL, "split", *features))

    def _aged(self, accounts: DataFrame) -> DataFrame:
        """Recompute ``age_years`` at ``as_of``, regardless of when the accounts were cleaned."""
        age = plausible_age(F.col("fecha_de_nacimiento"), self.as_of)
        return accounts.withColumn("age_years", age)
