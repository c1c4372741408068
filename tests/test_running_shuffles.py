"""Tests for shuffle volume when a large batch updates the stored aggregates."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgersift.plans.ledger import Ledger
from ledgersift.streaming.accounts import AggregateStream
from ledgersift.streaming.running import IncrementalMasterTable
from tests.banks import account, make_posting, write_bank
from tests.support import settings, stages_of

N_ACCOUNTS, N_EACH = 10, 1000
N_POSTINGS = N_ACCOUNTS * N_EACH


@pytest.fixture
def ledger(spark, tmp_path):
    keys = [str(i) for i in range(N_ACCOUNTS)]
    postings = [
        make_posting(key, date(2025, 3, 1), 10, f"BIZUM {i}")
        for key in [*keys, "unknown"]
        for i in range(N_EACH)
    ]
    accounts = [account(key) for key in keys]
    data_dir = write_bank(
        tmp_path / "bank", raw_accounts=accounts, raw_movements=postings
    )
    return Ledger(spark, data_dir)


def counts(df):
    return [
        tuple(row)
        for row in df.select("n_transactions", "n_unique_descriptions").collect()
    ]


def test_filtering_unknown_accounts_does_not_shuffle_descriptions(
    spark, ledger, tmp_path
):
    job = AggregateStream(ledger.keys, str(tmp_path / "out"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stages_of(spark) as stages:
            job.process(ledger.raw_movements, 0)
    assert counts(job.result()) == [(N_EACH, N_EACH)] * N_ACCOUNTS
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * N_POSTINGS


def test_merge_shuffles_each_description_once(spark, ledger, tmp_path, as_if_large):
    master = IncrementalMasterTable(spark, str(tmp_path / "out"))
    master.create(ledger.all_accounts, ledger.raw_movements)
    modified_description = F.regexp_replace("desmovefec", "0$", "X")
    with stages_of(spark) as stages:
        master.merge(
            "more", ledger.raw_movements.withColumn("desmovefec", modified_description)
        )
    assert counts(master.read()) == [(2 * N_EACH, N_EACH + N_EACH // 10)] * N_ACCOUNTS
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * N_POSTINGS
