"""Streams and incremental merges match the batch result regardless of batching or interruptions."""

import os
import shutil
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgersift.models.trees import BOOSTED, load_trees
from ledgersift.plans.ledger import Ledger
from ledgersift.sources import batches
from ledgersift.sources.batches import BatchedTable, KeyedTable
from ledgersift.sources.tables import small_table
from ledgersift.streaming.accounts import AggregateStream, RiskScoreStream
from ledgersift.streaming.alerts import VelocityAlertStream
from ledgersift.streaming.cleaning import AccountStream, TransactionStream
from ledgersift.streaming.running import IncrementalMasterTable
from ledgersift.streaming.weekly import DriftMonitorStream, WeeklyFlowStream
from tests.banks import (
    account,
    make_edge_case_bank,
    make_posting,
    write_bank,
    write_rows,
)
from tests.support import assert_same_rows, get_rows_scanned_by_stage, run_reference_sql

JOBS = {
    "clean_transactions": lambda ledger, output_dir: TransactionStream(
        ledger.keys, output_dir
    ),
    "first_account_records": lambda ledger, output_dir: AccountStream(
        ledger.spark, output_dir
    ),
    "account_aggregates": lambda ledger, output_dir: AggregateStream(
        ledger.keys, output_dir
    ),
    "weekly_flows": lambda ledger, output_dir: WeeklyFlowStream(
        ledger.keys, output_dir
    ),
    "velocity_alerts": lambda ledger, output_dir: VelocityAlertStream(
        ledger.keys, output_dir
    ),
    "boosted_risk_scores": lambda ledger, output_dir: RiskScoreStream(
        ledger.accounts, output_dir, load_trees(ledger.table("model_trees"), BOOSTED)
    ),
    "weekly_category_drift": lambda ledger, output_dir: DriftMonitorStream(
        ledger.keys, output_dir, ledger.raw_movements
    ),
}


@pytest.fixture(autouse=True)
def frequent_merges(monkeypatch):
    monkeypatch.setattr(batches, "MERGE_EVERY", 2)


@contextmanager
def stopping_after_write(path, stop_batch):
    """Inject a failure after `stop_batch` is written to `path` but before it is acknowledged."""
    original_write = BatchedTable.write

    def write_then_fail(table, rows, batch):
        written_df = original_write(table, rows, batch)
        if (table.path, batch) == (path, stop_batch):
            raise InterruptedError("planned stop")
        return written_df

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="planned stop"
    )
    with pytest.MonkeyPatch.context() as patch, expect_failure:
        patch.setattr(BatchedTable, "write", write_then_fail)
        yield


@pytest.mark.parametrize("name", JOBS)
def test_restarted_stream_matches_batch_result(spark, awkward_dir, tmp_path, name):
    table_name = "raw_accounts" if name == "first_account_records" else "raw_movements"
    rows = make_edge_case_bank()[table_name]
    input_dir = tmp_path / "arrivals"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for file_index, file_rows in enumerate([rows[1::2], [], rows[:1], rows[2::2]]):
        write_rows(file_rows, table_name, input_dir / f"{file_index}.parquet")

    job = JOBS[name](Ledger(spark, awkward_dir), output_dir)
    with stopping_after_write(job.table.path, 2):
        job.drain(str(input_dir), files_per_batch=1)

    job = JOBS[name](Ledger(spark, awkward_dir), output_dir)
    assert_same_rows(
        job.drain(str(input_dir), files_per_batch=1),
        run_reference_sql(name, awkward_dir),
    )
    assert job.table.batches() == [0, 1, 2, 3]
    if name == "clean_transactions":
        assert_same_rows(
            job.quarantine.read(), run_reference_sql("rejected_movements", awkward_dir)
        )


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_empty_input_directory(
    spark, awkward_dir, tmp_path_factory, name
):
    ledger = Ledger(spark, awkward_dir)
    job = JOBS[name](ledger, str(tmp_path_factory.mktemp("out")))
    n_rows = job.drain(str(tmp_path_factory.mktemp("arrivals"))).count()
    assert n_rows == (ledger.accounts.count() if name == "boosted_risk_scores" else 0)


def test_late_postings_trigger_and_retract_alert(spark, tmp_path):
    ledger = Ledger(spark, write_bank(tmp_path / "bank", raw_accounts=[account("1")]))
    job = VelocityAlertStream(ledger.keys, str(tmp_path / "out"))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def ingest_and_get_alerts(file_stem, *postings):
        rows = [
            make_posting("1", date(2025, 3, day), amount) for day, amount in postings
        ]
        write_rows(rows, "raw_movements", input_dir / f"{file_stem}.parquet")
        return [
            (row.fecoper.day, *row[2:]) for row in job.drain(str(input_dir)).collect()
        ]

    assert ingest_and_get_alerts("first", *[(5, 10)] * 4, (7, -45)) == []
    assert ingest_and_get_alerts("fifth-inflow", (1, 10)) == [(7, 5, 50.0, 45.0)]
    assert ingest_and_get_alerts("a-cent-more", (2, 0.01)) == []


def test_stream_processes_file_with_old_modification_time(spark, tmp_path):
    ledger = Ledger(spark, write_bank(tmp_path / "bank", raw_accounts=[account("1")]))
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    job = WeeklyFlowStream(ledger.keys, str(tmp_path / "out"))
    for n_files, mtime in enumerate([2e9, 1e9], start=1):
        path = input_dir / f"{n_files}.parquet"
        write_rows([make_posting("1", date(2025, 3, 3), 10)], "raw_movements", path)
        os.utime(path, (mtime, mtime))
        assert job.drain(str(input_dir)).first().n_transactions == n_files


def test_incremental_merges_match_batch_master_dataset(spark, awkward_dir, tmp_path):
    ledger = Ledger(spark, awkward_dir)
    master = IncrementalMasterTable(spark, str(tmp_path))
    deliveries = [
        ledger.raw_movements.filter(f"month(delivered_on) % 3 = {n}") for n in range(3)
    ]
    master.create(ledger.all_accounts, deliveries[0])
    initial_df = master.read().checkpoint()

    with stopping_after_write(f"{tmp_path}/master", 1):
        master.merge("a", deliveries[1])
    assert_same_rows(master.read(), initial_df)

    assert master.merge("b", deliveries[2]) and master.merge("a", deliveries[1])
    assert not master.merge("b", deliveries[2])
    master.create(ledger.all_accounts, deliveries[0])
    assert_same_rows(master.read(), run_reference_sql("master_dataset", awkward_dir))
    assert spark.read.parquet(f"{tmp_path}/master/batch=1").count() < initial_df.count()


def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["k"]), {}
    with pytest.raises(FileNotFoundError):
        table.read()
    keys_by_batch = [["a", None], ["a", "b"], [None], [], ["c"], ["b"], ["a"], ["d"]]
    for batch_id, keys in enumerate(keys_by_batch):
        upserts = dict.fromkeys(keys, batch_id)
        written_df = table.write(
            small_table(spark, upserts.items(), "k string, v int"), batch_id
        )
        expected |= upserts
        assert dict(written_df.collect()) == upserts
        assert_same_rows(
            table.read(), [{"k": key, "v": value} for key, value in expected.items()]
        )
    assert table.batches() == [0, 4, 6, 7] and table.superseded() == []

    lookup_keys_df = small_table(spark, [(None,), ("b",), ("unknown",)], "k string")
    assert dict(table.read(like=lookup_keys_df).collect()) == {None: 2, "b": 5}


def test_superseded_batches_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path
):
    for batch_id in range(4):
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.write(spark.range(batch_id, batch_id + 2), batch_id)
    assert table.batches() == [0, 1, 2, 3] and table.superseded() == [1]


@pytest.mark.parametrize(
    "name", ["master", "account_aggregates", "velocity_alerts", "boosted_risk_scores"]
)
def test_single_posting_update_scans_small_fraction_of_state(
    spark, large_dir, tmp_path, name
):
    ledger = Ledger(spark, large_dir)
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    shutil.copy(ledger.path("raw_movements"), input_dir)
    if name == "master":
        job = IncrementalMasterTable(spark, str(output_dir))
        job.create(ledger.all_accounts, ledger.raw_movements)
    else:
        job = JOBS[name](ledger, str(output_dir))
        job.drain(str(input_dir))
    n_stored = sum(
        pq.read_metadata(file).num_rows
        for file in output_dir.glob("*/batch=0/*.parquet")
    )

    key = ledger.keys.filter("length(cuenta) = 10").first().cuenta
    late_file = input_dir / "late.parquet"
    write_rows([make_posting(key, date(2025, 3, 3), 10)], "raw_movements", late_file)
    prior_stages = get_rows_scanned_by_stage(spark)
    if name == "master":
        job.merge("late", spark.read.parquet(str(late_file)))
    else:
        job.drain(str(input_dir))
    n_scanned = sum(
        n_rows
        for stage_id, n_rows in get_rows_scanned_by_stage(spark).items()
        if stage_id > max(prior_stages)
    )
    assert 0 < n_scanned < 0.03 * n_stored
