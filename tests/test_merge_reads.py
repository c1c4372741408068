"""A merge reads the stored master table once and matches a full build on edge cases."""

from datetime import date

import pytest

from ledgersift.plans.ledger import Ledger
from ledgersift.streaming.running import IncrementalMasterTable
from tests.banks import account, make_posting, write_bank
from tests.support import index_by_key, stages_of

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


def delivered(ledger, delivery_date):
    return ledger.raw_movements.filter(
        ledger.raw_movements.delivered_on == delivery_date
    )


def test_merge_scans_and_shuffles_master_once(spark, tmp_path, as_if_large):
    keys = [str(i) for i in range(2000)]
    postings = [make_posting(key, APRIL, 10, description=None) for key in keys]
    accounts = [account(key) for key in keys]
    data_dir = write_bank(
        tmp_path / "bank", raw_accounts=accounts, raw_movements=postings
    )
    ledger = Ledger(spark, data_dir)
    master = IncrementalMasterTable(spark, str(tmp_path / "out"))
    master.create(ledger.all_accounts, ledger.raw_movements)
    with stages_of(spark) as stages:
        master.merge("more", ledger.raw_movements)

    assert master.read().filter("n_transactions = 2").count() == len(keys)
    # Expect one scan of the incoming batch and one of the master table.
    assert sum(stage.inputRecords() for stage in stages) < 2.5 * len(keys)
    # Expect two shuffles of the batch aggregates and one of the master table.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.5 * len(keys)


@pytest.mark.parametrize("is_large", [False, True])
def test_incremental_merge_matches_full_build_on_edge_cases(
    spark, request, tmp_path, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # Synthetic rows: null, empty, duplicate and unknown keys, and amounts whose sums overflow.
    accounts = [account(key) for key in ("1", "1", "", None, "idle", "woken", "huge")]
    postings = [
        *(
            make_posting(key, day, 5)
            for key in ("", None, "unknown")
            for day in (MARCH, APRIL, MAY)
        ),
        *(
            make_posting("1", day, -5, text)
            for text in (None, "", "A", "A")
            for day in (MARCH, APRIL)
        ),
        *(
            make_posting("huge", day, amount)
            for amount in (1e308, -1e308)
            for day in (MARCH, MAY)
        ),
        make_posting("1", date(2020, 1, 1), 70, "B", delivered_on=MAY),
        make_posting("woken", MAY, 3, description=None),
    ]
    data_dir = write_bank(
        tmp_path / "bank", raw_accounts=accounts, raw_movements=postings
    )
    ledger = Ledger(spark, data_dir)
    master = IncrementalMasterTable(spark, str(tmp_path / "out"))
    master.create(ledger.all_accounts, delivered(ledger, MARCH))
    for batch_name, day in {
        "april": APRIL,
        "empty": date(2025, 4, 2),
        "may": MAY,
    }.items():
        assert master.merge(batch_name, delivered(ledger, day))

    assert master.read().dtypes == ledger.full_master.dtypes
    assert index_by_key(master.read(), "cuenta") == index_by_key(
        ledger.full_master, "cuenta"
    )
