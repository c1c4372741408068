"""Test feature behaviour the SQL comparisons do not cover: parameters, splits and persisted fits."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgersift.features import behaviour, preparation, snapshots, splits
from ledgersift.functions.dates import month_ends
from ledgersift.plans import features
from ledgersift.plans.ledger import Ledger
from ledgersift.sources.tables import small_table
from tests.banks import account, make_posting, write_bank
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_records,
    run_reference_sql,
)


@pytest.mark.parametrize(("days", "percent"), [(3, 90), (0, 99), (20, 50)])
def test_pass_through_matches_brute_force(spark, tmp_path, days, percent):
    rng = random.Random(days)
    flows = []
    for i in range(1500):
        key, day = str(i % 400 if i % 3 else 0), rng.randrange(60)
        cents = rng.choice([1, 100]) * int(10 ** rng.uniform(0, 6))
        debit_cents = rng.choice([cents, -(-cents * percent // 100)]) + rng.choice(
            [-1, 0, 1]
        )
        flows += [
            (key, day, cents),
            (key, day + rng.choice([-1, 0, days, days + 1]), -debit_cents),
        ]
    postings = [
        make_posting(key, date(1969, 12, 1) + timedelta(day), c / 100)
        for key, day, c in flows
    ]
    transactions_df = Ledger(
        spark, write_bank(tmp_path, raw_movements=postings)
    ).postings

    expected = Counter(
        key
        for key, day, cents in flows
        if cents > 0
        and any(
            k == key
            and 0 <= d - day <= days
            and cents * percent <= -c * 100 <= cents * 100
            for k, d, c in flows
        )
    )
    result_df = behaviour.pass_through_features(
        transactions_df, max_days=days, min_percent=percent
    )
    assert {
        row.cuenta: row.n_passed for row in result_df.collect() if row.n_passed
    } == expected


def test_dwell_time_matches_manual_calculation(spark, tmp_path):
    flows = [(1, -10), (2, 100), (5, -30), (6, 50), (12, -80)]
    postings = [make_posting("1", date(2025, 3, day), amount) for day, amount in flows]
    data_dir = write_bank(tmp_path, raw_accounts=[account("1")], raw_movements=postings)
    (row,) = features.funds_dwell_time(spark, data_dir).collect()
    assert row[1:] == pytest.approx((120, (30 * 3 + 60 * 10 + 20 * 6) / 120, 40 / 120))


def test_long_account_chain_forms_one_connected_component(spark, tmp_path):
    device_fields = {"os": "iOS", "device_brand": "B", "device_model": "M"}
    accounts = [
        account(
            f"{n:03}",
            dato_persona_titular=f"H{n // 2}",
            device_name=f"{(n + 1) // 2}",
            **device_fields,
        )
        for n in range(400)
    ]
    groups_df = features.linked_account_groups(
        spark, write_bank(tmp_path, raw_accounts=accounts)
    )
    assert [(row.group_id, row.group_size) for row in groups_df.collect()] == [
        ("000", 400)
    ] * 400


@pytest.fixture
def labelled_accounts(spark):
    label = F.when(F.col("id") < 103, 1).when(F.col("id") < 1000, 0)
    return (
        spark.range(1100)
        .select(F.format_string("%04d", "id"), label)
        .toDF("cuenta", "label")
    )


def test_stratified_split_is_exact_and_reproducible(labelled_accounts, as_if_large):
    split = collect_records(splits.stratified_split(labelled_accounts))
    sizes = Counter((row["label"], row["split"]) for row in split)
    assert [sizes[1, name] for name in ("train", "validation", "test")] == [72, 15, 16]
    assert [sizes[0, name] for name in ("train", "validation", "test")] == [
        627,
        135,
        135,
    ]

    assert_same_rows(splits.stratified_split(labelled_accounts.repartition(3)), split)
    reseeded_split = collect_records(splits.stratified_split(labelled_accounts, seed=1))
    assert Counter((row["label"], row["split"]) for row in reseeded_split) == sizes
    assert index_by_key(reseeded_split, "cuenta") != index_by_key(split, "cuenta")

    test_keys = [int(row["cuenta"]) for row in split if row["split"] == "test"]
    assert 400 < sum(test_keys) / len(test_keys) < 600


def test_folds_are_balanced_within_each_class(labelled_accounts):
    folds_df = splits.stratified_folds(labelled_accounts, 5)
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert sorted(sizes[1, fold] for fold in range(5)) == [20, 20, 21, 21, 21]
    assert sorted(sizes[0, fold] for fold in range(5)) == [179, 179, 179, 180, 180]


def test_split_percentages_must_sum_to_100(labelled_accounts):
    with pytest.raises(ValueError, match="100"):
        splits.stratified_split(labelled_accounts, (70, 20, 20))


def test_persisted_fits_transform_new_data(spark, awkward_dir, tmp_path):
    for query in (
        features.impute_features,
        features.encode_categories,
        features.scale_features,
    ):
        query(spark, awkward_dir, str(tmp_path))
    fills_df, vocabularies_df, scales_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("fills", "vocabularies", "scales")
    )
    new_account = account("new", fecha_de_nacimiento=None, provincia_ok="TERUEL")
    new_df = Ledger(
        spark, write_bank(tmp_path / "later", raw_accounts=[new_account])
    ).master

    (imputed,) = preparation.impute(new_df, fills_df).collect()
    assert imputed.age_years == float(
        index_by_key(fills_df, "feature")["age_years"]["fill"]
    )
    assert (imputed.provincia_ok, imputed.os, imputed.n_imputed) == (
        "TERUEL",
        "unknown",
        3,
    )

    (encoded,) = preparation.encode(
        new_df, "cuenta", ["provincia_ok"], vocabularies_df
    ).collect()
    assert (encoded.code, encoded.n_slots) == (3, 4)

    (scaled,) = preparation.scale(
        new_df, "cuenta", ["n_transactions"], scales_df
    ).collect()
    scale_params = index_by_key(scales_df, "feature")["n_transactions"]
    assert scaled.standard_value == pytest.approx(
        -scale_params["mean"] / scale_params["sd"]
    )


def test_constant_feature_uses_unit_scale(spark):
    train_df = small_table(spark, [("a", 0.1)] * 7, "k string, x double")
    new_df = small_table(spark, [("b", 2.1)], "k string, x double")
    (row,) = preparation.scale(
        new_df, "k", ["x"], preparation.fit_scales(train_df, ["x"])
    ).collect()
    assert row[3:] == pytest.approx((2, 2, 2))


def test_backfill_rerun_overwrites_only_requested_snapshots(
    spark, awkward_dir, tmp_path
):
    transactions_df = Ledger(spark, awkward_dir).transactions
    dates = month_ends(2025)
    expected = run_reference_sql("month_end_features", awkward_dir)

    def backfill(df, snapshot_dates):
        return snapshots.backfill_month_ends(df, snapshot_dates, str(tmp_path))

    backfill(transactions_df, dates)
    assert_same_rows(backfill(transactions_df, [dates[4], dates[9]]), expected)
    without_may = [row for row in expected if row["snapshot_date"] != dates[4]]
    assert_same_rows(backfill(transactions_df.limit(0), [dates[4]]), without_may)
