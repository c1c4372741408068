"""Tests for retraining on drift, using synthetic data where mule behaviour shifts in April 2025."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgersift.features.temporal import EARLY_LIFE_FEATURES
from ledgersift.functions.dates import month_start
from ledgersift.models.backtest import compare_training_windows
from ledgersift.models.classifiers import DecisionTree
from ledgersift.models.renewal import ModelRetrainer, RetrainingPolicy
from ledgersift.sources.batches import BatchedTable
from tests.support import assert_same_rows, index_by_key, pairwise_auc, collect_records

CHECK_DATES = [date(2023, 1, 1), date(2025, 1, 1), date(2025, 4, 1), date(2025, 11, 1)]
POLICY = RetrainingPolicy(training_months=6)


@pytest.fixture(scope="module")
def history(spark):
    start_date = F.date_add(F.lit(date(2024, 1, 1)), (F.col("id") % 700).cast("int"))
    label = F.col("is_mule").cast("int")
    is_post_drift = F.col("start_date") >= F.lit(date(2025, 4, 1))
    accounts = (
        spark.range(14_000, numPartitions=2)
        .select(
            F.col("id").cast("string").alias("cuenta"), start_date.alias("start_date")
        )
        .withColumns(
            {
                "is_mule": F.rand(1) < 0.2,
                **dict.fromkeys(EARLY_LIFE_FEATURES, F.lit(1.0)),
            }
        )
        .withColumn(
            "n_tx_transfer",
            F.rand(200) * 5 + F.when(~is_post_drift, label * 4).otherwise(0),
        )
        .withColumn(
            "n_tx_bizum",
            F.rand(300) * 5 + F.when(is_post_drift, label * 4 + 3).otherwise(0),
        )
        .checkpoint()
    )
    reviews = accounts.select(
        "cuenta", "is_mule", F.date_add("start_date", 35).alias("decided_on")
    )
    return accounts, reviews


def test_model_is_replaced_only_after_drift(history, tmp_path):
    retrainer = ModelRetrainer(*history, str(tmp_path), POLICY)
    log = index_by_key(retrainer.run(CHECK_DATES), "checked_on")
    assert [(log[day]["action"], log[day]["model_date"]) for day in CHECK_DATES] == [
        ("too_few_labels", None),
        ("first_model", CHECK_DATES[1]),
        ("no_drift", CHECK_DATES[1]),
        ("promoted", CHECK_DATES[3]),
    ]
    assert log[CHECK_DATES[3]]["drifted_feature"] == "n_tx_bizum"

    recent_accounts = history[0].filter(F.col("start_date") >= F.lit(CHECK_DATES[3]))
    scored_df = (
        retrainer.production_model()
        .score(recent_accounts)
        .withColumnRenamed("is_mule", "label")
    )
    assert pairwise_auc(collect_records(scored_df)) > 0.9


def test_worse_challenger_is_not_promoted(history, tmp_path):
    ModelRetrainer(*history, str(tmp_path), POLICY).run(CHECK_DATES[:2])
    always_retrain = RetrainingPolicy(
        classifier=DecisionTree(max_depth=0), psi_limit=0.0
    )
    log = ModelRetrainer(*history, str(tmp_path), always_retrain).run(CHECK_DATES[:3])
    last_entry = index_by_key(log, "checked_on")[CHECK_DATES[2]]
    assert (last_entry["action"], last_entry["model_date"]) == ("kept", CHECK_DATES[1])


def test_interrupted_run_resumes(history, tmp_path, monkeypatch):
    check_dates = CHECK_DATES[1::2]
    original_write = BatchedTable.write

    def fail_on_last_batch(table, df, batch_id):
        if batch_id == check_dates[-1].toordinal():
            raise InterruptedError
        return original_write(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchedTable, "write", fail_on_last_batch)
        ModelRetrainer(*history, str(tmp_path / "stopped"), POLICY).run(check_dates)
    resumed_log = ModelRetrainer(*history, str(tmp_path / "stopped"), POLICY).run(
        check_dates
    )
    assert_same_rows(
        resumed_log,
        ModelRetrainer(*history, str(tmp_path / "whole"), POLICY).run(check_dates),
    )


def test_short_training_window_outperforms_only_after_drift(history):
    pre_drift = date(2025, 1, 1)
    post_drift = date(2025, 10, 1)
    trials = compare_training_windows(*history, [pre_drift, post_drift], [3, 24])
    trials = index_by_key(trials, "quarter", "window_months")
    assert max(trials[pre_drift, months]["auc_shortfall"] for months in (3, 24)) < 0.01
    assert (
        trials[post_drift, 3]["auc_shortfall"] == 0
        and trials[post_drift, 3]["roc_auc"] > 0.95
    )
    assert trials[post_drift, 24]["auc_shortfall"] > 0.05

    start_dates = [row.start_date for row in history[0].select("start_date").collect()]
    for (quarter, months), trial in trials.items():
        earliest, latest = month_start(quarter, -months) - timedelta(
            29
        ), quarter - timedelta(36)
        assert trial["n_train"] == sum(
            earliest <= start <= latest for start in start_dates
        )
        assert trial["n_test"] == sum(
            quarter <= day < month_start(quarter, 3) for day in start_dates
        )
