"""Task size stays bounded as the ledger grows or becomes skewed towards one account."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgersift.plans.catalog import named_queries
from tests.banks import account, make_posting, write_bank
from tests.support import settings, stages_of

QUERIES = named_queries()
N_ACCOUNTS, N_DAYS, N_BUSY = 200, 5, 20_000
TINY_TASKS_CONF = {"spark.ledgersift.inputBytesPerTask": "100"}


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    keys = [f"{i:010}" for i in range(N_ACCOUNTS)]
    days = [date(2025, 3, 1) + timedelta(10 * i) for i in range(N_DAYS)]
    postings = [
        make_posting(key, day, 10) for key in [*keys, "unknown"] for day in days
    ]
    return write_bank(
        tmp_path_factory.mktemp("busy") / "100% made up",
        raw_accounts=[account(key) for key in keys * 2],
        raw_movements=postings + [make_posting(keys[0], days[0], 10)] * N_BUSY,
    )


def assert_postings_aggregated_before_shuffle(
    spark, query_name, data_dir, expected_count
):
    # This threshold is above the estimated size of the account keys but below their actual size.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3000"}):
        with stages_of(spark) as stages:
            assert len(QUERIES[query_name](spark, data_dir).collect()) == expected_count
    assert max(stage.shuffleWriteRecords() for stage in stages) < N_BUSY / 10


def assert_accounts_partitioned_by_input_size(spark, query_name, data_dir):
    with settings(spark, TINY_TASKS_CONF):
        rows = (
            QUERIES[query_name](spark, data_dir)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(rows) == N_ACCOUNTS * N_DAYS
    assert len({row.task for row in rows}) > 20


def test_rolling_features_aggregate_postings_before_shuffle(spark, busy_dir):
    expected_count = N_ACCOUNTS * N_DAYS
    assert_postings_aggregated_before_shuffle(
        spark, "rolling_features", busy_dir, expected_count
    )


def test_rolling_features_task_count_scales_with_input_size(spark, busy_dir):
    assert_accounts_partitioned_by_input_size(spark, "rolling_features", busy_dir)


def test_amount_patterns_aggregate_postings_before_shuffle(spark, busy_dir):
    query_name = "amount_pattern_features"
    assert_postings_aggregated_before_shuffle(spark, query_name, busy_dir, N_ACCOUNTS)


def test_activity_bursts_task_count_scales_with_input_size(spark, busy_dir):
    assert_accounts_partitioned_by_input_size(spark, "activity_bursts", busy_dir)


def test_monthly_flows_task_count_scales_with_input_size(spark, busy_dir):
    with settings(spark, TINY_TASKS_CONF), stages_of(spark) as stages:
        rows = QUERIES["monthly_category_flows"](spark, busy_dir).collect()
    assert {row.n_accounts for row in rows} == {N_ACCOUNTS}
    assert (
        max(stage.numCompleteTasks() for stage in stages if stage.shuffleReadRecords())
        > 20
    )


def test_csv_table_written_by_one_task_is_read_as_multiple_partitions(spark, tmp_path):
    postings = [make_posting("1", date(2025, 3, 1), 10)] * 210_000
    data_dir = write_bank(tmp_path, raw_accounts=[account("1")], raw_movements=postings)
    csv_df = QUERIES["preprocess_run_csv"](spark, data_dir)
    partition_sizes = [
        n_rows for _, n_rows in csv_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(postings) and max(partition_sizes) <= 200_000
