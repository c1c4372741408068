"""Tests for physical plans: scans, column pruning, shuffles and the absence of Python UDFs."""

import re

import pytest

from ledgersift.plans.catalog import named_queries
from tests.support import settings

QUERIES = named_queries()

FLOW_COLUMNS = {"cuenta", "fecoper", "efecbruto", "indcarabo"}
POSTING_COLUMNS_READ = {
    "master_dataset": FLOW_COLUMNS | {"desmovefec"},
    "time_split": FLOW_COLUMNS - {"indcarabo"},
    "rolling_features": FLOW_COLUMNS,
    "funds_dwell_time": FLOW_COLUMNS,
    "inter_arrival": FLOW_COLUMNS - {"indcarabo"},
    "categorize_descriptions": {"desmovefec"},
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def get_physical_plan(query_name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            QUERIES[query_name](spark, small_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", POSTING_COLUMNS_READ)
def test_postings_are_scanned_once_with_column_pruning(plan_of, name):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"raw_movements.*ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == POSTING_COLUMNS_READ[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_cleaning_avoids_shuffle_when_accounts_exceed_broadcast_threshold(
    spark, plan_of
):
    broadcast_conf = {
        "spark.ledgersift.broadcastBytes": "30000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, broadcast_conf):
        assert "hashpartitioning" not in plan_of("clean_transactions")
