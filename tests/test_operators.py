"""Tests for the skew-resistant operators against brute-force reference implementations."""

import random
import statistics
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import LookupTable, skew_join_by_counts, lookup_join
from ledgersift.operators.ordered import first_per_key, running_totals, top_per_group
from ledgersift.operators.quantiles import (
    aggregate_with_median,
    cumulative_counts,
    quantile,
)
from ledgersift.sources.scratch import checkpoint, shared_folder
from ledgersift.sources.tables import small_table
from tests.support import assert_same_rows, collect_records, settings


@pytest.fixture(params=["small", "large"])
def either_route(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def measurements(spark):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, "", "rare"]
    rows = [
        (
            n,
            rng.choice(groups),
            rng.choice("ab"),
            float(rng.randrange(-80, 80)),
            rng.randrange(4),
        )
        for n in range(900)
    ]
    rows.append((900, "alone", "a", 1.0, 1))
    return small_table(
        spark, rows, "id int, g string, part string, value double, w int"
    )


@pytest.fixture
def values_by_group(measurements):
    return dict(measurements.groupBy("g").agg(F.collect_list("value")).collect())


def max_partition_fraction(df):
    counts = df.checkpoint().groupBy(F.spark_partition_id()).count()
    partition_sizes = [row["count"] for row in counts.collect()]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_totals(measurements, either_route):
    df = measurements.withColumn("v", F.col("w"))
    totals = running_totals(
        df, ["g"], [-F.col("value")], ["w", "v"], within={"v": ["part"]}
    )
    input_rows = collect_records(df)

    def with_expected_totals(row):
        group = [other for other in input_rows if other["g"] == row["g"]]
        subgroup = [other for other in group if other["part"] == row["part"]]
        sums = {}
        for name, members in (("w", group), ("v", subgroup)):
            sums[f"cum_{name}"] = sum(
                m["w"] for m in members if m["value"] >= row["value"]
            )
            sums[f"tied_{name}"] = sum(
                m["w"] for m in members if m["value"] == row["value"]
            )
            sums[f"total_{name}"] = sum(m["w"] for m in members)
        return row | sums

    assert_same_rows(totals, [with_expected_totals(row) for row in input_rows])


def test_running_totals_splits_large_group_across_partitions(spark, as_if_large):
    df = spark.range(40_000).select("id", F.lit("only").alias("g"), F.lit(1).alias("w"))
    totals = running_totals(df, ["g"], ["id"], ["w"])
    assert totals.filter("cum_w != id + 1 OR total_w != 40000").isEmpty()
    assert max_partition_fraction(totals) < 0.5


@pytest.mark.parametrize("p", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_quantiles(measurements, values_by_group, as_if_large, p):
    result = cumulative_counts(measurements, ["g"]).groupBy("g").agg(quantile(p))
    expected = {
        group: np.quantile(values, p) for group, values in values_by_group.items()
    }
    assert dict(result.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("max_in_memory", [0, 200, 10_000])
def test_median_is_independent_of_in_memory_limit(
    measurements, values_by_group, max_in_memory
):
    result = aggregate_with_median(
        measurements, "g", "value", [F.count("*")], max_in_memory
    )
    assert {group: (n, median) for group, n, median in result.collect()} == {
        group: (len(values), statistics.median(values))
        for group, values in values_by_group.items()
    }


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_is_null_safe(spark, either_route, how):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, F.col("id").cast("string")
    )
    df = spark.range(12_000, numPartitions=8).withColumn("k", key)
    lookup_df = small_table(
        spark, [("hot", 1), (None, 2), ("4", 3), ("absent", 4)], "k string, x int"
    )
    expected = df.join(lookup_df, df.k.eqNullSafe(lookup_df.k), how).drop(lookup_df.k)
    assert_same_rows(lookup_join(df, lookup_df, ["k"], how), expected)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "1000", "-1"])
def test_membership_across_broadcast_thresholds(spark, broadcast_bytes):
    df = spark.range(-5, 3000, numPartitions=4).selectExpr(
        "id", "nullif(id div 3, 7) AS k"
    )
    with settings(spark, {"spark.ledgersift.broadcastBytes": broadcast_bytes}):
        flagged_df = LookupTable(spark.range(999), ["id"]).with_membership(
            df, ["k"], "is_member"
        )
    assert {row.id for row in flagged_df.filter("is_member").collect()} == {
        i for i in range(-2, 2997) if i // 3 != 7
    }
    assert flagged_df.filter("NOT is_member").count() == 9
    preserves_partitioning = flagged_df.rdd.getNumPartitions() == 4
    assert preserves_partitioning == (broadcast_bytes != "-1")


def test_lookup_join_distributes_duplicate_rows_of_hot_key(spark, as_if_large):
    df = spark.range(40_000, numPartitions=8).select(
        F.least(F.col("id"), F.lit(9)).alias("k")
    )
    joined_df = lookup_join(
        df, spark.range(100).toDF("k").withColumn("x", F.col("k")), ["k"]
    )
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("n_rows", [0, 50, 8000])
def test_skew_join_preserves_rows_and_distributes_hot_key(spark, as_if_large, n_rows):
    df = spark.range(n_rows, numPartitions=8).selectExpr(
        "id", "nullif(least(id, 9), 3) AS k"
    )
    joined_df = skew_join_by_counts(
        df, checkpoint(df.groupBy("k").count()), ["k"], F.col("count")
    )
    assert_same_rows(
        joined_df, df.selectExpr("*", f"IF(k = 9, {n_rows} - 9, 1) AS count")
    )
    assert n_rows < 8000 or max_partition_fraction(joined_df) < 0.5


def test_lookup_join_broadcasts_based_on_measured_size(spark, capsys):
    df = spark.range(10).select(F.col("id").cast("string").alias("k"))
    with settings(spark, {"spark.ledgersift.broadcastBytes": "1000"}):
        for key, is_broadcast in (("short", True), ("long" * 500, False)):
            lookup_join(
                df, small_table(spark, [(key, 1)], "k string, x int"), ["k"]
            ).explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_first_per_key_keeps_entire_row_including_nulls(spark):
    rows = [("a", 2, "x"), ("a", 1, None), (None, 3, "y")]
    deduplicated_df = first_per_key(
        small_table(spark, rows, "k string, n int, v string"), "k", "n"
    )
    assert set(map(tuple, deduplicated_df.collect())) == set(rows[1:])


def test_top_per_group(measurements):
    top_df = top_per_group(
        measurements.repartition(5), ["g"], [F.desc("value"), "id"], 3, "rank"
    )
    sorted_rows = sorted(
        collect_records(measurements), key=lambda row: (-row["value"], row["id"])
    )
    expected = [
        row | {"rank": rank}
        for group in {row["g"] for row in sorted_rows}
        for rank, row in enumerate(
            [row for row in sorted_rows if row["g"] == group][:3], start=1
        )
    ]
    assert_same_rows(top_df, expected)


def test_connected_components_on_chain_star_and_small_graphs(spark):
    nodes = [str(i) for i in range(2600)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:2000]
    star = nodes[2000:2300]
    rest = nodes[2300:]
    triples = [rest[start : start + 3] for start in range(0, 300, 3)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        ("x", "x"),
        ("y", None),
    ]
    edges += [edge for a, b, c in triples for edge in ((a, b), (b, a), (c, b))]

    components = connected_components(small_table(spark, edges, "a string, b string"))
    members = dict(
        components.groupBy("component").agg(F.collect_list("node")).collect()
    )
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *triples])
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_checkpoint_bounds_planning_time_for_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(16):
        df = checkpoint(df.join(df, "id").join(df, "id"))
    assert sorted(df.collect()) == [(0,), (1,), (2,)]
