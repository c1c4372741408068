"""Test that gradient boosting on packed rows matches Spark ML while reading far less data."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from ledgersift.models import boosting
from ledgersift.models.classifiers import BoostedTrees
from tests.support import stages_of


def make_feature_vectors(spark, n_rows):
    """Build rows with continuous, often-missing, sparse, low-cardinality and constant features."""
    df = spark.range(n_rows, numPartitions=3).selectExpr(
        "id",
        "pmod(xxhash64(id, 1), 100000) / 1000 - 30 AS a",
        "IF(id % 7 = 0, -1e300, pmod(xxhash64(id, 2), 5000)) AS b",
        "greatest(pmod(xxhash64(id, 3), 900) - 600, 0) AS c",
    )
    return df.select(
        F.expr("int(pmod(hash(id), 200) < 30 + a + c / 5 + IF(b < 0, 40, 0)) AS label"),
        array_to_vector(F.expr("array(a, b, c, id % 5, 1D)")).alias("features"),
    ).checkpoint()


def scores(model, vectors_df):
    scored_df = model.transform(vectors_df).select(
        vector_to_array(F.col("probability"))[1]
    )
    return scored_df.toArrow()[0].to_numpy()


# With 12,000 rows, the sample is larger than expected, which produces one extra bin.
@pytest.mark.parametrize(
    ("n_rows", "max_depth"), [(25, 2), (900, 0), (3000, 3), (12_000, 3), (70_000, 3)]
)
def test_model_matches_spark_ml(spark, monkeypatch, n_rows, max_depth):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 40_000)
    vectors_df = make_feature_vectors(spark, n_rows)
    actual = BoostedTrees(n_trees=4, max_depth=max_depth).fit(vectors_df)
    expected = GBTClassifier(
        maxIter=4, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=20, seed=0
    ).fit(vectors_df)
    assert (actual.totalNumNodes, actual.treeWeights) == (
        expected.totalNumNodes,
        expected.treeWeights,
    )
    assert actual.featureImportances.toArray() == pytest.approx(
        expected.featureImportances.toArray()
    )
    assert abs(scores(actual, vectors_df) - scores(expected, vectors_df)).max() < 1e-12


def test_each_tree_level_reads_about_one_byte_per_value_without_shuffle(spark):
    n_rows, n_values, n_levels = 30_000, 6, 6
    vectors_df = make_feature_vectors(spark, n_rows)
    input_bytes = []
    shuffle_stage_counts = []
    for n_trees in (1, 3):
        with stages_of(spark) as stages:
            BoostedTrees(n_trees=n_trees, max_depth=3).fit(vectors_df)
        input_bytes.append(sum(stage.inputBytes() for stage in stages))
        shuffle_stage_counts.append(
            sum(stage.shuffleWriteBytes() > 0 for stage in stages)
        )
    assert input_bytes[1] - input_bytes[0] < 2 * n_rows * n_values * n_levels
    assert shuffle_stage_counts[0] == shuffle_stage_counts[1]


def test_rejects_non_binary_labels(spark):
    vectors_df = make_feature_vectors(spark, 100).withColumn(
        "label", F.col("label") + 1
    )
    with pytest.raises(ValueError, match="label of 0 or 1"):
        BoostedTrees().fit(vectors_df)
