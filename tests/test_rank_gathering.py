"""Ranks that exceed the broadcast threshold are aggregated only once per row."""

import numpy as np
import pytest

from ledgersift.profiling.columns import feature_correlations
from tests.support import stages_of


def test_rank_arrays_are_built_without_shuffling_partial_aggregates(spark, as_if_large):
    n_rows = 2000
    feature_names = [f"x{i}" for i in range(6)]
    feature_exprs = (f"double(hash(id, '{name}')) AS {name}" for name in feature_names)
    df = spark.range(n_rows).selectExpr("id", *feature_exprs)
    correlations = feature_correlations(df, "id", feature_names)
    with stages_of(spark) as stages:
        result = correlations.collect()

    shuffle_write_counts = {stage.shuffleWriteRecords() for stage in stages}
    assert {count for count in shuffle_write_counts if count > n_rows} == {
        n_rows * len(feature_names)
    }
    expected = np.corrcoef(np.array(df.drop("id").collect()).argsort(0).argsort(0).T)
    for row in result:
        matrix_index = feature_names.index(row.feature_a), feature_names.index(
            row.feature_b
        )
        assert row.rank_correlation == pytest.approx(expected[matrix_index])
