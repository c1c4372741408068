"""Test that each query with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from ledgersift.plans.catalog import named_queries
from ledgersift.plans.sql import has_sql
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    run_selected_queries,
    settings,
    run_reference_sql,
)

QUERIES = named_queries()
pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_sql(name)]
)


@pytest.fixture(scope="module")
def on_samples(spark, request, small_dir):
    return run_selected_queries(spark, request, QUERIES, small_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, request, awkward_dir):
    with settings(spark, LARGE_INPUT_CONF):
        return run_selected_queries(spark, request, QUERIES, awkward_dir)


def test_matches_reference_sql_on_sample_tables(on_samples, small_dir, name):
    assert_same_rows(on_samples[name].result(), run_reference_sql(name, small_dir))


def test_matches_reference_sql_on_edge_cases_with_large_input_conf(
    on_awkward_rows, awkward_dir, name
):
    assert_same_rows(
        on_awkward_rows[name].result(), run_reference_sql(name, awkward_dir)
    )
