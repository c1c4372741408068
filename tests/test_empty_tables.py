"""Test that every query handles empty and nearly empty input tables."""

import math
from datetime import date

import pytest

from ledgersift.plans.catalog import named_queries
from ledgersift.plans.sql import has_sql
from tests.banks import account, make_edge_case_bank, write_bank
from tests.support import assert_same_rows, run_selected_queries, run_reference_sql

QUERIES = named_queries()

# Reports with a fixed row count. All other queries return no rows for empty input.
FIXED_ROW_COUNTS = {
    "cleaning_audit": 9,
    "validate_raw_values": 21,
    "profile_columns": 24,
    "feature_contrast_by_class": 24,
    "feature_correlations": 276,
    "permutation_importance": 24,
    "compare_models": 6,
    "walk_forward_backtest": 4,
    "retrain_on_drift": 5,
    "retraining_windows": 12,
    "retraining_schedule": 12,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    intercept_only = make_edge_case_bank()["model_weights"][:1]
    return write_bank(tmp_path_factory.mktemp("empty"), model_weights=intercept_only)


@pytest.fixture(scope="module")
def one_idle_account_dir(tmp_path_factory):
    tables = make_edge_case_bank() | {
        "raw_accounts": [account("1")],
        "raw_movements": [],
        "account_labels": [{"case_id": 1, "cuenta": "1", "is_mule": False}],
        "screening_scores": [
            dict(cuenta="1", screener="s", scored_on=date(2025, 1, 1), score=0.1)
        ],
    }
    return write_bank(tmp_path_factory.mktemp("idle"), **tables)


@pytest.fixture(scope="module")
def on_no_rows(spark, request, empty_dir):
    return run_selected_queries(spark, request, QUERIES, empty_dir)


@pytest.fixture(scope="module")
def on_one_idle_account(spark, request, one_idle_account_dir):
    return run_selected_queries(spark, request, QUERIES, one_idle_account_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(on_no_rows, name):
    assert len(on_no_rows[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_single_account_without_postings(
    on_one_idle_account, one_idle_account_dir, name
):
    rows = on_one_idle_account[name].result()
    assert not any(
        isinstance(x, float) and math.isnan(x) for row in rows for x in row.values()
    )
    if has_sql(name):
        assert_same_rows(rows, run_reference_sql(name, one_idle_account_dir))
