"""Tests for drift-triggered retraining and for drift metrics with small or empty baselines."""

import math
import random
from datetime import date

import numpy as np
import pytest

from ledgersift.functions.dates import month_start
from ledgersift.plans import drift
from tests.banks import account, make_posting, write_bank
from tests.support import assert_same_rows, run_reference_sql


def population_stability_index(baseline, current):
    if not baseline or not current:
        return None
    sorted_baseline = sorted(baseline)
    bin_edges = sorted(
        {
            sorted_baseline[math.ceil(k * len(sorted_baseline) / 10) - 1]
            for k in range(1, 10)
        }
    )
    expected, actual = (
        np.maximum(
            np.bincount(np.searchsorted(bin_edges, sample), minlength=10) / len(sample),
            1e-6,
        )
        for sample in (baseline, current)
    )
    return float(((actual - expected) * np.log(actual / expected)).sum())


def test_retraining_schedule_matches_sequential_reference(spark, tmp_path):
    rng = random.Random(6)
    max_amounts = [40] * 5 + [120] * 4 + [None, 120, 120] + [360] * 3
    months = [month_start(date(2024, 10, 1), n) for n in range(15)]
    amounts = [
        [rng.randint(1, max_amount) for _ in range(600)] if max_amount else []
        for max_amount in max_amounts
    ]
    postings = [
        make_posting("1", month, x)
        for month, sample in zip(months, amounts)
        for x in sample
    ]

    expected, window_start = [], 0
    for month_index in range(3, 15):
        window = sum(amounts[window_start : window_start + 3], [])
        psi = population_stability_index(window, amounts[month_index])
        retrain = psi is not None and psi > 0.1
        expected.append(
            {
                "month": months[month_index],
                "window_start": months[window_start],
                "n_window": len(window),
                "n_month": len(amounts[month_index]),
                "psi": psi,
                "retrain": retrain,
            }
        )
        window_start = month_index - 2 if retrain else window_start

    assert 2 <= sum(row["retrain"] for row in expected) < 10
    data_dir = write_bank(tmp_path, raw_accounts=[account("1")], raw_movements=postings)
    assert_same_rows(drift.retraining_schedule(spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["drift_ks", "drift_psi", "drift_chi2", "distribution_over_time", "drift_report"],
)
@pytest.mark.parametrize(
    "first_year", [2024, 2025], ids=["one baseline row", "no baseline"]
)
def test_handles_single_row_or_empty_baseline(spark, tmp_path, name, first_year):
    postings = [
        make_posting("1", date(first_year, 2, 1), 5, fecvalor=None),
        make_posting("2", date(2025, 4, 1), 5),
        make_posting("2", date(2025, 5, 1), -7, fecvalor=None),
    ]
    data_dir = write_bank(
        tmp_path, raw_accounts=[account("1"), account("2")], raw_movements=postings
    )
    assert_same_rows(
        getattr(drift, name)(spark, data_dir), run_reference_sql(name, data_dir)
    )
