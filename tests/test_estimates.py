"""Approximate results stay within their stated error bounds of the exact values."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgersift.evaluation.cases import RUN_KEY
from ledgersift.evaluation.estimates import estimate_ranking_metrics
from ledgersift.evaluation.metrics import ranking_metrics
from ledgersift.functions.dates import month_start
from ledgersift.plans import drift, evaluation, profiling
from tests.support import index_by_key, collect_records, run_reference_sql


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def bank(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_reference_sql("clean_transactions", data_dir)


def assert_near_quantile(value, values, p):
    values = np.array(values)
    assert (values < value).mean() <= p + 0.002 and (
        values <= value
    ).mean() >= p - 0.002


def assert_near_count(estimate, values):
    exact = len(set(values) - {None})
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_amount_profile(spark, bank):
    data_dir, transactions = bank
    profile = index_by_key(
        profiling.amount_profile_approx(spark, data_dir), "tx_category"
    )
    assert set(profile) == {"all", *(row["tx_category"] for row in transactions)}
    for category, row in profile.items():
        category_rows = [
            t for t in transactions if category in ("all", t["tx_category"])
        ]
        assert row["n_rows"] == len(category_rows)
        assert_near_count(
            row["n_descriptions"], [t["desmovefec"] for t in category_rows]
        )
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_near_quantile(
                row[name], [abs(t["efecbruto"]) for t in category_rows], p
            )


def test_active_accounts(spark, bank):
    data_dir, transactions = bank
    keyed_rows = [t for t in transactions if t["cuenta"] is not None]
    activity = [(month_start(t["fecoper"]), t["cuenta"]) for t in keyed_rows]
    result = index_by_key(profiling.active_accounts_approx(spark, data_dir), "month")
    assert {m: row["n_transactions"] for m, row in result.items()} == Counter(
        m for m, _ in activity
    )
    for month, row in result.items():
        window_starts = {
            "month": month,
            "3_months": month_start(month, -2),
            "to_date": date.min,
        }
        for window, start in window_starts.items():
            assert_near_count(
                row[f"active_{window}"], [k for m, k in activity if start <= m <= month]
            )


def test_uncategorized_words(spark, bank):
    data_dir, transactions = bank
    texts = [
        (t["desmovefec"] or "").upper()
        for t in transactions
        if t["tx_category"] == "other"
    ]
    counts = Counter(word for text in texts for word in set(text.split(" ")) - {""})
    result = profiling.uncategorized_words_approx(spark, data_dir).collect()
    assert set(map(tuple, result)) == {
        (word, n, len(texts)) for word, n in counts.items() if n >= 0.0075 * len(texts)
    }


def test_ks_drift_statistic(spark, bank):
    data_dir, transactions = bank
    samples = defaultdict(list)
    for t in transactions:
        month = month_start(t["fecoper"]) if t["fecoper"].year >= 2025 else None
        samples[t["tx_category"], month].append(abs(t["efecbruto"]))

    result = index_by_key(
        drift.drift_ks_approx(spark, data_dir), "tx_category", "month"
    )
    assert set(result) == {key for key in samples if key[1]}
    for (category, month), row in result.items():
        pair = np.sort(samples[category, None]), np.sort(samples[category, month])
        baseline_cdf, window_cdf = (
            np.searchsorted(x, np.concatenate(pair), "right") / len(x) for x in pair
        )
        assert (row["n_baseline"], row["n_window"]) == tuple(map(len, pair))
        assert row["statistic"] == pytest.approx(
            np.abs(baseline_cdf - window_cdf).max(), abs=0.005
        )


def test_ranking_metrics_on_screening_feed(spark, bank):
    data_dir, _ = bank
    estimates = index_by_key(
        evaluation.ranking_metrics_approx(spark, data_dir), *RUN_KEY
    )
    for name in ("roc_auc", "pr_auc"):
        exact = {
            run: row[name]
            for run, row in index_by_key(
                run_reference_sql(name, data_dir), *RUN_KEY
            ).items()
        }
        assert {run: row[name] for run, row in estimates.items()} == pytest.approx(
            exact, abs=0.01
        )
    cases = run_reference_sql("cases", data_dir)
    for run, row in estimates.items():
        scores = [
            case["score"]
            for case in cases
            if (case["screener"], case["scored_on"]) == run
        ]
        assert row["n_cases"] == len(scores)
        assert_near_quantile(row["top_percent_threshold"], scores, 0.99)


def test_ranking_metrics_with_ties_narrow_range_and_class_imbalance(spark):
    u, label_draw = F.col("u"), F.col("luck")
    scenarios = {
        "tied": (F.round(u, 1), label_draw < u),
        "half_tied": (F.greatest(u, F.lit(0.5)), label_draw < u),
        "bunched": (0.5 + u * 1e-9, label_draw < u**3),
        "rare": (u, (u > 0.9999) & (label_draw < 0.5)),
    }
    runs = [
        F.struct(
            F.lit(name).alias("run"),
            score.alias("score"),
            label.cast("int").alias("label"),
        )
        for name, (score, label) in scenarios.items()
    ]
    random_df = spark.range(150_000).select(
        F.rand(1).alias("u"), F.rand(2000).alias("luck")
    )
    cases_df = random_df.select(F.inline(F.array(*runs)))
    exact = index_by_key(ranking_metrics(cases_df, ["run"]), "run")
    estimates = collect_records(estimate_ranking_metrics(cases_df, ["run"]))
    assert len(estimates) == len(scenarios)
    for row in estimates:
        for name in ("roc_auc", "pr_auc"):
            assert row[name] == pytest.approx(exact[row["run"]][name], abs=0.002)
