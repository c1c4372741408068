"""Check model explanations against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from functools import cache
from itertools import combinations

import pytest

from ledgersift.models import trees as stored
from ledgersift.plans import explain, models
from tests.banks import make_edge_case_bank, make_random_tree, write_bank
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_records,
    satisfies,
    run_reference_sql,
)


def shapley_by_enumeration(tree, account):
    """Return a tree's base value and per-feature Shapley values by enumerating all coalitions."""
    nodes = {node["node"]: node for node in tree["nodes"]}
    features = {node["feature"] for node in nodes.values()} - {None}

    def evaluate_node(coalition, node):
        if node["feature"] is None:
            return node["leaf_value"]
        left = nodes[node["left_node"]]
        right = nodes[node["right_node"]]
        if node["feature"] not in coalition:
            weighted_sum = (
                evaluate_node(coalition, left) * left["cover"]
                + evaluate_node(coalition, right) * right["cover"]
            )
            return weighted_sum / node["cover"]
        x = account[node["feature"]]
        goes_left = node["null_left"] if x is None else x <= node["threshold"]
        return evaluate_node(coalition, left if goes_left else right)

    @cache
    def evaluate_coalition(coalition):
        return evaluate_node(coalition, nodes[0])

    def compute_shapley_value(feature):
        return sum(
            (
                evaluate_coalition(frozenset({*subset, feature}))
                - evaluate_coalition(frozenset(subset))
            )
            / (len(features) * math.comb(len(features) - 1, size))
            for size in range(len(features))
            for subset in combinations(features - {feature}, size)
        )

    return evaluate_coalition(frozenset()), {
        feature: compute_shapley_value(feature) for feature in features
    }


def expected_contributions(trees, accounts):
    rows = []
    for account in accounts:
        base, contributions = 0.0, defaultdict(float)
        for tree in trees:
            tree_base, shapley_values = shapley_by_enumeration(tree, account)
            base += tree_base
            for feature, value in shapley_values.items():
                contributions[feature] += value
        rows += [
            {
                "cuenta": account["cuenta"],
                "feature": name,
                "contribution": value,
                "base_value": base,
            }
            for name, value in contributions.items()
        ]
    return rows


@pytest.fixture(scope="module")
def master(awkward_dir):
    rows = index_by_key(run_reference_sql("master_dataset", awkward_dir), "cuenta")
    del rows[None]
    return rows


@pytest.fixture(scope="module")
def contributions(spark, awkward_dir, master):
    trees_df = spark.read.parquet(f"{awkward_dir}/model_trees.parquet")
    return expected_contributions(
        collect_records(trees_df.filter("model_name = 'boosted'")), master.values()
    )


def test_tree_contributions_are_shapley_values(spark, awkward_dir, contributions):
    assert_same_rows(explain.tree_shap_values(spark, awkward_dir), contributions)


def test_importance_is_mean_absolute_contribution(
    spark, awkward_dir, master, contributions
):
    expected = []
    linear_contributions = run_reference_sql("linear_shap_values", awkward_dir)
    for model, rows in {
        "boosted": contributions,
        "linear": linear_contributions,
    }.items():
        means = defaultdict(float)
        for row in rows:
            means[row["feature"]] += abs(row["contribution"]) / len(master)
        ranked = sorted(means, key=lambda feature: (-round(means[feature], 9), feature))
        expected += [
            {
                "model_name": model,
                "feature": feature,
                "importance": means[feature],
                "share": means[feature] / sum(means.values()),
                "importance_rank": rank,
            }
            for rank, feature in enumerate(ranked, start=1)
        ]
    assert_same_rows(explain.shap_feature_importance(spark, awkward_dir), expected)


def test_dependence_summarises_contributions_by_decile(
    spark, awkward_dir, master, contributions
):
    def get_feature_value(account, feature):
        return None if account[feature] is None else round(float(account[feature]), 6)

    def get_bin_index(value, feature):
        values = sorted(
            v
            for v in (get_feature_value(a, feature) for a in master.values())
            if v is not None
        )
        edges = {values[math.ceil(len(values) * k / 10) - 1] for k in range(1, 10)}
        return -1 if value is None else sum(edge < value for edge in edges)

    bins = defaultdict(list)
    for row in contributions:
        value = get_feature_value(master[row["cuenta"]], row["feature"])
        bins[row["feature"], get_bin_index(value, row["feature"])].append(
            (value, row["contribution"])
        )

    expected = []
    for (feature, bin_index), bin_rows in bins.items():
        values, shap_values = zip(*bin_rows)
        expected.append(
            {
                "feature": feature,
                "bin": bin_index,
                "min_value": min(set(values)),
                "max_value": max(set(values)),
                "n_accounts": len(bin_rows),
                "mean_contribution": sum(shap_values) / len(shap_values),
                "min_contribution": min(shap_values),
                "max_contribution": max(shap_values),
            }
        )
    assert_same_rows(explain.shap_dependence(spark, awkward_dir), expected)


def test_reasons_are_largest_positive_contributions(
    spark, awkward_dir, master, contributions
):
    expected = []
    for key, score_row in index_by_key(
        run_reference_sql("boosted_risk_scores", awkward_dir), "cuenta"
    ).items():
        shap_values = {
            row["feature"]: row["contribution"]
            for row in contributions
            if row["cuenta"] == key
        }
        ranked_positive = sorted(
            (-round(x, 9), name) for name, x in shap_values.items() if round(x, 9) > 0
        )
        expected += [
            {
                "cuenta": key,
                "reason_rank": rank,
                "feature": feature,
                "feature_value": master[key][feature],
                "contribution": shap_values[feature],
                "risk_score": score_row["risk_score"],
            }
            for rank, (_, feature) in enumerate(ranked_positive[:3], start=1)
            if score_row["risk_score"] >= 0.5
        ]
    assert expected
    assert_same_rows(explain.review_reasons(spark, awkward_dir), expected)


def test_decision_paths(spark, awkward_dir, master):
    paths_df = explain.decision_paths(spark, awkward_dir)
    leaf_rows = run_reference_sql("leaves_reached", awkward_dir)
    expected = [row for row in leaf_rows if row.pop("model_name") == "single_tree"]
    assert_same_rows(paths_df.drop("rule"), expected)

    rule_by_account = {row.cuenta: row.rule for row in paths_df.collect()}
    for key, rule in rule_by_account.items():
        assert {
            candidate
            for candidate in rule_by_account.values()
            if satisfies(master[key], candidate)
        } == {rule}


def test_very_deep_trees(spark, tmp_path):
    nodes = make_random_tree(random.Random(8), depth=300, leaf_chance=0, chain=True)
    assert len(nodes) == 601
    tables = make_edge_case_bank() | {
        "model_trees": [dict(tree_id=1, model_name="boosted", nodes=nodes)]
    }
    tables["raw_accounts"] = tables["raw_accounts"][5:20]
    data_dir = write_bank(tmp_path, **tables)

    scores_df = models.score_stored_trees(spark, data_dir)
    assert_same_rows(scores_df, run_reference_sql("score_stored_trees", data_dir))
    trees = collect_records(spark.read.parquet(f"{data_dir}/model_trees.parquet"))
    expected = expected_contributions(
        trees, run_reference_sql("master_dataset", data_dir)
    )
    assert_same_rows(explain.tree_shap_values(spark, data_dir), expected)


def test_contributions_sum_to_margin_on_sample_tables(spark, small_dir):
    totals = {}
    for row in explain.tree_shap_values(spark, small_dir).collect():
        totals[row.cuenta] = totals.get(row.cuenta, row.base_value) + row.contribution
    scores = run_reference_sql("score_stored_trees", small_dir)
    margins = {
        row["cuenta"]: row["margin"] for row in scores if row["model_name"] == "boosted"
    }
    assert totals == pytest.approx(margins, abs=1e-9)


def test_rejects_model_exceeding_max_nodes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(stored, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="nodes"):
        models.score_stored_trees(spark, awkward_dir)
