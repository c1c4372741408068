"""A saved model's explanations and exported review queue are consistent with its scores."""

import math
import statistics
from collections import defaultdict

import pytest

from ledgersift.explain.handover import export_review_queue
from ledgersift.explain.saved import write_explanations
from ledgersift.models import jobs
from ledgersift.models.classifiers import BoostedTrees, DecisionTree, Logistic
from ledgersift.models.inputs import Features
from tests.support import index_by_key, collect_records

FEATURES = Features(["amount", "noise"], ["job"])
CLASSIFIERS = [Logistic(), DecisionTree(), BoostedTrees(n_trees=4)]


@pytest.fixture(scope="module")
def accounts(spark):
    """Return synthetic accounts where couriers and large amounts are high risk."""
    mule_percent = "IF(job <=> 'courier' OR amount > 90, 70, 3)"
    df = spark.range(4000).selectExpr(
        "string(id) AS cuenta",
        "IF(id % 13 = 0, NULL, pmod(xxhash64(id), 1000) / 10) AS amount",
        "pmod(hash(id, 1), 7) AS noise",
        "CASE id % 11 WHEN 0 THEN 'courier' WHEN 1 THEN NULL ELSE string(id % 11) END AS job",
        f"IF(id % 4 = 0, NULL, int(pmod(hash(id), 100) < {mule_percent})) AS label",
    )
    return df.checkpoint()


def make_reviews(accounts):
    """Build reviews where every third account is decided one day after the reference date."""
    decided_on = "date_add(DATE'2025-12-31', int(int(cuenta) % 3 = 0)) AS decided_on"
    return accounts.selectExpr("cuenta", "label = 1 AS is_mule", decided_on)


def sum_matching_leaves(account, conditions):
    """Sum the values of the leaves whose exported path conditions the account satisfies."""
    steps_by_leaf = defaultdict(lambda: defaultdict(bool))
    for condition in conditions:
        value = account[condition["feature"]]
        if condition["threshold"] is None:
            is_met = value == condition["category"]
        elif value is None:
            is_met = condition["unknown_passes"]
        else:
            is_met = (value <= condition["threshold"]) == condition["at_most"]
        steps_by_leaf[condition["tree_id"], condition["leaf"], condition["leaf_value"]][
            condition["step"]
        ] |= is_met
    return sum(leaf[2] for leaf, steps in steps_by_leaf.items() if all(steps.values()))


@pytest.fixture(
    scope="module", params=CLASSIFIERS, ids=lambda classifier: classifier.name
)
def trained(request, accounts, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    split = index_by_key(
        jobs.train_model(accounts, FEATURES, model_dir, [request.param]), "cuenta"
    )
    explanations = defaultdict(list)
    for row in collect_records(write_explanations(accounts, model_dir, model_dir)):
        explanations[row["cuenta"]].append(row)
    return (
        model_dir,
        split,
        dict(jobs.score_accounts(accounts, model_dir, model_dir).collect()),
        explanations,
    )


def test_contributions_and_paths_reproduce_saved_model_scores(spark, accounts, trained):
    model_dir, split, scores, explanations = trained
    raw_predictions = {}
    first_row = explanations["1"][0]
    for key, rows in explanations.items():
        raw_predictions[key] = total = rows[0]["base_value"] + sum(
            row["contribution"] for row in rows
        )
        score = (
            total
            if first_row["model"] == DecisionTree.name
            else 1 / (1 + math.exp(-total))
        )
        assert score == pytest.approx(scores[key]) and len(rows) == 3
    train_predictions = [
        raw_predictions[key] for key, row in split.items() if row["split"] == "train"
    ]
    assert first_row["base_value"] == pytest.approx(statistics.mean(train_predictions))

    conditions = collect_records(spark.read.parquet(f"{model_dir}/paths.parquet"))
    assert bool(conditions) == (first_row["model"] != Logistic.name)
    for account in collect_records(accounts.limit(200)) if conditions else []:
        assert sum_matching_leaves(account, conditions) == pytest.approx(
            raw_predictions[account["cuenta"]]
        )


def test_review_queue_respects_capacity_and_lists_top_reasons(accounts, trained):
    model_dir, split, scores, explanations = trained
    rows = collect_records(
        export_review_queue(
            accounts, make_reviews(accounts), model_dir, model_dir, capacity_percent=15
        )
    )

    validation_scores = [
        scores[key] for key, row in split.items() if row["split"] == "validation"
    ]
    capacity = 0.15 * len(validation_scores)
    threshold = min(
        cutoff
        for cutoff in validation_scores
        if sum(s >= cutoff for s in validation_scores) <= capacity
    )
    assert {row["threshold"] for row in rows} == {threshold} and len(rows) == len(
        scores
    )
    confirmed = {
        key for key, row in split.items() if row["label"] == 1 and int(key) % 3
    }
    assert {row["cuenta"] for row in rows if row["confirmed"]} == confirmed

    candidates = sorted((-scores[key], key) for key in scores.keys() - confirmed)
    expected = [key for negated_score, key in candidates if -negated_score >= threshold]
    queue = index_by_key([row for row in rows if row["queue_rank"]], "queue_rank")
    assert [queue[rank]["cuenta"] for rank in range(1, len(queue) + 1)] == expected
    for row in queue.values():
        sort_keys = [
            (-round(r["contribution"], 9), r["feature"])
            for r in explanations[row["cuenta"]]
        ]
        reasons = [
            feature
            for negated_contribution, feature in sorted(sort_keys)
            if negated_contribution < 0
        ]
        assert [row[f"reason_{n}"] for n in (1, 2, 3)] == [*reasons, None, None, None][
            :3
        ]
    assert "job" in {row["reason_1"] for row in rows}


def test_constant_model_has_no_threshold_or_reasons(accounts, tmp_path):
    negatives_df = accounts.filter("label = 0 AND int(cuenta) < 100")
    model_dir = str(tmp_path)
    jobs.train_model(negatives_df, FEATURES, model_dir, [Logistic()])
    rows = export_review_queue(
        negatives_df, make_reviews(negatives_df), model_dir, model_dir
    ).collect()
    assert {row[4:] for row in rows} == {(None, False, False, None, None, None, None)}
    for row in write_explanations(negatives_df, model_dir, model_dir).collect():
        assert row.contribution == 0
        assert 1 / (1 + math.exp(-row.base_value)) == pytest.approx(row.risk_score)
