"""Tests for trained models: holdout performance, label leakage and save/load round trips."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from ledgersift.explain.importance import permutation_importance
from ledgersift.explain.jobs import train_and_explain
from ledgersift.features.splits import TEST, TRAIN, filter_split
from ledgersift.functions.dates import month_start
from ledgersift.models import jobs
from ledgersift.models.classifiers import BoostedTrees, DecisionTree, Logistic
from ledgersift.models.inputs import Features
from ledgersift.models.training import RiskModel, TrainingSet
from ledgersift.plans import explain, models
from ledgersift.plans.ledger import Ledger
from ledgersift.schema import NUMERIC_COLUMNS
from ledgersift.sources.tables import small_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    pairwise_auc,
    collect_records,
    satisfies,
    settings,
    run_reference_sql,
)

CLASSIFIERS = [Logistic(), DecisionTree(), BoostedTrees(n_trees=5)]
SYNTHETIC_FEATURES = Features(["signal", "noise", "unknown"])


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic accounts that are mostly positive where ``signal`` is high or null."""
    signal = F.when(F.col("id") % 10 > 0, F.round(F.rand(100) * 100, 2))
    df = spark.range(30_000, numPartitions=4).select(
        F.col("id").cast("string").alias("cuenta"),
        F.when(F.col("id") < 24_000, TRAIN).otherwise(TEST).alias("split"),
        signal.alias("signal"),
        F.randn(200).alias("noise"),
        F.lit(None).cast("double").alias("unknown"),
    )
    positive_prob = F.when(
        F.coalesce(F.col("signal") > 80, F.lit(True)), 0.7
    ).otherwise(0.03)
    return df.withColumn(
        "label", (F.rand(300) < positive_prob).cast("int")
    ).checkpoint()


def get_labelled_rows(rows, split):
    return [row for row in rows if row["split"] == split and row["label"] is not None]


@pytest.mark.parametrize(
    ("query", "folder", "least_auc"),
    [
        (models.logistic_regression_scores, "small_dir", 0.65),
        (models.logistic_regression_scores, "large_dir", 0.65),
        (models.decision_tree_scores, "small_dir", 0.6),
        (models.decision_tree_scores, "large_dir", 0.75),
        (models.gradient_boosting_scores, "small_dir", 0.7),
        (models.gradient_boosting_scores, "large_dir", 0.83),
    ],
)
def test_holdout_auc_meets_minimum(spark, request, query, folder, least_auc):
    folder = request.getfixturevalue(folder)
    rows = collect_records(query(spark, folder))
    assert all(0 <= row["risk_score"] <= 1 for row in rows)
    assert pairwise_auc(get_labelled_rows(rows, TEST)) >= least_auc
    assert {row["cuenta"]: (row["label"], row["split"]) for row in rows} == {
        row["cuenta"]: (row["label"], row["split"])
        for row in run_reference_sql("time_split", folder)
    }


def test_train_and_score_accounts_end_to_end(spark, large_dir, tmp_path):
    rows = collect_records(
        models.train_and_score_accounts(spark, large_dir, str(tmp_path))
    )
    assert all((row["label"] is None) == (row["split"] is None) for row in rows)
    assert all(0 <= row["risk_score"] <= 1 for row in rows)

    # The stored metrics come from the model before saving, and the scores from the reloaded one.
    (metrics,) = collect_records(spark.read.parquet(f"{tmp_path}/test_metrics.parquet"))
    flagged_labels = [
        row["label"]
        for row in get_labelled_rows(rows, TEST)
        if row["risk_score"] >= 0.5
    ]
    assert metrics["roc_auc"] == pytest.approx(
        pairwise_auc(get_labelled_rows(rows, TEST))
    )
    assert metrics["precision"] == pytest.approx(statistics.mean(flagged_labels))
    assert (
        metrics["roc_auc"] >= 0.75
        and 0 < metrics["recall"] <= 1
        and 0 < metrics["pr_auc"] <= 1
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier.name
)
def test_scores_depend_only_on_train_split_and_match_after_reload(
    planted, tmp_path, classifier
):
    _, model = jobs.fit_on_train_split(
        planted, SYNTHETIC_FEATURES, classifier, str(tmp_path / "a")
    )
    label = F.when(F.col("split") == TRAIN, F.col("label")).when(F.col("noise") > 0, 1)
    relabelled_df = planted.withColumn("label", label).repartition(7)
    jobs.fit_on_train_split(
        relabelled_df, SYNTHETIC_FEATURES, classifier, str(tmp_path / "b")
    )

    test_df = filter_split(planted, TEST)
    assert_same_rows(
        RiskModel.load(f"{tmp_path}/b/model").score(test_df), model.score(test_df)
    )


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier.name
)
def test_single_class_training_gives_constant_score(planted, classifier):
    model = TrainingSet(planted.filter("label = 0"), SYNTHETIC_FEATURES).fit(classifier)
    ((score,),) = model.score(planted).select("risk_score").distinct().collect()
    assert 0 <= score < 0.01


def test_categorical_features_accept_arbitrary_strings(spark):
    # A synthetic value that would break a SQL expression if interpolated without escaping.
    unsafe_value = "O'HARA\\ __THIS__ ${x} ñ"
    rows = [(str(n), n % 2, unsafe_value if n % 2 else "plain") for n in range(60)]
    rows += [("unseen", None, "new"), ("blank", None, None)]
    accounts = small_table(spark, rows, "cuenta string, label int, job string")
    model = TrainingSet(accounts, Features([], ["job"])).fit(Logistic())
    scores = {row.cuenta: row.risk_score for row in model.score(accounts).collect()}
    assert scores["0"] < scores["unseen"] == scores["blank"] < scores["1"]


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS, ids=lambda classifier: classifier.name
)
def test_rare_category_is_learned_and_preserved_after_reload(
    spark, tmp_path, classifier
):
    accounts = spark.range(199 * 60 + 49).selectExpr(
        "string(id) AS cuenta",
        "IF(id < 49, 'rare', string(id % 199)) AS job",
        "int(id < 49 OR pmod(xxhash64(id), 20) = 0) AS label",
    )
    model = TrainingSet(accounts, Features([], ["job"])).fit(classifier)
    model.save(str(tmp_path / "model"))
    categories = accounts.select("job").distinct()
    scores = dict(model.score(categories).collect())
    assert (
        dict(RiskModel.load(str(tmp_path / "model")).score(categories).collect())
        == scores
    )
    assert len(scores) == 200 and scores["rare"] == max(scores.values())
    assert scores["rare"] > 3 * statistics.median(scores.values())


def test_unique_category_values_do_not_leak_labels(planted):
    accounts = planted.filter("int(cuenta) < 2000").withColumn("name", F.col("cuenta"))
    model = TrainingSet(accounts, Features([], ["name"])).fit(DecisionTree())
    assert model.score(accounts).select("risk_score").distinct().count() == 1


@pytest.mark.parametrize(
    "classifier", CLASSIFIERS[1:], ids=lambda classifier: classifier.name
)
def test_tree_models_are_independent_of_parallelism(spark, monkeypatch, classifier):
    accounts = spark.range(80_000).selectExpr(
        "string(id) AS cuenta",
        "pmod(xxhash64(id), 100000) / 1000 AS signal",
        "int(pmod(hash(id), 200) < signal) AS label",
    )
    scores = []
    for n_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_cores)}):
            model = TrainingSet(
                accounts.repartition(n_cores), Features(["signal"])
            ).fit(classifier)
        scores.append(collect_records(model.score(accounts.limit(2000))))
    assert_same_rows(*scores)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_logistic_coefficients_match_newton_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    feature_names = models.AUDITED_FEATURES
    master = index_by_key(run_reference_sql("master_dataset", folder), "cuenta")
    train = get_labelled_rows(run_reference_sql("time_split", folder), TRAIN)
    x = np.array(
        [[master[row["cuenta"]][name] for name in feature_names] for row in train],
        float,
    )
    x = np.sign(x) * np.log1p(np.abs(x))
    x = np.nan_to_num((x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0))
    x = np.column_stack([x, np.ones(len(x))])
    y = np.array([row["label"] for row in train])

    ridge = np.diag([0.01] * 9 + [0.0])
    beta = np.zeros(10)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (p * (1 - p)) @ x / len(y) + ridge
        beta -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ beta)

    fitted = index_by_key(models.logistic_regression_fit(spark, folder), "term")
    coefficients = [
        fitted[term]["coefficient"] for term in [*feature_names, "intercept"]
    ]
    assert coefficients == pytest.approx(beta, abs=3e-4)
    assert {row["n_train"] for row in fitted.values()} == {len(train)}


def test_accounts_match_their_leaf_rule_and_score(spark, large_dir, tmp_path):
    accounts = Ledger(spark, large_dir).split_by_time(NUMERIC_COLUMNS)
    scored_df = jobs.score_with_rules(
        accounts, NUMERIC_COLUMNS, DecisionTree(), str(tmp_path)
    )
    rows_by_leaf = defaultdict(list)
    for row in collect_records(
        RiskModel.load(f"{tmp_path}/model").score(scored_df, "reloaded")
    ):
        assert satisfies(row, row["rule"]) and row["rule"].count(" AND ") < 5
        assert row["risk_score"] == row["reloaded"]
        rows_by_leaf[row["leaf"], row["rule"], row["risk_score"]].append(row)

    assert len({leaf for leaf, _, _ in rows_by_leaf}) == len(rows_by_leaf) > 8
    for (_, _, score), rows in rows_by_leaf.items():
        labels = [row["label"] for row in get_labelled_rows(rows, TRAIN)]
        assert len(labels) >= 10 and score == pytest.approx(statistics.mean(labels))


def test_decision_tree_splits_on_missing_values(planted, tmp_path):
    classifier = DecisionTree(max_depth=2)
    scored_df = jobs.score_with_rules(
        planted, SYNTHETIC_FEATURES.numeric, classifier, str(tmp_path)
    )
    (leaf,) = (
        scored_df.filter("signal IS NULL")
        .select("rule", "risk_score")
        .distinct()
        .collect()
    )
    assert "(signal is null)" in leaf.rule and leaf.risk_score == pytest.approx(
        0.7, abs=0.05
    )


@pytest.mark.parametrize("classes", [[0, 1], [0]])
def test_feature_contributions_reconstruct_risk_score(
    spark, planted, tmp_path, classes
):
    accounts = planted.filter(F.col("label").isin(classes))
    explanations = train_and_explain(
        accounts, SYNTHETIC_FEATURES.numeric, BoostedTrees(n_trees=6), str(tmp_path)
    )
    assert explanations.count() == 3 * accounts.count()
    assert explanations.filter("feature = 'unknown' AND contribution != 0").isEmpty()
    margins = explanations.groupBy("cuenta", "base_value", "risk_score").sum(
        "contribution"
    )
    for _, base_value, score, total_contribution in margins.collect():
        assert 1 / (1 + math.exp(-base_value - total_contribution)) == pytest.approx(
            score, abs=1e-9
        )

    trees = collect_records(spark.read.parquet(f"{tmp_path}/trees.parquet"))
    root_covers = {
        node["cover"] for tree in trees for node in tree["nodes"] if node["node"] == 0
    }
    assert root_covers == {filter_split(accounts, TRAIN).count()}
    assert spark.read.parquet(f"{tmp_path}/importance.parquet").count() == 3


def test_explained_model_matches_scoring_model(spark, small_dir):
    explained_df = explain.explain_trained_model(spark, small_dir).select(
        "cuenta", "risk_score"
    )
    scored_df = models.gradient_boosting_scores(spark, small_dir).select(
        "cuenta", "risk_score"
    )
    assert_same_rows(explained_df.distinct(), scored_df)


def test_permutation_importance_ranks_signal_feature_first(planted):
    model = TrainingSet(filter_split(planted, TRAIN), SYNTHETIC_FEATURES).fit(
        BoostedTrees(n_trees=5)
    )
    test_df = filter_split(planted, TEST)
    result = index_by_key(
        permutation_importance(test_df, model, SYNTHETIC_FEATURES.numeric), "feature"
    )
    signal = result["signal"]
    assert signal["baseline_auc"] == pytest.approx(
        pairwise_auc(collect_records(model.score(test_df)))
    )
    assert signal["shuffled_auc"] == pytest.approx(0.5, abs=0.03)
    assert (signal["importance_rank"], signal["n_accounts"]) == (1, 6000)
    assert abs(result["noise"]["importance"]) < 0.01
    assert result["unknown"]["importance"] == pytest.approx(0, abs=1e-12)


def test_cross_validation(spark, small_dir, tmp_path):
    rows = collect_records(models.compare_models(spark, small_dir, str(tmp_path)))
    folds = collect_records(spark.read.parquet(f"{tmp_path}/folds.parquet"))
    (best,) = [row for row in rows if row["is_best"]]
    assert len(rows) == 6 and all(
        0.6 < row["mean_auc"] <= best["mean_auc"] for row in rows
    )
    assert best["mean_auc"] > 0.8
    assert {(row["n_accounts"], row["n_positive"]) for row in rows} == {
        (len(folds), sum(row["label"] for row in folds))
    }
    aucs_by_candidate = defaultdict(list)
    for row in spark.read.parquet(f"{tmp_path}/fold_metrics.parquet").collect():
        aucs_by_candidate[row.candidate].append(row.roc_auc)
    auc_stddevs = sorted(map(statistics.stdev, aucs_by_candidate.values()))
    assert sorted(row["sd_auc"] for row in rows) == pytest.approx(auc_stddevs)


def test_backtest_auc_meets_minimum(spark, large_dir):
    rows = models.walk_forward_backtest(spark, large_dir).sort("quarter").collect()
    assert rows[0].auc_frozen == pytest.approx(rows[0].auc_retrained)
    assert all(min(row.auc_frozen, row.auc_retrained) >= 0.68 for row in rows)


def test_backtest_training_data_is_point_in_time_correct(spark, awkward_dir):
    early_life = run_reference_sql("early_life_features", awkward_dir)
    start_dates = {row["cuenta"]: row["start_date"] for row in early_life}
    reviews_df = spark.read.parquet(f"{awkward_dir}/account_labels.parquet").dropna(
        subset=["is_mule"]
    )
    reviews = [
        review for review in reviews_df.collect() if review.cuenta in start_dates
    ]
    rows = models.walk_forward_backtest(spark, awkward_dir).collect()
    assert len(rows) == 4
    for row in rows:
        cutoff = row.quarter
        labelled_keys = {
            r.cuenta for r in reviews if (r.decided_on or date.max) < cutoff
        }
        assert row.n_train == sum(
            start_dates[key] + timedelta(29) < cutoff for key in labelled_keys
        )
        holdout = [
            r
            for r in reviews
            if cutoff <= start_dates[r.cuenta] < month_start(cutoff, 3)
        ]
        assert row.n_test == len({r.cuenta for r in holdout})
        assert row.n_positive == len({r.cuenta for r in holdout if r.is_mule})


def test_positive_class_weight_matches_oversampling(spark):
    train_df = spark.range(300).select(
        F.expr("int(id % 7 + id % 5 > 7) AS label"),
        array_to_vector(F.expr("array(double(id % 7))")).alias("features"),
    )
    positives = train_df.filter("label = 1")

    def fit_coefficients(df, weight):
        model = Logistic(tolerance=1e-8, positive_weight=weight).fit(df)
        return [model.intercept, model.coefficients[0]]

    oversampled_coefficients = fit_coefficients(
        train_df.union(positives).union(positives), 1
    )
    assert fit_coefficients(train_df, 3) == pytest.approx(
        oversampled_coefficients, abs=1e-3
    )
