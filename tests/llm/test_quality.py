"""Tests for co-training: held-out accuracy and pseudo-label exchange between views."""

import random

import numpy as np
import pytest

from ledgersift.llm.quality.cotraining import CoTrainingConfig, classify_documents
from ledgersift.llm.queries import read_corpus_table
from ledgersift.sources.tables import small_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, collect_records

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_and_calibration(spark, large_dir):
    docs = read_corpus_table(spark, large_dir)
    labels = read_corpus_table(spark, large_dir, "labels")
    scores = classify_documents(
        docs, labels.filter("doc_id % 2 = 0"), ["quality", "toxic"]
    )
    scores = index_by_key(scores, "doc_id")
    held_out = [
        row for row in read_table_rows(large_dir, "labels") if row["doc_id"] % 2
    ]
    # Low-quality documents may be labeled toxic with no toxic words left, and are dropped anyway.
    high_quality_rows = [row for row in held_out if row["quality"]]
    for target, rows in (("quality", held_out), ("toxic", high_quality_rows)):
        y_true = np.array([row[target] for row in rows])
        y_score = np.array([scores[row["doc_id"]][f"{target}_score"] for row in rows])
        for label in (0, 1):
            assert np.mean((y_score[y_true == label] > 0.5) == label) > 0.95
        assert y_score.mean() == pytest.approx(y_true.mean(), abs=0.01)


def test_views_learn_from_exchanged_pseudo_labels(spark):
    rng, rows = random.Random(0), []
    # Labels cover only the first vocabulary and the first source of each class.
    variants = [(0, 0)] * 400 + [(0, 1), (0, 1), (1, 0), (1, 0)] * 100 + [(1, 1)] * 40
    for doc_id, (vocab_id, source_id) in enumerate(variants):
        text = " ".join(f"w{doc_id % 2}{vocab_id}{n}" for n in rng.sample(range(9), 6))
        rows.append((doc_id, text, f"site{doc_id % 2}{source_id}"))
    docs = small_table(spark, rows, "doc_id long, text string, source string")
    labels = small_table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )

    def score_documents(docs, n_rounds):
        config = CoTrainingConfig(n_rounds=n_rounds)
        return collect_records(
            classify_documents(docs, labels, metadata=["source"], settings=config)
        )

    def max_unseen_error(rows):
        unseen_rows = [row for row in rows if row["doc_id"] >= 800]
        return max(abs(row["quality_score"] - row["doc_id"] % 2) for row in unseen_rows)

    cotrained_scores = score_documents(docs, 1)
    assert (
        max_unseen_error(cotrained_scores) < 0.05
        and max_unseen_error(score_documents(docs, 0)) > 0.4
    )
    assert_same_rows(score_documents(docs.repartition(5), 1), cotrained_scores)


def test_uninformative_labels_give_neutral_scores_on_edge_case_rows(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    labels = small_table(
        spark, [(901, 1), (901, 0), (902, None), (None, 1), (77, 1)], LABELS_SCHEMA
    )
    rows = classify_documents(
        docs, labels, settings=CoTrainingConfig(n_rounds=1)
    ).collect()
    assert [row[1:] for row in rows] == [(0.5, 0.5, 0.5)] * len(make_edge_case_rows())


def test_handles_single_class_labels(spark):
    labels = small_table(
        spark, [(doc_id, 1) for doc_id, *_ in make_edge_case_rows()], LABELS_SCHEMA
    )
    rows = classify_documents(
        create_documents_df(spark, make_edge_case_rows()), labels
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0.5 < row.quality_score < 1 for row in rows
    )
