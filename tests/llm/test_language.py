"""Test language identification on held-out documents and per word in code-switched text."""

import random

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import index_by_key


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_words(rng, 50, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40, 1)
    ]
    return with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_held_out_accuracy(spark, small_dir):
    predictions = index_by_key(queries.document_languages(spark, small_dir), "doc_id")
    held_out = [
        doc
        for doc in read_table_rows(small_dir)
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert 0.25 < len(held_out) / len(predictions) < 0.42
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_detects_code_switch_boundaries(spark, model):
    rng = random.Random(2)
    words = (
        generate_words(rng, 40, "fr")
        + generate_words(rng, 6, "de")
        + generate_words(rng, 14, "en")
    )
    (row,) = identify_languages(
        create_documents_df(spark, [(1, words, "en")]), model
    ).collect()
    assert row.lang_spans == [("fr", 0, 40), ("de", 40, 46), ("en", 46, 60)]
    assert row.lang_pred == "fr" and 0.65 < row.score < 0.8
    assert (model.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    rows = identify_languages(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0, [])
    german_df = filter_by_language(docs_df, model, wanted=["de"])
    assert german_df.columns == docs_df.columns and [
        row.doc_id for row in german_df.collect()
    ] == [902]


def test_model_is_independent_of_partitioning(labelled, model):
    assert (
        train_language_model(labelled.repartition(7)).weights == model.weights
    ).all()


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_text(spark):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "123")])
    model = train_language_model(docs_df)
    assert {row.lang_pred for row in identify_languages(docs_df, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_by_language(docs_df, model).collect()] == [1]
