"""Test HMM token counts against a Python reference, held-out likelihood and normalisation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgersift.llm import queries
from ledgersift.llm.hmm import score_documents, train_markov_model
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_records


def tokens(text):
    return [*split_words(text, lower=True), None]


def compute_unigram_scores(docs, train_docs):
    counts = Counter(token for doc in train_docs for token in tokens(doc["text"]))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(doc_tokens := tokens(doc["text"])),
            "n_known": sum(token in counts for token in doc_tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        }
        for doc in docs
    ]


def test_query_matches_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, small_dir
):
    docs = read_table_rows(small_dir)
    scores_df = queries.markov_scores(spark, small_dir).checkpoint()
    train_docs = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 7 != 2
    ]
    assert_same_rows(
        scores_df.drop("held_out", "train_tokens", "score"),
        compute_unigram_scores(docs, train_docs),
    )
    held_out = scores_df.filter("held_out").collect()
    assert len(held_out) == len(docs) - len(train_docs)
    assert held_out[0].train_tokens == sum(
        len(tokens(doc["text"])) for doc in train_docs
    )
    assert np.mean([row.base_score < row.score < 0 for row in held_out]) > 0.95


def test_scores_edge_case_rows_with_most_words_outside_broadcast_vocabulary(
    spark, as_if_large
):
    train_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    unseen_df = with_conflicting_columns(
        create_documents_df(spark, [(5, "never SEEN before er")])
    )
    model = train_markov_model(train_df, n_states=3, n_iterations=2, head_words=1)
    docs_df = train_df.union(unseen_df)
    scores_df = score_documents(docs_df, model).checkpoint()
    assert len(model.head) < model.n_distinct - 1000
    assert_same_rows(
        scores_df.drop("score"),
        compute_unigram_scores(collect_records(docs_df), collect_records(train_df)),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_training_improves_likelihood_and_learns_word_order(spark):
    rng = random.Random(3)
    docs_df = create_documents_df(
        spark, enumerate(generate_words(rng, 200, lang) for lang in ["en", "fr"] * 40)
    )
    model = train_markov_model(docs_df, n_states=4, n_iterations=6)
    assert model.history == sorted(model.history)
    for matrix in (
        model.chain.initial,
        model.chain.transitions.T,
        model.chain.emissions,
    ):
        assert matrix.sum(axis=0) == pytest.approx(1)

    test_df = create_documents_df(
        spark, enumerate([["th"] * 20 + ["eau"] * 20, ["th", "eau"] * 20, []])
    )
    ordered, interleaved, empty = sorted(score_documents(test_df, model).collect())
    assert ordered.base_score == pytest.approx(interleaved.base_score)
    assert ordered.score > interleaved.score + 10
    assert 10**empty.score == pytest.approx(
        model.chain.initial @ model.chain.emissions[0]
    )

    retrained_model = train_markov_model(
        docs_df.repartition(5), n_states=4, n_iterations=6
    )
    assert retrained_model.chain.emissions == pytest.approx(model.chain.emissions)


def test_model_trained_on_empty_corpus_returns_finite_scores(spark):
    model = train_markov_model(create_documents_df(spark, []), n_iterations=1)
    (row,) = score_documents(create_documents_df(spark, [(1, "a b")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
