"""Test the corpus pipeline end to end and each query on empty tables. All data is synthetic."""

import random
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from ledgersift.llm import queries
from tests.llm.corpora import (
    create_documents_df,
    edited,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import run_selected_queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.minhash_duplicates,
        queries.bpe_round_trip,
        queries.document_languages,
        queries.markov_scores,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.repeated_passages,
        queries.document_shards,
        queries.duplicate_embeddings,
        corpus_pipeline.run,
    )
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng, data_dir = random.Random(8), str(tmp_path)
    rows = [
        (n, generate_words(rng, 200, lang), lang)
        for n, lang in enumerate(["en", "de", "fr"] * 10, 1)
    ]
    benchmark_words = generate_words(rng, 30)
    rows += [
        (31, edited(rng, rows[0][1], 2), "en"),
        (
            32,
            benchmark_words[15:] + generate_words(rng, 50) + benchmark_words[:15],
            "en",
        ),
        (33, [*generate_words(rng, 50), "ann@mail.example.org"], None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_documents_df(spark, [(1, benchmark_words)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")

    encoded_rows = corpus_pipeline.run(spark, data_dir, data_dir).collect()
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    id_counts = [
        Counter(row.doc_id for row in df.collect()) for df in (docs, *stage_dfs)
    ]
    dropped_ids = [before - after for before, after in pairwise(id_counts)]
    assert dropped_ids == list(
        map(Counter, [[-3, -2, -1, 0, None], [31, 901], [32], [], []])
    )
    assert [row.doc_id for row in encoded_rows if "[" in row.text] == [33]
    assert all(len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded_rows)


@pytest.fixture(scope="module")
def on_no_rows(spark, request, small_dir, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"), small_dir)
    return run_selected_queries(spark, request, QUERIES, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(on_no_rows, name):
    assert on_no_rows[name].result() == []
