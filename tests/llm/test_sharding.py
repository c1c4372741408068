"""Tests for shard balance, completeness, contiguous slots and label propagation edge cuts."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from ledgersift.llm import queries
from ledgersift.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records


def assert_valid_sharding(assignments, docs, n_shards):
    texts = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in assignments)
        == expected
    )
    mean_size = sum(row["size"] for row in assignments) / n_shards
    tolerance = max(0.01 * mean_size, *(row["size"] for row in assignments))
    assert all(0 <= row["shard"] < n_shards for row in assignments)
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - mean_size) <= tolerance


def test_document_shards_query_colocates_duplicate_texts(spark, large_dir):
    assignments = collect_records(queries.document_shards(spark, large_dir))
    docs = read_table_rows(large_dir)
    assert_valid_sharding(assignments, docs, 40)
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in assignments}
    shards_by_text = defaultdict(set)
    for doc in docs:
        shards_by_text[doc["text"]].add(shard_by_doc_id[doc["doc_id"]])
    assert max(map(len, shards_by_text.values())) == 1


def test_label_propagation_colocates_linked_documents_regardless_of_partitioning(spark):
    rng = random.Random(5)
    shared_lines = [" ".join(generate_words(rng, 15)) for _ in range(60)]
    rows = [
        (n, f"{shared_lines[n % 60]}\n{' '.join(generate_words(rng, 20))}")
        for n in range(300)
    ]
    rows += [(n, generate_words(rng, 20)) for n in range(300, 600)]
    docs = create_documents_df(spark, rows)

    def count_cut_edges(assignments):
        shard_by_doc_id = {row["doc_id"]: row["shard"] for row in assignments}
        edge_groups = (
            combinations(range(first_id, 300, 60), 2) for first_id in range(60)
        )
        return sum(
            shard_by_doc_id[a] != shard_by_doc_id[b]
            for edges in edge_groups
            for a, b in edges
        )

    assignments = collect_records(assign_shards(docs, 6))
    assert_valid_sharding(assignments, collect_records(docs), 6)
    assert count_cut_edges(assignments) < 0.1 * count_cut_edges(
        collect_records(assign_shards(docs, 6, n_rounds=0))
    )
    assert_same_rows(assign_shards(docs.repartition(5), 6), assignments)


def test_splits_groups_to_balance_shards(spark, as_if_large):
    rng = random.Random(6)
    texts = [" ".join(generate_words(rng, 30))[:100] for _ in range(8)]
    docs = create_documents_df(
        spark, [(n, texts[n % 7]) for n in range(210)] + [(1, texts[7])] * 105
    )
    assert_valid_sharding(
        collect_records(assign_shards(docs, 8, n_rounds=1)), collect_records(docs), 8
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark, tmp_path):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    output_dir = str(tmp_path / "shards")
    assignments_df = assign_shards(docs, 40, n_rounds=1)
    assert_valid_sharding(collect_records(assignments_df), collect_records(docs), 40)

    write_shards(docs, assignments_df, output_dir)
    written_df = spark.read.parquet(output_dir)
    actual_df = written_df.selectExpr(
        "doc_id", "crc32(text) AS text_crc32", "shard", "slot"
    )
    assert_same_rows(actual_df, assignments_df.drop("size"))
