"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from ledgersift.llm import queries, statements
from ledgersift.llm.linking import spanning_links
from ledgersift.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    sketch_documents,
)
from tests.llm.corpora import (
    create_documents_df,
    edited,
    make_edge_case_rows,
    generate_words,
    find_connected_components,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text):
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def deduplicate_brute_force(docs_df, min_percent):
    shingle_sets = [(row.doc_id, shingles(row.text)) for row in docs_df.collect()]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if None not in (left_id, right_id) and (n_common := len(left & right))
        if 100 * n_common >= min_percent * (len(left) + len(right) - n_common)
    ]
    components = find_connected_components(dict(shingle_sets), edges)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": components[doc_id],
            "kept": components[doc_id] == doc_id,
        }
        for doc_id, doc_shingles in shingle_sets
    ]


def make_near_duplicate_rows():
    """Generate a near-threshold cluster, a transitive chain, exact duplicates and short texts."""
    rng = random.Random(1)
    base_words = generate_words(rng, 150)
    chain_words = generate_words(rng, 400)
    long_doc = generate_words(rng, 104)
    texts = [edited(rng, base_words, rng.randrange(5)) for _ in range(120)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [long_doc, long_doc[:89], long_doc[16:], "A b", "a\tB", "a b c", "É", "é"]
    texts += [generate_words(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize(
    "minhash",
    [MinHashConfig(85), MinHashConfig(80, block_signatures=16, block_shingles=2000)],
    ids=repr,
)
def test_components_match_brute_force(spark, minhash):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_near_duplicate_rows() + make_edge_case_rows())
    )
    assert_same_rows(
        find_near_duplicates(docs_df, minhash),
        deduplicate_brute_force(docs_df, minhash.min_percent),
    )


def test_prunes_candidates_that_share_only_a_template(spark, monkeypatch):
    template = [f"t{n}" for n in range(84)]
    compared_ids = set()
    rows = [(n, template + [f"p{n}w{i}" for i in range(15)]) for n in range(10, 310)]
    # These two have 80 of 100 shingles in common, which is exactly the threshold.
    rows += [(n, template + [f"p{n}w{i}" for i in range(10)]) for n in (1, 2)]
    rows += [rows[-1], (2, template + [f"other{i}" for i in range(30)])]

    def spy_spanning_links(members_df, *args):
        compared_ids.update(row.id for row in members_df.select("id").collect())
        return spanning_links(members_df, *args)

    monkeypatch.setattr("ledgersift.llm.minhash.spanning_links", spy_spanning_links)
    docs_df = create_documents_df(spark, rows)
    assert_same_rows(
        find_near_duplicates(docs_df, MinHashConfig(block_signatures=8)),
        deduplicate_brute_force(docs_df, 80),
    )
    assert {1, 2} <= compared_ids and len(compared_ids) < 30


def test_components_match_brute_force_with_broadcast_disabled(spark, as_if_large):
    docs_df = create_documents_df(spark, make_near_duplicate_rows()[:40])
    assert_same_rows(
        find_near_duplicates(docs_df), deduplicate_brute_force(docs_df, 80)
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(statements.NEAR_DUPLICATE_COMPONENTS_SQL, small_dir)
    assert_same_rows(queries.minhash_duplicates(spark, small_dir), expected)


@pytest.mark.parametrize("n_bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_random_collisions(spark, n_bits):
    rng = random.Random(2)
    minhash = MinHashConfig(n_bits=n_bits)
    base_docs = [generate_words(rng, 100) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in base_docs + list(map(edited, [rng] * 60, base_docs, range(60)))
    ]
    sketches_df = sketch_documents(
        create_documents_df(spark, enumerate(texts)), minhash
    ).orderBy("doc_id")
    signatures = sketches_df.toArrow()["signature"].combine_chunks()
    assert len(signatures[0].as_py()) == 256 * n_bits // 8

    bit_planes = minhash.bit_planes(signatures)
    shingle_sets = list(map(shingles, texts))
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets[:60], shingle_sets[60:])
    ]
    errors = minhash.estimate(bit_planes[:60], bit_planes[60:]) - exact_jaccard
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.2


def test_keeps_one_row_per_duplicate_group(spark):
    words = generate_words(random.Random(3), 80)
    rows = [(7, words), (5, [*words, "more"]), (7, words), *make_edge_case_rows()]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [5, -3, -2, -1, 0, None, None, 901, 902, 902, 903, 904, 905, 2**62]
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
