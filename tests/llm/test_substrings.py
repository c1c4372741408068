"""Test substring deduplication and the FM-index against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import queries, statements
from ledgersift.llm.arrays import lengths_to_offsets
from ledgersift.llm.fm_index import FmIndex, WaveletTree
from ledgersift.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from tests.llm.corpora import (
    create_documents_df,
    edited,
    make_edge_case_rows,
    generate_words,
    run_duckdb_query,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

NUMBERED_SEQUENCES = st.lists(
    st.tuples(st.text("abc", max_size=14), st.integers(0, 4)), min_size=1, max_size=6
)


def encode_sequences(sequences):
    texts, ids = zip(*sequences)
    codes = np.array([ord(char) - ord("a") for char in "".join(texts)], np.int64)
    return codes, lengths_to_offsets(list(map(len, texts))), np.array(ids)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=100), st.data())
def test_wavelet_tree_rank_and_range_minimum(values, data):
    tree = WaveletTree(np.array(values))
    start = data.draw(st.integers(0, len(values) - 1))
    end = data.draw(st.integers(start + 1, len(values)))
    assert tree.minimum(np.array([[start], [end]])) == min(values[start:end])
    ranks = tree.rank(np.array(values), np.full(len(values), end))
    assert ranks.tolist() == [values[:end].count(value) for value in values]


@settings(deadline=None, max_examples=200)
@given(NUMBERED_SEQUENCES, NUMBERED_SEQUENCES)
def test_matching_statistics(indexed, streamed):
    def longest_match_length(suffix, id_limit):
        earlier_texts = ["", *(text for text, doc_id in indexed if doc_id < id_limit)]
        return max(
            n
            for n in range(len(suffix) + 1)
            if any(suffix[:n] in text for text in earlier_texts)
        )

    expected = [
        longest_match_length(text[i:], id_limit)
        for text, id_limit in streamed
        for i in range(len(text))
    ]
    assert (
        FmIndex(*encode_sequences(indexed), 3)
        .matching_statistics(*encode_sequences(streamed))
        .tolist()
        == expected
    )


def find_repeats_brute_force(docs, window_size):
    rows = [(row.doc_id, split_words(row.text)) for row in docs.collect()]
    min_doc_ids = {}
    results = []

    def get_windows(doc_id, words):
        n_windows = 0 if doc_id is None else len(words) - window_size + 1
        return [tuple(words[i : i + window_size]) for i in range(n_windows)]

    for doc_id, words in rows:
        for window in get_windows(doc_id, words):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, words in rows:
        starts = [
            i
            for i, window in enumerate(get_windows(doc_id, words))
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append(
            dict(
                doc_id=doc_id,
                n_words=len(words),
                n_removed=len(removed_positions),
                text=text,
            )
        )
    return results


def make_repetitive_rows():
    rng = random.Random(4)
    base = generate_words(rng, 700)
    line = generate_words(rng, 14)
    texts = [edited(rng, base, rng.randrange(12)) for _ in range(25)]
    texts += [
        generate_words(rng, 9)
        + line[: rng.choice([12, 13, 14])]
        + generate_words(rng, 3)
        for _ in range(60)
    ]
    texts += [rng.choices(["a", "bb"], k=150) for _ in range(20)]
    texts += [["er"] * 3000, ["er"] * 13, line * 2, [word.upper() for word in line]]
    rng.shuffle(texts)
    return [
        *enumerate(texts, 1),
        (None, base),
        (500, line),
        (500, base[:50]),
        (500, line),
    ]


@pytest.mark.parametrize(
    "repeats",
    [SubstringDedupConfig(), SubstringDedupConfig(13, 4), SubstringDedupConfig(5, 16)],
    ids=repr,
)
def test_substring_deduplication_matches_brute_force(spark, as_if_large, repeats):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_repetitive_rows() + make_edge_case_rows())
    )
    assert_same_rows(
        remove_duplicate_substrings(docs, repeats),
        find_repeats_brute_force(docs, repeats.window_words),
    )


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    expected = run_duckdb_query(statements.REPEATED_WORDS_SQL, small_dir)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
