"""Test BPE encoding and decoding against the tokenizers library, plus lexicon properties."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersift.llm import queries
from ledgersift.llm.arrays import list_array
from ledgersift.llm.bpe.encoding import decode_documents, encode_documents, encode_texts
from ledgersift.llm.bpe.lexicon import Lexicon, compile_lexicon
from ledgersift.sources.tables import small_table
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic fragments covering edge cases in normalisation, splitting and special-token handling.
FRAGMENTS = [
    *"aZ's 1.\n\x1c\x85\xa0 ́İΣẞǅ½日\0",
    *[
        "'LL",
        "'re",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def merges():
    return queries.read_merges()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def assert_same_ids(merges, library):
    words = pa.array(
        ["a", "ing", "aing", "'s", "1", "日", "<|endoftext|>", "thing", "thinger"]
    )
    lexicon = build_lexicon(
        dict(zip(words.to_pylist(), merges.merge(words).to_pylist()))
    )

    def assert_matches_reference(texts):
        tokens = encode_texts(pa.array(texts, pa.string()), merges, lexicon)
        for text, ids in zip(
            texts, list_array(tokens.codes, tokens.offsets).to_pylist()
        ):
            assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)

    return assert_matches_reference


def build_lexicon(entries):
    words = pa.array(entries, pa.string())
    ids = pa.array(entries.values(), pa.list_(pa.int32()))
    return Lexicon(pa.BufferReader(compile_lexicon(words, ids)))


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_matches_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_encoding_matches_reference_for_low_code_points_and_long_words(assert_same_ids):
    rng = random.Random(0)
    assert_same_ids(
        [
            f"a{chr(code_point)}{chr(code_point)}1{chr(code_point)}!"
            for code_point in range(0x600)
        ]
    )
    assert_same_ids(
        ["".join(generate_words(rng, n)) for n in range(1, 60)]
        + ["a" * n for n in range(80)]
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 2)))
)
def test_lexicon_accepts_exactly_the_compiled_words(entries):
    lookup_words = [*entries, *(word + "a" for word in entries), "a", "b", "ab", "x"]
    is_known, ids = build_lexicon(entries).translate(pa.array(lookup_words))
    assert is_known.tolist() == [word in entries for word in lookup_words]
    assert ids.to_pylist() == [
        entries[word] for word in lookup_words if word in entries
    ]


def test_lexicon_shares_suffix_states():
    stems = {"walk": 1, "talk": 2, "balk": 3}
    suffixes = {"ing": 8, "ed": 9}
    entries = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    # States: start, four for ?alk, two inside "ing", one inside "ed", end-of-word and accept.
    assert build_lexicon(entries).n_states == 10


def test_round_trip_handles_edge_case_rows(spark, merges, library):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    rows = decode_documents(encode_documents(docs_df, merges), merges).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.token_ids, "<u4").tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decoding_skips_null_and_unknown_ids(spark, merges):
    rows = [(None,), (np.array([0, 2**32 - 1, 49408, 1], "<u4").tobytes(),)]
    decoded_df = decode_documents(small_table(spark, rows, "token_ids binary"), merges)
    assert [row.decoded for row in decoded_df.collect()] == ["", '! "']


def test_round_trip_query_matches_reference(spark, small_dir, library):
    def build_expected_row(doc):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }

    expected = list(map(build_expected_row, read_table_rows(small_dir)))
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        queries.read_merges(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
