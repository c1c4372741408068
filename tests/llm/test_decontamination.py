"""Test contamination detection against naive greedy string tiling of every document-item pair."""

import random
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm.decontamination import detect_contamination, drop_contaminated
from ledgersift.llm.tiling import greedy_tiles
from ledgersift.sources.tables import small_table
from tests.llm.corpora import (
    create_documents_df,
    edited,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def naive_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "pattern ends"], [*text, "text ends"], []
    pairs = product(enumerate(pattern), enumerate(text))
    starts = [
        (pattern_pos, text_pos) for (pattern_pos, a), (text_pos, b) in pairs if a == b
    ]

    def extend_match(pattern_pos, text_pos):
        length = 0
        while pattern[pattern_pos + length] == text[text_pos + length]:
            length += 1
        return pattern_pos, text_pos, length

    while (
        starts
        and (
            longest := max(
                (extend_match(*start) for start in starts), key=lambda m: m[2]
            )
        )[2]
        >= min_match
    ):
        pattern_pos, text_pos, length = longest
        pattern[pattern_pos : pattern_pos + length] = ["pattern is marked"] * length
        text[text_pos : text_pos + length] = ["text is marked"] * length
        tiles.append(longest)
    return tiles


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_tiles_match_naive_implementation(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == naive_tiles(
        pattern, text, min_match
    )


def compute_expected_contamination(doc_id, text, items):
    """Return a document's expected result row, assuming the items contain no boilerplate."""
    matches = []
    for item_id, item_text in set(items):
        pattern, tokens = (
            re.findall(r"[^\W_]+", (value or "").lower()) for value in (item_text, text)
        )
        lengths = [length for *_, length in naive_tiles(pattern, tokens, 4)]
        if (n_covered := sum(lengths)) and (
            2 * n_covered >= len(pattern) or max(lengths) >= 13
        ):
            matches.append((-n_covered / len(pattern), item_id))
    neg_coverage, item_id = min(matches, default=(0.0, None))
    summary = dict(doc_id=doc_id, contaminated=bool(matches), n_items=len(matches))
    return summary | dict(item_id=item_id, coverage=-neg_coverage)


def test_detects_reordered_edited_and_partial_copies(spark, as_if_large):
    rng = random.Random(7)
    long_item = [f"w{n}" for n in range(40)]
    preamble = "answer the next question in one word".split()
    items = [long_item, long_item, long_item[:30], ["too", "short"], preamble]
    items += [preamble + generate_words(rng, 12, "de") for _ in range(3)]
    item_rows = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    item_rows += [item_rows[0], (20, None), (21, "")]

    chunks = [
        long_item[start : start + 5] + generate_words(rng, 3)
        for start in range(0, 40, 5)
    ]
    texts = [sum(rng.sample(chunks, n), []) for n in range(1, 9)]
    texts += [
        long_item[20:],
        long_item[21:],
        long_item[::-1],
        long_item[30:] * 5,
        [", ".join(long_item).upper()],
    ]
    texts += [edited(rng, long_item, n) for n in range(12)] + [
        items[6],
        preamble,
        items[7][5:16],
    ]
    texts += [["too", "short"], generate_words(rng, 5000) + items[5]]
    texts += [long_item[30:] + long_item[20:30], long_item[30:] + long_item[21:30]]
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(texts, 1), (902, long_item), *make_edge_case_rows()]
        )
    )
    benchmark_df = with_conflicting_columns(small_table(spark, item_rows, ITEMS_SCHEMA))

    expected = [
        compute_expected_contamination(row.doc_id, row.text, item_rows)
        for row in docs_df.collect()
    ]
    assert_same_rows(detect_contamination(docs_df, benchmark_df), expected)
    flagged_ids = {row["doc_id"] for row in expected if row["contaminated"]}
    assert {8, 9, 10, 13, 30, 31, 902} <= flagged_ids and not {
        1,
        11,
        12,
        29,
        32,
    } & flagged_ids

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    expected_clean = [
        {"doc_id": row["doc_id"]} for row in expected if not row["contaminated"]
    ]
    assert_same_rows(clean_df.select("doc_id"), expected_clean)


def test_detects_verbatim_passages_except_boilerplate(spark):
    # The benchmark items and their shared instruction are synthetic.
    long_item = [f"w{n}" for n in range(59)]
    instruction = [f"i{n}" for n in range(15)]
    questions = [
        instruction + [f"q{item}x{n}" for n in range(60)] for item in range(10)
    ]
    # Each seed n-gram in the long item's prefix also occurs in another item, so the coverage
    # check needs none of them.
    overlapping_items = [
        long_item[start : start + 4] + [f"e{start}x{n}" for n in range(9)]
        for start in range(10)
    ]
    item_rows = list(
        enumerate(map(" ".join, [long_item] * 10 + questions + overlapping_items))
    )
    contaminated_texts = [
        long_item[15:44],
        ["before", *long_item[:13], "after"],
        long_item[-13:],
        questions[0][:28],
    ]
    clean_texts = [
        long_item[:12],
        long_item[:12] + ["gap"] + long_item[12:24],
        instruction,
        questions[0][:27],
    ]
    docs_df = create_documents_df(spark, enumerate(contaminated_texts + clean_texts))
    benchmark_df = small_table(spark, item_rows, ITEMS_SCHEMA)

    expected = [(True, 10, 0, n / 59) for n in (29, 13, 13)] + [(True, 1, 10, 28 / 75)]
    expected += [(False, 0, None, 0.0)] * len(clean_texts)
    assert [
        row[1:] for row in sorted(detect_contamination(docs_df, benchmark_df).collect())
    ] == expected
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {4, 5, 6, 7}


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    assert drop_contaminated(
        docs_df, small_table(spark, [], ITEMS_SCHEMA)
    ).count() == len(make_edge_case_rows())
