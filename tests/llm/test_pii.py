"""Tests for PII detection: regex patterns, network loss and gradients, and held-out accuracy.

All addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import queries
from ledgersift.llm.pii.detection import (
    CORE_CHARS,
    find_personal_data,
    redact_personal_data,
    predict_spans,
)
from ledgersift.llm.pii.examples import generate_training_examples
from ledgersift.llm.pii.network import Tagger
from ledgersift.llm.pii.patterns import find_pattern_spans
from ledgersift.llm.pii.training import train_tagger_on_corpus
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    rows = [
        (n, generate_words(rng, 60, lang))
        for n, lang in enumerate(["en", "de", "fr"] * 50, 1)
    ]
    return train_tagger_on_corpus(
        with_conflicting_columns(
            create_documents_df(spark, rows + make_edge_case_rows())
        )
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é\U0001f600 a.b@c.org. x@y", [("email", 3, 12)]),
        ("1.2.3.255 1.2.3.256 0001.2.3.4", [("ip", 0, 9), ("ip", 20, 30)]),
        ("999.1.2.3.4", []),
        ("4111 1111-1111 1111, 4111111111111112", [("card", 0, 19)]),
        ("7 4111111111111111", []),
        ("+1 (555) 010-0199. +12345678", [("phone", 0, 17)]),
        ("+10.20.30.140", [("ip", 1, 13), ("phone", 0, 13)]),
    ],
)
def test_find_pattern_spans(text, expected):
    assert find_pattern_spans(pa.array([text])) == [expected]


@settings(deadline=None, max_examples=300)
@given(st.text("a1.@_ ", max_size=30))
def test_email_spans_match_reference_regex(text):
    reference_matches = re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text
    )
    (spans,) = find_pattern_spans(pa.array([text]))
    assert [span[1:] for span in spans if span.kind == "email"] == [
        m.span() for m in reference_matches
    ]


def test_patterns_avoid_excessive_backtracking_on_long_tokens():
    text = "9" * 300_000 + ".1.1.1 a@b.cd"
    assert find_pattern_spans(pa.array([text])) == [[("email", 300_007, 300_013)]]


def make_small_network():
    rng = np.random.default_rng(0)
    params = (rng.normal(0, 0.5, param.shape) for param in Tagger.initial(2, 3, rng))
    return Tagger(*params), rng.integers(128, size=(5, 2)), rng.integers(3, size=(5, 2))


def test_loss_and_best_path_match_brute_force():
    network, symbols, tags = make_small_network()
    scores, expected_loss = network.scores(symbols), 0
    for window in range(2):
        path_scores = {
            path: scores[range(5), path, window].sum()
            + sum(network.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=5)
        }
        assert tuple(network.best_tags(scores)[:, window]) == max(
            path_scores, key=path_scores.get
        )
        expected_loss += (
            np.logaddexp.reduce(list(path_scores.values()))
            - path_scores[tuple(tags[:, window])]
        )
    assert network.loss_and_gradient(symbols, tags)[0] == pytest.approx(expected_loss)


def test_gradient_matches_finite_differences():
    network, symbols, tags = make_small_network()
    loss, gradient = network.loss_and_gradient(symbols, tags)
    for weights, analytic_grad in zip(network, gradient):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_grad = (network.loss_and_gradient(symbols, tags)[0] - loss) / 1e-7
            weights[index] -= 1e-7
            assert analytic_grad[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_held_out_exact_match_accuracy(tagger):
    rng = random.Random(2)
    examples = generate_training_examples(
        [" ".join(generate_words(rng, 30)) for _ in range(50)], 1000, seed=9
    )
    predictions = predict_spans(tagger, pa.array([text for text, _ in examples]))
    for has_pii, min_accuracy in ((True, 0.95), (False, 0.99)):
        pairs = [
            pair for pair in zip(predictions, examples) if bool(pair[1][1]) == has_pii
        ]
        assert (
            np.mean([spans == expected for spans, (_, expected) in pairs])
            >= min_accuracy
        )


def test_spans_are_not_split_at_window_boundaries(tagger):
    phone = "(555) 010-0199"
    starts = range(CORE_CHARS - 40, CORE_CHARS + 25)
    texts = [("thing " * 60)[-start:] + phone + " ther" * 80 for start in starts]
    expected = [[("phone", start, start + len(phone))] for start in starts]
    assert predict_spans(tagger, pa.array(texts)) == expected


def test_redacts_end_of_long_text_and_preserves_edge_case_rows(spark, tagger):
    clean_text = " ".join(generate_words(random.Random(3), 30_000))
    pii_text = f"{clean_text} ann@mail.example.org or +10.20.30.140 or (555) 010-0199"
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, pii_text), *make_edge_case_rows()])
    )
    span_counts = [len(row.spans) for row in find_personal_data(docs, tagger).collect()]
    assert sorted(span_counts) == [0] * len(make_edge_case_rows()) + [4]

    redacted_df = redact_personal_data(docs, tagger)
    assert redacted_df.columns == docs.columns
    expected = [
        f"{clean_text} [EMAIL] or [PHONE] or [PHONE]",
        *(text for _, text, _ in make_edge_case_rows()),
    ]
    assert sorted((row.text for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_personal_data_query_reports_tagger_and_pattern_spans(
    spark, small_dir, tmp_path
):
    text = "call (555) 010-0199 or +1 (555) 010-0123 from 10.0.0.1"
    data_dir = write_corpus(
        tmp_path, small_dir, documents=[{"doc_id": 1, "text": text}]
    )
    digest = hashlib.sha256(b"ip:46:54,phone:23:40").hexdigest()
    expected = (1, 0, 1, 0, 1, digest, "ip:46:54,phone:5:19,phone:23:40")
    assert queries.personal_data(spark, data_dir).collect() == [expected]
