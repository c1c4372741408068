"""Test embedding duplicate detection against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from ledgersift.llm.neighbours import NNDescentConfig, find_embedding_duplicates
from ledgersift.sources.tables import small_table
from tests.llm.corpora import find_connected_components, with_conflicting_columns
from tests.support import index_by_key

SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return small_table(spark, rows, SCHEMA).repartition(3)


def cluster_brute_force(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency.sum(axis=1), find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )


def test_finds_duplicate_pairs_clusters_and_chains(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1500, 32))
    clusters = [
        base_vectors[n] + rng.normal(0, spread, (150, 32))
        for n, spread in enumerate([0, 0.05, 0.2])
    ]
    angles = np.linspace(0, 3, 12)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    near_duplicates = base_vectors[100:400] + rng.normal(0, 0.37, (300, 32))
    vectors = rng.permutation(
        np.concatenate(
            [base_vectors, *clusters, near_duplicates, chain, base_vectors[[5] * 20]]
        )
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    embeddings_df = table(spark, vectors, labels)
    actual = index_by_key(
        find_embedding_duplicates(embeddings_df, NNDescentConfig(block_size=40)),
        "vec_id",
    )
    n_links, components = cluster_brute_force(vectors, labels)
    assert all(actual[vec_id]["n_links"] <= n for vec_id, n in enumerate(n_links))
    assert all(
        components[row["component_id"]] == components[vec_id]
        for vec_id, row in actual.items()
    )
    assert all(
        row["kept"] == (row["component_id"] == vec_id) for vec_id, row in actual.items()
    )
    assert all(
        actual[vec_id]["n_links"] == n_links[vec_id]
        for vec_id in np.flatnonzero(n_links > 32)
    )
    is_correct = [
        (actual[vec_id]["n_links"], actual[vec_id]["component_id"])
        == (n_links[vec_id], components[vec_id])
        for vec_id in np.flatnonzero(n_links)
    ]
    assert np.mean(is_correct) >= 0.99 and actual[0]["audited_recall"] >= 0.99


def test_audit_reports_low_recall_when_search_stops_early(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    vectors = np.concatenate(
        [base_vectors, base_vectors + rng.normal(0, 0.3, base_vectors.shape)]
    )
    labels = np.zeros(800, int)
    low_recall_config = NNDescentConfig(cell_size=8, n_tables=1, max_rounds=1)
    with pytest.warns(UserWarning, match="audited links"):
        rows = find_embedding_duplicates(
            table(spark, vectors, labels), low_recall_config
        ).collect()
    recall = (
        sum(row.n_links for row in rows) / cluster_brute_force(vectors, labels)[0].sum()
    )
    assert rows[0].audited_recall == pytest.approx(recall) and recall < 0.9


def make_skewed_vectors(spread):
    """Generate 100 isolated pairs just above the threshold, singletons and one dense cluster.

    The cluster holds a third of all vectors.
    """
    rng = np.random.default_rng(2)
    left, orthogonal = np.linalg.qr(rng.normal(size=(100, 64, 2))).Q.transpose(2, 0, 1)
    cosines = rng.uniform(0.931, 0.95, (100, 1))
    right = cosines * left + np.sqrt(1 - cosines**2) * orthogonal
    cluster = rng.normal(size=64) + rng.normal(0, spread, (2000, 64))
    return np.concatenate(
        [left, right, rng.normal(size=(3800, 64)), cluster]
    ), np.zeros(6000, int)


@pytest.mark.parametrize("spread", [0, 0.01])
def test_dense_cluster_does_not_stop_search_for_isolated_pairs(spark, spread):
    # Two hash tables give the same per-round miss rate here as six do on a million vectors.
    actual = find_embedding_duplicates(
        table(spark, *make_skewed_vectors(spread)), NNDescentConfig(n_tables=2)
    )
    actual = {row.vec_id: (row.n_links, row.component_id) for row in actual.collect()}
    assert (
        np.mean([actual[vec_id] == (1, vec_id % 100) for vec_id in range(200)]) >= 0.99
    )
    assert all(actual[vec_id] == (0, vec_id) for vec_id in range(200, 4000))
    assert all(actual[vec_id] == (1999, 4000) for vec_id in range(4000, 6000))


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    low_recall_config = NNDescentConfig(n_tables=1, max_rounds=1, n_audited=6000)
    with pytest.warns(UserWarning, match="audited links"):
        rows = find_embedding_duplicates(
            table(spark, *make_skewed_vectors(1e-6)), low_recall_config
        ).collect()
    recall = sum(row.n_links for row in rows if row.vec_id < 200) / 200
    assert rows[0].audited_recall == pytest.approx(recall) and recall < 0.9


def test_counts_every_duplicate_when_all_neighbour_lists_are_full(spark, as_if_large):
    rng = np.random.default_rng(3)
    angles = np.linspace(0, 0.6, 80).repeat(rng.integers(1, 5, 80))
    vectors = np.stack([np.cos(angles), np.sin(angles)], 1)
    labels = np.zeros(len(angles), int)
    rows = find_embedding_duplicates(
        table(spark, vectors, labels), NNDescentConfig(block_size=20)
    ).collect()
    n_links, _ = cluster_brute_force(vectors, labels)
    assert sorted(rows) == [
        (vec_id, n, 0, vec_id == 0, 1.0) for vec_id, n in enumerate(n_links)
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (3, [1.0, 1.0, 0.0], 1)]
    rows += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(6, [1.0, 1.0], 2), (6, [1.0, 1.0], 2)]
    actual = find_embedding_duplicates(
        with_conflicting_columns(small_table(spark, rows, SCHEMA))
    ).collect()
    linked_rows = sorted(row[:4] for row in actual if row.n_links)
    assert linked_rows == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (6, 1, 6, True),
        (6, 1, 6, True),
    ]
    assert len(actual) == len(rows)
    assert all(
        row.kept and row.component_id == row.vec_id for row in actual if not row.n_links
    )
