"""Tests for embedding deduplication: high recall at the cosine threshold, no false positives and no double counting."""

from collections import Counter

import numpy as np
import pytest

from remitlens.llm import queries
from remitlens.llm.embeddings import find_near_duplicate_vectors
from remitlens.llm.forest import Forest, ForestSettings, l2_normalize
from remitlens.llm.sketches import screen_candidates, sketch
from tests.compare import records
from tests.llm.corpus import (
    reference_components,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.metrics import collect_stage_metrics

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def random_vectors_at_cosine(unit_vectors: np.ndarray, cosines, rng) -> np.ndarray:
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def get_actual_and_expected_matches(
    spark, vectors: np.ndarray, settings=ForestSettings()
) -> tuple[list[dict], np.ndarray]:
    result = find_near_duplicate_vectors(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())), settings
    )
    unit_vectors = l2_normalize(vectors)
    return (
        records(result.orderBy("vec_id")),
        unit_vectors @ unit_vectors.T >= settings.min_cosine,
    )


@pytest.mark.parametrize("offset", [0.0, 1.5], ids=["around the origin", "in a cone"])
def test_recall_at_cosine_threshold(spark, offset):
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(rng.standard_normal((3000, 64)) + offset)
    neighbors = random_vectors_at_cosine(
        unit_vectors, np.resize([0.950001, 0.950001, 0.949999], 3000), rng
    )
    rows, adjacency = get_actual_and_expected_matches(
        spark,
        np.concatenate([unit_vectors, 7 * neighbors]),
        ForestSettings(leaf_rows=64),
    )
    actual = np.array([row["n_links"] for row in rows])
    expected = adjacency.sum(axis=1) - 1
    assert (
        (actual <= expected).all()
        and expected.sum() == 4000
        and actual.sum() >= 0.98 * expected.sum()
    )


def test_forest_maintains_recall_when_sized_for_ten_billion_vectors():
    rng = np.random.default_rng(1)
    sample, unit_vectors = l2_normalize(
        rng.standard_normal((2, 2000, 64)).reshape(-1, 64)
    ).reshape(2, -1, 64)
    forest = Forest.fit([sample], 10**10, ForestSettings())
    routes = forest.route(
        np.concatenate(
            [unit_vectors, random_vectors_at_cosine(unit_vectors, 0.95, rng)]
        )
    )
    pairs = np.arange(2000)
    is_candidate = np.any(
        [routes.meet(pairs, pairs + 2000, tree) for tree in range(forest.trees)], axis=0
    )
    assert forest.depth >= 25 and is_candidate.mean() > 0.97


@pytest.mark.parametrize("length", [2, 7, 64, 1535])
@pytest.mark.parametrize("min_cosine", [-0.9, 0.5, 0.95, 0.99999])
@pytest.mark.parametrize(
    "power", [1, 5], ids=["even components", "a few large components"]
)
def test_sketch_filter_has_no_false_negatives_at_threshold(length, min_cosine, power):
    rng = np.random.default_rng(4)
    unit_vectors = l2_normalize(rng.standard_normal((300, length)) ** power)
    for pair in np.stack(
        [
            sketch(unit_vectors),
            sketch(random_vectors_at_cosine(unit_vectors, min_cosine, rng)),
        ],
        axis=1,
    ):
        assert screen_candidates(
            pair, np.arange(2), slice(1), slice(1, None), min_cosine
        ).all()


def test_sketch_filter_prunes_unmatched_vectors_and_same_group_pairs():
    unit_vectors = l2_normalize(np.random.default_rng(5).standard_normal((500, 64)))
    sketches = sketch(np.concatenate([unit_vectors, unit_vectors[:2]]))
    groups = np.append(np.arange(501), 1)
    assert np.flatnonzero(
        screen_candidates(sketches, groups, slice(None), slice(None), 0.95)
    ).tolist() == [0, 500]
    assert not screen_candidates(sketches, groups, slice(0), slice(None), 0.95).any()


def test_counts_each_link_once_for_dense_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((400, 32)))
    cluster = random_vectors_at_cosine(
        np.tile(base_vectors[0], (500, 1)), rng.uniform(0.965, 0.999, 500), rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(40):
        chain.append(random_vectors_at_cosine(chain[-1], 0.97, rng))
    vectors = rng.permutation(
        np.concatenate([base_vectors, cluster, cluster[:50], base_vectors[:9], *chain])
    )
    rows, adjacency = get_actual_and_expected_matches(
        spark, vectors, ForestSettings(min_trees=12, leaf_rows=100, block_rows=90)
    )
    assert [row["n_links"] for row in rows] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row["component_id"] for row in rows] == reference_components(adjacency)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_large_near_duplicate_cluster_is_counted_without_pair_explosion(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((6000, 64)))
    vectors = np.concatenate(
        [
            random_vectors_at_cosine(np.tile(base_vectors[0], (3000, 1)), 0.997, rng),
            base_vectors,
        ]
    )
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    rows = []
    settings = ForestSettings(leaf_rows=32, block_rows=128)
    metrics = collect_stage_metrics(
        spark, lambda: rows.extend(records(find_near_duplicate_vectors(df, settings)))
    )
    assert Counter(row["n_links"] for row in rows) == {0: 5999, 3000: 3001}
    assert max(metrics.shuffled) < 25 * len(vectors)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid = [
        [3.0, 4.0],
        [3e300, 4e300],
        [3e-300, 4e-300],
        [-3.0, -4.0],
        [3.0, 4.0, 0.0],
        [1.0],
        [2.0],
    ]
    rows = [
        *enumerate(invalid * 2),
        *enumerate(valid, 20),
        (23, valid[3]),
        (None, [5.0]),
        (None, None),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows), "vector", "kept", "copies"
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 24, None)] + [
        (23, 1, 23, True)
    ] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (22, 2, 20, False)]
    expected += [(25, 2, 25, True), (26, 2, 25, False), (None, 2, 25, False)]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert records(find_near_duplicate_vectors(table(spark, VECTOR_SCHEMA, []))) == []


def test_query_matches_brute_force_on_sample_vectors(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    unit_vectors = l2_normalize(np.array([row["embedding"] for row in rows]))
    actual = records(
        queries.near_duplicate_embeddings(spark, sample_dir).orderBy("vec_id")
    )
    assert [row["n_links"] for row in actual] == (
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    ).tolist()
