from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from storyweave.operators import dense
from storyweave.operators.copies import expand_to_document_pairs
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    frame,
    rows,
    measure_shuffle_bytes,
)

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
]


def sample_vectors(n_groups: int) -> dict[int, list]:
    rng = np.random.default_rng(0)
    centroids = [
        rng.normal(size=length) for length in [12] * n_groups + [3] * 4 + [1] * 2
    ]
    samples = [
        (centroid + rng.normal(0, 0.3, len(centroid))) * rng.uniform(1, 9)
        for centroid in centroids
        for _ in range(8)
    ]
    return dict(
        enumerate(
            [vector.tolist() for vector in samples + samples[:3] * 4]
            + EDGE_CASE_VECTORS * 2
        )
    )


def brute_force_pairs(vectors: dict[int, list], eps: float) -> list[tuple]:
    nonzero = {
        key: np.array(vec, float) for key, vec in vectors.items() if vec and any(vec)
    }
    unit_vectors = {
        key: vec / np.linalg.norm(vec)
        for key, vec in nonzero.items()
        if np.isfinite(vec).all()
    }
    pairs = (
        (a, b, float(x @ y))
        for (a, x), (b, y) in combinations(unit_vectors.items(), 2)
        if len(x) == len(y)
    )
    return [pair for pair in pairs if pair[2] > eps]


def collect_join_pairs(spark, vectors, join_fn, eps):
    duplicate_groups = dense.deduplicate_vectors(
        frame(spark, "dense_vectors", vectors.items())
    )
    return rows(
        expand_to_document_pairs(
            join_fn(duplicate_groups, eps).edges_and_loops(), duplicate_groups
        )
    )


def test_vector_norms(spark):
    vectors_df = frame(
        spark, "dense_vectors", enumerate([*EDGE_CASE_VECTORS, [3.0, -4.0]])
    )
    assert rows(dense.vector_norms(vectors_df).drop("vector")) == [
        (0, None, False, None),
        (1, 0, True, 0.0),
        (2, 2, True, 0.0),
        *((key, 2, False, None) for key in (3, 4, 5)),
        (6, 2, True, 5.0),
    ]


def test_pairwise_cosine_similarity(spark):
    vectors = [
        [3.0, 4.0],
        [4.0, 3.0],
        [-3.0, -4.0],
        [0.0, 0.0],
        [1.0],
        [math.nan],
        [4e-200, 3e-200],
    ]
    vectors_df = frame(spark, "dense_vectors", enumerate(vectors))
    pairs_df = frame(
        spark, "vector_pairs", [(0, 1), (0, None), *((0, key) for key in range(1, 8))]
    )
    assert_same_rows(
        dense.pair_cosines(vectors_df, pairs_df),
        [
            (0, 1, 2, "ok", 24.0, 0.96),
            (0, 2, 1, "ok", -25.0, -1.0),
            (0, 3, 1, "zero", 0.0, None),
            (0, 4, 1, "length_mismatch", None, None),
            (0, 5, 1, "invalid", None, None),
            (0, 6, 1, "ok", 24e-200, 0.96),
            (0, 7, 1, "missing", None, None),
        ],
    )
    with pytest.raises(PySparkException, match="vectors 0 and 4 differ in length"):
        dense.pair_cosines(vectors_df, pairs_df, strict=True).collect()


@pytest.mark.parametrize(
    "eps, rows_per_task", [(0.9, 1_000_000), (0.5, 1_000_000), (0.9, 400)]
)
def test_exact_join_matches_brute_force(spark, eps, rows_per_task):
    vectors = sample_vectors(40)
    with force_large_input_paths(spark, rows_per_task):
        assert_same_rows(
            collect_join_pairs(spark, vectors, dense.cosine_graph, eps),
            brute_force_pairs(vectors, eps),
        )


@pytest.mark.parametrize("length, n_pivots", [(300, 2), (900, 0)])
def test_task_size_limits_pivot_count_for_high_dimensional_vectors(
    spark, length, n_pivots
):
    rng = np.random.default_rng(0)
    samples = np.repeat(rng.normal(size=(10, length)), 4, axis=0) + rng.normal(
        0, 0.3, (40, length)
    )
    vectors = dict(enumerate(samples.tolist()))
    with force_large_input_paths(spark, 800 // dense.PIVOT_VALUES_PER_ROW):
        duplicate_groups = dense.deduplicate_vectors(
            frame(spark, "dense_vectors", vectors.items())
        )
        assert len(dense._sample_pivots(duplicate_groups)) == n_pivots
        actual = collect_join_pairs(spark, vectors, dense.cosine_graph, 0.9)
    assert_same_rows(actual, brute_force_pairs(vectors, 0.9))


def test_approximate_join_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr(dense, "BUCKET_SIZE", 10)
    vectors = sample_vectors(80)
    expected = {(a, b): cosine for a, b, cosine in brute_force_pairs(vectors, 0.9)}
    actual = collect_join_pairs(spark, vectors, dense.approximate_cosine_graph, 0.9)
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.95 * len(expected)
    assert all(cosine == pytest.approx(expected[a, b]) for a, b, cosine in actual)


def test_fraction_of_cells_probed_decreases_with_data_size():
    unit_vectors = np.random.default_rng(0).normal(size=(32_000, 32))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    fractions = []
    for n_vectors in (10**5, 10**7, 10**8, 10**9):
        pivots = unit_vectors[50 : 50 + dense.pivot_count(n_vectors, 4_000_000)]
        fractions.append(
            len(dense._assign_pivot_cells(unit_vectors[:50], {32: pivots}, 0.9)[0])
            / 50
            / len(pivots)
        )
    assert fractions == sorted(set(fractions), reverse=True) and fractions[-1] < 0.1


def test_vectors_are_not_shuffled_once_per_probed_cell(spark, monkeypatch):
    monkeypatch.setattr(dense, "pivot_count", lambda *args: 200)
    rng, graphs = np.random.default_rng(0), []
    samples = np.repeat(rng.normal(size=(500, 32)), 2, axis=0) + rng.normal(
        0, 0.3, (1000, 32)
    )
    vectors = dict(enumerate(samples.tolist()))
    duplicate_groups = dense.deduplicate_vectors(
        frame(spark, "dense_vectors", vectors.items())
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: graphs.append(dense.cosine_graph(duplicate_groups, 0.9))
    )
    assert_same_rows(
        expand_to_document_pairs(graphs[0].edges, duplicate_groups),
        brute_force_pairs(vectors, 0.9),
    )
    assert shuffle_bytes < 3 * samples.nbytes
