"""Tests for core numbers and rings against sequential k-core peeling. All accounts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from storyweave.operators import cores
from storyweave.operators.graph import ConvergenceError
from storyweave.operators.rings import find_rings
from storyweave.plans import stories, stories_sql
from tests import brute_force
from tests.samples import WORDS, post, random_links
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    run_duckdb_query,
    frame,
    write_tables,
)

PAIRS_SCHEMA = "user_a bigint, user_b bigint"


def reference_core_numbers(edges: list[tuple]) -> dict[int, int]:
    remaining = {
        node: neighbors
        for node, neighbors in brute_force.build_adjacency(edges).items()
        if neighbors
    }
    core_numbers, k = {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        core_numbers[node] = k = max(k, len(remaining[node]))
        for neighbor in remaining.pop(node):
            remaining[neighbor].remove(node)
    return core_numbers


def reference_rings(edges: list[tuple], min_partners: int) -> list[tuple]:
    adjacency = brute_force.build_adjacency(edges)
    core_numbers = reference_core_numbers(edges)
    members = {node for node, k in core_numbers.items() if k >= min_partners}
    rings = brute_force.dbscan(
        {node: adjacency[node] & members for node in members}, min_pts=1
    )
    sizes = Counter(rings.values())
    return [
        (node, len(adjacency[node]), k, rings.get(node), sizes.get(rings.get(node)))
        for node, k in core_numbers.items()
    ]


@pytest.mark.parametrize("min_partners", [1, 3])
def test_rings_match_reference_with_chains_hubs_and_dirty_rows(spark, min_partners):
    rng = random.Random(0)
    skewed_edges = [
        (600 + a, 600 + b)
        for a, b in combinations(range(60), 2)
        if rng.random() < 9 / b
    ]
    edges = [*random_links(), *skewed_edges, *combinations(range(700, 705), 2)]
    actual = find_rings(frame(spark, PAIRS_SCHEMA, edges), min_partners)
    assert_same_rows(actual, reference_rings(edges, min_partners))


def test_returns_no_rings_without_valid_pairs(spark):
    assert find_rings(frame(spark, PAIRS_SCHEMA, [(1, 1), (None, 2)])).isEmpty()


def test_long_chains_on_giant_component_are_peeled_in_bounded_tasks(spark, monkeypatch):
    # One chain dangles from the clique and another loops back to it. Iteration alone would need
    # 40 rounds.
    chains = [*pairwise([0, *range(100, 140)]), *pairwise([1, *range(200, 230), 2])]
    branch = [*pairwise([215, *range(300, 310)])]
    edges = [
        *combinations(range(14), 2),
        *chains,
        *branch,
        *((3, leaf) for leaf in range(400, 520)),
    ]
    rows_per_task = 100
    component_sizes = []
    original_peel = cores._peel_in_tasks

    def peel_spy(arcs, n_tasks):
        component_sizes.extend(
            size for _, size in arcs.groupBy("component").count().collect()
        )
        return original_peel(arcs, n_tasks)

    monkeypatch.setattr(cores, "_peel_in_tasks", peel_spy)
    monkeypatch.setattr(cores, "MAX_LEVELS", 2)
    with force_large_input_paths(spark, rows_per_task):
        actual = cores.compute_core_numbers(
            frame(spark, "graph_links", edges), len(edges)
        )
        assert_same_rows(actual, reference_core_numbers(edges).items())
    assert 0 < max(component_sizes) <= rows_per_task


def test_raises_when_core_numbers_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr(cores, "MAX_LEVELS", 1)
    with force_large_input_paths(spark, 40), pytest.raises(ConvergenceError):
        cores.compute_core_numbers(frame(spark, "graph_links", pairwise(range(31))), 30)


def test_accounts_linked_only_to_a_hub_are_excluded_from_rings(spark, tmp_path):
    groups = [(1, 2, 3, 4), (0, 1), (0, 5), (0, 6), (7, 8, 9)] * 2
    posts = [
        post(10 * n + user, 1000 * n, f"{WORDS[n]} {WORDS[n + 50]}", user_id=user)
        for n, users in enumerate(groups)
        for user in users
    ]
    expected = [
        (0, 3, 1, None, None),
        (1, 4, 3, 1, 4),
        *((user, 3, 3, 1, 4) for user in (2, 3, 4)),
        *((user, 1, 1, None, None) for user in (5, 6)),
        *((user, 2, 2, 7, 3) for user in (7, 8, 9)),
    ]
    input_dir = write_tables(tmp_path, posts=posts)
    assert_same_rows(stories.coordinated_rings(spark, input_dir), expected)
    assert_same_rows(
        run_duckdb_query(stories_sql.COORDINATED_RINGS, input_dir), expected
    )
