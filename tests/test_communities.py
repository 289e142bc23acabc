"""Test community detection against a greedy agglomerative baseline. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from storyweave.operators import communities
from storyweave.operators.graph import Graph, build_link_graph
from storyweave.plans import neighbors_sql, stories
from tests import brute_force
from tests.samples import corpus_rows, story_corpus
from tests.support import (
    force_large_input_paths,
    data_dir,
    run_duckdb_query,
    frame,
    rows,
    settings,
    write_tables,
)


def assert_modularity_near_baseline(edges: list[tuple], labels: dict[int, int]) -> None:
    internal_edges = [(a, b) for a, b, _ in edges if labels[a] == labels[b]]
    assert (
        brute_force.dbscan(
            brute_force.build_adjacency(internal_edges, labels), min_pts=1
        )
        == labels
    )
    baseline = brute_force.modularity(edges, brute_force.greedy_communities(edges))
    assert brute_force.modularity(edges, labels) >= baseline - 0.01


def assert_valid_report(report: list[tuple], edges: list[tuple]) -> None:
    labels = {doc_id: label for doc_id, _, label, _ in report if label is not None}
    assert labels.keys() == brute_force.build_adjacency(edges).keys()
    assert_modularity_near_baseline(edges, labels)
    sizes = Counter(labels.values())
    strengths = Counter()
    for a, b, score in edges:
        strengths.update({a: score, b: score})
    for doc_id, strength, label, size in report:
        assert strength == pytest.approx(strengths[doc_id]) and size == sizes.get(label)


def make_chained_groups(n_groups: int, seed: int) -> list[tuple]:
    """Return weighted edges for loosely connected groups of ten nodes.

    Sparse inter-group edges and a hub node link the groups into one connected component.
    """
    rng, n = random.Random(seed), 10 * n_groups
    pairs = combinations(range(n), 2)
    edges = {
        (a, b)
        for a, b in pairs
        if rng.random() < (0.5 if a // 10 == b // 10 else 0.4 / n)
    }
    edges |= {(a, a + 1) for a in range(n - 1)} | {(-1, a) for a in range(0, n, 3)}
    return [(a, b, rng.uniform(0.2, 1)) for a, b in sorted(edges)]


def test_communities_with_duplicates_are_independent_of_order_and_partitioning(
    spark, tmp_path
):
    texts = story_corpus() | {5000 + n: "the same thing again" for n in range(12)}
    folder = write_tables(tmp_path / "first", corpus_lines=corpus_rows(texts))
    first_run = rows(stories.story_communities(spark, folder))
    assert len(first_run) == len(texts)
    assert_valid_report(first_run, brute_force.edges(brute_force.vectors(texts)))
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        folder = write_tables(
            tmp_path / "second", corpus_lines=corpus_rows(texts)[::-1]
        )
        second_run = rows(stories.story_communities(spark, folder))
    assert [row[::2] for row in second_run] == [row[::2] for row in first_run]


def test_report_is_valid_for_full_table(spark):
    edges = rows(run_duckdb_query(neighbors_sql.SIMILARITY_JOIN, data_dir("sf0.01")))
    assert_valid_report(
        rows(stories.story_communities(spark, data_dir("sf0.01"))), edges
    )


def test_corpus_without_edges_has_no_communities(spark, tmp_path):
    folder = write_tables(
        tmp_path, corpus_lines=corpus_rows({1: "", 2: "lonely words"})
    )
    assert rows(stories.story_communities(spark, folder)) == [
        (n, 0.0, None, None) for n in (1, 2)
    ]


def test_higher_resolution_splits_communities_merged_in_large_graph(spark):
    clique_starts = range(0, 300, 5)
    edges = [
        pair
        for start in clique_starts
        for pair in combinations(range(start, start + 5), 2)
    ]
    graph = build_link_graph(
        frame(spark, "graph_links", edges + [(n, (n + 6) % 300) for n in clique_starts])
    )
    graph = replace(graph, edges=graph.edges.selectExpr("*", "1D AS score"))
    coarse, fine = (
        dict(
            rows(
                communities.find_communities(graph, resolution).select(
                    "id", "community_id"
                )
            )
        )
        for resolution in (1, 4)
    )
    assert len(set(coarse.values())) < 0.6 * len(clique_starts)
    assert fine == {n: n - n % 5 for n in range(300)}
    with pytest.raises(ValueError, match="resolution"):
        communities.find_communities(graph, 0)


def test_giant_component_is_never_processed_in_single_task(spark, monkeypatch):
    edges = make_chained_groups(12, seed=3)
    max_arcs_per_task = 300
    sizes = []
    assert 2 * len(edges) > 2.5 * max_arcs_per_task
    original_finish = communities._finish_in_tasks

    def spy(arcs, level):
        sizes.extend(size for _, size in arcs.groupBy("component").count().collect())
        return original_finish(arcs, level)

    monkeypatch.setattr(communities, "_finish_in_tasks", spy)
    edges_df = frame(spark, "src bigint, dst bigint, score double", edges)
    edges_df = edges_df.selectExpr(
        "src", "dst", "1L AS src_copies", "1L AS dst_copies", "score"
    )
    graph = Graph(
        spark.range(-1, 120).selectExpr("id", "1L AS copies"), edges_df, len(edges)
    )
    with force_large_input_paths(spark, max_arcs_per_task * communities.ROOM_PER_ARC):
        labels = dict(
            rows(communities.find_communities(graph).select("id", "community_id"))
        )
    assert 0 < max(sizes) <= max_arcs_per_task
    assert_modularity_near_baseline(edges, labels)
