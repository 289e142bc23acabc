"""Test one-hop and transitive clustering against sequential reference implementations."""

from __future__ import annotations

from collections import Counter

import pytest

from storyweave.operators import density
from storyweave.operators.clustering import (
    ONE_HOP,
    TRANSITIVE,
    Parameters,
    cluster_texts,
)
from storyweave.operators.components import connected_components
from storyweave.operators.graph import ConvergenceError, build_link_graph
from storyweave.operators.seeds import choose_seeds
from tests import brute_force
from tests.samples import SMALL_CORPUS, WORDS, random_links, story_corpus
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    rows,
)

CHAIN = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
SQUARE = [(1, 2), (1, 3), (2, 4), (3, 4)]
SHARED_BORDER = [(1, 2), (1, 3), (1, 4), (4, 5), (5, 6), (5, 7)]
LATE_SEED = [(1, 2), (1, 6), (2, 3), (3, 5), (4, 5), (4, 7)]


def build_graph(spark, links):
    return build_link_graph(frame(spark, "graph_links", links))


def clusters(assignments, key="id"):
    return dict(
        rows(assignments.filter("cluster_id IS NOT NULL").select(key, "cluster_id"))
    )


@pytest.mark.parametrize(
    "links, min_pts, one_hop, transitive",
    [
        (CHAIN, 3, "22244-", "222222"),
        (SQUARE, 3, "1114", "1111"),
        ([(1, 2)], 3, "--", "--"),
        (SHARED_BORDER, 4, "1111555", "1111555"),
        (LATE_SEED, 3, "1134314", "1111111"),
    ],
    ids=["chain", "cluster of one", "pair", "shared border", "late seed"],
)
def test_cluster_assignments_on_small_graphs(
    spark, links, min_pts, one_hop, transitive
):
    graph = build_graph(spark, links)
    for cluster_fn, expected in (
        (density.one_hop_clusters, one_hop),
        (density.dbscan_clusters, transitive),
    ):
        actual = rows(cluster_fn(graph, min_pts).select("id", "cluster_id"))
        assert "".join(str(cluster or "-") for _, cluster in actual) == expected


@pytest.mark.parametrize("rows_per_task", [10_000, 40])
def test_one_hop_matches_sequential_reference(spark, rows_per_task):
    links = random_links()
    with force_large_input_paths(spark, rows_per_task):
        actual = clusters(density.one_hop_clusters(build_graph(spark, links)))
    assert actual == brute_force.one_hop(brute_force.build_adjacency(links))


def test_one_hop_with_highest_degree_nodes_first(spark):
    links = random_links(seed=1)
    neighbors = brute_force.build_adjacency(links)
    with force_large_input_paths(spark, 40):
        actual = clusters(
            density.one_hop_clusters(build_graph(spark, links), 2, "-n_neighbors")
        )
    assert actual == brute_force.one_hop(
        neighbors, 2, lambda node: (-len(neighbors[node]), node)
    )


def test_one_hop_handles_hub_spanning_multiple_ranges(spark):
    # Every spoke is assigned to its own earlier neighbors, except the last, which becomes the
    # seed of the hub's cluster.
    spokes = [
        [(n, 100 + n), (100 + n, 200 + n), (200 + n, 300 + n), (300 + n, 999)]
        for n in range(30)
    ]
    links = [link for spoke in spokes for link in spoke] + [
        (50, 150),
        (150, 350),
        (350, 999),
        (999, 1000),
    ]
    with force_large_input_paths(spark, 12):
        actual = clusters(
            density.one_hop_clusters(build_graph(spark, links), min_pts=1)
        )
    assert actual == brute_force.one_hop(brute_force.build_adjacency(links), min_pts=1)


@pytest.mark.parametrize("rows_per_task", [10_000, 60])
def test_dbscan_layers_match_separate_sequential_runs(spark, rows_per_task):
    links = random_links(seed=2)
    min_pts_values = (1, 3, 4)
    with force_large_input_paths(spark, rows_per_task):
        layers = density.dbscan_layers(
            build_graph(spark, links),
            [density.DbscanParams(min_pts=n) for n in min_pts_values],
        )
        actual = rows(
            layers.filter("role != 'noise'").select("layer", "id", "cluster_id")
        )
    neighbors = brute_force.build_adjacency(links)
    assert actual == rows(
        (layer, *assignment)
        for layer, n in enumerate(min_pts_values)
        for assignment in brute_force.dbscan(neighbors, n).items()
    )


def test_raises_when_not_converged_within_max_passes(spark):
    graph = build_graph(spark, [(node, node + 1) for node in range(100)])
    with force_large_input_paths(spark, 10):
        with pytest.raises(ConvergenceError):
            connected_components(
                graph.edges.selectExpr("0 AS layer", "src", "dst"), 100, max_passes=1
            )
        with pytest.raises(ConvergenceError):
            choose_seeds(
                graph, graph.nodes.selectExpr("id", "0 AS priority"), max_passes=1
            )


def test_small_corpus_members_and_noise_reasons(spark):
    clustering = cluster_texts(documents(spark, SMALL_CORPUS))
    assert rows(
        clustering.members().select(
            "doc_id", "cluster_id", "role", "size", "n_neighbors"
        )
    ) == [
        (1, 1, "seed", 3, 3),
        (2, 1, "member", 3, 4),
        (3, 1, "member", 3, 3),
        (4, 5, "member", 2, 2),
        (5, 5, "seed", 2, 3),
    ]
    reasons = clustering.noise().select("doc_id", "reason")
    assert rows(reasons) == [(6, "isolated"), (7, "no_weight"), (8, "no_weight")]


@pytest.mark.parametrize(
    "texts", [dict.fromkeys(range(3), "same words"), {1: None}, {}]
)
def test_corpus_without_term_weights_is_all_noise(spark, texts):
    actual = cluster_texts(documents(spark, texts), Parameters(min_pts=1)).documents()
    assert rows(actual.select("doc_id", "n_neighbors", "role")) == [
        (doc_id, 0, "noise") for doc_id in texts
    ]


@pytest.mark.parametrize(
    "parameters, model",
    [(ONE_HOP, brute_force.one_hop), (TRANSITIVE, brute_force.dbscan)],
)
def test_heavily_duplicated_text_does_not_inflate_edge_count(spark, parameters, model):
    texts = story_corpus(200, seed=5)
    texts |= dict.fromkeys(range(2000, 2100), list(texts.values())[20])
    with force_large_input_paths(spark, 80):
        clustering = cluster_texts(documents(spark, texts).repartition(4), parameters)
        actual = clusters(clustering.documents(), "doc_id")
    assert actual == model(brute_force.build_text_graph(texts))
    assert clustering.graph.n_edges < 1000


@pytest.mark.parametrize(
    "parameters, model",
    [(ONE_HOP, brute_force.one_hop), (TRANSITIVE, brute_force.dbscan)],
)
def test_near_duplicate_variants_collapse_into_one_node(spark, parameters, model):
    texts = story_corpus(200, seed=5)
    # Two spam campaigns mentioning synthetic usernames: one with a shared message body, and one
    # whose posts overlap too little to be similar.
    texts |= {
        2000 + n: f"{list(texts.values())[20]} win prizes @x{WORDS[n]}"
        for n in range(90)
    }
    texts |= {3000 + n: f"the @y{WORDS[n]} @z{WORDS[n]}" for n in range(40)}
    # A username that occurs twice has a lower IDF, which separates that text from the other 89.
    texts[2999] = texts[2001]
    with force_large_input_paths(spark, 1000):
        clustering = cluster_texts(documents(spark, texts), parameters)
    expected = model(brute_force.build_text_graph(texts))
    assert clusters(clustering.documents(), "doc_id") == expected
    assert dict(rows(clustering.sizes())) == Counter(expected.values())
    assert clustering.graph.variants.count() == 89 and clustering.graph.n_edges < 2000
    if parameters is ONE_HOP:
        weights = brute_force.vectors(texts)
        scores = [
            (doc_id, brute_force.score(weights[doc_id], weights[seed]))
            for doc_id, seed in expected.items()
        ]
        assert_same_rows(clustering.members().select("doc_id", "seed_score"), scores)


@pytest.mark.parametrize(
    "wrong",
    [{"eps": 1}, {"eps": -0.1}, {"min_pts": 0}, {"metric": "x"}, {"expansion": "x"}],
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        Parameters(**wrong)
