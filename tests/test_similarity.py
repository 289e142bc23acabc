"""Tests for similarity joins against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from storyweave.operators import similarity
from storyweave.operators.copies import expand_to_document_pairs
from storyweave.operators.corpus import index_corpus
from storyweave.operators.graph import build_similarity_graph
from storyweave.operators.neighbors import nearest_neighbors
from storyweave.operators.pairs import pair_similarity
from tests import brute_force
from tests.samples import SMALL_CORPUS, WORDS, story_corpus
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    get_query_plan,
    rows,
    settings,
)


def joined(spark, texts, eps=0.2, metric="overlap", sure_above=0.0):
    corpus = index_corpus(documents(spark, texts))
    return expand_to_document_pairs(
        build_similarity_graph(corpus, eps, metric, sure_above).edges_and_loops(),
        corpus.copies,
    )


def test_small_corpus_produces_expected_edges(spark):
    expected = [
        (1, 2, 0.436720),
        (1, 3, 1.0),
        (2, 3, 0.436720),
        (2, 5, 0.380910),
        (4, 5, 0.545279),
    ]
    assert_same_rows(joined(spark, SMALL_CORPUS), expected, tolerance=1e-6)
    assert_same_rows(
        joined(spark, SMALL_CORPUS, 0.3, "cosine"),
        [(1, 3, 1.0), (4, 5, 0.388057)],
        1e-6,
    )


@pytest.mark.parametrize(
    "eps, metric",
    [(0.0, "overlap"), (0.2, "overlap"), (0.2, "cosine"), (0.7, "overlap")],
)
def test_term_join_finds_all_pairs(spark, eps, metric):
    texts = story_corpus(seed=1)
    expected = brute_force.edges(brute_force.vectors(texts), eps, metric)
    assert_same_rows(joined(spark, texts, eps, metric), expected)


def test_join_handles_tiled_hot_terms_and_groups_spanning_arrow_batches(spark):
    texts = story_corpus() | {
        1000 + n: f"breaking update {word}" for n, word in enumerate(WORDS[:90])
    }
    with force_large_input_paths(spark, 50), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert_same_rows(
            joined(spark, texts, 0.1),
            brute_force.edges(brute_force.vectors(texts), 0.1),
        )


@pytest.mark.parametrize(
    "limit, metric", [("MAX_TYPICAL_LENGTH", "overlap"), ("MAX_LENGTH", "cosine")]
)
def test_block_join_of_long_vectors_finds_all_pairs(spark, monkeypatch, limit, metric):
    monkeypatch.setattr(similarity, limit, 6)
    monkeypatch.setattr(similarity, "SHORT_LENGTH", 0)
    texts = story_corpus(400, seed=2)
    expected = brute_force.edges(brute_force.vectors(texts), metric=metric)
    assert_same_rows(joined(spark, texts, metric=metric), expected)


def test_large_duplicate_group_is_expanded_in_chunks(spark):
    texts = (
        SMALL_CORPUS
        | {100 + n: "pizza tonight" for n in range(300)}
        | dict.fromkeys(range(500, 800), "")
    )
    assert_same_rows(
        joined(spark, texts), brute_force.edges(brute_force.vectors(texts))
    )


@pytest.mark.parametrize(
    "limit, value",
    [("MAX_LENGTH", 1024), ("MAX_LENGTH", 9), ("MAX_BROADCAST_TERMS", 0)],
)
def test_matches_new_lines_against_existing_corpus(spark, monkeypatch, limit, value):
    monkeypatch.setattr(similarity, limit, value)
    old_texts = story_corpus(seed=3)
    new_texts = story_corpus(60, seed=4)
    corpus = index_corpus(documents(spark, old_texts))
    new_corpus = index_corpus(documents(spark, new_texts), corpus.vocabulary)
    edges = similarity.similar_between(new_corpus.vectors, corpus.vectors)
    expected = brute_force.matches(
        brute_force.vectors(new_texts, old_texts), brute_force.vectors(old_texts)
    )
    assert_same_rows(
        expand_to_document_pairs(edges, new_corpus.copies, corpus.copies), expected
    )


def test_higher_pruning_bound_drops_only_weak_edges(spark):
    texts = story_corpus()
    exact = {
        (a, b): score for a, b, score in brute_force.edges(brute_force.vectors(texts))
    }
    actual = {
        (a, b): score for a, b, score in rows(joined(spark, texts, sure_above=0.4))
    }
    assert {pair for pair in exact if exact[pair] > 0.4} < actual.keys() < exact.keys()
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})


def test_join_plan_has_one_shuffle_and_no_cartesian_product(spark):
    plan = get_query_plan(
        similarity.similar_within(index_corpus(documents(spark, SMALL_CORPUS)).vectors)
    )
    assert plan.count("Exchange") == 1
    assert "Join" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("eps", [-0.1, 1.0, float("nan")])
def test_rejects_out_of_range_thresholds(spark, eps):
    with pytest.raises(ValueError, match="threshold"):
        similarity.similar_within(None, eps)


def test_nearest_neighbors_with_many_duplicates(spark):
    texts = story_corpus(60) | {
        1000 + n: ["lone pair", "pair lone", "lone pair too"][n % 3] for n in range(30)
    }
    corpus = index_corpus(documents(spark, texts))
    edges = brute_force.edges(brute_force.vectors(texts))
    directed_edges = sorted(
        edges + [(b, a, score) for a, b, score in edges],
        key=lambda edge: (-round(edge[2], 9), edge[1]),
    )
    expected = [
        (doc_id, rank, neighbor_id, score)
        for doc_id in texts
        for rank, (_, neighbor_id, score) in enumerate(
            [edge for edge in directed_edges if edge[0] == doc_id][:5], start=1
        )
    ]
    assert_same_rows(
        nearest_neighbors(corpus, build_similarity_graph(corpus), 5), expected
    )


def test_pair_similarity_scores_requested_pairs(spark):
    docs = documents(spark, {1: "all aa bb", 2: "all bb", 3: "all cc", 4: "all"})
    pairs = frame(
        spark, "src long, dst long", [(1, 1), (1, 3), (1, 4), (1, 9), (None, 1), (2, 1)]
    )
    a, b = (brute_force.vectors(dict(rows(docs)))[doc_id] for doc_id in (1, 2))
    assert_same_rows(
        pair_similarity(docs, pairs),
        [
            (1, 1, 3, 1.0, 1.0),
            (1, 3, 1, 0.0, 0.0),
            (1, 4, 1, None, None),
            (1, 9, None, None, None),
            (None, 1, None, None, None),
            (2, 1, 2, brute_force.score(a, b), brute_force.score(a, b, "cosine")),
        ],
    )


def test_block_join_excludes_pairs_of_short_vectors(spark):
    texts = story_corpus() | {1000 + n: " ".join(WORDS[n : n + 900]) for n in range(3)}
    vectors = index_corpus(documents(spark, texts)).vectors
    short, long = similarity._split_by_length(vectors)
    assert vectors.typical_length > similarity.MAX_TYPICAL_LENGTH
    assert (short.count, long.count) == (vectors.count - 3, 3)
    assert_same_rows(
        joined(spark, texts), brute_force.edges(brute_force.vectors(texts))
    )
