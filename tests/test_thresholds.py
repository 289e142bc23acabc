"""Test that similarity thresholds are exclusive: a score equal to the threshold creates no edge.

Each pair of the five synthetic documents shares one of their four equally weighted terms, giving
a cosine similarity of 0.25 and an overlap of 0.4 with no rounding error.
"""

from __future__ import annotations

from itertools import combinations

import pytest

from storyweave.operators.corpus import index_corpus
from storyweave.operators.graph import build_similarity_graph
from storyweave.operators.levels import density_hierarchy, parameter_sweep
from tests.support import documents, frame, rows

LETTERS = "abcde"
TERMS = {
    key: ["".join(pair) for pair in combinations(LETTERS, 2) if letter in pair]
    for key, letter in enumerate(LETTERS)
}


@pytest.fixture(scope="module")
def corpus(spark):
    return index_corpus(
        documents(spark, {key: " ".join(terms) for key, terms in TERMS.items()})
    )


@pytest.mark.parametrize("metric, score", [("overlap", 0.4), ("cosine", 0.25)])
def test_similarity_join_threshold_is_exclusive(corpus, metric, score):
    graph_below, graph_at = (
        build_similarity_graph(corpus, eps, metric) for eps in (score - 0.001, score)
    )
    assert rows(graph_below.edges_and_loops().select("score")) == [(score,)] * 10
    assert graph_at.edges_and_loops().count() == 0


def test_parameter_sweep_threshold_is_exclusive(corpus):
    assert rows(parameter_sweep(corpus, (0.399, 0.4), (3,)).select("n_edges")) == [
        (0,),
        (10,),
    ]


def test_density_hierarchy_threshold_is_exclusive(corpus):
    assert rows(density_hierarchy(corpus, (0.399, 0.4)).select("level", "size")) == [
        (1, 5)
    ]
