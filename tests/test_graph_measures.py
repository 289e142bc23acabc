"""Tests for stable clusters, silhouettes, centrality and label propagation on small corpora."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from storyweave.operators.corpus import index_corpus
from storyweave.operators.levels import select_stable_clusters
from tests import brute_force
from tests.samples import story_corpus
from tests.support import assert_same_rows, documents, frame, rows

THRESHOLDS = (0.2, 0.35, 0.5, 0.65, 0.8)


def reference_stable_clusters(edges):
    """Select clusters by excess of mass, recursing over the cluster hierarchy."""
    levels = []
    for eps in THRESHOLDS:
        members = defaultdict(set)
        for doc_id, cluster_id in brute_force.dbscan(
            brute_force.build_adjacency(e for e in edges if e[2] > eps)
        ).items():
            members[cluster_id].add(doc_id)
        levels.append(members)
    levels.append({})

    def select_clusters(start, label):
        level, children, stability = start, [label], 0
        while len(children) == 1:
            members = levels[level][children[0]]
            stability, level = stability + len(members), level + 1
            children = [child for child in levels[level] if child in members]
        child_results = [select_clusters(level, child) for child in children]
        child_stability = sum(value for value, _ in child_results)
        if stability >= child_stability:
            return (
                stability,
                [
                    (doc_id, label, THRESHOLDS[start], stability)
                    for doc_id in levels[start][label]
                ],
            )
        return child_stability, [
            row for _, selected in child_results for row in selected
        ]

    return [row for label in levels[0] for row in select_clusters(0, label)[1]]


def test_stable_clusters_maximize_excess_of_mass(spark):
    # Two dense clusters connected by a weak bridge only at the lowest threshold.
    bridged_texts = ["north pole ice"] * 6 + ["south sea sun"] * 6 + ["ice sun apart"]
    texts = story_corpus(200) | dict(enumerate(bridged_texts, start=2000))
    corpus = index_corpus(documents(spark, texts))
    actual = corpus.copies.per_document(
        select_stable_clusters(corpus, THRESHOLDS), "inner"
    )
    expected = reference_stable_clusters(brute_force.edges(brute_force.vectors(texts)))
    assert len({eps for _, _, eps, _ in expected}) > 1
    assert_same_rows(
        actual.select("doc_id", "cluster_id", "eps", "stability"), expected
    )
