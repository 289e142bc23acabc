"""Tests for the shuffle volume of k-means iterations. All texts are synthetic."""

from __future__ import annotations

from storyweave.models.kmeans import fit_kmeans_topics
from storyweave.operators.corpus import index_corpus
from tests.samples import make_small_vocabulary_texts
from tests.support import force_large_input_paths, documents, measure_shuffle_bytes


def test_matrix_entries_are_shuffled_once_across_iterations(spark):
    corpus = index_corpus(documents(spark, make_small_vocabulary_texts()))
    with force_large_input_paths(spark, 100_000):
        n_bytes = measure_shuffle_bytes(
            spark, lambda: fit_kmeans_topics(corpus, tolerance=1).centres.count()
        )
    assert n_bytes < 30 * corpus.vectors.n_entries
