"""Tests for the shuffle volume of subspace iteration. All texts are synthetic."""

from __future__ import annotations

from storyweave.models.latent import fit_latent_space
from storyweave.operators.corpus import index_corpus
from tests.samples import make_small_vocabulary_texts
from tests.support import force_large_input_paths, documents, measure_shuffle_bytes


def test_matrix_entries_are_shuffled_once_across_iterations(spark):
    corpus = index_corpus(documents(spark, make_small_vocabulary_texts()))
    with force_large_input_paths(spark, 100_000):
        n_bytes = measure_shuffle_bytes(
            spark, lambda: fit_latent_space(corpus, 4).directions.count()
        )
    assert n_bytes < 30 * corpus.vectors.n_entries
