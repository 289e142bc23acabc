"""Test the shuffle volume of the cached block matrix. All texts are synthetic."""

from __future__ import annotations

import numpy as np
from storyweave.models.mixtures import fit_topic_mixtures
from tests.samples import make_small_vocabulary_texts
from tests.support import documents, rows, measure_shuffle_bytes


def test_topic_mixture_iterations_do_not_shuffle_matrix_entries(spark):
    docs_df = documents(spark, make_small_vocabulary_texts(1500))
    assert (
        measure_shuffle_bytes(spark, lambda: fit_topic_mixtures(docs_df).topics.count())
        < 100 * 20 * 1500
    )
