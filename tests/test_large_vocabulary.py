"""Tests for term weighting with a vocabulary too large to broadcast. All texts are synthetic."""

from __future__ import annotations

import pytest

from storyweave.operators.corpus import entries, index_corpus
from tests.samples import WORDS, make_small_vocabulary_texts
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize("mode", ["own", "frozen", "parts"])
def test_weighting_shuffles_only_rare_terms(spark, mode):
    texts = {
        n: f"{text} x{WORDS[n // 3]} x{WORDS[n // 3]} y{WORDS[n]}"
        for n, text in make_small_vocabulary_texts().items()
    }
    docs = documents(spark, texts | {-1: texts[0], -2: None}).selectExpr(
        "*", "doc_id & 1 AS part"
    )
    options = {"by": "part"} if mode == "parts" else {}
    if mode == "frozen":
        options["vocabulary"] = index_corpus(docs.filter("doc_id > 99")).vocabulary
    results = [index_corpus(docs, **options).vectors]
    with force_large_input_paths(spark, 6000):
        n_bytes = measure_shuffle_bytes(
            spark, lambda: results.append(index_corpus(docs, **options).vectors)
        )
    columns = "id", "copies", "norm", "n_private", "hash(terms) AS order"
    assert_same_rows(*(entries(vectors.frame, *columns) for vectors in results))
    # With broadcasting disabled, "parts" mode also shuffles to join each part with its size.
    if mode != "parts":
        assert n_bytes < 25 * results[0].n_entries
