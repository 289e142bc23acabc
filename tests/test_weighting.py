from __future__ import annotations

import math

from storyweave.operators import weighting
from storyweave.operators.weighting import Vocabulary
from tests import brute_force
from tests.samples import SMALL_CORPUS, story_corpus
from tests.support import force_large_input_paths, assert_same_rows, documents, rows


def test_tfidf_weights_on_small_corpus(spark):
    weights_df = weighting.tfidf_weights(documents(spark, SMALL_CORPUS))
    sample_df = weights_df.filter(
        "(doc_id, term) IN ((1L, '#spark'), (2L, 'fast'), (4L, 'pizza'))"
    )
    assert weights_df.count() == 20
    assert_same_rows(
        sample_df.select("doc_id", "term", "tf", "df", "idf", "weight"),
        [
            (1, "#spark", 0.25, 2, 0.602060, 0.150515),
            (2, "fast", 0.25, 1, 0.903090, 0.225772),
            (4, "pizza", 0.666667, 2, 0.602060, 0.401373),
        ],
        tolerance=1e-6,
    )


def test_salting_hot_terms_preserves_weights(spark):
    texts = story_corpus()
    expected = [
        (key, *entry)
        for key, vector in brute_force.vectors(texts).items()
        for entry in vector.items()
    ]
    with force_large_input_paths(spark, 10):
        weights_df = weighting.tfidf_weights(documents(spark, texts))
        assert_same_rows(weights_df.select("doc_id", "term", "weight"), expected)


def test_term_in_all_documents_is_retained_with_zero_weight(spark):
    docs_df = documents(spark, {1: "all one", 2: "all"})
    vectors_df = weighting.document_vectors(docs_df, weighting.tfidf_weights(docs_df))
    assert rows(vectors_df.select("doc_id", "vector")) == [
        (1, [("all", 0.0), ("one", math.log10(2) / 2)]),
        (2, [("all", 0.0)]),
    ]


def test_saved_vocabulary_assigns_max_idf_to_unknown_terms(spark, tmp_path):
    Vocabulary.fit(documents(spark, SMALL_CORPUS)).save(f"{tmp_path}/vocabulary")
    tf_df = weighting.term_frequency(documents(spark, {9: "pizza fast unheard"}))
    weights_df = Vocabulary.load(spark, f"{tmp_path}/vocabulary").weigh(
        tf_df, n_weighed=1
    )
    assert_same_rows(
        weights_df.select("term", "known", "idf"),
        [
            ("pizza", True, math.log10(4)),
            ("fast", True, math.log10(8)),
            ("unheard", False, math.log10(8)),
        ],
    )


def test_corpus_summary(spark):
    assert rows(weighting.corpus_summary(documents(spark, SMALL_CORPUS))) == [
        (8, 1, 2, 21, 12, 6, 4)
    ]
    assert rows(weighting.corpus_summary(documents(spark, {}))) == [(0,) * 7]
