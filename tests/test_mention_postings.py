"""Tests for the postings FirstMentions sends to the similarity join. All texts are synthetic."""

from __future__ import annotations

from storyweave.operators.corpus import index_corpus
from storyweave.streaming.routing import FirstMentions, FrozenIndex
from tests.samples import corpus_rows, make_texts_with_unique_words
from tests.support import (
    force_large_input_paths,
    documents,
    frame,
    record_posting_counts,
    rows,
)


def test_strong_terms_unique_to_one_line_produce_no_postings(
    spark, tmp_path, monkeypatch
):
    index = FrozenIndex.of_corpus(
        index_corpus(documents(spark, make_texts_with_unique_words(30, "x")))
    )
    counts = record_posting_counts(monkeypatch)
    job = FirstMentions(spark, str(tmp_path), index)
    with force_large_input_paths(spark, 2000):
        job.process(
            frame(
                spark, "fresh_lines", corpus_rows(make_texts_with_unique_words(40, "y"))
            ),
            0,
        )
    totals = job.result().selectExpr(
        "sum(n_corpus)", "sum(n_earlier)", "count_if(is_first)"
    )
    assert rows(totals) == [(60, 20, 5)]
    # The ten lines sharing no term with the corpus end in three weak terms, which are not pruned.
    assert counts == [40 + 10 * 3, 90]
