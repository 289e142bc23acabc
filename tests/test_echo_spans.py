"""Test coordinated-author detection across period and span boundaries. All texts are synthetic."""

from __future__ import annotations

from storyweave.operators import echoes
from storyweave.operators.corpus import index_corpus
from tests.samples import make_texts_with_unique_words
from tests.support import documents, rows, spy


def test_matches_across_all_boundaries_without_replicating_every_slot(
    spark, monkeypatch
):
    join_spy = spy(monkeypatch, echoes, "similar_within")
    # Each pair of similar texts straddles a period boundary, half of them before the Unix epoch.
    timestamp_expr = (
        "timestamp_seconds((doc_id DIV 2 - 12) * 600 - 1 + doc_id % 2) AS created_at"
    )
    docs = documents(spark, make_texts_with_unique_words(48, "x")).selectExpr(
        "*", "doc_id % 2 user_id", timestamp_expr
    )
    pairs = echoes.find_coordinated_authors(index_corpus(docs)).drop("max_score")
    assert rows(pairs) == [(0, 1, 24, 24, 1.0)]
    assert join_spy.call_args.args[0].count <= 1.2 * 48
