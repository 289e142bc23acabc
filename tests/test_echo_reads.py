"""Test what coordinated-author detection materializes and reads. All posts are synthetic."""

from __future__ import annotations

import pytest

from storyweave.operators import echoes
from storyweave.plans import stories
from tests.samples import post
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    get_query_plan,
    rows,
    spy,
    write_tables,
)

POSTS = [
    post(1, 0, "first slogan", user_id=1),
    post(2, 5, "first slogan", user_id=2),
    post(2, 5, "first slogan", user_id=2),
    post(2, 99, "a later delivery", user_id=2),
    # These two fall in the last period of a span, so their slot is replicated into the next span.
    post(3, 3500, "second motto", user_id=1),
    post(4, 3501, "second motto", user_id=2),
    post(5, 9000, "third catchy phrase", user_id=1),
    post(6, 9001, "third catchy phrase again", user_id=2),
    post(7, 0, None, user_id=1),
    post(8, 0, "", user_id=2),
    post(9, 0, "first slogan", user_id=None),
    post(10, 3500, "second motto", user_id=None),
    post(11, 0, "first slogan", user_id=3),
]


@pytest.mark.parametrize("rows_per_task", [10**6, 100])
def test_stores_each_link_and_counts_each_author_once_for_edge_case_posts(
    spark, tmp_path, monkeypatch, rows_per_task
):
    materialize_spy = spy(monkeypatch, echoes, "materialize")
    of_stored_spy = spy(monkeypatch, echoes.Vectors, "of_stored")
    with force_large_input_paths(spark, rows_per_task):
        actual = stories.coordinated_authors(spark, write_tables(tmp_path, posts=POSTS))
        assert_same_rows(actual, [(1, 2, 3, 3, 0.75, 1.0)])
    materialized = {
        call.args[1]: call.args[0] for call in materialize_spy.call_args_list
    }
    assert materialized["links"].count() == 3
    assert "Join" not in get_query_plan(materialized["slots"]) + get_query_plan(
        materialized["links"]
    )
    # Python is only needed to decode the vectors (if encoded) and to score them.
    assert get_query_plan(materialized["links"]).count("MapInArrow") <= 2
    assert not any(
        "MapInArrow" in get_query_plan(call.args[0])
        for call in of_stored_spy.call_args_list
    )


def test_empty_input_returns_no_pairs(spark, tmp_path):
    assert (
        rows(stories.coordinated_authors(spark, write_tables(tmp_path, posts=[]))) == []
    )
