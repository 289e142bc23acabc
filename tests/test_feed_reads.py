"""Test the number of key scans and state reads per micro-batch. All messages are synthetic."""

from __future__ import annotations

import pytest

from storyweave.sources.journal import Journal
from storyweave.sources.keyed import near_keys
from tests.support import rows
from tests.test_feed_clusters import FeedHarness, make_delete_message, link, said


def record_calls(monkeypatch, target_cls: type, method_name: str) -> list[tuple]:
    calls = []
    original = getattr(target_cls, method_name)

    def wrapper(self, *args, **kwargs):
        calls.append(args)
        return original(self, *args, **kwargs)

    monkeypatch.setattr(target_cls, method_name, wrapper)
    return calls


@pytest.mark.parametrize("n_keys, n_scans", [(0, 1), (6000, 1), (30_000, 2)])
def test_hashed_keys_are_not_scanned_once_per_byte(spark, monkeypatch, n_keys, n_scans):
    table_df = spark.range(40_000).selectExpr("xxhash64(id) AS key")
    keys_df = spark.range(2 * n_keys).selectExpr(
        "if(id > 0, xxhash64(id DIV 2), NULL) AS key"
    )
    scans = record_calls(monkeypatch, type(keys_df), "toArrow")
    filtered_df = near_keys(table_df, keys_df, "key")
    assert len(scans) == n_scans
    assert set(rows(keys_df.dropna())) <= set(rows(filtered_df))


def test_handles_edge_case_messages_and_retracted_postings_with_few_reads(
    spark, tmp_path, monkeypatch
):
    feed = FeedHarness(spark, tmp_path)
    chain = {n: said(n, link(n)) for n in range(5)}
    edge_cases = {
        10: said(1, link(1)),
        11: said(7, None),
        12: said(8, ""),
        13: "",
        14: "null",
    }
    assert feed.clusters_after(feed.land(chain | edge_cases)) == {1}
    assert (
        feed.clusters_after(
            feed.land({20: make_delete_message(2), 21: make_delete_message(2)})
        )
        == set()
    )

    # The deleted text reappears in a new post while its retracted postings are still stored.
    reads = record_calls(monkeypatch, Journal, "read_keys")
    assert feed.clusters_after(
        feed.land({30: said(9, link(2)), 31: said(6, link(0))})
    ) == {0}
    tables = [name for name, *_ in reads]
    assert (tables.count("arcs"), tables.count("postings")) == (3, 0)
