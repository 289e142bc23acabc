"""Tests for sliding-window clustering against batch DBSCAN. All messages are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from storyweave.cli import main
from storyweave.streaming.recent_clusters import RecentClusters
from tests.samples import story_corpus
from tests.streams import MicroBatchFileSource, run_and_fail_after
from tests.support import assert_same_rows, at, documents, rows, write_tables
from tests.test_feed_clusters import (
    CORPUS,
    make_delete_message,
    reference_clusters,
    link,
    said,
)

WINDOW_SECONDS = 100

TimedMessages = dict[int, tuple[float | None, dict]]


def feed_rows(messages: TimedMessages) -> list[tuple]:
    return [
        (offset, None if event_time is None else at(event_time), json.dumps(message))
        for offset, (event_time, message) in messages.items()
    ]


def reference_window_clusters(messages: TimedMessages) -> list[tuple]:
    """Recompute clusters, excluding expired or undated versions by nulling their language."""
    now = max(
        event_time for event_time, _ in messages.values() if event_time is not None
    )
    return reference_clusters(
        {
            offset: message
            | (
                {"lang": None}
                if event_time is None or event_time <= now - WINDOW_SECONDS
                else {}
            )
            for offset, (event_time, message) in messages.items()
        }
    )


def test_stories_split_and_end_as_their_posts_expire(spark, tmp_path):
    source = MicroBatchFileSource(spark, tmp_path, "post_feed")
    corpus = documents(spark, CORPUS)

    def make_job(window_seconds: int = WINDOW_SECONDS) -> RecentClusters:
        return RecentClusters.weighed_by(
            corpus, f"{tmp_path}/job", window_seconds=window_seconds
        )

    first_batch = {
        100 + n: (10 if n in (2, 5) else 10.000001, said(n, link(n))) for n in range(11)
    }
    first_batch |= {
        120: (None, said(20, link(3))),
        121: (0, said(21, None)),
        122: (0, said(22, "gone")),
    }
    assert_same_rows(
        make_job().run(source.land(feed_rows(first_batch))),
        reference_window_clusters(first_batch),
    )

    # The bridge post is exactly at the window boundary, and an edit refreshes the other post with
    # that timestamp. The job fails after its own commit, so Spark replays the micro-batch.
    second_batch = {
        130: (110, said(2, link(2))),
        131: (5, said(30, link(5))),
        132: (50, make_delete_message(22)),
    }
    stream = source.land(feed_rows(second_batch))
    run_and_fail_after("process", make_job(), stream)
    assert_same_rows(
        make_job().run(stream), reference_window_clusters(first_batch | second_batch)
    )

    # A late-arriving older version does not restore an expired post.
    third_batch = {9: (200, said(5, link(5)))}
    assert_same_rows(
        make_job().run(source.land(feed_rows(third_batch))), [(2, 1, "noise", None)]
    )
    assert rows(make_job().events().select("batch_id", "event")) == [
        (0, "born"),
        *[(1, "split")] * 2,
        *[(2, "ended")] * 2,
    ]
    state_tables = map(
        make_job().journal.read, ("arrivals", "vectors", "arcs", "labels")
    )
    assert [table.count() for table in state_tables] == [1, 1, 0, 0]
    with pytest.raises(ValueError, match=f"window_seconds={WINDOW_SECONDS}"):
        make_job(2 * WINDOW_SECONDS)


def test_cli_handles_out_of_order_feed(spark, tmp_path):
    rng = random.Random(3)
    texts = list(story_corpus(60, seed=2).values())
    posts = [said(rng.randrange(200), rng.choice(texts)) for _ in range(240)]
    payloads = [
        make_delete_message(post["post_id"]) if rng.random() < 0.1 else post
        for post in posts
    ]
    messages = {
        n: (n + rng.randrange(30), payload) for n, payload in enumerate(payloads)
    }
    out_of_order_rows = sorted(
        feed_rows(messages), key=lambda row: row[0] + rng.randrange(120)
    )
    source = MicroBatchFileSource(spark, tmp_path, "post_feed")
    source.land(out_of_order_rows[:150], out_of_order_rows[150:])

    input_dir = write_tables(
        tmp_path / "data", corpus_lines=[(n, at(0), CORPUS[n]) for n in CORPUS]
    )
    path_args = (
        "--source",
        str(source.folder),
        "--data",
        input_dir,
        "--output",
        f"{tmp_path}/job",
    )
    main(
        [
            "follow-feed",
            "--window-seconds",
            str(WINDOW_SECONDS),
            "--files-per-batch",
            "1",
            *path_args,
        ]
    )
    expected = reference_window_clusters(messages)
    assert any(role == "core" for _, _, role, _ in expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/job/result"), expected)
