"""Tests for collecting streamed posts into directories of text files. All posts are synthetic."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from storyweave.cli import main
from storyweave.streaming.collector import Collector, QuotaCollector
from tests.samples import SMALL_CORPUS, post
from tests.streams import MicroBatchFileSource, run_and_fail_after
from tests.support import START, assert_same_rows, at, rows

# Batches of 30, 0, 20, 5 and 7 English posts: a total of 50 is within the quota, and 55 exceeds it.
BATCH_SIZES = {0: 30, 4: 20, 6: 5, 8: 7}
POSTS = [
    post(100 * second + n, second + n / 20, f"post\n{n}" if n else None)
    for second, size in BATCH_SIZES.items()
    for n in range(size)
]
POSTS.insert(30, post(299, 3, lang="fr"))
EXPECTED_ROWS = [
    (at(second), f"post{n}" if n else "", BATCH_SIZES[second], total)
    for second, total in ((0, 30), (4, 50), (6, 55))
    for n in range(BATCH_SIZES[second])
]


@pytest.fixture
def source(spark, tmp_path):
    return MicroBatchFileSource(spark, tmp_path, "posts")


def make_collector_factory(collector_cls, spark, tmp_path):
    return partial(collector_cls, spark, f"{tmp_path}/state", f"{tmp_path}/lines/posts")


def test_stops_after_batch_that_exceeds_quota(spark, tmp_path, source):
    collector = make_collector_factory(QuotaCollector, spark, tmp_path)()
    assert_same_rows(collector.run(source.land(POSTS), every="1 second"), EXPECTED_ROWS)
    assert not spark.streams.active
    folders = sorted(path.name for path in (tmp_path / "lines").iterdir())
    assert folders == [
        f"posts-{(int(START.timestamp()) + second) * 1000}" for second in (0, 4, 6)
    ]
    preview_ids = {
        post_id for (post_id,) in rows(collector.previews().select("post_id"))
    }
    assert preview_ids == {*range(10), *range(400, 410), *range(600, 605)}


def test_output_is_unaffected_by_micro_batch_boundaries_and_failures(
    spark, tmp_path, source
):
    make_collector = make_collector_factory(QuotaCollector, spark, tmp_path)
    run_and_fail_after("apply", make_collector(), source.land(POSTS[:12]))
    make_collector().run(source.land(POSTS[12:53]))
    run_and_fail_after("process", make_collector(), source.land(POSTS[53:58]))
    assert_same_rows(make_collector().run(source.land(POSTS[58:])), EXPECTED_ROWS)


def test_restart_finishes_moving_committed_batch(spark, tmp_path, source):
    make_collector = make_collector_factory(Collector, spark, tmp_path)
    (tmp_path / "lines").write_text("a file where the folder should be")
    with pytest.raises(StreamingQueryException):
        make_collector().run(source.land(POSTS[:30], POSTS[30:31], POSTS[31:]))
    (tmp_path / "lines").unlink()
    collector = make_collector()
    assert collector.journal.n_steps == 1
    assert collector.run(source.land()).count() == 62
    assert rows(collector.ledger()) == [(0, 30, 30), (1, 0, 30), (2, 32, 62)]


def test_stores_nothing_when_all_posts_are_filtered_out(spark, tmp_path, source):
    assert (
        make_collector_factory(QuotaCollector, spark, tmp_path)()
        .run(source.land(POSTS[30:31]))
        .count()
        == 0
    )


def test_collect_filters_json_by_language_and_keyword(spark, tmp_path, source):
    posts = [
        post(1, 0, "le Chat", lang="fr"),
        post(2, 0, "le chien", lang="fr"),
        post(3, 0, "chat"),
    ]
    (source.folder / "posts.json").write_text(
        "\n".join(json.dumps(record, default=str) for record in posts)
    )
    path_args = [
        "--source",
        str(source.folder),
        "--output",
        f"{tmp_path}/state",
        "--prefix",
        f"{tmp_path}/posts",
    ]
    main(
        ["collect", *path_args, "--format", "json", "--lang", "fr", "--keyword", "chat"]
    )
    assert [path.read_text() for path in tmp_path.glob("posts-*/part*")] == [
        "le Chat\n"
    ]


def test_second_run_collects_incrementally_and_clusters_all_posts(spark, tmp_path):
    feed = MicroBatchFileSource(spark, tmp_path, "post_feed")
    messages = [
        (
            post_id,
            at(post_id),
            json.dumps({"post_id": post_id, "text": text, "lang": "en"}),
        )
        for post_id, text in SMALL_CORPUS.items()
    ]
    for batch in (messages[:3], messages[3:]):
        feed.land([*batch, (99, at(0), '{"delete":{"post_id":1}}')])
        main(
            [
                "collect-and-cluster",
                "--source",
                str(feed.folder),
                "--output",
                f"{tmp_path}/out",
            ]
        )
    assert rows(spark.read.parquet(f"{tmp_path}/out/report/summary")) == [(8,)]
    report = spark.read.parquet(f"{tmp_path}/out/report/clusters").select(
        "size", "text"
    )
    assert_same_rows(
        report,
        [(3 if post_id < 4 else 2, SMALL_CORPUS[post_id]) for post_id in range(1, 6)],
    )


def test_later_rows_close_collector_even_if_filtered_out(spark, tmp_path, source):
    collector = make_collector_factory(QuotaCollector, spark, tmp_path)(
        keywords=["rare"]
    )
    matching_posts = [post(n, 0, "a rare word") for n in range(60)]
    excluded_posts = [post(100, 2, "something else"), post(101, 4, "rare", lang="fr")]
    assert (
        collector.run(source.land(matching_posts)).count() == 60
        and not collector.is_closed
    )
    assert (
        collector.run(source.land(excluded_posts)).count() == 60 and collector.is_closed
    )
