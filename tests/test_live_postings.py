"""Tests for the postings LiveStories sends to the similarity join. All texts are synthetic."""

from __future__ import annotations

from storyweave.streaming.stories import LiveStories
from tests.samples import post, make_texts_with_unique_words
from tests.support import force_large_input_paths, frame, record_posting_counts, rows


def test_terms_unique_to_one_post_produce_no_postings(spark, tmp_path, monkeypatch):
    counts = record_posting_counts(monkeypatch)
    job = LiveStories(spark, str(tmp_path))
    posts = [
        post(n, 0, text) for n, text in make_texts_with_unique_words(40, "x").items()
    ]
    with force_large_input_paths(spark, 2000):
        job.process(job.prepare(frame(spark, "posts", posts)), 0)
    stories = job.result().select("cluster_id", "n_posts")
    assert dict(rows(stories)) == dict.fromkeys(range(0, 40, 2), 2)
    assert counts == [40]
