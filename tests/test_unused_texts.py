"""Test that text discarded by cleaning is pruned before shuffling. All posts are synthetic."""

from __future__ import annotations

import random
from itertools import product

from storyweave.operators import posts
from storyweave.plans.insights import topic_reach
from tests.samples import post
from tests.support import (
    assert_same_rows,
    at,
    frame,
    rows,
    measure_shuffle_bytes,
    write_tables,
)


def test_blanking_unused_texts_preserves_cleaned_posts(spark):
    flags = (True, False, None)
    embedded = (None, {"text": None}, {"text": "embedded"})
    cases = product(("own", None), ("en", "fr", None), flags, flags, embedded)
    columns = "text", "lang", "is_repost", "is_reposted", "reposted"
    input_rows = [
        post(n, n) | dict(zip(columns, values)) for n, values in enumerate(cases)
    ]
    df = frame(spark, "posts", input_rows)
    assert_same_rows(
        posts.clean_posts(posts.blank_unused_texts(df)), posts.clean_posts(df)
    )


def test_reposts_are_counted_without_shuffling_their_texts(spark, tmp_path):
    rng, actual = random.Random(0), []
    originals = [post(n, n, "storm warning") for n in range(3)] + [
        post(3, 3, "quiet day")
    ]
    fields = {"is_repost": True, "reposted_id": 1}
    reposts = [post(n, n, rng.randbytes(5000).hex(), **fields) for n in range(10, 60)]
    input_dir = write_tables(tmp_path, posts=originals + reposts)
    assert (
        measure_shuffle_bytes(
            spark, lambda: actual.extend(rows(topic_reach(spark, input_dir)))
        )
        < 50_000
    )
    assert actual == [(0, 3, 3, at(0), 50)]
