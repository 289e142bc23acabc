"""Find hashtags that are used for the same topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.text import is_hashtag
from storyweave.operators.profiles import similar_profiles
from storyweave.operators.similarity import DEFAULT_EPS
from storyweave.operators.skew import lookup
from storyweave.operators.weighting import pooled_weights, tokenize
from storyweave.sources.scratch import materialize, materialize_and_count


def related_hashtags(docs: DataFrame, eps: float = DEFAULT_EPS) -> DataFrame:
    """Return (tag_a, tag_b, score, n_together) for hashtags used in similar contexts.

    A hashtag's profile pools the non-hashtag tokens of all texts that contain it. `score` is the
    overlap of two profiles, and `n_together` counts the texts in which both tags co-occur.
    """
    tagged = tokenize(docs.filter("contains(text, '#')")).selectExpr(
        f"sort_array(array_distinct(filter(tokens, token -> {is_hashtag('token')}))) AS tags",
        f"filter(tokens, token -> NOT {is_hashtag('token')}) AS tokens",
    )
    tagged, n_tagged = materialize_and_count(tagged, "tagged")
    profiles = pooled_weights(tagged.selectExpr("explode(tags) AS id", "tokens"), "id")
    pairs = materialize(
        similar_profiles(profiles, None, eps, holders="df"), "tag-pairs"
    )

    # Join the distinct tag sets on `src`, the tag with the smaller profile.
    tag_sets = (
        tagged.filter("size(tags) > 1").groupBy("tags").agg(F.expr("count(*) AS n"))
    )
    exploded_tags = tag_sets.selectExpr("*", "explode(tags) AS src")
    candidates = lookup(
        exploded_tags, pairs, ["src"], spread_by="tags", heaviest=n_tagged
    )
    counts = candidates.filter("array_contains(tags, dst)").select(*pairs.columns, "n")
    by_pair = pairs.selectExpr("*", "0L AS n").union(counts).groupBy(pairs.columns)
    return by_pair.agg(F.expr("sum(n) AS n_together")).selectExpr(
        "least(src, dst) AS tag_a", "greatest(src, dst) AS tag_b", "score", "n_together"
    )
