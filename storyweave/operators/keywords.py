"""Stateless matching of posts against any number of keyword lists, for batch and streaming."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from storyweave.sources.scratch import materialize

# Keyword tables with up to this many distinct rows are inlined as a query literal.
MAX_INLINE_KEYWORDS = 2000

# Larger tables are joined. Each keyword is replicated across salts to spread out hot keys.
N_SALTS = 16
BUCKETS_PER_PARTITION = 64

# To prefilter substrings before the join, keyword prefixes are hashed into a fixed number of
# slots. This bounds the size of the only broadcast table.
PREFIX_LENGTH = 4
N_SLOTS = 1 << 20


def match_keyword_lists(
    posts: DataFrame, keywords: DataFrame, max_inline: int = MAX_INLINE_KEYWORDS
) -> DataFrame:
    """Return one row per post and matching list in `keywords` (list_name, keyword).

    Adds `list_name` and `n_keywords`, the number of the list's keywords found in the text as
    case-insensitive substrings. An empty list matches every post. `max_inline` affects only the
    query plan, not the result.
    """
    normalized = keywords.selectExpr(
        "list_name", "nullif(lower(keyword), '') AS keyword"
    ).distinct()
    keyword_rows = normalized.take(max_inline + 1)
    if len(keyword_rows) <= max_inline:
        return _match_inline(posts, keyword_rows)
    return _match_by_join(posts, materialize(normalized, "keywords"))


def _match_inline(
    posts: DataFrame, keyword_rows: list[tuple[str, str | None]]
) -> DataFrame:
    keywords_by_list: dict[str, list[str]] = {}
    for list_name, keyword in keyword_rows:
        keywords_by_list.setdefault(list_name, []).extend([keyword] if keyword else [])
    keyword_map = F.from_json(
        F.lit(json.dumps(keywords_by_list)), "map<string, array<string>>"
    )
    n_matches_sql = "size(filter(words, word -> contains(_lowered, word)))"
    counts_sql = f"transform_values(_lists, (name, words) -> if(size(words) > 0, {n_matches_sql}, NULL))"
    return (
        posts.withColumns({"_lists": keyword_map, "_lowered": F.expr("lower(text)")})
        .selectExpr(*posts.columns, f"explode({counts_sql}) AS (list_name, n_keywords)")
        .where("n_keywords IS NULL OR n_keywords > 0")
        .withColumn("n_keywords", F.expr("coalesce(n_keywords, 0L)"))
    )


def _match_by_join(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join candidate substrings to the keywords and count the hits per post and list.

    Streaming aggregations require state, so this uses a grouped map on each micro-batch instead.
    """
    keyed_posts = posts.selectExpr(
        "struct(*) AS post",
        "unhex(md5(to_json(struct(*)))) AS key",
        "lower(text) AS lowered",
    )
    # Every post emits the empty string, which serves as the join key for empty lists.
    list_sizes = keywords.groupBy("list_name").agg(F.count("keyword").alias("n"))
    join_keywords = keywords.dropna().union(
        list_sizes.where("n = 0").selectExpr("list_name", "''")
    )
    salted_keywords = join_keywords.selectExpr(
        "*", f"explode(sequence(0, {N_SALTS - 1})) AS salt"
    )
    substrings = _extract_candidate_substrings(keyed_posts, keywords).union(
        keyed_posts.selectExpr("key", "''")
    )
    hits = substrings.selectExpr("*", f"pmod(hash(key), {N_SALTS}) AS salt").join(
        materialize(salted_keywords, "filed-keywords"), ["keyword", "salt"]
    )
    hits = hits.selectExpr("key", "list_name", "nullif(keyword, '') AS keyword")
    posts_and_hits = keyed_posts.select("key", "post").unionByName(
        hits, allowMissingColumns=True
    )
    n_partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = posts_and_hits.groupBy(
        F.pmod(F.xxhash64("key"), BUCKETS_PER_PARTITION * n_partitions)
    )
    schema = posts_and_hits.selectExpr(
        "post", "list_name", "bigint(NULL) AS n_keywords"
    ).schema
    arrow_schema = to_arrow_schema(schema)
    hit_counts = buckets.applyInArrow(
        lambda bucket: _count_hits(bucket).cast(arrow_schema), schema
    )
    return hit_counts.select("post.*", "list_name", "n_keywords")


def _extract_candidate_substrings(
    keyed_posts: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return (key, keyword) for substrings matching a keyword's prefix hash and length mod 64."""
    by_slot = keywords.dropna().groupBy(
        F.expr(f"pmod(hash(left(keyword, {PREFIX_LENGTH})), {N_SLOTS}) AS slot")
    )
    length_masks = by_slot.agg(
        F.expr("bit_or(shiftleft(1L, length(keyword) % 64)) AS lengths")
    )
    prefixes_sql = f"regexp_extract_all(lowered, '(?s)(?=(.{{1,{PREFIX_LENGTH}}})).')"
    lengths_sql = "filter(sequence(n, length(lowered) - at), size -> bit_get(lengths, size % 64) = 1)"
    return (
        keyed_posts.selectExpr(
            "key", "lowered", f"posexplode({prefixes_sql}) AS (at, head)"
        )
        .selectExpr("*", "explode(sequence(1, length(head))) AS n")
        .selectExpr("*", f"pmod(hash(left(head, n)), {N_SLOTS}) AS slot")
        .join(F.broadcast(materialize(length_masks, "keyword-slots")), "slot")
        .selectExpr("*", f"explode({lengths_sql}) AS size")
        .selectExpr("key", "substring(lowered, at + 1, size) AS keyword")
    )


def _count_hits(bucket: pa.Table) -> pa.Table:
    posts = bucket.filter(bucket["list_name"].is_null())
    hits = bucket.select(["key", "list_name", "keyword"]).filter(
        bucket["list_name"].is_valid()
    )
    counts = hits.group_by(["key", "list_name"]).aggregate(
        [("keyword", "count_distinct")]
    )
    post_index = pa.table({"key": posts["key"], "row": np.arange(len(posts))})
    joined = counts.join(post_index, "key", join_type="inner")
    columns = (
        posts["post"].take(joined["row"]),
        joined["list_name"],
        joined["keyword_count_distinct"],
    )
    return pa.table(list(columns), ["post", "list_name", "n_keywords"])
