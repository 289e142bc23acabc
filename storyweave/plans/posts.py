"""Queries that filter and clean posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators import posts
from storyweave.operators.keywords import match_keyword_lists
from storyweave.sources.tables import read_table, repartition_small_scan


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that match each tracked keyword list."""
    raw_posts = read_table(spark, data_dir, "posts")
    keywords = read_table(spark, data_dir, "track_keywords")
    matches = match_keyword_lists(
        repartition_small_scan(raw_posts).select("post_id", "received_at", "text"),
        keywords,
    )
    return matches.select("list_name", "post_id", "received_at", "n_keywords")


def original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return English posts that are not reposts, without cleaning or deduplication."""
    originals = posts.filter_original_posts(read_table(spark, data_dir, "posts"))
    return originals.select("post_id", "user_id", "received_at", "text")


def resolved_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's text, using the embedded original's text if it is flagged as reposted."""
    return posts.resolve_post_text(read_table(spark, data_dir, "posts")).select(
        "post_id", "received_at", "text"
    )


def single_line_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's own text with control characters removed."""
    return posts.strip_control_chars(read_table(spark, data_dir, "posts")).select(
        "post_id", "received_at", "text"
    )


def clean_posts(
    spark: SparkSession, data_dir: str, lang: str = posts.DEFAULT_LANGUAGE
) -> DataFrame:
    """Return original posts in `lang`, with their text resolved and normalized to a single line."""
    return posts.clean_posts(read_table(spark, data_dir, "posts"), lang)
