"""Filter and clean posts. Everything except `deduplicate_posts` also supports streaming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.functions.text import remove_control_chars
from storyweave.operators.skew import top_per_group

DEFAULT_LANGUAGE = "en"


def is_original(lang: str = DEFAULT_LANGUAGE) -> Column:
    """Return a predicate for posts whose language is exactly `lang` and that are not reposts."""
    return (F.col("lang") == lang) & F.expr("is_repost IS NULL OR NOT is_repost")


def filter_original_posts(posts: DataFrame, lang: str = DEFAULT_LANGUAGE) -> DataFrame:
    return posts.filter(is_original(lang))


def resolve_post_text(posts: DataFrame, flag_col: str = "is_reposted") -> DataFrame:
    """Use the embedded original's text where `flag_col` is true, falling back to the post's own."""
    return posts.withColumn(
        "text", F.expr(f"coalesce(if({flag_col}, reposted.text, NULL), text, '')")
    )


def strip_control_chars(posts: DataFrame) -> DataFrame:
    """Remove line breaks and other control characters from `text`."""
    return posts.withColumn("text", F.expr(remove_control_chars("text")))


def clean_posts(posts: DataFrame, lang: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Return the original posts in `lang`, with their text resolved and reduced to one line."""
    cleaned = strip_control_chars(resolve_post_text(filter_original_posts(posts, lang)))
    return cleaned.drop("lang", "is_repost", "is_reposted", "reposted_id", "reposted")


def blank_unused_texts(posts: DataFrame, lang: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Null out the texts that `clean_posts` would not use, to reduce shuffle size."""
    has_embedded_text = F.col("is_reposted") & F.col("reposted.text").isNotNull()
    return posts.withColumns(
        {
            "text": F.when(
                is_original(lang) & ~has_embedded_text.eqNullSafe(True), F.col("text")
            ),
            "reposted": F.when(
                is_original(lang) & has_embedded_text, F.col("reposted")
            ),
        }
    )


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate on `post_id`, keeping the row with the earliest `received_at`."""
    return top_per_group(posts, "post_id", "received_at", 1).drop("rank")


def has_keyword(keywords: Iterable[str]) -> Column:
    """Return a predicate matching any of `keywords`, ignoring case; true if none are given."""
    non_empty_keywords = [keyword for keyword in keywords if keyword]
    if not non_empty_keywords:
        return F.lit(True)
    return F.exists(
        F.lit(non_empty_keywords), lambda word: F.lower("text").contains(F.lower(word))
    )


def filter_keywords(posts: DataFrame, keywords: Iterable[str] = ()) -> DataFrame:
    return posts.filter(has_keyword(keywords))
