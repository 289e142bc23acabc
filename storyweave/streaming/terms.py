"""Incrementally updated term statistics over the post stream."""

from __future__ import annotations

import math
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.functions import text
from storyweave.operators.posts import clean_posts
from storyweave.operators.skew import top_per_group
from storyweave.operators.weighting import Vocabulary
from storyweave.sources.journal import Step, Table, upsert
from storyweave.sources.scratch import measure
from storyweave.streaming.job import StreamJob

_EXPLODE_TERMS_EXPR = f"explode({text.terms_with_sentinel('text')}) AS term"


class DocumentFrequencies(StreamJob):
    """Maintains exact document frequencies over all cleaned posts so far."""

    tables = {
        "terms": Table(
            "term string, df bigint, first_seen timestamp",
            upsert("term", df="sum(df)", first_seen="min(first_seen)"),
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).selectExpr(
            _EXPLODE_TERMS_EXPR, "1L AS df", "received_at AS first_seen"
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        step.write("terms", batch)

    def result(self) -> DataFrame:
        """Return (term, df, idf, first_seen) for each term."""
        vocabulary = Vocabulary.from_counts(self.journal.read("terms"))
        return vocabulary.with_idf().select("term", "df", "idf", "first_seen")


class FrequentTerms(StreamJob):
    """Finds terms in at least `min_share` of posts using lossy counting (Manku and Motwani, 2002).

    Every `1 / error` posts, all counters are decremented and those at zero are evicted. This bounds
    the undercount by `error * N` and keeps the state from growing with the vocabulary.
    """

    tables = {"counters": Table("term string, df bigint")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_share: float = 0.01,
        error: float = 0.001,
    ):
        super().__init__(spark, folder)
        self.min_share, self.error = min_share, error

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).selectExpr(_EXPLODE_TERMS_EXPR, "1L AS df")

    def _decrements(self, n_docs: int) -> int:
        return math.floor(self.error * n_docs)

    def apply(self, batch: DataFrame, step: Step) -> None:
        combined = (
            self.journal.read("counters")
            .selectExpr("*", "df AS before")
            .union(batch.selectExpr("*", "0"))
        )
        counters, doc_counts = measure(
            combined.groupBy("term").agg(
                F.expr("sum(df) AS df"), F.expr("sum(before) AS before")
            ),
            "counters",
            before="coalesce(max(if(term = '', before, 0)), 0)",
            after="coalesce(max(if(term = '', df, 0)), 0)",
        )
        decrement = self._decrements(doc_counts["after"]) - self._decrements(
            doc_counts["before"]
        )
        step.write(
            "counters",
            counters.selectExpr(
                "term", f"df - if(term = '', 0, {decrement}) AS df"
            ).filter("df > 0"),
        )

    def result(self) -> DataFrame:
        """Return (term, df, n_docs) for each frequent term.

        Decrements are added back, so `df` is exact for a term that was tracked throughout.
        """
        counters = Vocabulary.from_counts(self.journal.read("counters"))
        estimates = counters.terms.selectExpr(
            "term",
            f"df + {self._decrements(counters.n_docs)} AS df",
            f"{counters.n_docs}L AS n_docs",
        )
        return estimates.filter(f"df >= {self.min_share} * n_docs")


class WindowCounts(StreamJob):
    """Counts distinct posts per `created_at` window and term.

    Redelivered posts must not be double-counted. By default there is no watermark, so processed
    posts are retained indefinitely in a keyed table, from which each micro-batch reads only the key
    ranges containing its ids. Setting `lateness` (e.g. "2 hours") adds a watermark: older rows are
    dropped, and the rest are deduplicated in Spark's state store.
    """

    tables = {
        "seen": Table(
            "post_id bigint, created_at timestamp, terms array<string>",
            lambda posts: posts.distinct(),
            key="post_id",
        ),
        "counts": Table(
            "window_start timestamp, term string, n_posts bigint",
            upsert("window_start", "term", n_posts="sum(n_posts)"),
        ),
    }
    window = slide = "10 minutes"

    def __init__(self, spark: SparkSession, folder: str, lateness: str | None = None):
        super().__init__(spark, folder)
        self.lateness = lateness

    @abstractmethod
    def terms(self) -> str:
        """Return a SQL expression that extracts the array of terms to count from `text`."""

    def _mentions(self, posts: DataFrame) -> DataFrame:
        window = F.window("created_at", self.window, self.slide)
        return posts.select("post_id", window, F.expr("explode(terms) AS term"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = clean_posts(stream).selectExpr(
            "post_id", "created_at", f"{self.terms()} AS terms"
        )
        if not self.lateness:
            return posts
        return self._mentions(
            posts.withWatermark("created_at", self.lateness)
        ).dropDuplicates()

    def apply(self, batch: DataFrame, step: Step) -> None:
        if self.lateness:
            step.write("seen", self.journal.changes("seen").limit(0))
            mentions = batch
        else:
            posts = step.write("seen", batch)
            seen_posts = self.journal.read_near("seen", posts).join(
                posts, "post_id", "left_semi"
            )
            mentions = self._mentions(posts).subtract(self._mentions(seen_posts))
        step.write(
            "counts",
            mentions.selectExpr(
                "window.start AS window_start", "term", "1L AS n_posts"
            ),
        )


class PopularHashtags(WindowCounts):
    """Ranks hashtags by post count in ten-minute windows that slide every five minutes."""

    slide = "5 minutes"

    def terms(self) -> str:
        hashtags_expr = (
            f"filter({text.terms('text')}, term -> {text.is_hashtag('term')})"
        )
        return f"if(contains(text, '#'), {hashtags_expr}, NULL)"

    def result(self, k: int = 10) -> DataFrame:
        """Return (window_start, rank, hashtag, n_posts) for the top `k` hashtags per window."""
        top_k = top_per_group(
            self.journal.read("counts"), "window_start", "n_posts DESC, term", k
        )
        return top_k.selectExpr("window_start", "rank", "term AS hashtag", "n_posts")


class TermBursts(WindowCounts):
    """Detects terms whose post count spikes between consecutive ten-minute windows."""

    def terms(self) -> str:
        return text.terms("text")

    def result(self, min_posts: int = 5, growth_factor: int = 3) -> DataFrame:
        """Return (window_start, term, n_posts, n_before) for each burst.

        A burst requires `n_posts >= min_posts` and `n_posts > growth_factor * n_before`.
        """
        counts = self.journal.read("counts")
        previous_counts = counts.selectExpr(
            f"window_start + INTERVAL {self.window} AS window_start",
            "term",
            "n_posts AS n_before",
        )
        joined = counts.filter(f"n_posts >= {min_posts}").join(
            previous_counts, ["window_start", "term"], "left"
        )
        return joined.fillna(0, "n_before").filter(
            f"n_posts > {growth_factor} * n_before"
        )
