"""Streaming jobs that incrementally maintain post tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storyweave.operators.feed import parse_feed
from storyweave.operators.posts import clean_posts
from storyweave.operators.skew import top_per_group
from storyweave.sources.journal import Step, Table
from storyweave.streaming.job import StreamJob, configure_writer


class FeedIngest:
    """Validates raw messages and appends them to the table `<folder>/messages`, exactly once.

    The table is partitioned by `kind`, which separates parsed posts from quarantined messages.
    """

    SCHEMA = (
        "feed_offset bigint, received_at timestamp, payload string, post_id bigint, text string,"
        " lang string, is_repost boolean, is_reposted boolean, reposted_text string, kind string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        messages = parse_feed(stream).withColumn(
            "payload", F.expr("if(kind = 'bad', payload, NULL)")
        )
        writer = messages.writeStream.format("parquet").partitionBy("kind")
        return configure_writer(writer, self.folder, every).start(
            f"{self.folder}/messages"
        )

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        self.start(stream, every).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return all messages ingested so far."""
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/messages")

    def posts(self) -> DataFrame:
        return self.result().filter("kind = 'post'").drop("kind", "payload")

    def quarantine(self) -> DataFrame:
        return (
            self.result()
            .filter("kind = 'bad'")
            .select("feed_offset", "received_at", "payload")
        )


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    deduplicated = deliveries.groupBy("post_id").agg(
        F.expr("min(struct(received_at, user_id, created_at, text)) AS first"),
        F.expr("sum(n_deliveries) AS n_deliveries"),
    )
    return deduplicated.select(
        "post_id",
        "first.user_id",
        "first.created_at",
        "first.received_at",
        "first.text",
        "n_deliveries",
    )


class PostArchive(StreamJob):
    """Keeps each cleaned post's earliest delivery, even if read late, and its delivery count."""

    tables = {
        "posts": Table(
            "post_id bigint, user_id bigint, created_at timestamp, received_at timestamp,"
            " text string, n_deliveries bigint",
            _deduplicate_deliveries,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).selectExpr("*", "1L AS n_deliveries")

    def apply(self, batch: DataFrame, step: Step) -> None:
        step.write("posts", batch)

    def result(self) -> DataFrame:
        return self.journal.read("posts")


def deciding_message(messages: DataFrame) -> DataFrame:
    """Return each post's delete event if it has one, otherwise its latest message."""
    return top_per_group(
        messages, "post_id", "is_deleted DESC, feed_offset DESC", 1
    ).drop("rank")


class CurrentPosts(StreamJob):
    """Maintains the latest version of every non-deleted post in a raw feed.

    A delete event replaces the post with a tombstone that has no text and suppresses later updates.
    """

    tables = {
        "posts": Table(
            "post_id bigint, feed_offset bigint, text string, lang string, is_deleted boolean",
            deciding_message,
        )
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_feed(stream)
            .filter("kind IN ('post', 'delete')")
            .selectExpr(
                "post_id",
                "feed_offset",
                "text",
                "lang",
                "kind = 'delete' AS is_deleted",
            )
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        step.write("posts", batch)

    def result(self) -> DataFrame:
        """Return (post_id, feed_offset, text, lang) for every non-deleted post."""
        return self.journal.read("posts").filter("NOT is_deleted").drop("is_deleted")
