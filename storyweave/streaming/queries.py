"""Queries that run a streaming job over a whole input table and return its final result.

The job's tables and checkpoint are written to `output`; calling a query again with the same folder
resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators.clustering import cluster_texts
from storyweave.plans import text_files
from storyweave.plans.inputs import corpus_lines, load_indexed_corpus
from storyweave.sources.scratch import output_folder
from storyweave.sources.streams import stream_table
from storyweave.streaming.archive import CurrentPosts, FeedIngest, PostArchive
from storyweave.streaming.job import configure_writer
from storyweave.streaming.ledger import BatchLedger, BatchPreview
from storyweave.streaming.routing import ClusterRouter, FirstMentions, FrozenIndex
from storyweave.streaming.terms import (
    DocumentFrequencies,
    FrequentTerms,
    PopularHashtags,
    TermBursts,
)


def read_post_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the post stream with its schema and write every record to `<output>/posts`."""
    output = output_folder(spark, output)
    posts = stream_table(spark, data_dir, "posts")
    configure_writer(posts.writeStream.format("parquet"), output, None).start(
        f"{output}/posts"
    ).awaitTermination()
    landed = spark.read.schema(posts.schema).parquet(f"{output}/posts")
    return landed.selectExpr("* EXCEPT (reposted)", "reposted.text AS reposted_text")


def ingest_post_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the raw messages, store the typed posts and quarantine malformed messages."""
    job = FeedIngest(spark, output_folder(spark, output))
    messages = job.run(stream_table(spark, data_dir, "post_feed"))
    return messages.select(
        "feed_offset",
        "kind",
        "post_id",
        "text",
        "lang",
        "is_repost",
        "is_reposted",
        "reposted_text",
    )


def collect_then_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline, from raw messages to text folders to a cluster report."""
    feed = stream_table(spark, data_dir, "post_feed")
    return text_files.collect_then_cluster(feed, output_folder(spark, output)).drop(
        "is_core"
    )


def stream_apply_deletions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the feed's current posts after applying all edits and deletions."""
    job = CurrentPosts(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "post_feed"))


def stream_post_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered posts and return one row per post."""
    job = PostArchive(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_batch_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the post count, running total and quota-exceeded flag per two-second batch."""
    job = BatchLedger(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_batch_preview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the first ten cleaned posts of every two-second batch."""
    job = BatchPreview(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the document frequency and IDF of every term in the stream."""
    job = DocumentFrequencies(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the most frequent terms in the stream using bounded memory."""
    job = FrequentTerms(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_popular_hashtags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top ten hashtags per sliding window."""
    job = PopularHashtags(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_term_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the terms whose frequency spikes from one window to the next."""
    job = TermBursts(spark, output_folder(spark, output))
    return job.run(stream_table(spark, data_dir, "posts"))


def stream_assign_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each post to a corpus cluster. The cluster seeds are stored in `<output>/seeds`."""
    output = output_folder(spark, output)
    seeds = FrozenIndex.load_or_build(
        spark,
        f"{output}/seeds",
        lambda: FrozenIndex.of_seeds(cluster_texts(corpus_lines(spark, data_dir))),
    )
    return ClusterRouter(spark, output, seeds).run(
        stream_table(spark, data_dir, "posts")
    )


def stream_first_mentions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag new lines with no similar earlier text. The corpus is indexed in `<output>/index`."""
    output = output_folder(spark, output)
    corpus = FrozenIndex.load_or_build(
        spark,
        f"{output}/index",
        lambda: FrozenIndex.of_corpus(load_indexed_corpus(spark, data_dir)),
    )
    return FirstMentions(spark, output, corpus).run(
        stream_table(spark, data_dir, "fresh_lines")
    )
