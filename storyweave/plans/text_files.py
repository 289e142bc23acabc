"""Jobs that import, vectorize and cluster text files, or collect a feed and cluster it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.operators.clustering import ONE_HOP, Parameters, cluster_texts
from storyweave.operators.corpus import index_corpus
from storyweave.operators.density import with_cluster_columns
from storyweave.operators.feed import extract_posts, parse_feed
from storyweave.operators.lines import deduplicate_lines, explode_copies
from storyweave.operators.weighting import Vocabulary, document_vectors, term_frequency
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import (
    publish_together,
    replacing,
    repartition_small_scan,
    write_table,
)
from storyweave.sources.text_files import read_lines
from storyweave.streaming.collector import Collector

log = logging.getLogger(__name__)


def import_text_files(spark: SparkSession, pattern: str, output: str) -> DataFrame:
    """Load lines from files matching `pattern` into `<output>/corpus` and return the table.

    The schema is (text, copy_no, copies, doc_id). IDs are deterministic for the same input lines.
    """
    distinct_texts, n_lines = deduplicate_lines(read_lines(spark, pattern))
    lines = explode_copies(distinct_texts, n_lines).select(
        "text", "copy_no", "copies", "doc_id"
    )
    with replacing(spark, f"{output}/corpus") as staging_dir:
        lines.write.parquet(staging_dir)
        n_ids = (
            spark.read.schema("doc_id bigint").parquet(staging_dir).distinct().count()
        )
        if n_ids != n_lines:
            raise RuntimeError(f"{n_lines} lines were given {n_ids} distinct ids")
    log.info("Imported %d lines", n_lines)
    return spark.read.schema(lines.schema).parquet(f"{output}/corpus")


def vectorize_text_files(spark: SparkSession, pattern: str, output: str) -> DataFrame:
    """Vectorize text files and publish the `tf`, `idf` and `vectors` tables to `<output>/weights`.

    Replaces the tables together, then reads them to return (term, df, idf, mean_tf, max_weight).
    """
    distinct_texts, n_lines = deduplicate_lines(read_lines(spark, pattern))
    docs = explode_copies(repartition_small_scan(distinct_texts), n_lines).select(
        "doc_id", "text"
    )
    weights_dir = f"{output}/weights"
    with replacing(spark, weights_dir) as staging_dir:
        tf = write_table(term_frequency(docs), f"{staging_dir}/tf")
        terms = Vocabulary(
            tf.groupBy("term").agg(F.expr("count(*) AS df")), n_lines
        ).with_idf()
        vocabulary = Vocabulary(
            write_table(terms, f"{staging_dir}/idf").drop("idf"), n_lines
        )
        vectors = write_table(
            document_vectors(docs, vocabulary.weigh(tf)), f"{staging_dir}/vectors"
        )
        write_table(_build_summary(spark, n_lines), f"{staging_dir}/summary")
    log.info("Vectorized %d documents", n_lines)
    tf, terms, vectors = (
        spark.read.schema(table.schema).parquet(f"{weights_dir}/{name}")
        for name, table in (("tf", tf), ("idf", terms), ("vectors", vectors))
    )
    weights = vectors.selectExpr("explode(vector) AS (term, weight)")
    by_term = tf.unionByName(weights, allowMissingColumns=True).groupBy("term")
    term_stats = by_term.agg(
        F.expr("avg(tf) AS mean_tf"), F.expr("max(weight) AS max_weight")
    )
    return terms.join(term_stats, "term")


def cluster_text_files(
    spark: SparkSession, pattern: str, output: str, params: Parameters = ONE_HOP
) -> DataFrame:
    """Run the main job, `cluster_lines`, on files and directories matching the glob `pattern`."""
    return cluster_lines(read_lines(spark, pattern), output, params)


def cluster_lines(
    lines: DataFrame, output: str, params: Parameters = ONE_HOP
) -> DataFrame:
    """Cluster `lines` in byte order of the `text` column and publish the report.

    Writes two tables to `<output>/report`: `clusters` (cluster_id, size, doc_id, text), with one
    row per clustered line, and `summary` (n_lines). Returns one row per distinct text: (text,
    copies, is_core, seed_text, cluster_size), where the last two are null for noise.
    """
    spark = lines.sparkSession
    distinct_texts, n_lines = deduplicate_lines(lines)
    log.info("Analysing %d lines", n_lines)
    clustering = cluster_texts(
        index_corpus(repartition_small_scan(distinct_texts), weight="copies"), params
    )
    seed_texts = distinct_texts.selectExpr("doc_id AS cluster_id", "text AS seed_text")
    clusters = clustering.sizes().join(seed_texts, "cluster_id")
    enriched_docs = with_cluster_columns(
        clustering.documents(), clusters, "doc_id", n_lines
    )
    enriched_docs = materialize(enriched_docs, "described")

    members = explode_copies(enriched_docs.filter("cluster_id IS NOT NULL"), n_lines)
    report = members.select("cluster_id", "size", "doc_id", "text")
    publish_together(
        {"clusters": report, "summary": _build_summary(spark, n_lines)},
        f"{output}/report",
    )
    return enriched_docs.selectExpr(
        "text", "copies", "is_core", "seed_text", "size AS cluster_size"
    )


def collect_then_cluster(
    feed: DataFrame, output: str, params: Parameters = ONE_HOP
) -> DataFrame:
    """Ingest posts from the raw message stream `feed` into `<output>/lines`, then cluster them.

    Reruns ingest only new messages. Returns the result of `cluster_lines`.
    """
    collector = Collector(
        feed.sparkSession, f"{output}/collector", f"{output}/lines/posts"
    )
    return cluster_lines(collector.run(extract_posts(parse_feed(feed))), output, params)


def _build_summary(spark: SparkSession, n_lines: int) -> DataFrame:
    return spark.sql(f"SELECT {n_lines}L AS n_lines")
