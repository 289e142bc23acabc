"""Queries that profile, compare and evaluate clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storyweave.functions.windows import MINUTE
from storyweave.operators import centres, density, estimates, levels, reports
from storyweave.operators.clustering import (
    ONE_HOP,
    TRANSITIVE,
    cluster_graph,
    cluster_texts,
)
from storyweave.operators.density import DbscanParams
from storyweave.operators.graph import build_density_graph
from storyweave.operators.posts import (
    clean_posts,
    deduplicate_posts,
    blank_unused_texts,
)
from storyweave.operators.similarity import DEFAULT_EPS
from storyweave.plans.inputs import corpus_lines, load_indexed_corpus
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import read_table, repartition_small_scan


def cluster_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters by size for both one-hop and transitive expansion."""
    corpus = load_indexed_corpus(spark, data_dir)
    graph = build_density_graph(corpus)
    one_hop, transitive = (
        reports.size_distribution(cluster_graph(corpus, graph, params)).selectExpr(
            f"'{params.expansion}' AS expansion", "*"
        )
        for params in (ONE_HOP, TRANSITIVE)
    )
    return one_hop.union(transitive)


def cluster_top_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Label each one-hop cluster with the `k` highest-weighted terms of its centroid."""
    return centres.cluster_top_terms(cluster_texts(corpus_lines(spark, data_dir)), k)


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line closest to each transitive cluster's centroid, with cluster cohesion."""
    representatives = centres.cluster_representatives(
        cluster_texts(corpus_lines(spark, data_dir), TRANSITIVE)
    )
    lines = read_table(spark, data_dir, "corpus_lines")
    return representatives.join(lines, "doc_id").select(
        "cluster_id", "size", "doc_id", "text", "best_fit", "mean_fit"
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for each transitive cluster."""
    return centres.cluster_silhouettes(
        cluster_texts(corpus_lines(spark, data_dir), TRANSITIVE)
    )


def cluster_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of one-hop clusters connected by an edge, which may cover the same story."""
    return reports.cluster_links(cluster_texts(corpus_lines(spark, data_dir)))


def cluster_timeline(
    spark: SparkSession, data_dir: str, seconds: int = 10 * MINUTE
) -> DataFrame:
    """Report each transitive cluster's growth by ingestion-time window and flag its peak."""
    lines = cluster_texts(corpus_lines(spark, data_dir), TRANSITIVE).documents()
    return reports.cluster_timeline(lines, "stored_at", seconds)


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each one-hop cluster's purity against human-assigned category labels."""
    lines = cluster_texts(corpus_lines(spark, data_dir)).documents()
    return reports.label_agreement(lines, read_table(spark, data_dir, "line_labels"))


def compare_clusterings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster assignments across expansion modes and similarity metrics."""
    corpus = load_indexed_corpus(spark, data_dir)
    # Since cosine <= overlap <= 2 * cosine, one similarity join yields the edges for both metrics.
    graph = build_density_graph(corpus, tightest=2 * DEFAULT_EPS)
    dbscan_params = [DbscanParams(), DbscanParams.above(DEFAULT_EPS, score="cosine")]
    layers = materialize(density.dbscan_layers(graph, dbscan_params), "layers")
    clusterings = {
        "one_hop": density.one_hop_clusters(graph),
        "transitive": layers.filter("layer = 0"),
        "transitive_cosine": layers.filter("layer = 1"),
    }
    return reports.compare_clusterings(clusterings, corpus.n_docs)


def parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.2, 0.3, 0.4, 0.5),
    min_sizes: Sequence[int] = (3, 5, 10),
) -> DataFrame:
    """Run transitive clustering over a grid of thresholds and minimum sizes to tune both."""
    return levels.parameter_sweep(
        load_indexed_corpus(spark, data_dir), thresholds, min_sizes
    )


def density_hierarchy(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.2, 0.3, 0.4, 0.6, 0.8),
) -> DataFrame:
    """Build the hierarchy of nested clusters at increasing similarity thresholds."""
    return levels.density_hierarchy(load_indexed_corpus(spark, data_dir), thresholds)


def stable_density_clusters(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
) -> DataFrame:
    """Return each line's most stable cluster and the threshold at which that cluster appears."""
    corpus = load_indexed_corpus(spark, data_dir)
    clusters = levels.select_stable_clusters(corpus, thresholds)
    return corpus.copies.per_document(clusters).select(
        "doc_id", "cluster_id", "eps", "stability"
    )


def topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the raw posts into stories and count each story's posts, authors and reposts."""
    raw_posts = blank_unused_texts(read_table(spark, data_dir, "posts"))
    posts = materialize(deduplicate_posts(raw_posts).drop("received_at"), "posts")
    originals = clean_posts(posts).withColumnRenamed("post_id", "doc_id")
    return reports.story_reach(
        cluster_texts(originals, TRANSITIVE).documents(), posts.filter("is_repost")
    )


def approx_vocabulary_growth(
    spark: SparkSession, data_dir: str, seconds: int = 10 * MINUTE
) -> DataFrame:
    """Estimate vocabulary growth by ingestion-time window."""
    posts = clean_posts(repartition_small_scan(read_table(spark, data_dir, "posts")))
    return estimates.vocabulary_growth(posts, "received_at", seconds)
