"""Queries for story summaries, communities, origins, keywords and coordinated activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators import echoes, rings, suggestions, summaries, term_sets
from storyweave.operators.clustering import TRANSITIVE, cluster_texts
from storyweave.operators.communities import find_communities
from storyweave.operators.corpus import Corpus, index_corpus
from storyweave.operators.echoes import CoordinationParams
from storyweave.operators.graph import build_similarity_graph
from storyweave.operators.lineage import trace_origins
from storyweave.operators.posts import (
    clean_posts,
    filter_original_posts,
    deduplicate_posts,
    blank_unused_texts,
)
from storyweave.plans.inputs import corpus_lines, load_indexed_corpus
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import read_table, repartition_small_scan


def _load_indexed_posts(spark: SparkSession, data_dir: str) -> Corpus:
    """Deduplicate posts by earliest delivery, then clean and index the English originals."""
    raw_posts = blank_unused_texts(read_table(spark, data_dir, "posts"))
    originals = clean_posts(deduplicate_posts(raw_posts))
    docs = originals.selectExpr("post_id AS doc_id", "user_id", "created_at", "text")
    return index_corpus(repartition_small_scan(materialize(docs, "originals")))


def story_summaries(
    spark: SparkSession, data_dir: str, max_picks: int = summaries.DEFAULT_PICKS
) -> DataFrame:
    """Build an extractive summary of each transitive cluster that covers its shared terms.

    `gain` is the fraction of shared term weight that a line adds; `coverage` is its running total.
    """
    clustering = cluster_texts(corpus_lines(spark, data_dir), TRANSITIVE)
    selected_docs = summaries.summarize_clusters(clustering, max_picks)
    lines = selected_docs.join(read_table(spark, data_dir, "corpus_lines"), "doc_id")
    return lines.select("cluster_id", "rank", "doc_id", "text", "gain", "coverage")


def story_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Assign lines to communities, separating stories connected by only a few spurious edges.

    `strength` is the sum of a line's edge scores. Isolated lines have no community. A higher
    `resolution` gives smaller communities.
    """
    corpus = load_indexed_corpus(spark, data_dir)
    lines = corpus.copies.per_document(
        find_communities(build_similarity_graph(corpus), resolution)
    )
    return lines.fillna(0.0, "strength").select(
        "doc_id", "strength", "community_id", "size"
    )


def story_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's lineage: its most likely parent, root post and descendant count."""
    corpus = _load_indexed_posts(spark, data_dir)
    return trace_origins(corpus, build_similarity_graph(corpus)).withColumnRenamed(
        "doc_id", "post_id"
    )


def coordinated_authors(
    spark: SparkSession, data_dir: str, echo: CoordinationParams = CoordinationParams()
) -> DataFrame:
    """Find account pairs that repeatedly post similar texts, by default within ten minutes."""
    return echoes.find_coordinated_authors(_load_indexed_posts(spark, data_dir), echo)


def coordinated_rings(
    spark: SparkSession,
    data_dir: str,
    echo: CoordinationParams = CoordinationParams(),
    min_partners: int = rings.DEFAULT_MIN_PARTNERS,
) -> DataFrame:
    """Return each coordinated account and its ring (a k-core component, with k = `min_partners`).

    `core_number` is the largest `min_partners` for which the account still belongs to a ring.
    """
    return rings.find_rings(coordinated_authors(spark, data_dir, echo), min_partners)


def suggest_keywords(
    spark: SparkSession, data_dir: str, k: int = suggestions.DEFAULT_SUGGESTIONS
) -> DataFrame:
    """For each tracked list, suggest the top `k` terms for matching related posts it misses."""
    originals = filter_original_posts(
        deduplicate_posts(read_table(spark, data_dir, "posts"))
    )
    return suggestions.suggest_keywords(
        originals, read_table(spark, data_dir, "track_keywords"), k
    )


def recurring_term_sets(
    spark: SparkSession,
    data_dir: str,
    min_lines: int = term_sets.DEFAULT_MIN_LINES,
    min_cohesion: float = term_sets.DEFAULT_MIN_COHESION,
) -> DataFrame:
    """Find maximal sets of frequently co-occurring terms, such as names, slogans and templates."""
    return term_sets.cohesive_term_sets(
        corpus_lines(spark, data_dir), min_lines, min_cohesion
    )
