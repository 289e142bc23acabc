"""Queries for tokenization, term statistics and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.functions import vectors
from storyweave.operators import weighting
from storyweave.operators.posts import clean_posts, deduplicate_posts
from storyweave.operators.weighting import Vocabulary
from storyweave.plans.inputs import corpus_lines, fresh_lines
from storyweave.sources.scratch import output_folder
from storyweave.sources.tables import publish, read_table


def link_free_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with URLs removed."""
    return weighting.drop_url_chunks(
        read_table(spark, data_dir, "corpus_lines")
    ).select("doc_id", "kept_text")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its position in the line."""
    tokens = weighting.tokenize(corpus_lines(spark, data_dir))
    return tokens.selectExpr("doc_id", "posexplode(tokens) AS (position, token)")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line with URLs removed, along with its tokens."""
    lines = weighting.tokenize(weighting.drop_url_chunks(corpus_lines(spark, data_dir)))
    return lines.selectExpr(
        "doc_id",
        "kept_text",
        "array_join(tokens, ' ') AS tokens",
        "bigint(size(tokens)) AS n_tokens",
    )


def corpus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the corpus."""
    return weighting.corpus_count(read_table(spark, data_dir, "corpus_lines"))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, tokens and terms in the corpus."""
    return weighting.corpus_summary(corpus_lines(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's count and relative frequency per line."""
    return weighting.term_frequency(corpus_lines(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that contain each term."""
    return weighting.document_frequency(corpus_lines(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary with each term's document frequency and IDF."""
    return weighting.inverse_document_frequency(corpus_lines(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's TF-IDF weight per line."""
    return weighting.tfidf_weights(corpus_lines(spark, data_dir)).select(
        "doc_id", "term", "tf", "idf", "weight"
    )


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each line's vector, which is 0 for a line without tokens."""
    lines = read_table(spark, data_dir, "corpus_lines")
    return weighting.vector_norms(lines, tfidf_weights(spark, data_dir))


def document_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each line's text and sparse vector to `<output>/vectors` and return vector stats."""
    docs = corpus_lines(spark, data_dir).select("doc_id", "text")
    doc_vectors = weighting.document_vectors(docs, weighting.tfidf_weights(docs))
    return publish(doc_vectors, f"{output_folder(spark, output)}/vectors").selectExpr(
        "doc_id",
        "text",
        "array_join(map_keys(vector), ' ') AS terms",
        "bigint(size(vector)) AS n_terms",
        "aggregate(map_values(vector), 0D, (total, weight) -> total + weight) AS weight_sum",
        f"{vectors.norm('map_values(vector)')} AS norm",
    )


def line_top_terms(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` terms per line by TF-IDF weight."""
    top_terms = weighting.top_terms(tfidf_weights(spark, data_dir), "doc_id", k)
    return top_terms.select("doc_id", "rank", "term", "weight")


def weigh_fresh_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the corpus vocabulary to `<output>/vocabulary` and use it for TF-IDF on new lines."""
    vocabulary_path = f"{output_folder(spark, output)}/vocabulary"
    Vocabulary.fit(corpus_lines(spark, data_dir)).save(vocabulary_path)
    new_lines = fresh_lines(spark, data_dir)
    weights = Vocabulary.load(spark, vocabulary_path).weigh(
        weighting.term_frequency(new_lines), n_weighed=new_lines.count()
    )
    return weights.select("doc_id", "term", "known", "weight")


def author_top_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` terms that best distinguish each author's posts from other authors' posts."""
    posts = weighting.tokenize(
        clean_posts(deduplicate_posts(read_table(spark, data_dir, "posts")))
    )
    top_terms = weighting.top_terms(
        weighting.pooled_weights(posts, "user_id"), "user_id", k
    )
    return top_terms.select("user_id", "rank", "term", "n", "weight")
