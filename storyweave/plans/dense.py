"""Queries over dense document vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators import dense
from storyweave.operators.copies import expand_to_document_pairs
from storyweave.operators.density import dbscan_clusters
from storyweave.sources.tables import read_table

# Default cosine similarity threshold above which dense vectors are neighbours.
DENSE_EPS = 0.9


def dense_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity flag and L2 norm of each vector."""
    return dense.vector_norms(read_table(spark, data_dir, "dense_vectors")).drop(
        "vector"
    )


def dense_cosine(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Compute the dot product and cosine similarity of each pair in `vector_pairs`.

    With `strict`, a dimension mismatch fails the job.
    """
    vectors = read_table(spark, data_dir, "dense_vectors")
    pairs = read_table(spark, data_dir, "vector_pairs")
    return dense.pair_cosines(vectors, pairs, strict)


def dense_dbscan_clusters(
    spark: SparkSession, data_dir: str, eps: float = DENSE_EPS
) -> DataFrame:
    """Cluster the vectors with DBSCAN, using cosine similarity."""
    duplicate_groups = dense.deduplicate_vectors(
        read_table(spark, data_dir, "dense_vectors")
    )
    assignments = duplicate_groups.per_document(
        dbscan_clusters(dense.cosine_graph(duplicate_groups, eps))
    )
    return assignments.selectExpr(
        "doc_id AS vec_id", "cluster_id", "coalesce(role, 'noise') AS role"
    )


def approx_dense_neighbors(
    spark: SparkSession, data_dir: str, eps: float = DENSE_EPS
) -> DataFrame:
    """Find vector pairs with cosine similarity above `eps`. The search may miss a few pairs."""
    duplicate_groups = dense.deduplicate_vectors(
        read_table(spark, data_dir, "dense_vectors")
    )
    edges = dense.approximate_cosine_graph(duplicate_groups, eps).edges_and_loops()
    return expand_to_document_pairs(edges, duplicate_groups).withColumnRenamed(
        "score", "cosine"
    )
