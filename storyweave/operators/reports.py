"""Cluster reports: size distribution, inter-cluster links, timelines, label purity, agreement."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.windows import window_start
from storyweave.operators.clustering import ClusteringResult
from storyweave.operators.graph import with_ends
from storyweave.sources.scratch import materialize_and_count


def size_distribution(clustering: ClusteringResult) -> DataFrame:
    """Return the cluster size distribution as (size, n_clusters, share).

    `share` is the fraction of all documents that belong to clusters of that size.
    """
    return (
        clustering.sizes()
        .groupBy("size")
        .agg(
            F.expr("count(*) AS n_clusters"),
            F.expr(f"size * count(*) / {max(clustering.corpus.n_docs, 1)} AS share"),
        )
    )


def cluster_links(clustering: ClusteringResult) -> DataFrame:
    """Return (cluster_a, cluster_b, n_edges, max_score, density) per connected cluster pair."""
    nodes = clustering.clustered_groups().select("id", "cluster_id", "size")
    edges = clustering.graph.edges
    n_edges = clustering.graph.n_edges
    if cliques := clustering.graph.cliques:
        # Pairwise scores are only needed for cliques that span multiple clusters.
        clique_clusters = (
            cliques.members.join(nodes, "id").select("clique", "cluster_id").distinct()
        )
        clique_edges = cliques.edges(
            clique_clusters.groupBy("clique").count().filter("count > 1")
        )
        edges, n_edges = materialize_and_count(
            edges.select(clique_edges.columns).union(clique_edges), "edges"
        )
    edges = with_ends(edges, n_edges, nodes)
    inter_cluster_edges = edges.filter("src_cluster_id != dst_cluster_id").selectExpr(
        "least(src_cluster_id, dst_cluster_id) AS cluster_a",
        "greatest(src_cluster_id, dst_cluster_id) AS cluster_b",
        "src_copies * dst_copies AS n",
        "double(src_size) * dst_size AS n_possible",
        "score",
    )
    return inter_cluster_edges.groupBy("cluster_a", "cluster_b").agg(
        F.expr("sum(n) AS n_edges"),
        F.expr("max(score) AS max_score"),
        F.expr("sum(n) / max(n_possible) AS density"),
    )


def cluster_timeline(
    documents: DataFrame, timestamp_col: str, window_seconds: int
) -> DataFrame:
    """Count each cluster's documents in tumbling windows over `timestamp_col`.

    Returns (cluster_id, window_start, n_lines, total, is_peak).
    """
    counts = (
        documents.filter("cluster_id IS NOT NULL")
        .groupBy(
            "cluster_id",
            F.expr(f"{window_start(timestamp_col, window_seconds)} AS window_start"),
        )
        .agg(F.expr("count(*) AS n_lines"))
    )
    partition_clause = "PARTITION BY cluster_id"
    return counts.selectExpr(
        "*",
        f"sum(n_lines) OVER ({partition_clause} ORDER BY window_start) AS total",
        f"row_number() OVER ({partition_clause} ORDER BY n_lines DESC, window_start) = 1 AS is_peak",
    )


def story_reach(posts: DataFrame, reposts: DataFrame) -> DataFrame:
    """Return (cluster_id, n_posts, n_authors, first_created_at, n_reposts) for each cluster.

    `posts` are clustered documents with user_id and created_at. `reposts` references them by
    reposted_id.
    """
    repost_counts = reposts.groupBy(F.expr("reposted_id AS doc_id")).agg(
        F.expr("count(*) AS n_reposts")
    )
    clustered_posts = posts.filter("cluster_id IS NOT NULL").join(
        repost_counts, "doc_id", "left"
    )
    return clustered_posts.groupBy("cluster_id").agg(
        F.expr("count(*) AS n_posts"),
        F.expr("count(DISTINCT user_id) AS n_authors"),
        F.expr("min(created_at) AS first_created_at"),
        F.expr("coalesce(sum(n_reposts), 0) AS n_reposts"),
    )


def label_agreement(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each cluster's most common category and purity from human-assigned `labels`.

    Returns (cluster_id, size, n_labelled, n_categories, category, purity).
    """
    counts = (
        documents.filter("cluster_id IS NOT NULL")
        .join(labels.select("doc_id", "category"), "doc_id", "left")
        .groupBy("cluster_id", "category")
        .agg(F.expr("count(*) AS n"), F.expr("count(category) AS n_labelled"))
    )
    return counts.groupBy("cluster_id").agg(
        F.expr("sum(n) AS size"),
        F.expr("sum(n_labelled) AS n_labelled"),
        F.expr("count(category) AS n_categories"),
        F.expr("min(struct(-n_labelled, category)).category AS category"),
        F.expr("try_divide(max(n_labelled), sum(n_labelled)) AS purity"),
    )


def compare_clusterings(assignments: dict[str, DataFrame], n_docs: int) -> DataFrame:
    """Compute the adjusted Rand index for each pair of `assignments` (id, copies, cluster_id).

    All assignments must cover the same nodes. Noise documents are treated as singleton clusters,
    and pair counts are derived from cluster sizes.

    Returns (method_a, method_b, pairs_a, pairs_b, pairs_both, adjusted_rand).
    """
    method_names = list(assignments)
    label_dfs = [
        df.selectExpr("id", "copies", f"cluster_id AS cluster_{i}")
        for i, df in enumerate(assignments.values())
    ]
    nodes = reduce(lambda acc, df: acc.join(df, ["id", "copies"]), label_dfs)
    method_pairs = list(combinations(range(len(method_names)), 2))
    groupings = [
        f"{a}, {b}, '{kind}', cluster_{first}, cluster_{second}"
        for a, b in method_pairs
        for kind, first, second in (("a", a, a), ("b", b, b), ("both", a, b))
    ]
    pair_counts = (
        nodes.selectExpr(
            f"stack({len(groupings)}, {', '.join(groupings)}) AS (a, b, kind, x, y)",
            "copies",
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b", "kind", "x", "y")
        .agg(F.expr("sum(copies) * (sum(copies) - 1) DIV 2 AS n_pairs"))
    )
    # Placeholder rows keep a comparison in the result even when it has no clusters.
    values_sql = ", ".join(map(str, method_pairs))
    placeholders = nodes.sparkSession.sql(f"VALUES {values_sql} AS methods(a, b)")
    pair_totals = (
        pair_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("a", "b")
        .agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', n_pairs, 0)) AS pairs_{kind}")
                for kind in ("a", "b", "both")
            )
        )
    )
    expected_index = (
        f"try_divide(double(pairs_a) * pairs_b, {n_docs * (n_docs - 1) // 2}D)"
    )
    ari_sql = f"try_divide(pairs_both - {expected_index}, (pairs_a + pairs_b) / 2 - {expected_index})"
    return pair_totals.withColumn("names", F.lit(method_names)).selectExpr(
        "names[a] AS method_a",
        "names[b] AS method_b",
        "pairs_a",
        "pairs_b",
        "pairs_both",
        f"{ari_sql} AS adjusted_rand",
    )
