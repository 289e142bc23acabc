"""Density clustering at multiple thresholds: parameter sweeps, hierarchies and stable clusters.

All levels share one similarity join at the lowest threshold, then run as layers of a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import threshold_to_decimal, double
from storyweave.operators.corpus import Corpus
from storyweave.operators.density import DEFAULT_MIN_PTS, DbscanParams, dbscan_layers
from storyweave.operators.graph import N_PAIRS, Graph, build_density_graph
from storyweave.operators.skew import lookup, top_per_group
from storyweave.sources.scratch import materialize, materialize_and_count


def _build_graph(corpus: Corpus, thresholds: Sequence[float], min_pts: int) -> Graph:
    return build_density_graph(
        corpus, min(thresholds), tightest=max(thresholds), min_pts=min_pts
    )


def parameter_sweep(
    corpus: Corpus, thresholds: Sequence[float], min_sizes: Sequence[int]
) -> DataFrame:
    """Run DBSCAN for every combination of `thresholds` and `min_sizes`.

    Returns (eps, min_pts, n_edges, n_core, n_clusters, n_noise, largest_size).
    """
    graph = _build_graph(corpus, thresholds, max(min_sizes))
    grid = list(product(thresholds, min_sizes))
    clusters = (
        dbscan_layers(
            graph, [DbscanParams.above(eps, min_pts) for eps, min_pts in grid]
        )
        .filter("cluster_id IS NOT NULL")
        .groupBy("layer", "cluster_id")
        .agg(
            F.expr("sum(copies) AS size"),
            F.expr("sum(if(role = 'core', copies, 0)) AS n_core"),
        )
    )
    n_edges_sql = {
        eps: f"coalesce(sum(if(score > {double(eps)}, {N_PAIRS}, 0)), 0)"
        for eps in thresholds
    }
    n_clique_pairs = graph.unstored_pairs()
    grid_sql = ", ".join(
        f"struct({layer}, {threshold_to_decimal(eps)}, {min_pts}, {n_edges_sql[eps]} + {n_clique_pairs}L)"
        for layer, (eps, min_pts) in enumerate(grid)
    )
    edge_counts = graph.edges_and_loops().selectExpr(
        f"inline(array({grid_sql})) AS (layer, eps, min_pts, n_edges)"
    )
    return (
        clusters.unionByName(edge_counts, allowMissingColumns=True)
        .groupBy("layer")
        .agg(
            *(
                F.expr(f"max({name}) AS {name}")
                for name in ("eps", "min_pts", "n_edges")
            ),
            F.expr("coalesce(sum(n_core), 0) AS n_core"),
            F.expr("count(cluster_id) AS n_clusters"),
            F.expr(f"{corpus.n_docs} - coalesce(sum(size), 0) AS n_noise"),
            F.expr("coalesce(max(size), 0) AS largest_size"),
        )
        .drop("layer")
    )


def _cluster_at_thresholds(
    corpus: Corpus, thresholds: Sequence[float], min_pts: int
) -> DataFrame:
    if list(thresholds) != sorted(set(thresholds)):
        raise ValueError("the thresholds must rise from level to level")
    layer_params = [DbscanParams.above(eps, min_pts) for eps in thresholds]
    return dbscan_layers(_build_graph(corpus, thresholds, min_pts), layer_params)


def _build_cluster_tree(layers: DataFrame) -> DataFrame:
    """Return (layer, cluster_id, size, parent_id) for each cluster.

    Core nodes identify the parent, since they are also core at every lower threshold.
    """
    previous_cluster_sql = (
        "lag(cluster_id) OVER (PARTITION BY id ORDER BY layer) AS looser"
    )
    return (
        layers.selectExpr("*", previous_cluster_sql)
        .filter("cluster_id IS NOT NULL")
        .groupBy("layer", "cluster_id")
        .agg(
            F.expr("sum(copies) AS size"),
            F.expr("max(if(role = 'core', looser, NULL)) AS parent_id"),
        )
    )


def density_hierarchy(
    corpus: Corpus, thresholds: Sequence[float], min_pts: int = DEFAULT_MIN_PTS
) -> DataFrame:
    """Return (level, cluster_id, size, parent_id, n_children); level 1 is the lowest threshold."""
    tree = materialize(
        _build_cluster_tree(_cluster_at_thresholds(corpus, thresholds, min_pts)), "tree"
    )
    child_counts = (
        tree.selectExpr("layer - 1 AS layer", "parent_id AS cluster_id")
        .groupBy("layer", "cluster_id")
        .agg(F.expr("count(*) AS n_children"))
    )
    return tree.join(child_counts, ["layer", "cluster_id"], "left").selectExpr(
        "layer + 1 AS level",
        "cluster_id",
        "size",
        "parent_id",
        "coalesce(n_children, 0) AS n_children",
    )


def select_stable_clusters(
    corpus: Corpus, thresholds: Sequence[float], min_pts: int = DEFAULT_MIN_PTS
) -> DataFrame:
    """Return (id, cluster_id, eps, stability) for the nodes in the most stable clusters.

    Applies the excess-of-mass rule of Campello, Moulavi and Sander (2013) to evenly spaced
    `thresholds`. A cluster persists from the level where it appears until it splits or disappears,
    and its stability is the sum of its sizes over those levels. It is selected unless the best
    selection among its descendants is more stable. `eps` is the threshold at which it appears.
    """
    layers, n_rows = materialize_and_count(
        _cluster_at_thresholds(corpus, thresholds, min_pts).filter(
            "cluster_id IS NOT NULL"
        ),
        "layers",
    )
    tree = materialize(_build_cluster_tree(layers), "tree")
    scored_layers: list[DataFrame] = []
    for layer in reversed(range(len(thresholds))):
        clusters = tree.filter(f"layer = {layer}").selectExpr(
            "cluster_id",
            "parent_id",
            "size",
            "bigint(NULL) AS stability",
            "bigint(NULL) AS below",
        )
        if scored_layers:
            clusters = clusters.union(
                scored_layers[-1].selectExpr(
                    "parent_id", "NULL", "NULL", "stability", "below"
                )
            )
        # A single child continues the same cluster; multiple children mean it has split.
        has_single_child = "count(stability) = 1"
        descendant_stability = (
            f"if({has_single_child}, max(below), sum(greatest(stability, below)))"
        )
        scored_layers.append(
            clusters.groupBy("cluster_id").agg(
                F.expr(f"{layer} AS layer"),
                F.expr(f"{double(thresholds[layer])} AS eps"),
                F.expr("max(parent_id) AS parent_id"),
                F.expr(
                    f"max(size) + if({has_single_child}, max(stability), 0) AS stability"
                ),
                F.expr(f"coalesce({descendant_stability}, 0) AS below"),
            )
        )
    stable_clusters = materialize(
        reduce(DataFrame.union, scored_layers).filter("stability >= below"), "stable"
    )
    candidates = lookup(
        layers,
        stable_clusters,
        ["layer", "cluster_id"],
        spread_by="id",
        heaviest=n_rows,
    )
    return top_per_group(candidates, "id", "layer", 1).select(
        "id", "cluster_id", "eps", "stability"
    )
