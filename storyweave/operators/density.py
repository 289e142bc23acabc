"""Density-based clustering of a neighbour graph: one-hop clusters around seeds, and DBSCAN.

Results have one row per duplicate group, with its size in `copies`. Noise has a null `cluster_id`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double
from storyweave.operators.components import connected_components
from storyweave.operators.graph import Graph, with_ends
from storyweave.operators.seeds import choose_seeds
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize

# Default minimum neighbourhood size for a core document, including the document itself.
DEFAULT_MIN_PTS = 3

# Each setting in a job takes one bit of a bitmask stored as a long.
MAX_SETTINGS = 63


class DbscanParams(NamedTuple):
    """A DBSCAN setting: a SQL edge filter and the minimum neighbourhood size of a core node."""

    counts: str = "true"
    min_pts: int = DEFAULT_MIN_PTS

    @classmethod
    def above(
        cls, eps: float, min_pts: int = DEFAULT_MIN_PTS, score: str = "score"
    ) -> DbscanParams:
        return cls(f"{score} > {double(eps)}", min_pts)


def check_min_pts(min_pts: int) -> None:
    if min_pts < 1:
        raise ValueError(
            f"the minimum neighbourhood size must be at least 1, not {min_pts}"
        )


def _compute_neighborhood_sizes(
    graph: Graph, settings: Sequence[DbscanParams]
) -> DataFrame:
    """Return (id, copies, sizes), with each node's neighbourhood size under each setting."""
    for setting in settings:
        check_min_pts(setting.min_pts)
    size_columns = [f"n{layer}" for layer in range(len(settings))]
    nodes = graph.nodes.selectExpr(
        "id", "copies", *(f"copies AS {name}" for name in size_columns)
    )
    neighbors = graph.arcs().selectExpr(
        "id",
        "copies",
        *(f"if({setting.counts}, other_copies, 0)" for setting in settings),
    )
    if graph.cliques:
        peer_counts = ("clique_size - copies" for _ in settings)
        neighbors = neighbors.union(
            graph.cliques.members.selectExpr("id", "copies", *peer_counts)
        )
    sizes = ", ".join(f"sum({name})" for name in size_columns)
    return (
        nodes.union(neighbors)
        .groupBy("id", "copies")
        .agg(F.expr(f"array({sizes}) AS sizes"))
    )


def _compute_density(graph: Graph, min_pts: int) -> DataFrame:
    return _compute_neighborhood_sizes(
        graph, [DbscanParams(min_pts=min_pts)]
    ).selectExpr(
        "id", "copies", "sizes[0] AS n_neighbors", f"sizes[0] >= {min_pts} AS is_core"
    )


def neighbor_density(graph: Graph, min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    """Return (id, copies, n_neighbors, is_core). Counts include the document and its duplicates."""
    return graph.unfold(_compute_density(graph, min_pts))


def one_hop_clusters(
    graph: Graph, min_pts: int = DEFAULT_MIN_PTS, priority: str = "0"
) -> DataFrame:
    """Cluster around seeds and return (id, copies, n_neighbors, is_core, cluster_id, seed_score).

    Nodes are visited by ascending `priority`, an expression over `n_neighbors` and the node
    columns, then by id. An unassigned core node seeds a cluster with its own id, and its unassigned
    direct neighbours join that cluster. Assigned nodes never start or extend a cluster.
    """
    density = materialize(_compute_density(graph, min_pts), "density")
    cores = density.filter("is_core")
    arcs = graph.arcs().selectExpr(
        "id", "other", "score" if graph.scores else "1D AS score"
    )
    arcs = arcs.union(cores.selectExpr("id", "id", "1D"))
    if graph.nodes.columns != ["id", "copies"]:
        cores = cores.join(graph.nodes.drop("copies"), "id")
    seeds = choose_seeds(graph, cores.selectExpr("id", f"{priority} AS priority"))
    if graph.cliques:
        arcs = arcs.union(graph.cliques.arcs_from(seeds))

    # Assign nodes only once all seeds are known: a later pass may find a seed that sorts earlier.
    seed_arcs = lookup(arcs, seeds, ["id"], spread_by="other", heaviest=graph.n_links)
    candidates = seed_arcs.selectExpr(
        "other AS id", "struct(priority, id, score) AS claim"
    )
    assignments = (
        density.unionByName(candidates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *(
                F.expr(f"min({name}) AS {name}")
                for name in (*density.columns[1:], "claim")
            )
        )
        .selectExpr(
            *density.columns, "claim.id AS cluster_id", "claim.score AS seed_score"
        )
    )
    return graph.unfold(assignments)


def one_hop_role_sql(key: str) -> str:
    """Build SQL for the one-hop cluster role of the document or node identified by column `key`."""
    return f"if(cluster_id IS NULL, 'noise', if(cluster_id = {key}, 'seed', 'member'))"


def dbscan_clusters(graph: Graph, min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    """Run DBSCAN and return (id, copies, cluster_id, role); `role` is "core", "border" or "noise".

    Each connected component of core nodes forms a cluster, identified by its smallest core id. A
    non-core node adjacent to a core node takes the smallest cluster id among its core neighbours.
    """
    return dbscan_layers(graph, [DbscanParams(min_pts=min_pts)]).drop("layer")


def dbscan_layers(graph: Graph, settings: Sequence[DbscanParams]) -> DataFrame:
    """Run `dbscan_clusters` for several settings in one job; `layer` is the setting's index."""
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(
            f"one job takes 1 to {MAX_SETTINGS} settings, not {len(settings)}"
        )
    is_core = [
        f"sizes[{layer}] >= {setting.min_pts}" for layer, setting in enumerate(settings)
    ]
    nodes = _compute_neighborhood_sizes(graph, settings).selectExpr(
        "*", f"{_bitmask_sql(is_core)} AS cores"
    )
    nodes = materialize(nodes, "density")
    edges = _build_layered_edges(graph, nodes, settings)
    core_edges = edges.filter("src_core AND dst_core").select("layer", "src", "dst")
    if graph.cliques:
        # All clique members are core, so a star gives the same connectivity as all pairwise edges.
        layers = f"explode(sequence(0, {len(settings) - 1}))"
        core_edges = core_edges.union(
            graph.cliques.members.selectExpr(layers, "id", "clique")
        )
    components = connected_components(core_edges, graph.n_links * len(settings))

    # Anchors are the core nodes a node can inherit a cluster from: itself or its core neighbours.
    self_loops = nodes.selectExpr("*", "posexplode(sizes) AS (layer, size)").selectExpr(
        "layer", "id AS node", "id", "bit_get(cores, layer) = 1 AS anchors", "copies"
    )
    borders = edges.filter("src_core != dst_core").selectExpr(
        "layer",
        "if(src_core, dst, src) AS node",
        "if(src_core, src, dst) AS id",
        "true",
        "NULL",
    )
    skew_args = {"spread_by": "node", "heaviest": graph.n_edges, "counted": borders}
    candidates = lookup(
        self_loops.union(borders), components, ["layer", "id"], "left", **skew_args
    )
    role = "if(any(anchors AND id = node), 'core', if(any(anchors), 'border', 'noise'))"
    assignments = candidates.groupBy("layer", "node").agg(
        F.expr("max(copies) AS copies"),
        F.expr("min(coalesce(component, id)) FILTER (WHERE anchors) AS cluster_id"),
        F.expr(f"{role} AS role"),
    )
    return graph.unfold(assignments.withColumnRenamed("node", "id"))


def _bitmask_sql(conditions: Sequence[str]) -> str:
    return " + ".join(
        f"if({cond}, {1 << layer}L, 0)" for layer, cond in enumerate(conditions)
    )


def _build_layered_edges(
    graph: Graph, nodes: DataFrame, settings: Sequence[DbscanParams]
) -> DataFrame:
    """Return (layer, src, dst, src_core, dst_core), joining once before exploding by layer."""
    edges = graph.edges.selectExpr(
        "src",
        "dst",
        f"{_bitmask_sql([setting.counts for setting in settings])} AS counts",
    )
    joined = with_ends(edges, graph.n_edges, nodes.select("id", "cores"))
    if graph.n_edges > rows_per_task(nodes.sparkSession):
        joined = materialize(joined, "marked-edges")
    layered = joined.selectExpr(
        "*", f"explode(sequence(0, {len(settings) - 1})) AS layer"
    )
    is_core = (
        f"bit_get({end}_cores, layer) = 1 AS {end}_core" for end in ("src", "dst")
    )
    return layered.filter("bit_get(counts, layer) = 1").selectExpr(
        "layer", "src", "dst", *is_core
    )


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Return the document count of each cluster as (cluster_id, size), excluding noise."""
    clustered = assignments.filter("cluster_id IS NOT NULL")
    return clustered.groupBy("cluster_id").agg(F.expr("sum(copies) AS size"))


def with_cluster_columns(
    df: DataFrame, clusters: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Left join `clusters` on cluster_id. `df` has at most `n_rows` rows and is unique by `key`."""
    # To avoid skew on a null join key, noise rows join on their own id, which matches no cluster.
    keyed = df.selectExpr("*", f"coalesce(cluster_id, {key}) AS _cluster")
    keyed_clusters = clusters.withColumnRenamed("cluster_id", "_cluster")
    joined = lookup(
        keyed, keyed_clusters, ["_cluster"], "left", spread_by=key, heaviest=n_rows
    )
    return joined.drop("_cluster")


def with_cluster_sizes(assignments: DataFrame, n_rows: int) -> DataFrame:
    """Add `size` (null for noise) to materialized `assignments` of at most `n_rows` rows."""
    return with_cluster_columns(assignments, cluster_sizes(assignments), "id", n_rows)
