"""Modularity-based community detection using the Leiden algorithm (Traag, Waltman, van Eck, 2019).

Each level has three phases, all implemented as joins and aggregations:

1. Local moving: nodes move to the neighbouring community with the largest modularity gain.
2. Refinement: within each community, nodes start as singletons and only singletons may merge with
   a neighbour, which guarantees that the resulting subcommunities are connected.
3. Aggregation: subcommunities become the next level's nodes, starting in their parent community.

Nodes move in parallel, so their gains could cancel out: neighbours may swap communities, or many
may enter the same one. In each round, pseudorandom priorities therefore restrict a community to
either incoming or outgoing moves, and a move is accepted only if its gain stays positive when all
competing moves are applied too. As a result, modularity never decreases.

Given the total weight, connected components are independent. Once a component fits in one task,
initially or after aggregation, it is solved locally (see `modularity`). Weights are integers and
priorities are hashes, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double
from storyweave.operators.batches import map_groups
from storyweave.operators.components import connected_components
from storyweave.operators.graph import ConvergenceError, Graph, with_ends
from storyweave.operators.modularity import MIN_GAIN, divide_components
from storyweave.operators.skew import SaltedJoin, lookup
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Weights are scaled to total about 2^50, so every sum of them is exact, even as a double. For small
# graphs, the scale factor is capped at 2^24, so rounding discards floating-point noise in scores.
TOTAL_BITS = 50
SCORE_BITS = 24
MOVING_ROUNDS = 6
REFINING_ROUNDS = 3
MAX_LEVELS = 64
# One arc counts as this many narrow rows against the per-task row budget.
ROOM_PER_ARC = 8


def compute_node_strengths(graph: Graph) -> DataFrame:
    """Return (id, copies, strength) for nodes with edges, summing edge scores per document."""
    by_node = graph.arcs_and_loops().groupBy("id", "copies")
    return by_node.agg(F.expr("sum(score * other_copies) AS strength"))


def find_communities(graph: Graph, resolution: float = 1.0) -> DataFrame:
    """Return (id, strength, community_id, size) for each node that has edges.

    `graph` comes from `build_similarity_graph`. Each community is internally connected, is labelled
    with its minimum id, and contains `size` documents. Duplicates always share a community.

    Two groups merge if the weight between them exceeds `resolution` times the expected weight in a
    random graph. That expectation shrinks as the corpus grows, until one spurious edge is enough.
    To get the granularity of a corpus with a tenth of the weight, use ten times the resolution.
    """
    if not 0 < resolution < math.inf:
        raise ValueError(
            f"the resolution must be positive and finite, not {resolution}"
        )
    nodes, metrics = measure(
        compute_node_strengths(graph),
        "strengths",
        n="count(*)",
        total="sum(strength * copies)",
    )
    scale = 2.0 ** min(SCORE_BITS, TOTAL_BITS - round(math.log2(metrics["total"] or 1)))
    assignments = _partition_graph(
        _build_initial_level(graph, scale, resolution), depth=0
    )
    assigned_nodes = materialize(nodes.join(assignments, "id"), "communities")
    community_stats = assigned_nodes.groupBy("community").agg(
        F.expr("min(id) AS community_id"), F.expr("sum(copies) AS size")
    )
    labelled = lookup(
        assigned_nodes,
        community_stats,
        ["community"],
        spread_by="id",
        heaviest=metrics["n"],
    )
    return labelled.select("id", "strength", "community_id", "size")


@dataclass(frozen=True)
class GraphLevel:
    """The graph at one level of the Leiden hierarchy.

    `arcs` (component, id, other, weight, start) is materialized and holds each edge in both
    directions, plus self-loops. A self-loop has twice the weight of its node's internal edges, and
    `start` is the initial community of `id`. `total` is the total arc weight of the full graph,
    divided by the resolution.
    """

    arcs: DataFrame
    n_arcs: int
    total: int

    @cached_property
    def most_arcs(self) -> int:
        """Upper bound on node degree, cached to avoid skew detection in every join of the level."""
        if self.n_arcs <= rows_per_task(self.arcs.sparkSession):
            return self.n_arcs
        return self.arcs.groupBy("id").count().agg(F.max("count")).first()[0]

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: str, spread_by: str
    ) -> DataFrame:
        return lookup(df, lookup_df, [on], spread_by=spread_by, heaviest=self.n_arcs)

    def with_ends(self, nodes: DataFrame) -> DataFrame:
        edges = self.arcs.withColumnsRenamed({"id": "src", "other": "dst"})
        return with_ends(edges, self.most_arcs, nodes)


def _build_initial_level(graph: Graph, scale: float, resolution: float) -> GraphLevel:
    edges = graph.edges.selectExpr("0 AS layer", "src", "dst")
    components = connected_components(edges, graph.n_edges).drop("layer")
    skew_options = {"spread_by": "other", "heaviest": graph.n_edges}
    arcs = lookup(
        graph.arcs_and_loops(), components, ["id"], "left", **skew_options
    ).selectExpr(
        "coalesce(component, id) AS component",
        "id",
        "other",
        f"bigint(double(copies) * other_copies * score * {double(scale)} + 0.5) AS weight",
        "id AS start",
    )
    arcs, metrics = measure(
        arcs, "arcs", n_arcs="count(*)", total="greatest(sum(weight), 1)"
    )
    return GraphLevel(arcs, metrics["n_arcs"], math.ceil(metrics["total"] / resolution))


def _partition_graph(level: GraphLevel, depth: int) -> DataFrame:
    """Return (id, community), labelling each community with the id of one of its nodes."""
    arcs_per_task = rows_per_task(level.arcs.sparkSession) // ROOM_PER_ARC
    if level.n_arcs <= arcs_per_task:
        return _finish_in_tasks(level.arcs, level)
    sizes = (
        level.arcs.groupBy("component")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {arcs_per_task}")
    )
    sizes, metrics = measure(sizes, "large-components", n_arcs="coalesce(sum(size), 0)")
    arcs_with_size = lookup(
        level.arcs,
        sizes,
        ["component"],
        "left",
        spread_by="id, other",
        heaviest=metrics["n_arcs"],
    )
    local_assignments = _finish_in_tasks(arcs_with_size.filter("size IS NULL"), level)
    if not metrics["n_arcs"]:
        return local_assignments
    if depth == MAX_LEVELS:
        raise ConvergenceError(
            f"communities are still merging after {MAX_LEVELS} levels"
        )
    remaining_arcs = materialize(
        arcs_with_size.filter("size IS NOT NULL").drop("size"), "arcs"
    )
    return local_assignments.union(
        _partition_large_graph(
            GraphLevel(remaining_arcs, metrics["n_arcs"], level.total), depth
        )
    )


def _finish_in_tasks(arcs: DataFrame, level: GraphLevel) -> DataFrame:
    detect_communities = partial(divide_components, total=level.total)
    n_tasks = task_count(arcs.sparkSession, ROOM_PER_ARC * level.n_arcs)
    return map_groups(
        arcs, ["component"], detect_communities, "id long, community long", n_tasks
    )


def _partition_large_graph(level: GraphLevel, depth: int) -> DataFrame:
    by_node = level.arcs.groupBy("id", F.expr("start AS community"))
    nodes = materialize(by_node.agg(F.expr("sum(weight) AS strength")), "nodes")
    moved = _move_nodes(level, nodes, f"{depth}, 'move'", MOVING_ROUNDS)
    n_nodes, n_communities = moved.selectExpr(
        "count(*)", "count(DISTINCT community)"
    ).first()
    if n_nodes == n_communities:
        return nodes.selectExpr("id", "id AS community")

    internal_arcs = level.with_ends(moved.drop("strength")).filter(
        "src_community = dst_community"
    )
    internal_arcs = materialize_and_count(
        internal_arcs.selectExpr("src AS id", "dst AS other", "weight"), "inner"
    )
    singletons = nodes.withColumn("community", F.col("id"))
    refined = _move_nodes(
        GraphLevel(*internal_arcs, level.total),
        singletons,
        f"{depth}",
        REFINING_ROUNDS,
        "size = 1",
    )
    subcommunities = _parts(level, moved, refined)
    grouped_arcs = level.with_ends(subcommunities).groupBy(
        "component",
        *map(F.expr, ("src_part AS id", "dst_part AS other", "src_start AS start")),
    )
    aggregated = materialize_and_count(
        grouped_arcs.agg(F.expr("sum(weight) AS weight")), "arcs"
    )
    parent_assignments = _partition_graph(
        GraphLevel(*aggregated, level.total), depth + 1
    ).withColumnRenamed("id", "part")
    return materialize(
        level.lookup(subcommunities, parent_assignments, "part", "id").select(
            "id", "community"
        ),
        "found",
    )


def _parts(level: GraphLevel, moved: DataFrame, refined: DataFrame) -> DataFrame:
    """Return (id, part, start): each node's subcommunity and its initial next-level community.

    A community in which refinement merged no nodes is split into singletons.
    """
    joined = materialize(
        moved.join(refined.selectExpr("id", "community AS part"), "id"), "refined"
    )
    initial_labels = joined.groupBy("community").agg(
        F.expr("min(nullif(part, id)) AS start")
    )
    subcommunities = level.lookup(joined, initial_labels, "community", "id")
    return materialize(
        subcommunities.selectExpr("id", "part", "coalesce(start, part) AS start"),
        "parts",
    )


def _move_nodes(
    level: GraphLevel,
    nodes: DataFrame,
    seed: str,
    n_rounds: int,
    move_filter: str = "true",
) -> DataFrame:
    """Return `nodes` (id, community, strength) after up to `n_rounds` rounds of local moving.

    Only nodes that match the SQL predicate `move_filter` may leave their community.
    """
    edges = level.arcs.filter("id != other").select("id", "other", "weight")
    neighbour_join = SaltedJoin(
        edges, ["other"], spread_by="id", heaviest=level.most_arcs
    )
    n_nodes = (
        nodes.count()
        if level.n_arcs > rows_per_task(nodes.sparkSession)
        else level.n_arcs
    )
    for iteration in range(n_rounds):
        community_stats = nodes.groupBy("community").agg(
            F.expr("sum(strength) AS volume"), F.expr("count(*) AS size")
        )
        joined = lookup(
            nodes, community_stats, ["community"], spread_by="id", heaviest=n_nodes
        )
        node_stats = materialize(joined, "placed")
        targets = node_stats.selectExpr(
            "id AS other", "community AS target", "volume AS target_volume"
        )
        by_target = neighbour_join.join(targets).groupBy(
            "id", "target", "target_volume"
        )
        target_weights = by_target.agg(F.expr("sum(weight) AS ties"))
        skew_options = {
            "spread_by": "target",
            "heaviest": level.most_arcs,
            "counted": edges,
        }
        candidates = lookup(
            target_weights, node_stats.filter(move_filter), ["id"], **skew_options
        )
        moves, n_moves = materialize_and_count(
            _find_best_moves(candidates, level.total, f"{seed}, {iteration}"), "moves"
        )
        if not n_moves:
            return node_stats.select(nodes.columns)
        nodes = node_stats.join(
            _select_compatible_moves(moves, n_moves, level.total), "id", "left"
        ).selectExpr("id", "coalesce(target, community) AS community", "strength")
        nodes = materialize(nodes, "nodes")
    return nodes


def _find_best_moves(candidates: DataFrame, total: int, seed: str) -> DataFrame:
    """Return each node's best move, if its modularity gain exceeds `MIN_GAIN`.

    The columns are (id, community, strength, target, gain, lot); `lot` is a hash-based priority.
    """
    penalty_expr = f"double(strength) * (target_volume - volume + strength) / {total}"
    scored = candidates.selectExpr(
        "*", f"ties - {penalty_expr} AS value", f"xxhash64({seed}, id, target) AS lot"
    )
    best_moves = scored.groupBy("id", "community", "strength").agg(
        F.expr(
            "max(struct(value, lot, target)) FILTER (WHERE target != community) AS best"
        ),
        F.expr("sum(if(target = community, ties, 0)) AS own_ties"),
    )
    return best_moves.selectExpr(
        "id",
        "community",
        "strength",
        "best.target",
        "best.value - own_ties AS gain",
        "best.lot",
    ).filter(f"gain > {MIN_GAIN}")


def _select_compatible_moves(moves: DataFrame, n_moves: int, total: int) -> DataFrame:
    """Return (id, target) for the moves that can safely be applied in parallel.

    In each community, the highest-priority move (the leader) decides whether nodes enter or leave.
    Two moves in the same direction reduce each other's gain by the product of their strengths
    divided by `total`. Every move except the leader is charged this penalty for all competing
    moves, so the move with the highest priority overall is always accepted.
    """
    endpoints = moves.selectExpr(
        "* EXCEPT (community)",
        "stack(2, community, false, target, true) AS (community, enters)",
    )
    community_flows = endpoints.groupBy("community").agg(
        F.expr("max(struct(lot, id, enters)) AS leader"),
        F.expr("sum(if(enters, strength, 0)) AS entering"),
        F.expr("sum(if(enters, 0, strength)) AS leaving"),
    )
    joined = lookup(
        endpoints, community_flows, ["community"], spread_by="id", heaviest=n_moves
    )
    competing_strength = (
        "if(id = leader.id, 0, if(enters, entering, leaving) - strength)"
    )
    has_net_gain = f"gain > double(strength) * sum({competing_strength}) / {total}"
    evaluated = joined.groupBy("id", "target", "strength", "gain").agg(
        F.expr(f"every(enters = leader.enters) AND {has_net_gain} AS passes")
    )
    return evaluated.filter("passes").select("id", "target")
