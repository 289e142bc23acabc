"""Seed selection: a candidate is a seed if and only if none of its earlier neighbours is a seed.

The result is the greedy maximal independent set that a sequential scan would produce, computed by
eliminating claimed candidates (those adjacent to an earlier seed) in parallel passes. In the first
pass, every candidate with no earlier neighbour claims its neighbours. Later passes range-partition
the remaining edges by visit order, and each task resolves the dependency chains in its partition as
far as possible. A long, sequentially numbered chain thus takes one pass per partition instead of
one per node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.graph import ConvergenceError, Graph, with_ends
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, materialize_and_count

MAX_PASSES = 500

# A task repeats vectorized steps while each resolves at least this fraction of its pending edges.
MIN_PROGRESS = 0.05

SEED, UNDECIDED, CLAIMED = range(3)


def choose_seeds(
    graph: Graph, candidates: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Select seeds from `candidates` (id, priority), visited by ascending priority, then id."""
    if graph.cliques is None:
        return _choose_seeds_from_edges(graph, candidates, max_passes)
    # A clique has at most one seed: its first member not claimed by an earlier seed outside it.
    # That member represents the clique. Recompute the representatives until they converge.
    members = candidates.join(graph.cliques.members.select("id", "clique"), "id")
    non_members = materialize(
        candidates.join(graph.cliques.members, "id", "left_anti"), "outside"
    )
    skew_options = {"heaviest": graph.n_edges, "spread_by": "id, other"}
    incoming_edges = lookup(
        graph.arcs(), members.toDF("other", "turn", "clique"), ["other"], **skew_options
    )
    incoming_edges = materialize(incoming_edges.select("id", "other", "turn"), "inward")
    representatives = _get_first_members(members)
    for _ in range(max_passes):
        seeds = materialize(
            _choose_seeds_from_edges(
                graph, non_members.union(representatives), max_passes
            ),
            "seeds",
        )
        claims = lookup(incoming_edges, seeds, ["id"], **skew_options).filter(
            "priority < turn OR priority = turn AND id < other"
        )
        unclaimed = members.join(
            claims.selectExpr("other AS id").distinct(), "id", "left_anti"
        )
        previous = representatives
        representatives = _get_first_members(unclaimed)
        if (
            representatives.exceptAll(previous)
            .union(previous.exceptAll(representatives))
            .isEmpty()
        ):
            return seeds
    raise ConvergenceError(f"cliques are still undecided after {max_passes} passes")


def _get_first_members(members: DataFrame) -> DataFrame:
    first_members = members.groupBy("clique").agg(
        F.expr("min(struct(priority, id)) AS first")
    )
    return materialize(first_members.select("first.id", "first.priority"), "standing")


def _choose_seeds_from_edges(
    graph: Graph, candidates: DataFrame, max_passes: int
) -> DataFrame:
    """Select seeds using only the stored edges, ignoring implicit clique edges."""
    max_task_rows = rows_per_task(candidates.sparkSession)
    # Orient each edge from its earlier endpoint to its later one, whose priority becomes `turn`.
    is_forward = (
        "src_priority < dst_priority OR src_priority = dst_priority AND src < dst"
    )
    edges = with_ends(graph.edges, graph.n_edges, candidates).selectExpr(
        f"if({is_forward}, src, dst) AS src",
        f"if({is_forward}, dst, src) AS dst",
        "greatest(src_priority, dst_priority) AS turn",
    )
    edges, n_edges = materialize_and_count(edges, "open-links")
    claimed = (
        _flag_blocked_links(edges, n_edges).filter("NOT waits").selectExpr("dst AS id")
    )
    eliminated: list[DataFrame] = []
    for _ in range(max_passes):
        claimed = claimed.distinct()
        eliminated.append(
            materialize(claimed, "claimed") if n_edges > max_task_rows else claimed
        )
        edges = with_ends(edges, n_edges, eliminated[-1], "left_anti")
        if n_edges > max_task_rows:
            edges, n_edges = materialize_and_count(edges, "open-links")
        if n_edges <= max_task_rows:
            final_claimed = _find_claimed_nodes(
                edges.selectExpr("*", "false AS waits").repartition(1)
            )
            all_claimed = reduce(DataFrame.union, eliminated, final_claimed)
            return candidates.join(all_claimed, "id", "left_anti")
        flagged_edges = _flag_blocked_links(edges, n_edges)
        n_partitions = math.ceil(n_edges / max_task_rows)
        claimed = _find_claimed_nodes(
            flagged_edges.repartitionByRange(n_partitions, "turn", "dst", "src")
        )
    raise ConvergenceError(f"seeds are still undecided after {max_passes} passes")


def _flag_blocked_links(edges: DataFrame, n_edges: int) -> DataFrame:
    """Add a `waits` column that is true when `src` has an earlier neighbour of its own."""
    blocked_nodes = edges.selectExpr("dst AS src", "true AS waits").distinct()
    flagged_edges = lookup(
        edges, blocked_nodes, ["src"], "left", spread_by="dst", heaviest=n_edges
    )
    return flagged_edges.fillna(False, "waits")


def _find_claimed_nodes(partitioned_edges: DataFrame) -> DataFrame:
    sorted_edges = partitioned_edges.sortWithinPartitions("turn", "dst").select(
        "src", "dst", "waits"
    )
    return sorted_edges.mapInArrow(_find_claimed_in_range, "id long")


def _find_claimed_in_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes known to be claimed, given edges sorted by their later endpoint.

    A node is claimed if it is adjacent to a seed, and is a seed if all its earlier neighbours are
    claimed. Only the first node of a partition can have edges in the previous partition. None of
    its neighbours is known to be claimed, so it is never mistaken for a seed.
    """
    if not (batch_list := list(batches)):
        return
    src, dst, is_blocked = (
        column.to_numpy() for column in pa.Table.from_batches(batch_list).columns
    )
    ids, endpoint_idx = np.unique(np.append(src, dst), return_inverse=True)
    src_idx, dst_idx = np.split(endpoint_idx, 2)
    state = np.full(len(ids), SEED)
    state[src_idx[is_blocked]], state[dst_idx] = UNDECIDED, SEED
    while len(dst_idx):
        is_pending = np.zeros(len(ids), bool)
        is_pending[dst_idx] = True
        ready = ~is_pending[src_idx]
        np.maximum.at(state, dst_idx[ready], CLAIMED - state[src_idx[ready]])
        unresolved = ~ready & (state[dst_idx] != CLAIMED)
        src_idx = src_idx[unresolved]
        dst_idx = dst_idx[unresolved]
        if unresolved.mean() > 1 - MIN_PROGRESS:
            break
    # The remaining edges form long dependency chains, which must be resolved sequentially.
    for predecessor, node in zip(src_idx.tolist(), dst_idx.tolist()):
        state[node] = max(state[node], CLAIMED - state[predecessor])
    yield pa.record_batch({"id": ids[state == CLAIMED]})
