"""Distributed k-core decomposition.

A node's core number is the largest k for which it belongs to a subgraph with minimum degree k. Its
degree is the initial upper bound. Each round lowers that bound to the largest h such that h of its
neighbours have a bound of at least h (Montresor et al., 2013). Neighbour bounds are aggregated into
counts per value to handle high-degree nodes.

A bound can only decrease after an equal or higher bound has. All nodes above the highest bound that
decreased in a round have therefore converged, and arcs to them are replaced by self-loops, which
count permanently towards the source's degree. Removing the dense core splits the graph, and
components that fit in one task are peeled locally. Long paths thus need only a few rounds instead
of one per node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.batches import map_groups, concat_ranges
from storyweave.operators.components import connected_components
from storyweave.operators.graph import ConvergenceError, with_ends
from storyweave.operators.skew import SaltedJoin, lookup
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, materialize_and_count, measure

ROUNDS_PER_LEVEL = 4
MAX_LEVELS = 256


def compute_core_numbers(edges: DataFrame, n_edges: int) -> DataFrame:
    """Return (id, core) for every node in the materialized `edges` (src, dst).

    `edges` must have no self-loops or duplicate edges. `n_edges` is an upper bound on its size.
    """
    arcs = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    n_arcs = 2 * n_edges
    bounds = arcs.groupBy(F.expr("src AS id")).agg(F.expr("count(*) AS core"))
    results = []
    for _ in range(MAX_LEVELS):
        local_cores, arcs, n_arcs = _decompose_small_components(arcs, n_arcs)
        results.append(local_cores)
        if not n_arcs:
            return reduce(DataFrame.union, results)
        bounds, max_changed_bound = _refine_core_bounds(bounds, arcs, n_arcs)
        results.append(bounds.filter(f"core > {max_changed_bound}"))
        active_arcs = with_ends(arcs, n_arcs, bounds).filter(
            f"src_core <= {max_changed_bound}"
        )
        rewired_arcs = active_arcs.selectExpr(
            "src", f"if(dst_core > {max_changed_bound}, src, dst) AS dst"
        )
        arcs, n_arcs = materialize_and_count(rewired_arcs, "arcs")
    raise ConvergenceError(f"core numbers are still falling after {MAX_LEVELS} levels")


def _decompose_small_components(
    arcs: DataFrame, n_arcs: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return core numbers for components that fit in a task, the remaining arcs and their count."""
    arcs_per_task = rows_per_task(arcs.sparkSession)
    n_tasks = task_count(arcs.sparkSession, n_arcs)
    if n_arcs <= arcs_per_task:
        return (
            _peel_in_tasks(arcs.selectExpr("*", "0L AS component"), n_tasks),
            arcs.limit(0),
            0,
        )
    edges = arcs.filter("src < dst").selectExpr("0 AS layer", "*")
    components = connected_components(edges, n_arcs).selectExpr(
        "id AS src", "component"
    )
    skew_options = {"spread_by": "src, dst", "heaviest": n_arcs}
    labelled = lookup(arcs, components, ["src"], "left", **skew_options)
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "src")), "arcs"
    )
    sizes = (
        labelled.groupBy("component")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {arcs_per_task}")
    )
    arcs_with_size = lookup(labelled, sizes, ["component"], "left", **skew_options)
    arcs_with_size, metrics = measure(arcs_with_size, "arcs", n_left="count(size)")
    remaining_arcs = arcs_with_size.filter("size IS NOT NULL").select("src", "dst")
    return (
        _peel_in_tasks(arcs_with_size.filter("size IS NULL"), n_tasks),
        remaining_arcs,
        metrics["n_left"],
    )


def _refine_core_bounds(
    bounds: DataFrame, arcs: DataFrame, n_arcs: int
) -> tuple[DataFrame, int]:
    """Tighten the bounds of the nodes in `arcs` for up to `ROUNDS_PER_LEVEL` rounds.

    Return the new bounds and the highest bound that decreased in the last round, or 0 if none did.
    """
    neighbour_join = SaltedJoin(arcs, ["dst"], spread_by="src", heaviest=n_arcs)
    for _ in range(ROUNDS_PER_LEVEL):
        neighbour_counts = (
            neighbour_join.join(bounds.toDF("dst", "core"))
            .groupBy("src", "core")
            .count()
        )
        cumulative_count = "sum(count) OVER (PARTITION BY src ORDER BY core DESC)"
        candidates = neighbour_counts.selectExpr(
            "src AS id", f"least(core, {cumulative_count}) AS backed"
        )
        joined = (
            candidates.groupBy("id")
            .agg(F.expr("max(backed) AS backed"))
            .join(bounds, "id")
        )
        joined, metrics = measure(
            joined, "bounds", highest_fallen="max(if(backed < core, core, 0))"
        )
        bounds = joined.selectExpr("id", "least(core, backed) AS core")
        if not metrics["highest_fallen"]:
            break
    return bounds, metrics["highest_fallen"]


def _peel_in_tasks(arcs: DataFrame, n_tasks: int) -> DataFrame:
    return map_groups(
        arcs, ["component"], _compute_core_numbers, "id long, core long", n_tasks
    )


def _compute_core_numbers(
    arcs: pa.Table, component: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute core numbers by repeatedly removing nodes of degree at most k, for increasing k."""
    ids, src, degree = np.unique(
        arcs["src"].to_numpy(), return_inverse=True, return_counts=True
    )
    dst = np.searchsorted(ids, arcs["dst"].to_numpy())[np.argsort(src)]
    offsets = np.cumsum(degree) - degree
    remaining_degree = degree.copy()
    core = np.zeros_like(degree)
    while len(active := np.flatnonzero(core == 0)):
        k = remaining_degree[active].min()
        frontier = active[remaining_degree[active] == k]
        while len(frontier):
            core[frontier] = k
            neighbours, counts = np.unique(
                dst[concat_ranges(offsets[frontier], degree[frontier])],
                return_counts=True,
            )
            remaining_degree[neighbours] -= counts
            frontier = neighbours[
                (core[neighbours] == 0) & (remaining_degree[neighbours] <= k)
            ]
    yield pa.record_batch({"id": ids, "core": core})
