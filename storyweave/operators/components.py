"""Connected components by graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each task first reduces its partition of the edges to a star forest, which preserves connectivity
with at most one edge per node. While the combined forests exceed the per-task row budget, every
node merges into the neighbour with the smallest hash. Each pass roughly halves the node count,
regardless of graph diameter, and uses only aggregations and skew-tolerant joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.graph import ConvergenceError
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, materialize_and_count

MAX_PASSES = 64


def connected_components(
    edges: DataFrame, n_edges: int, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return component labels (layer, id, component) for the graph in `edges` (layer, src, dst).

    `component` is the minimum id in the node's component; the node with that id is itself omitted.
    Each `layer` is a separate graph. `n_edges` is an upper bound on the row count of `edges`.
    """
    budget = rows_per_task(edges.sparkSession)
    forest, n_remaining = _to_stars(edges), n_edges
    contractions: list[DataFrame] = []
    while n_remaining > budget:
        forest, n_remaining = materialize_and_count(forest, "forest")
        if n_remaining <= budget:
            break
        if len(contractions) == max_passes:
            raise ConvergenceError(
                f"components are still growing after {max_passes} passes"
            )
        contractions.append(
            materialize(_choose_leaders(forest, seed=len(contractions)), "leaders")
        )
        forest = _to_stars(_contract_edges(forest, n_remaining, contractions[-1]))
    stars = _to_stars(forest.repartition("layer"))
    labels = stars.toDF("layer", "id", "component")
    return (
        _propagate_labels(labels, contractions, 2 * n_edges) if contractions else labels
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints_expr = "explode(array(src, dst))"
    candidates = edges.selectExpr(
        "layer", f"{endpoints_expr} AS id", f"{endpoints_expr} AS other"
    )
    leader = F.expr(f"min_by(other, xxhash64({seed}, other)) AS leader")
    return candidates.groupBy("layer", "id").agg(leader)


def _contract_edges(edges: DataFrame, n_edges: int, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        endpoint_leaders = leaders.toDF("layer", endpoint, f"{endpoint}_leader")
        joined = lookup(
            joined,
            endpoint_leaders,
            ["layer", endpoint],
            spread_by=opposite,
            heaviest=n_edges,
            counted=edges,
        )
    endpoints = (
        "least(src_leader, dst_leader) AS src",
        "greatest(src_leader, dst_leader) AS dst",
    )
    return joined.selectExpr("layer", *endpoints).filter("src != dst").distinct()


def _propagate_labels(
    labels: DataFrame, contractions: list[DataFrame], n_nodes: int
) -> DataFrame:
    """Propagate labels from leaders to their merged nodes and relabel components by minimum id."""
    for leaders in reversed(contractions):
        leader_labels = labels.withColumnRenamed("id", "leader")
        joined = lookup(
            leaders,
            leader_labels,
            ["layer", "leader"],
            "left",
            spread_by="id",
            heaviest=n_nodes,
        )
        propagated = joined.selectExpr(
            "layer", "id", "coalesce(component, leader) AS component"
        )
        labels = materialize(propagated, "components")
    min_ids = materialize(
        labels.groupBy("layer", "component").agg(F.expr("min(id) AS least")), "names"
    )
    leader_labels = lookup(
        labels, min_ids, ["layer", "component"], spread_by="id", heaviest=n_nodes
    )
    return leader_labels.filter("id != least").selectExpr(
        "layer", "id", "least AS component"
    )


def _to_stars(edges: DataFrame) -> DataFrame:
    build_stars = partial(_star_batches, budget=rows_per_task(edges.sparkSession))
    return edges.select("layer", "src", "dst").mapInArrow(
        build_stars, "layer int, src long, dst long"
    )


def _star_batches(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows > budget:
            yield from _build_star_edges(pa.Table.from_batches(buffer))
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield from _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the minimum id in its component of `edges`."""
    layers, src, dst = (column.to_numpy() for column in edges.columns)
    for layer in np.unique(layers):
        layer_mask = layers == layer
        ids, endpoint_indices = np.unique(
            np.append(src[layer_mask], dst[layer_mask]), return_inverse=True
        )
        u, v = np.split(endpoint_indices, 2)
        root = np.arange(len(ids))
        while len(u):
            np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[u] != root[v]
            u = root[u[roots_differ]]
            v = root[v[roots_differ]]
        leaves = np.flatnonzero(root != np.arange(len(ids)))
        columns = [np.full(len(leaves), layer), ids[leaves], ids[root[leaves]]]
        yield pa.record_batch(columns, names=edges.column_names)
