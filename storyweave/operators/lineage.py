"""Story lineage: a forest in which each post's parent is its most similar earlier post."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import round_for_ranking
from storyweave.operators.corpus import Corpus
from storyweave.operators.graph import ConvergenceError, Graph, with_ends
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize, measure

# Each pass doubles the depth covered, so only a cycle can exceed this limit.
MAX_PASSES = 48


def trace_forest(nodes: DataFrame) -> DataFrame:
    """Return (id, root, depth, total) for `nodes` (id, parent, weight), using pointer doubling.

    `total` is the sum of the weights in a node's subtree.

    Before pass k, `up` is a node's 2^k-th ancestor, if any, and `total` covers descendants fewer
    than 2^k steps away. Each node adds its total to that ancestor's and copies the ancestor's
    pointer. Nodes with no incoming or outgoing pointer leave the active set, so a few deep trees
    do not cause finished ones to be reprocessed.
    """
    state = nodes.selectExpr(
        "id",
        "parent AS up",
        "coalesce(parent, id) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "bigint(weight) AS total",
        "true AS is_needed",
    )
    finished = []
    for _ in range(MAX_PASSES):
        state, metrics = measure(state, "jumps", n_climbing="count(up)")
        if not metrics["n_climbing"]:
            return reduce(DataFrame.union, finished, state).select(
                "id", "root", "depth", "total"
            )
        finished.append(state.filter("NOT is_needed"))
        state = _double_pointers(state.filter("is_needed"), metrics["n_climbing"])
    raise ConvergenceError("the parents form a cycle")


def _double_pointers(state: DataFrame, n_unresolved: int) -> DataFrame:
    unresolved = state.filter("up IS NOT NULL")
    ancestors = state.selectExpr("id AS up", "struct(up, root, depth) AS above")
    advanced = lookup(
        unresolved, ancestors, ["up"], spread_by="id", heaviest=n_unresolved
    ).selectExpr(
        "id",
        "above.up",
        "above.root",
        "depth + above.depth",
        "total",
        "above.up IS NOT NULL",
    )
    resolved = state.filter("up IS NULL").withColumn("is_needed", F.lit(False))
    contributions = unresolved.selectExpr("up", "NULL", "NULL", "NULL", "total", "true")
    agg_exprs = (
        (F.sum if name == "total" else F.max)(name).alias(name)
        for name in state.columns[1:]
    )
    return resolved.union(advanced).union(contributions).groupBy("id").agg(*agg_exprs)


def trace_origins(
    corpus: Corpus, graph: Graph, timestamp_col: str = "created_at"
) -> DataFrame:
    """Return (doc_id, parent_id, score, origin_id, depth, n_descendants) for every document.

    Documents are ordered by `timestamp_col` and doc_id. The parent is the highest-scoring earlier
    neighbour in the graph from `build_similarity_graph`, with ties going to the earliest. Only the
    first document of a duplicate group can therefore be a parent, so the forest is traced over
    those documents alone, with later duplicates counted as node weights.
    """
    members = corpus.copies.members().groupBy("id")
    first_docs = members.agg(F.expr(f"min(struct({timestamp_col}, doc_id)) AS first"))
    first_docs = materialize(graph.nodes.join(first_docs, "id"), "firsts")
    edges = with_ends(graph.edges, graph.n_edges, first_docs.select("id", "first"))
    candidates = edges.selectExpr(
        "if(src_first > dst_first, src, dst) AS id",
        "if(src_first > dst_first, dst, src) AS parent",
        "least(src_first, dst_first) AS earlier",
        "score",
    )
    best_parent_sql = f"min_by(struct(parent, earlier, score), struct(-{round_for_ranking('score')}, earlier)) AS best"
    with_parents = first_docs.join(
        candidates.groupBy("id").agg(F.expr(best_parent_sql)), "id", "left"
    ).select("*", "best.*")
    # Later duplicates attach to the first, unless its parent also scores 1 and wins the tie-break.
    nodes = materialize(
        with_parents.selectExpr("*", f"{round_for_ranking('score')} <=> 1 AS has_twin"),
        "parents",
    )

    weights = nodes.selectExpr(
        "stack(2, id, parent, 1L, if(has_twin, parent, id), NULL, copies - 1)"
    )
    by_node = weights.toDF("id", "parent", "weight").groupBy("id")
    forest = trace_forest(
        by_node.agg(F.expr("max(parent) parent"), F.expr("sum(weight) weight"))
    )
    origins = first_docs.selectExpr("id AS root", "first.doc_id AS origin_id")
    lineage = lookup(
        forest, origins, ["root"], spread_by="id", heaviest=corpus.vectors.count
    )
    is_child_of_first = "doc_id != first.doc_id AND NOT has_twin"
    return corpus.copies.per_document(nodes.join(lineage, "id")).selectExpr(
        "doc_id",
        f"if({is_child_of_first}, first.doc_id, earlier.doc_id) AS parent_id",
        f"if({is_child_of_first}, 1D, score) AS score",
        "coalesce(origin_id, doc_id) AS origin_id",
        f"coalesce(depth + int({is_child_of_first}), 0) AS depth",
        "if(doc_id = first.doc_id, total - 1, 0) AS n_descendants",
    )
