"""Neighbour queries: k-nearest neighbours, top-k search, linking terms and core thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import overlap, round_for_ranking, shared_entries
from storyweave.operators.corpus import Corpus, entries, index_corpus
from storyweave.operators.density import DEFAULT_MIN_PTS
from storyweave.operators.graph import N_PAIRS, Graph, with_ends
from storyweave.operators.skew import lookup, running_totals, top_per_group
from storyweave.sources.scratch import materialize


def nearest_neighbors(corpus: Corpus, graph: Graph, k: int) -> DataFrame:
    """Return (doc_id, rank, neighbor_id, score) for each document's `k` nearest neighbours.

    Ties are broken by id. The top `k + 1` documents are computed once per duplicate group, then
    each member is excluded from its own results.
    """
    by_score = f"{round_for_ranking('score')} DESC"
    top_groups = top_per_group(
        graph.arcs_and_loops(), "id", f"{by_score}, other", k + 1
    ).drop("rank")
    ranked_sql = f"sort_array(collect_list(struct(-{round_for_ranking('score')}, doc_id AS neighbor_id, score)))"
    by_node = corpus.copies.first_members(top_groups, "other", k + 1).groupBy("id")
    documents = corpus.copies.per_document(
        by_node.agg(F.expr(f"slice({ranked_sql}, 1, {k + 1}) AS best")), "inner"
    )
    neighbors_sql = f"slice(filter(best, hit -> hit.neighbor_id != doc_id), 1, {k})"
    return documents.selectExpr(
        "doc_id", f"posexplode({neighbors_sql}) AS (place, hit)"
    ).selectExpr("doc_id", "place + 1 AS rank", "hit.neighbor_id", "hit.score")


def search(corpus: Corpus, queries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits (search_id, rank, doc_id, score) for each query (search_id, text).

    Queries are weighted using the corpus vocabulary. Any overlap above 0 is a hit.
    """
    query_corpus = index_corpus(
        queries.selectExpr("search_id AS doc_id", "text"), corpus.vocabulary
    )
    query_terms = (
        entries(query_corpus.vectors.frame, "id")
        .toDF("search", "term", "x")
        .filter("x > 0")
    )
    postings = entries(corpus.vectors.frame, "id").toDF("hit", "term", "y")
    matches = lookup(
        postings, query_terms, ["term"], spread_by="hit", heaviest=corpus.vectors.count
    )
    score_sql = overlap("sum(x * y)", "sum(x * x)", "sum(y * y)")
    scored = matches.groupBy("search", "hit").agg(F.expr(f"{score_sql} AS score"))
    by_score = f"{round_for_ranking('score')} DESC"
    top_groups = top_per_group(scored, "search", f"{by_score}, hit", k).drop("rank")
    hits = top_per_group(
        corpus.copies.first_members(top_groups, "hit", k),
        "search",
        f"{by_score}, doc_id",
        k,
    )
    results = hits.selectExpr("search AS id", "rank", "doc_id AS hit", "score")
    return query_corpus.copies.per_document(results, "inner").selectExpr(
        "doc_id AS search_id", "rank", "hit AS doc_id", "score"
    )


def linking_terms(corpus: Corpus, graph: Graph) -> DataFrame:
    """Return each term's contribution to the graph as (term, df, n_edges, n_sole_edges, share_sum).

    A term's share of an edge is its fraction of the dot product. `n_sole_edges` counts the edges
    to which no other term contributes.
    """
    vectors = corpus.vectors.frame.select("id", "terms", "units")
    edges = with_ends(graph.edges_and_loops(), graph.n_edges, vectors)
    shared_sql = shared_entries("src_terms", "src_units", "dst_terms", "dst_units")
    contributions = edges.selectExpr(
        f"{N_PAIRS} AS n",
        "cosine",
        f"filter({shared_sql}, entry -> entry.x > 0) AS shared",
    ).selectExpr("n", "cosine", "size(shared) AS n_terms", "inline_outer(shared)")
    totals = contributions.groupBy("term").agg(
        F.expr("sum(n) AS n_edges"),
        F.expr("sum(if(n_terms = 1, n, 0)) AS n_sole_edges"),
        F.expr("sum(n * x * y / cosine) AS share_sum"),
    )
    return corpus.vocabulary.terms.join(totals, "term")


def core_threshold_curve(
    corpus: Corpus, graph: Graph, min_pts: int = DEFAULT_MIN_PTS
) -> DataFrame:
    """Return (doc_id, core_score, position) for each core document.

    A document is core at thresholds below its `core_score`. `position` ranks documents by
    descending score; the elbow of the resulting curve suggests a threshold.
    """
    if min_pts < 2:
        raise ValueError(
            "below a minimum size of 2, every document is core at every threshold"
        )
    k = min_pts - 1
    neighbors = graph.arcs_and_loops().selectExpr(
        "id", "score", f"explode(sequence(1L, least(other_copies, {k})))"
    )
    core_scores = (
        top_per_group(neighbors, "id", "score DESC", k)
        .filter(f"rank = {k}")
        .select("id", "score")
    )
    documents = corpus.copies.per_document(
        materialize(core_scores, "core-scores"), "inner"
    ).selectExpr(
        "doc_id", "score AS core_score", f"-{round_for_ranking('score')} AS descending"
    )
    sort_cols = ["descending", "doc_id"]
    ranked = running_totals(
        documents, sort_cols, {"position": "1"}, n_rows=corpus.n_docs
    )
    return ranked.drop("descending")
