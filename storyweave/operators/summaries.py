"""Extractive cluster summaries: select representative members by greedy set cover.

Each iteration selects the next member for all clusters in one pass. Marginal gain is computed per
row from the small set of covered terms, then aggregated to find the best candidate, so a cluster's
members never have to be collected in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import round_for_ranking
from storyweave.operators.clustering import ClusteringResult
from storyweave.operators.corpus import entries
from storyweave.operators.skew import SaltedJoin, lookup
from storyweave.sources.scratch import materialize, materialize_and_count

DEFAULT_PICKS = 5
MIN_MEMBERS_PER_TERM = 2


def summarize_clusters(
    clustering: ClusteringResult, max_picks: int = DEFAULT_PICKS
) -> DataFrame:
    """Return (cluster_id, rank, doc_id, gain, coverage) for up to `max_picks` members per cluster.

    A term is shared if it has positive weight in at least two members of the cluster. Its mass is
    its fraction of the total weight of shared terms, and a member's `gain` is the mass of its terms
    not yet covered. Members are selected by highest gain, with ties broken by smallest doc_id,
    until no member has positive gain.
    """
    if max_picks < 1:
        raise ValueError(f"a summary needs at least one pick, not {max_picks}")
    members, totals = _get_shared_terms(clustering)
    n_members = clustering.corpus.vectors.count
    salted_members = SaltedJoin(
        members, ["cluster_id"], spread_by="id", heaviest=n_members
    )
    empty_map_expr = "CAST(map() AS map<string, double>) AS covered"
    state = totals.selectExpr("*", "0D AS coverage", empty_map_expr)
    picks = []
    for rank in range(1, max_picks + 1):
        state, n_picked = materialize_and_count(
            _select_next_picks(salted_members.join(state)), "picks"
        )
        picks.append(state.withColumn("rank", F.lit(rank)))
        state = state.drop("doc_id", "gain")
        if not n_picked:
            break
    return reduce(DataFrame.union, picks).select(
        "cluster_id", "rank", "doc_id", "gain", "coverage"
    )


def _get_shared_terms(clustering: ClusteringResult) -> tuple[DataFrame, DataFrame]:
    """Return each member's shared terms (cluster_id, id, masses) and each cluster's total mass."""
    vectors = clustering.corpus.vectors
    clustered = clustering.assignments.select("id", "cluster_id").dropna()
    postings = entries(
        vectors.frame.join(clustered, "id"), "cluster_id", "id", "copies", "norm"
    )
    postings = postings.filter("unit > 0")
    keys = ["cluster_id", "term"]
    term_stats = postings.groupBy(keys).agg(
        F.expr("sum(copies * norm * unit) AS mass"), F.expr("sum(copies) AS n_holders")
    )
    shared = materialize(
        term_stats.filter(f"n_holders >= {MIN_MEMBERS_PER_TERM}"), "shared-terms"
    )
    skew_options = {
        "spread_by": "id",
        "heaviest": vectors.count,
        "counted": shared,
        "load": "n_holders",
    }
    masses = F.expr(
        "map_from_entries(sort_array(collect_list(struct(term, mass)))) AS masses"
    )
    members = (
        lookup(postings, shared, keys, **skew_options)
        .groupBy("cluster_id", "id")
        .agg(masses)
    )
    totals = shared.groupBy("cluster_id").agg(F.expr("sum(mass) AS total"))
    return materialize(members, "members"), totals


def _select_next_picks(members: DataFrame) -> DataFrame:
    uncovered = "map_zip_with(masses, covered, (term, mass, taken) -> if(taken IS NULL, mass, 0D))"
    gain = f"aggregate(map_values({uncovered}), 0D, (sum, mass) -> sum + mass) / total"
    candidates = members.selectExpr("*", f"{gain} AS gain").groupBy("cluster_id")
    candidate = "struct(id, gain, total, coverage, masses, covered)"
    best = candidates.agg(
        F.expr(
            f"max_by({candidate}, struct(gain > 0, {round_for_ranking('gain')}, ~id)) AS best"
        )
    )
    return (
        best.select("cluster_id", "best.*")
        .filter("gain > 0")
        .selectExpr(
            "cluster_id",
            "id AS doc_id",
            "gain",
            "total",
            "coverage + gain AS coverage",
            "map_zip_with(masses, covered, (term, mass, taken) -> coalesce(mass, taken)) AS covered",
        )
    )
