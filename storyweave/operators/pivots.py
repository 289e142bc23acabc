"""Detect cliques of near-duplicate texts using a pivot-based lower bound on similarity.

A pivot is a unit vector over a few terms. Restricted to those terms, a vector has a component `p`
parallel to the pivot and a component `r` orthogonal to it. Weights are non-negative, so the
remaining terms can only increase a dot product:

    xy  >=  p p' - r r'  >=  sqrt((p^2 - r^2) (p'^2 - r'^2))

The second step is Aczel's inequality. It splits the bound into one factor per vector, so all
vectors with a large enough factor form a clique, regardless of which terms each one contains.

The bound holds for any pivot, but better pivots yield larger cliques. Here, each pivot is the
centroid of the vectors indexed under a frequent term, estimated from a small sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import dot, double, squared_norm
from storyweave.operators.corpus import Vectors, entries
from storyweave.operators.scoring import MARGIN, share_for_bound
from storyweave.operators.similarity import prefix_length_sql
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize_and_count

# A term gets a pivot if at least this many vectors probe it. Also the approximate sample size.
SAMPLE_SIZE = 64
# A pivot keeps only terms found in at least this fraction of its sample, which bounds its size.
TYPICAL_SHARE = 0.5
# Each probe scans the whole vector. Probes of one kind read at most this many entries in total,
# unless that would allow fewer than MIN_ATTEMPTS probes.
MAX_ENTRIES_READ = 512
MIN_ATTEMPTS = 2


def probe_positions_sql(prefix_length: str) -> str:
    """Build SQL for the 1-based positions to probe among a vector's first `prefix_length` terms.

    Long vectors probe the terms with the smallest hashes, so near-duplicates mostly probe the same
    terms. If no probe succeeds, the vector's pairs are scored and stored as usual.
    """
    positions = f"slice(sequence(1, size(terms)), 1, {prefix_length})"
    hashed_positions = (
        f"transform({positions}, each -> struct(hash(terms[each - 1]), each AS place))"
    )
    n_probes = f"int(greatest({MAX_ENTRIES_READ} DIV size(terms), {MIN_ATTEMPTS}))"
    return f"slice(sort_array({hashed_positions}), 1, {n_probes}).place"


def assign_pivots(vectors: Vectors, eps: float, metric: str) -> DataFrame | None:
    """Return (id, copies, pivot) such that any two vectors sharing a pivot score above `eps`."""
    prefix_length = prefix_length_sql(share_for_bound(eps**0.5, metric))
    probe_terms_sql = (
        f"transform({probe_positions_sql(prefix_length)}, place -> terms[place - 1])"
    )
    postings = vectors.shared_parts().selectExpr(
        "*", f"explode({probe_terms_sql}) AS term"
    )
    counts = postings.groupBy("term").agg(F.expr("count(*) AS n"))
    frequent_terms, n_frequent = materialize_and_count(
        counts.filter(f"n >= {SAMPLE_SIZE}"), "crowded-terms"
    )
    if not n_frequent:
        return None
    skew_options = {
        "spread_by": "id",
        "heaviest": vectors.count,
        "counted": frequent_terms,
        "load": "n",
    }
    sample = lookup(postings, frequent_terms, ["term"], **skew_options).filter(
        f"pmod(hash(id), n) < {SAMPLE_SIZE}"
    )
    pivots, n_pivots = materialize_and_count(_pivots_by_term(sample), "pivots")
    if not n_pivots:
        return None
    aligned = lookup(postings, pivots, ["term"], **skew_options).selectExpr(
        "*",
        "transform(terms, each -> coalesce(try_element_at(direction, each), 0D)) AS axis",
    )
    masked_squared_norm = squared_norm(
        "zip_with(units, axis, (unit, along) -> unit * sign(along))"
    )
    bound_factor = f"(2 * pow({dot('units', 'axis')}, 2) - {masked_squared_norm})"
    if metric == "overlap":
        bound_factor = f"2 * {bound_factor} / (1 + {squared_norm('units')})"
    members = aligned.filter(f"{bound_factor} > {double(eps + MARGIN)}")
    return members.select("id", "copies", "pivot").distinct()


def _pivots_by_term(sample: DataFrame) -> DataFrame:
    """Return (term, pivot, direction), mapping each term to the most frequent pivot containing it.

    This lets a campaign's texts share one pivot, even those that lack the pivot's seed term.
    """
    term_stats = (
        entries(sample, "term AS pivot", "n")
        .groupBy("pivot", "n", "term")
        .agg(F.expr("count(*) AS n_holders"), F.expr("sum(unit) AS weight"))
    )
    shares = term_stats.selectExpr(
        "*", "n_holders / max(n_holders) OVER (PARTITION BY pivot) AS share"
    )
    centroids = (
        shares.filter(f"share >= {TYPICAL_SHARE} AND weight > 0")
        .groupBy("pivot", "n")
        .agg(
            F.expr("map_from_entries(collect_list(struct(term, weight))) AS weights"),
            F.expr("sqrt(sum(weight * weight)) AS norm"),
        )
    )
    # Skip single-term pivots: they match too few texts to justify the search.
    candidates = centroids.filter("size(weights) > 1").selectExpr(
        "pivot",
        "n",
        "transform_values(weights, (each, weight) -> weight / norm) AS direction",
        "explode(map_keys(weights)) AS term",
    )
    best_pivot = F.expr("max_by(struct(pivot, direction), struct(n, pivot)) AS best")
    return candidates.groupBy("term").agg(best_pivot).select("term", "best.*")
