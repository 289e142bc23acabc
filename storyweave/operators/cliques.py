"""Clique detection: large groups in which a similarity bound proves that all pairs are neighbours.

Templated texts, as in a campaign, differ in rare terms such as names and share all their more
frequent terms: a common vector suffix, hashed into the `stem` column. The names may recur, inside
the campaign or elsewhere, so each text has its own neighbours and cannot be collapsed as a variant.
The pairs within the campaign, however, do not need to be enumerated.

Two vectors with the same suffix score at least what two copies of the one with the lower suffix
weight would on the suffix alone. Further shared terms can lower an overlap score, but never below
`4 u / (1 + u^2)`, where `u` is their smallest normalized weight. Both bounds are checked per vector.

Paraphrased texts have no common suffix and are handled by `pivots`. A vector that qualifies for
several cliques is assigned to the largest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double, overlap, shared_entries
from storyweave.operators.corpus import Vectors
from storyweave.operators.pivots import probe_positions_sql, assign_pivots
from storyweave.operators.scoring import MARGIN, share_for_bound
from storyweave.operators.similarity import prefix_length_sql, similar_within
from storyweave.operators.skew import lookup
from storyweave.operators.variants import MIN_FAMILY_SIZE, should_find_variants
from storyweave.sources.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class Cliques:
    """The materialized `members` (id, copies, terms, units, clique, clique_size) of all cliques.

    A clique is identified by its smallest member id, and its size is a document count.
    """

    members: DataFrame
    n_members: int
    metric: str

    def lookup(self, df: DataFrame, per_clique: DataFrame) -> DataFrame:
        """Join a table with one row per clique to `df`, which has at most one row per member."""
        skew_options = {
            "spread_by": "id",
            "heaviest": self.n_members,
            "counted": self.members,
        }
        return lookup(df, per_clique, ["clique"], **skew_options)

    def arcs_from(self, source_ids: DataFrame) -> DataFrame:
        """Return arcs (id, other, score) from `source_ids` to the other members of their cliques.

        `source_ids` must contain at most one id per clique.
        """
        sources = self.members.join(source_ids, "id", "left_semi").selectExpr(
            "clique", "id AS origin", "terms AS origin_terms", "units AS origin_units"
        )
        shared_sql = shared_entries("origin_terms", "origin_units", "terms", "units")
        xy, xx, yy = (
            f"aggregate(shared, 0D, (total, each) -> total + each.{a} * each.{b})"
            for a, b in ("xy", "xx", "yy")
        )
        score_sql = xy if self.metric == "cosine" else overlap(xy, xx, yy)
        pairs = self.lookup(self.members, sources).filter("id != origin")
        return pairs.selectExpr("*", f"{shared_sql} AS shared").selectExpr(
            "origin AS id", "id AS other", f"{score_sql} AS score"
        )

    def edges(self, clique_ids: DataFrame) -> DataFrame:
        """Return (src, dst, src_copies, dst_copies, score) for all pairs in each given clique."""
        namespaced_terms = F.expr("transform(terms, term -> concat(clique, ' ', term))")
        vectors = self.lookup(self.members, clique_ids).withColumn(
            "terms", namespaced_terms
        )
        materialized = Vectors.store(vectors.withColumn("n_private", F.lit(0)))
        return similar_within(materialized, 0.0, self.metric).drop("cosine", "bound")


def find_cliques(
    vectors: Vectors, eps: float, metric: str, min_size: int
) -> Cliques | None:
    """Return cliques of at least `min_size` vectors with all pair scores above `eps`, or None."""
    if not should_find_variants(vectors):
        return None
    size_filter = f"n >= {max(min_size, MIN_FAMILY_SIZE)}"
    signatures = _suffix_signatures(vectors, eps, metric)
    if (pivot_assignments := assign_pivots(vectors, eps, metric)) is not None:
        signatures = signatures.union(
            pivot_assignments.selectExpr("id", "copies", _hash_signature("pivot"))
        )
    signatures = materialize(signatures, "stems")
    frequent_signatures, n_frequent = materialize_and_count(
        signatures.groupBy("stem").agg(F.expr("count(*) AS n")).filter(size_filter),
        "common-stems",
    )
    if not n_frequent:
        return None
    skew_options = {
        "spread_by": "id",
        "heaviest": vectors.count,
        "counted": frequent_signatures,
        "load": "n",
    }
    candidates = lookup(
        signatures, frequent_signatures, ["stem"], **skew_options
    ).groupBy("id", "copies")
    best_signatures = materialize(
        candidates.agg(F.expr("max_by(stem, struct(n, stem)) AS stem")), "chosen"
    )
    cliques = best_signatures.groupBy("stem").agg(
        F.expr("min(id) AS clique"),
        F.expr("sum(copies) AS clique_size"),
        F.expr("count(*) AS n"),
    )
    assignments = lookup(
        best_signatures, cliques.filter(size_filter), ["stem"], **skew_options
    )
    members = vectors.shared_parts().join(
        assignments.select("id", "clique", "clique_size"), "id"
    )
    return Cliques(*materialize_and_count(members, "cliques"), metric)


def _suffix_signatures(vectors: Vectors, eps: float, metric: str) -> DataFrame:
    """Return (id, copies, stem): a 128-bit hash of each probed suffix that meets both bounds."""
    prefix_length = prefix_length_sql(share_for_bound(eps**0.5, metric) + MARGIN)
    is_low_weight = f"4 * unit <= {double(eps + MARGIN)} * (1 + unit * unit)"
    first_low_weight = (
        f"nullif(array_position(transform(units, unit -> {is_low_weight}), true), 0)"
    )
    starts = probe_positions_sql(f"int(least({prefix_length}, {first_low_weight}))")
    # Hash weight ratios, which match for equal suffixes regardless of the rest of each vector.
    suffix_sql = """slice(terms, first, size(terms)), transform(
        slice(units, first, size(terms)), unit -> bigint(unit / units[first - 1] * 1e10 + 0.5))"""
    suffixes = vectors.shared_parts().selectExpr("*", f"explode({starts}) AS first")
    normalized = suffixes.selectExpr("id", "copies", f"struct({suffix_sql}) AS shape")
    return normalized.selectExpr("id", "copies", _hash_signature("shape"))


def _hash_signature(column: str) -> str:
    return (
        f"struct(xxhash64(0, {column}) AS high, xxhash64(1, {column}) AS low) AS stem"
    )
