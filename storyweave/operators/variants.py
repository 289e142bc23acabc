"""Collapse variants: near-duplicate texts that differ only in terms that occur nowhere else.

A campaign that sends one text to a million different names produces no exact duplicates, but half a
trillion edges. Its vectors are identical on every shared term, so any other document has the same
similarity to all of them. If they are also neighbours of each other, density clustering cannot
distinguish them, and the whole family can be collapsed into one node, like a duplicate group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double, overlap, squared_norm
from storyweave.operators.corpus import Vectors
from storyweave.operators.scoring import MARGIN
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, materialize_and_count

# Below this size, computing a family's edges is cheaper than collapsing it.
MIN_FAMILY_SIZE = 32


def should_find_variants(vectors: Vectors) -> bool:
    """Return whether the corpus is large enough for pairs within a family to become expensive."""
    return vectors.count > 8 * math.isqrt(rows_per_task(vectors.frame.sparkSession))


def find_variants(vectors: Vectors, eps: float, metric: str) -> DataFrame | None:
    """Return (id, copies, node, node_copies, kin_score) for vectors in large families, or None.

    `node` is the smallest id in the family. `kin_score` is the similarity between any two of its
    vectors and always exceeds `eps`.
    """
    if not should_find_variants(vectors):
        return None
    sq_norm = squared_norm("units")
    # Quantize before hashing: the low bits depend on the summation order of the vector's norm.
    signature = "terms, transform(units, unit -> bigint(unit * 1e13))"
    hashed = vectors.shared_parts().selectExpr(
        "id",
        "copies",
        f"xxhash64(0, {signature}) AS shape_high",
        f"xxhash64(1, {signature}) AS shape_low",
        f"{sq_norm if metric == 'cosine' else overlap(sq_norm, sq_norm, sq_norm)} AS kin_score",
    )
    candidates = hashed.filter(f"kin_score > {double(eps + MARGIN)}")
    keys = ["shape_high", "shape_low"]
    families = candidates.groupBy(keys).agg(
        F.expr("min(id) AS node"),
        F.expr("sum(copies) AS node_copies"),
        F.expr("count(*) AS n"),
    )
    families, n_families = materialize_and_count(
        families.filter(f"n >= {MIN_FAMILY_SIZE}"), "families"
    )
    if not n_families:
        return None
    skew_options = {
        "spread_by": "id",
        "heaviest": vectors.count,
        "counted": families,
        "load": "n",
    }
    return materialize(
        lookup(candidates, families, keys, **skew_options).drop(*keys, "n"), "variants"
    )


def collapse_variants(vectors: Vectors, variants: DataFrame) -> Vectors:
    """Keep one representative vector per family, with `copies` set to the family's document count."""
    joined = vectors.frame.join(
        variants.select("id", "node", "node_copies"), "id", "left"
    )
    representatives = joined.filter("node IS NULL OR node = id")
    collapsed = representatives.withColumn(
        "copies", F.expr("coalesce(node_copies, copies)")
    )
    return Vectors.store(collapsed.select(vectors.frame.columns), vectors.codebook)


def expand_variants(results: DataFrame, variants: DataFrame) -> DataFrame:
    """Replicate each family's rows in `results` (id, ...) for every vector in the family."""
    results = materialize(results, "folded")
    overrides = {
        "id": "variant",
        "copies": "variant_copies",
        "seed_score": "if(cluster_id = id AND variant != id, kin_score, seed_score)",
    }
    members = variants.selectExpr(
        "node AS id", "id AS variant", "copies AS variant_copies", "kin_score"
    )
    expanded = lookup(
        members, results, ["id"], spread_by="variant", heaviest=variants.count()
    )
    non_variants = results.join(variants, "id", "left_anti").select(results.columns)
    return non_variants.union(
        expanded.selectExpr(*(overrides.get(name, name) for name in results.columns))
    )
