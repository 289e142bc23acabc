"""Detect rings of coordinated accounts from coordinated account pairs.

A high-volume account matches many others by chance, linking them into one large connected component
even though they do not match each other. Rings are therefore components of the k-core: each member
has several partners within the ring. Groups that share an account merge into a single ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.components import connected_components
from storyweave.operators.cores import compute_core_numbers
from storyweave.operators.graph import to_undirected, with_ends
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize, materialize_and_count

DEFAULT_MIN_PARTNERS = 2


def find_rings(pairs: DataFrame, min_partners: int = DEFAULT_MIN_PARTNERS) -> DataFrame:
    """Assign the accounts in `pairs` (user_a, user_b) to rings.

    A ring is a maximal connected group in which every account has at least `min_partners` partners,
    and is identified by its smallest user_id. Duplicate and reversed pairs are deduplicated;
    self-loops and pairs with a null endpoint are dropped.

    Returns (user_id, n_partners, core_number, ring_id, ring_size). `ring_id` and `ring_size` are
    null for accounts outside any ring. `core_number` is the highest `min_partners` at which the
    account would still be in a ring.
    """
    if min_partners < 1:
        raise ValueError(f"min_partners must be at least 1, not {min_partners}")
    distinct_edges = to_undirected(
        pairs.selectExpr("user_a AS src", "user_b AS dst")
    ).filter("src != dst")
    edges, n_edges = materialize_and_count(distinct_edges, "partners")
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    degrees = endpoints.groupBy("id").agg(F.expr("count(*) AS n_partners"))
    accounts = materialize(
        degrees.join(compute_core_numbers(edges, n_edges), "id"), "accounts"
    )

    is_member = f"core >= {min_partners}"
    core_edges = with_ends(edges, n_edges, accounts.filter(is_member).select("id"))
    components = connected_components(core_edges.selectExpr("0 AS layer", "*"), n_edges)
    assignments = accounts.join(components, "id", "left").selectExpr(
        "id AS user_id",
        "n_partners",
        "core AS core_number",
        f"if({is_member}, coalesce(component, id), NULL) AS ring_id",
    )
    assignments, n_accounts = materialize_and_count(assignments, "rings")
    ring_sizes = assignments.groupBy("ring_id").agg(F.expr("count(*) AS ring_size"))
    with_sizes = lookup(
        assignments,
        ring_sizes,
        ["ring_id"],
        "left",
        spread_by="user_id",
        heaviest=n_accounts,
    )
    return with_sizes.select(*assignments.columns, "ring_size")
