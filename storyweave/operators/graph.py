"""The neighbour graph used by all clustering operators."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from storyweave.operators.cliques import Cliques, find_cliques
from storyweave.operators.corpus import Corpus, Vectors
from storyweave.operators.similarity import DEFAULT_EPS, similar_within
from storyweave.operators.skew import lookup
from storyweave.operators.variants import (
    MIN_FAMILY_SIZE,
    find_variants,
    collapse_variants,
    expand_variants,
)
from storyweave.sources.scratch import materialize_and_count, measure

ENDPOINT_COLUMNS = ("src", "dst", "src_copies", "dst_copies")

# Number of document pairs represented by an edge or self-loop.
N_PAIRS = "if(src = dst, src_copies * (src_copies - 1) DIV 2, src_copies * dst_copies)"


class ConvergenceError(RuntimeError):
    """Raised when an algorithm hits its iteration limit. Partial results are never returned."""


@dataclass(frozen=True)
class Graph:
    """A graph of `nodes` (id, copies) and materialized `edges`.

    Edges have the columns (src, dst, src_copies, dst_copies) plus any score columns.

    A node represents `copies` documents that are mutual neighbours with a score of 1.
    Each edge is stored once, in either direction, and connects all documents of its two nodes.
    In a graph from `build_density_graph`, a node may also represent a family of `variants`, and
    edges within `cliques` are implicit rather than stored.
    """

    nodes: DataFrame
    edges: DataFrame
    n_edges: int
    variants: DataFrame | None = None
    cliques: Cliques | None = None

    @property
    def n_links(self) -> int:
        """The number of stored edges plus the links needed to span the cliques."""
        return self.n_edges + (self.cliques.n_members if self.cliques else 0)

    @property
    def scores(self) -> list[str]:
        return [
            column for column in self.edges.columns if column not in ENDPOINT_COLUMNS
        ]

    def edges_and_loops(self) -> DataFrame:
        """Return the edges plus a self-loop for each node with multiple documents."""
        return self.edges.union(self._loops("id", "id", "copies", "copies"))

    def arcs(self) -> DataFrame:
        """Return each edge in both directions as (id, other, copies, other_copies) plus scores."""
        endpoints_sql = (
            "src, dst, src_copies, dst_copies, dst, src, dst_copies, src_copies"
        )
        return self.edges.selectExpr(
            f"stack(2, {endpoints_sql}) AS (id, other, copies, other_copies)",
            *self.scores,
        )

    def arcs_and_loops(self) -> DataFrame:
        """Return the arcs plus self-loops that link a document to its duplicates, if it has any."""
        return self.arcs().union(self._loops("id", "id", "copies", "copies - 1"))

    def unstored_pairs(self) -> int:
        """Count the document pairs connected only by implicit clique edges."""
        if self.cliques is None:
            return 0
        n_ordered_pairs_sql = "coalesce(sum(copies * (clique_size - copies)), 0)"
        return self.cliques.members.selectExpr(n_ordered_pairs_sql).first()[0] // 2

    def unfold(self, results: DataFrame) -> DataFrame:
        """Expand per-node `results` (id, ...) into results per duplicate group."""
        return (
            results
            if self.variants is None
            else expand_variants(results, self.variants)
        )

    def _loops(self, *endpoint_exprs: str) -> DataFrame:
        return self.nodes.filter("copies > 1").selectExpr(
            *endpoint_exprs, *("1D" for _ in self.scores)
        )


def build_similarity_graph(
    corpus: Corpus,
    eps: float = DEFAULT_EPS,
    metric: str = "overlap",
    guaranteed_above: float = 0.0,
) -> Graph:
    """Build a graph linking duplicate groups that score above `eps`, excluding zero vectors."""
    return _materialize_graph(
        corpus.vectors,
        similar_within(corpus.vectors_to_join, eps, metric, guaranteed_above),
    )


def build_density_graph(
    corpus: Corpus,
    eps: float = DEFAULT_EPS,
    metric: str = "overlap",
    guaranteed_above: float = 0.0,
    tightest: float = 0.0,
    min_pts: int = MIN_FAMILY_SIZE,
) -> Graph:
    """Build a similarity graph that stores no edges within campaigns of near-duplicates.

    Only suitable for density clustering, with thresholds from `eps` up to `tightest` and core
    sizes up to `min_pts`.
    """
    vectors = corpus.vectors_to_join
    max_eps = max(eps, tightest)
    variants = find_variants(vectors, max_eps, metric)
    if variants is not None:
        vectors = collapse_variants(vectors, variants)
    cliques = find_cliques(vectors, max_eps, metric, min_pts)
    edges = similar_within(
        vectors, eps, metric, guaranteed_above, cliques and cliques.members
    )
    return replace(
        _materialize_graph(vectors, edges), variants=variants, cliques=cliques
    )


def _materialize_graph(vectors: Vectors, edges: DataFrame) -> Graph:
    nodes = vectors.frame.select("id", "copies")
    return Graph(nodes, *materialize_and_count(edges.drop("bound"), "edges"))


def to_undirected(links: DataFrame) -> DataFrame:
    """Normalize `links` to `src <= dst` and deduplicate. One null endpoint yields a self-loop."""
    normalized = links.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return normalized.filter("src IS NOT NULL").distinct()


def build_link_graph(links: DataFrame) -> Graph:
    """Build an undirected graph from `links` (src, dst).

    Duplicate and reversed links count once. Self-loops and links with a null endpoint add nodes
    but no edges.
    """
    pairs, metrics = measure(
        to_undirected(links), "links", n_edges="count(nullif(src, dst))"
    )
    nodes = pairs.selectExpr(
        "explode(array(src, dst)) AS id", "1L AS copies"
    ).distinct()
    edges = pairs.filter("src != dst").selectExpr(
        "*", "1L AS src_copies", "1L AS dst_copies"
    )
    return Graph(nodes, edges, metrics["n_edges"])


def with_ends(
    links: DataFrame, n_links: int, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `nodes` on `id` to both endpoints of `links`; column `x` becomes `src_x` and `dst_x`.

    High-degree nodes are salted to avoid skew. `n_links` is an upper bound on the link count.
    """
    joined = links
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        prefixed = nodes.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        joined = lookup(
            joined,
            prefixed,
            [endpoint],
            how,
            spread_by=opposite,
            heaviest=n_links,
            counted=links,
        )
    return joined
