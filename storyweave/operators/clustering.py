"""End-to-end clustering of raw texts, with per-document results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators import density
from storyweave.operators.corpus import Corpus, index_corpus
from storyweave.operators.density import DEFAULT_MIN_PTS
from storyweave.operators.graph import Graph, build_density_graph
from storyweave.operators.scoring import check_threshold
from storyweave.operators.similarity import DEFAULT_EPS
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize

EXPANSION_MODES = ("one_hop", "transitive")


@dataclass(frozen=True)
class Parameters:
    """Parameters for density-based clustering.

    Documents are neighbours if their `metric` ("overlap" or "cosine") is strictly above `eps`, and
    core if their neighbourhood has at least `min_pts` documents. The `expansion` "one_hop" gives
    clusters of a seed and its direct neighbours, with seeds selected by ascending `priority` and
    then `doc_id`; "transitive" expands clusters through core documents (DBSCAN).
    """

    eps: float = DEFAULT_EPS
    min_pts: int = DEFAULT_MIN_PTS
    metric: str = "overlap"
    expansion: str = "one_hop"
    priority: str = "0"

    def __post_init__(self) -> None:
        check_threshold(self.eps, self.metric)
        density.check_min_pts(self.min_pts)
        if self.expansion not in EXPANSION_MODES:
            raise ValueError(
                f"the expansion must be one of {EXPANSION_MODES}, not {self.expansion!r}"
            )


ONE_HOP = Parameters()
TRANSITIVE = Parameters(expansion="transitive")


@dataclass(frozen=True)
class ClusteringResult:
    """A clustered corpus. `assignments` is materialized, with one row per duplicate group."""

    corpus: Corpus
    graph: Graph
    assignments: DataFrame

    def sizes(self) -> DataFrame:
        """Return (cluster_id, size) for each cluster."""
        return density.cluster_sizes(self.assignments)

    def clustered_groups(self) -> DataFrame:
        """Return the non-noise assignments with their cluster's `size`."""
        clustered = self.assignments.filter("cluster_id IS NOT NULL")
        return density.with_cluster_sizes(clustered, self.corpus.n_docs)

    def documents(self) -> DataFrame:
        """Return every document with its `cluster_id` (null for noise) and `role`."""
        return self._per_document(self.assignments, "left")

    def members(self) -> DataFrame:
        """Return the clustered documents with their `cluster_id`, `role` and cluster `size`."""
        return self._per_document(self.clustered_groups(), "inner")

    def noise(self) -> DataFrame:
        """Return the documents that one-hop clustering leaves unassigned, each with a `reason`.

        The reason is "no_weight" (a zero vector), "isolated" (no neighbours), "beside_core"
        (adjacent to a non-seed core document) or "sparse" (too few neighbours, none of them core).
        """
        core_ids = self.assignments.filter("is_core").select("id")
        core_arcs = lookup(
            self.graph.arcs(),
            core_ids,
            ["id"],
            spread_by="other",
            heaviest=self.graph.n_edges,
        )
        core_neighbors = self.graph.unfold(
            core_arcs.selectExpr("other AS id", "true AS beside").distinct()
        )
        reason_sql = """CASE WHEN n_neighbors = 0 THEN 'no_weight'
                         WHEN n_neighbors = 1 THEN 'isolated'
                         WHEN beside THEN 'beside_core'
                         ELSE 'sparse' END"""
        documents = self._per_document(
            self.assignments.join(core_neighbors, "id", "left"), "left"
        )
        return documents.filter("cluster_id IS NULL").selectExpr(
            "*", f"{reason_sql} AS reason"
        )

    def _per_document(self, assignments: DataFrame, how: str) -> DataFrame:
        documents = self.corpus.copies.per_document(assignments.drop("copies"), how)
        if "role" in assignments.columns:
            return documents.fillna("noise", "role").withColumn(
                "is_core", F.expr("role = 'core'")
            )
        filled = documents.fillna({"n_neighbors": 0, "is_core": False})
        return filled.withColumn("role", F.expr(density.one_hop_role_sql("doc_id")))


def cluster_graph(corpus: Corpus, graph: Graph, params: Parameters) -> ClusteringResult:
    """Cluster a corpus using a precomputed neighbour graph."""
    if params.expansion == "one_hop":
        assignments = density.one_hop_clusters(graph, params.min_pts, params.priority)
    else:
        assignments = density.dbscan_clusters(graph, params.min_pts)
    return ClusteringResult(corpus, graph, materialize(assignments, "assignments"))


def cluster_texts(
    docs: DataFrame | Corpus, params: Parameters = ONE_HOP
) -> ClusteringResult:
    """Vectorize, similarity-join and cluster `docs` (doc_id, text). Other columns pass through."""
    corpus = docs if isinstance(docs, Corpus) else index_corpus(docs)
    graph = build_density_graph(
        corpus, params.eps, params.metric, min_pts=params.min_pts
    )
    return cluster_graph(corpus, graph, params)
