"""Incremental graph clustering over a stream of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.components import connected_components
from storyweave.operators.graph import to_undirected, with_ends
from storyweave.operators.skew import lookup
from storyweave.sources.journal import Step, Table, append, upsert
from storyweave.sources.scratch import materialize, measure
from storyweave.streaming.job import StreamJob


class GraphClusters(StreamJob):
    """Transitive density-based clustering of streamed (src, dst) links; core means degree >= 2.

    A node with one neighbour cannot connect others, so a cluster is a connected component with a
    core node, identified by its smallest core node ID. Nodes only store their component's `label`.
    Components merge using union by size: the largest keeps its label. A micro-batch therefore reads
    and writes its own link endpoints and the nodes of the smaller components, and a node is
    relabelled only when its component at least doubles in size.
    """

    tables = {
        "links": Table("src bigint, dst bigint", append, key="src"),
        "nodes": Table(
            "id bigint, degree bigint, label bigint, step int",
            upsert(
                "id",
                degree="max(degree)",
                label="max_by(label, step)",
                step="max(step)",
            ),
            key="id",
        ),
        # Stale rows remain under superseded labels, but are never looked up again.
        "members": Table("label bigint, id bigint", append, key="label"),
        "components": Table(
            "label bigint, size bigint, cluster_id bigint",
            upsert("label", size="max(size)", cluster_id="min(cluster_id)"),
            key="label",
        ),
    }

    def apply(self, batch: DataFrame, step: Step) -> None:
        incoming = materialize(to_undirected(batch), "arrived")
        existing = self.journal.read_near("links", incoming)
        links = step.write(
            "links", incoming.join(existing, ["src", "dst"], "left_anti")
        )
        n_links = links.count()
        endpoints = materialize(self._ends(links), "ends")
        components = materialize(self._parts(endpoints, links, n_links), "parts")

        merged = components.groupBy("merged").agg(
            F.expr("max_by(label, struct(size, label)) AS winner"),
            F.expr("sum(size) AS size"),
            F.expr("min(cluster_id) AS cluster_id"),
        )
        step.write("components", merged.withColumnRenamed("winner", "label"))
        target_labels = merged.select("merged", "winner")
        label_map, metrics = measure(
            lookup(
                components,
                target_labels,
                ["merged"],
                spread_by="label",
                heaviest=2 * n_links,
            ),
            "moves",
            most="coalesce(max(if(label = winner, 0, size)), 0)",
        )
        absorbed = label_map.filter("label != winner")
        members = self.journal.read_near("members", absorbed).selectExpr(
            "*", "0L AS degree"
        )
        relabelled = lookup(
            members, absorbed, ["label"], spread_by="id", heaviest=metrics["most"]
        )
        assigned = lookup(
            endpoints, label_map, ["label"], spread_by="id", heaviest=2 * n_links
        )
        nodes = assigned.unionByName(relabelled.selectExpr("*", "true AS joins"))
        nodes = materialize(
            nodes.selectExpr("id", "degree", "winner AS label", "joins"), "nodes"
        )
        step.write("members", nodes.filter("joins"))
        step.write("nodes", nodes.selectExpr("*", f"{step.number} AS step"))

    def _ends(self, links: DataFrame) -> DataFrame:
        """Return (id, degree, label, joins) per endpoint of new links; `joins` flags new nodes."""
        deltas = links.selectExpr(
            "explode(array(src, dst)) AS id", "bigint(src != dst) AS n"
        )
        endpoints = deltas.groupBy("id").agg(F.expr("sum(n) AS n"))
        return endpoints.join(
            self.journal.read_near("nodes", deltas), "id", "left"
        ).selectExpr(
            "id",
            "coalesce(degree, 0) + n AS degree",
            "coalesce(label, id) AS label",
            "label IS NULL AS joins",
        )

    def _parts(self, endpoints: DataFrame, links: DataFrame, n_links: int) -> DataFrame:
        """Return (label, size, cluster_id, merged) for each affected component.

        Components that merge with each other share the same `merged` value.
        """
        contracted = with_ends(links, n_links, endpoints.select("id", "label"))
        merges = connected_components(
            contracted.selectExpr("0 AS layer", "src_label AS src", "dst_label AS dst"),
            n_links,
        )
        stored = self.journal.read_near("components", endpoints).selectExpr(
            "*", "false AS touched"
        )
        updates = endpoints.selectExpr(
            "label", "bigint(joins)", "if(degree > 1, id, NULL)", "true"
        )
        aggs = {
            "size": "sum(size)",
            "cluster_id": "min(cluster_id)",
            "touched": "any(touched)",
        }
        components = upsert("label", **aggs)(stored.union(updates)).filter("touched")
        return components.join(
            merges.toDF("layer", "label", "merged"), "label", "left"
        ).selectExpr("label", "size", "cluster_id", "coalesce(merged, label) AS merged")

    def assignments(self) -> DataFrame:
        """Return (node_id, degree, cluster_id, role) for every node seen so far."""
        components, metrics = measure(
            self.journal.read("components"),
            "components",
            largest="coalesce(max(size), 0)",
        )
        skew_options = {
            "heaviest": metrics["largest"],
            "counted": components,
            "load": "size",
        }
        nodes = lookup(
            self.journal.read("nodes"),
            components,
            ["label"],
            spread_by="id",
            **skew_options,
        )
        role = (
            "if(degree > 1, 'core', if(cluster_id IS NULL, 'noise', 'border')) AS role"
        )
        return nodes.selectExpr("id AS node_id", "degree", "cluster_id", role)

    def result(self) -> DataFrame:
        """Return (cluster_id, n_core, n_border, n_links) for every cluster."""
        return (
            self.assignments()
            .filter("role != 'noise'")
            .groupBy("cluster_id")
            .agg(
                F.expr("count_if(role = 'core') AS n_core"),
                F.expr("count_if(role = 'border') AS n_border"),
                F.expr("sum(degree) DIV 2 AS n_links"),
            )
        )
