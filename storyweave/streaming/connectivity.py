"""Incremental connected components under node inserts and deletes, stored in a journal.

Each node stores only its component's label, which is the id of one of the members. A step detaches
as few nodes from their labels as it safely can (`is_free`), then reconnects them along with the new
nodes. When components merge, the largest keeps its label and its members are not read.

Deleting nodes may split a component. A small component is recomputed in full. In a large one, a
breadth-first search runs a few hops out from the deleted nodes. Fully explored fragments (`piece`)
are disconnected, so they are detached. Together with the deleted nodes they form connected regions
called gaps. If every gap is adjacent to only one remaining fragment, any path through a gap can be
rerouted around it, so the remainder is still connected and is left unchanged. The whole component
is recomputed only if this check fails, or if it loses the node that provides its label or name.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.components import connected_components
from storyweave.operators.graph import with_ends
from storyweave.operators.skew import lookup
from storyweave.sources.journal import Journal, Step, retractable_table
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Components with up to this many nodes are cheaper to recompute than to search.
SMALL_COMPONENT_SIZE = 1000
SEARCH_HOPS = 2

_NODE_COLUMNS = ("id", "label", "name")


class ComponentChanges(NamedTuple):
    """The components affected by a step, `before` (keyed by label) and `after` it.

    The resulting components are keyed by `merged` and consist of `units`: each detached node in
    `nodes`, and the remainder of each previous component.
    """

    before: DataFrame
    after: DataFrame
    units: DataFrame
    nodes: DataFrame

    def shared_nodes(self) -> DataFrame:
        """Return (label, merged, n_shared) for each overlapping pair of old and new components."""
        remainders = self.units.filter("is_rest").selectExpr(
            "unit AS label", "merged", "size"
        )
        detached = self.nodes.filter("is_free AND label IS NOT NULL").selectExpr(
            "id AS unit", "label"
        )
        overlaps = remainders.union(
            self.units.join(detached, "unit").select(remainders.columns)
        )
        return overlaps.groupBy("label", "merged").agg(F.expr("sum(size) AS n_shared"))


class LiveComponents:
    """Maintains connected components over a subset of the nodes in the `arcs` table (id, other).

    `arcs` stores both directions, and an arc may only be added or removed along with one of its
    endpoints. Each node has a `name`, and a component takes the minimum name of its members.
    """

    tables = {
        "labels": retractable_table("id bigint, label bigint, name bigint", key="id"),
        "members": retractable_table(
            "id bigint, label bigint, name bigint", key="label"
        ),
        "components": retractable_table(
            "label bigint, size bigint, name bigint", key="label"
        ),
    }

    def __init__(self, journal: Journal, small: int = SMALL_COMPONENT_SIZE):
        self._journal, self._small = journal, small

    def names(self) -> DataFrame:
        """Return (id, name), mapping each node to the name of its component."""
        components, stats = self._measured(self._journal.read("components"))
        skew_options = {
            "heaviest": stats["largest"],
            "counted": components,
            "load": "size",
        }
        nodes = self._journal.read("labels").select("id", "label")
        return lookup(
            nodes, components, ["label"], spread_by="id", **skew_options
        ).select("id", "name")

    def update(self, step: Step, changes: DataFrame) -> ComponentChanges:
        """Add, rename or remove the nodes in `changes` (id, new_name); a null name means removal.

        The step must have written `arcs` already.
        """
        stored = changes.join(self._journal.read_keys("labels", changes), "id", "left")
        changed = materialize(stored.filter("NOT new_name <=> name"), "changed")
        detached = self._freed(changed).selectExpr(*_NODE_COLUMNS, "true AS is_free")
        nodes = materialize(_merge_node_changes(detached, changed), "freed")

        links, n_links = self._links(step, nodes.filter("is_free"))
        affected_labels = nodes.select("label").union(links.select("dst"))
        before = materialize(
            self._journal.read_keys("components", affected_labels), "components"
        )
        merges = connected_components(links, n_links).toDF("layer", "unit", "merged")
        units = _build_units(before, nodes).join(merges, "unit", "left")
        units, n_units = materialize_and_count(
            units.withColumn("merged", F.coalesce("merged", "unit")), "units"
        )
        # Break ties by hash so that, however ids are assigned, the label node is no more likely
        # to be deleted than any other.
        after = units.groupBy("merged").agg(
            F.expr("max_by(unit, struct(is_rest, size, xxhash64(unit))) AS label"),
            F.expr("sum(size) AS size"),
            F.expr("min(name) AS name"),
        )
        step.exchange("components", before, after)
        new_labels = after.selectExpr("merged", "label AS winner")
        labelled_units = lookup(
            units, new_labels, ["merged"], spread_by="unit", heaviest=n_units
        )
        self._relabel(step, nodes, labelled_units)
        return ComponentChanges(before, after, units, nodes)

    def _freed(self, changed: DataFrame) -> DataFrame:
        """Return the stored rows of nodes whose label may be stale and must be recomputed."""
        invalidations = changed.filter("new_name IS NULL OR new_name > name")
        affected = self._journal.read_keys("components", invalidations)
        per_label = invalidations.groupBy("label").agg(
            F.expr("min(name) AS least"),
            F.expr("any(id = label AND new_name IS NULL) AS beheaded"),
        )
        is_searchable = f"size > {self._small} AND least > name AND NOT beheaded"
        affected, stats = self._measured(
            affected.join(per_label, "label").selectExpr(
                "*", f"{is_searchable} AS is_spared"
            ),
            n_searched="sum(if(is_spared, size, 0))",
        )
        if not stats["n_searched"]:
            return self._members(affected, stats["largest"])
        searchable = affected.filter("is_spared")
        deleted = invalidations.filter("new_name IS NULL").join(
            searchable, "label", "left_semi"
        )
        gaps, unverified = self._search(deleted, searchable, stats["n_searched"])
        to_recompute = materialize(
            affected.filter("NOT is_spared").select("label").union(unverified),
            "doubted",
        )
        return self._members(to_recompute, stats["largest"]).union(gaps)

    def _search(
        self, deleted: DataFrame, components: DataFrame, n_nodes: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the nodes in the gaps around `deleted`, and the labels to recompute in full."""
        visited, edges, n_edges = self._surroundings(deleted)
        skew_options = {"spread_by": "id", "heaviest": n_nodes}
        visited = materialize(
            _assign_groups(visited, edges, n_edges, "hop > 0", "piece"), "pieces"
        )
        fragments = visited.groupBy("piece").agg(
            F.expr(f"max(hop) <= {SEARCH_HOPS} AS in_gap")
        )
        visited = materialize(
            lookup(visited, fragments, ["piece"], **skew_options), "pieces"
        )
        visited = materialize(
            _assign_groups(visited, edges, n_edges, "in_gap", "gap"), "gaps"
        )

        triplets = with_ends(
            edges, n_edges, visited.select("id", "label", "piece", "gap", "in_gap")
        )
        boundary_edges = triplets.filter("src_in_gap AND NOT dst_in_gap").groupBy(
            "src_label", "src_gap"
        )
        possible_cuts = boundary_edges.agg(
            F.expr("min(dst_piece) < max(dst_piece) AS divides")
        ).filter("divides")
        gaps = visited.filter("in_gap").select(*_NODE_COLUMNS)
        missing_label = gaps.filter("id = label").select("label")
        missing_name = components.join(gaps, "name", "left_semi").select("label")
        return gaps, missing_label.union(missing_name).union(
            possible_cuts.select("src_label")
        )

    def _surroundings(self, deleted: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Run a depth-limited breadth-first search from the `deleted` nodes.

        Return the visited nodes with their `hop`, the outgoing arcs of all but the last hop, and
        the number of those arcs.
        """
        visited = materialize(deleted.selectExpr(*_NODE_COLUMNS, "0 AS hop"), "holes")
        edges = []
        n_edges = 0
        for hop in range(SEARCH_HOPS + 1):
            arcs, n_arcs = materialize_and_count(
                self._journal.read_keys("arcs", visited.filter(f"hop = {hop}")), "arcs"
            )
            neighbors = self._journal.read_keys(
                "labels", arcs.selectExpr("other AS id")
            )
            frontier = neighbors.join(visited, "id", "left_anti").selectExpr(
                *_NODE_COLUMNS, f"{hop + 1} AS hop"
            )
            visited = visited.union(materialize(frontier, "reached"))
            n_edges = n_edges + n_arcs
            edges.append(arcs.toDF("src", "dst"))
        return visited, reduce(DataFrame.union, edges), n_edges

    def _links(self, step: Step, detached: DataFrame) -> tuple[DataFrame, int]:
        """Return the links (layer, src, dst) out of the `detached` nodes, and their count.

        `dst` is the neighbor's id if it is also detached, and its label otherwise.
        """
        active = detached.filter("new_name IS NOT NULL")
        arcs, n_arcs = materialize_and_count(step.read_keys("arcs", active), "arcs")
        neighbors = self._journal.read_keys("labels", arcs.selectExpr("other AS id"))
        labelled_targets = neighbors.join(detached, "id", "left_anti").selectExpr(
            "id AS other", "label AS dst"
        )
        detached_targets = active.selectExpr(
            "id AS other", "id AS dst", "true AS mutual"
        )
        targets = detached_targets.union(labelled_targets.selectExpr("*", "false"))
        links = lookup(arcs, targets, ["other"], spread_by="id", heaviest=n_arcs)
        # Links between two detached nodes appear in both directions; keep only one.
        links = links.filter("NOT mutual OR other < id")
        return materialize_and_count(
            links.selectExpr("0 AS layer", "id AS src", "dst"), "links"
        )

    def _relabel(self, step: Step, nodes: DataFrame, units: DataFrame) -> None:
        """Assign the new label (`winner`) to `nodes` and to the members of absorbed components."""
        is_absorbed = "is_rest AND unit != winner"
        units, stats = measure(
            units,
            "winners",
            absorbed=f"coalesce(max(if({is_absorbed}, size, 0)), 0)",
            largest="coalesce(max(size), 0)",
        )
        absorbed = units.filter(is_absorbed).selectExpr("unit AS label")
        absorbed_members = self._members(absorbed, stats["absorbed"]).join(
            nodes, "id", "left_anti"
        )
        to_relabel = nodes.union(
            absorbed_members.selectExpr(*_NODE_COLUMNS, "name", "false")
        )
        keyed = to_relabel.selectExpr("*", "if(is_free, id, label) AS unit")
        skew_options = {
            "spread_by": "id",
            "heaviest": stats["largest"],
            "counted": units,
            "load": "size",
        }
        updates = lookup(
            keyed, units.select("unit", "winner"), ["unit"], "left", **skew_options
        )
        updates = materialize(updates, "moves")
        new_rows = updates.selectExpr(
            "id", "winner AS label", "new_name AS name"
        ).dropna()
        step.write(
            "members",
            step.exchange("labels", updates.filter("label IS NOT NULL"), new_rows),
        )

    def _members(self, components: DataFrame, max_size: int) -> DataFrame:
        return self._journal.read_keys("members", components, heaviest=max_size).select(
            *_NODE_COLUMNS
        )

    @staticmethod
    def _measured(
        components: DataFrame, **extra_metrics: str
    ) -> tuple[DataFrame, dict[str, int]]:
        return measure(
            components, "components", largest="coalesce(max(size), 0)", **extra_metrics
        )


def _merge_node_changes(detached: DataFrame, changed: DataFrame) -> DataFrame:
    """Return one row (id, label, name, new_name, is_free) per detached or changed node."""
    flagged = changed.selectExpr("*", "label IS NULL AS is_free", "true AS is_changed")
    return (
        flagged.unionByName(detached, allowMissingColumns=True)
        .groupBy(*_NODE_COLUMNS)
        .agg(
            F.expr("if(any(is_changed), max(new_name), name) AS new_name"),
            F.expr("any(is_free) AS is_free"),
        )
    )


def _build_units(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (unit, size, name, is_rest) for each detached node and each component's remainder."""
    adjustments = nodes.filter("label IS NOT NULL").selectExpr(
        "label", "-bigint(is_free)", "if(is_free, NULL, new_name)"
    )
    remainders = (
        components.union(adjustments)
        .groupBy(F.expr("label AS unit"))
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("min(name) AS name"),
            F.expr("true AS is_rest"),
        )
    )
    singletons = nodes.filter("is_free AND new_name IS NOT NULL")
    return remainders.filter("size > 0").union(
        singletons.selectExpr("id", "1L", "new_name", "false")
    )


def _assign_groups(
    nodes: DataFrame, edges: DataFrame, n_edges: int, predicate: str, group_col: str
) -> DataFrame:
    """Add `group_col`: a node's component among the nodes matching `predicate`, or its own id."""
    subgraph = with_ends(
        edges, n_edges, nodes.filter(predicate).select("id")
    ).selectExpr("0 AS layer", "*")
    assigned = nodes.join(connected_components(subgraph, n_edges), "id", "left")
    return assigned.selectExpr(
        *nodes.columns, f"coalesce(component, id) AS {group_col}"
    )
