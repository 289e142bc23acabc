"""Per-micro-batch change log of a feed's stories, for alerting and lineage tracking.

A cluster's id is its smallest core post id, so it can change when the cluster merges, splits or
loses that post. The log maps each previous id to its successors. It is derived from the components
affected by the micro-batch, without diffing two clusterings or reading any cluster's members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.skew import lookup
from storyweave.sources.journal import Step, Table, append
from storyweave.sources.scratch import materialize_and_count
from storyweave.streaming.connectivity import ComponentChanges
from storyweave.streaming.feed_clusters import FeedClusters

_SIZE_COLUMNS = ("n_before", "n_shared", "n_after")
_EVENT_TYPE_EXPR = """CASE
    WHEN earlier_id IS NULL THEN 'born'
    WHEN cluster_id IS NULL THEN 'ended'
    WHEN n_heirs > 1 AND n_sources > 1 THEN 'regrouped'
    WHEN n_heirs > 1 THEN 'split'
    WHEN n_sources > 1 THEN 'merged'
    WHEN n_after > n_before THEN 'grew'
    WHEN n_after < n_before THEN 'shrank'
    WHEN n_shared < n_before OR cluster_id != earlier_id THEN 'changed'
END AS event"""


class StoryEvents(FeedClusters):
    """Extends `FeedClusters` to log each micro-batch's cluster changes in the same commit."""

    tables = FeedClusters.tables | {
        "events": Table(
            "batch_id bigint, event string, earlier_id bigint, cluster_id bigint,"
            " n_before bigint, n_shared bigint, n_after bigint",
            append,
        )
    }

    def apply(self, batch: DataFrame, step: Step) -> None:
        events = build_cluster_events(self.regroup(batch, step))
        step.write("events", events.selectExpr("*", f"{step.number}L AS batch_id"))

    def events(self) -> DataFrame:
        """Return the `build_cluster_events` rows of every micro-batch so far, with its `batch_id`.

        Nodes are distinct core texts, so additional duplicates and border posts emit no events.
        """
        return self.journal.read("events")


def build_cluster_events(changes: ComponentChanges) -> DataFrame:
    """Return (event, earlier_id, cluster_id, n_before, n_shared, n_after), with sizes in nodes.

    Emits one row per pair of previous and current clusters that share nodes. The event is `split`
    if the previous cluster has multiple successors, `merged` if the current one has multiple
    predecessors, and `regrouped` if both hold. Otherwise it is `grew`, `shrank` or `changed` (same
    size, but different nodes or id). Unchanged clusters are omitted. A cluster with no predecessor
    is `born`, and one with no successor is `ended`; the missing side has a null id and size 0.
    """
    overlaps, n_pairs = materialize_and_count(changes.shared_nodes(), "shared-nodes")
    successor_counts = overlaps.groupBy("label").agg(F.expr("count(*) AS n_heirs"))
    predecessor_counts = overlaps.groupBy("merged").agg(F.expr("count(*) AS n_sources"))
    previous = changes.before.join(successor_counts, "label", "left").selectExpr(
        "label", "name AS earlier_id", "size AS n_before", "n_heirs"
    )
    current = changes.after.join(predecessor_counts, "merged", "left").selectExpr(
        "merged", "name AS cluster_id", "size AS n_after", "n_sources"
    )
    skew_options = {
        "spread_by": "label, merged",
        "heaviest": n_pairs,
        "counted": overlaps,
    }
    pairs = lookup(
        lookup(overlaps, previous, ["label"], **skew_options),
        current,
        ["merged"],
        **skew_options,
    )
    for unmatched in (
        previous.filter("n_heirs IS NULL"),
        current.filter("n_sources IS NULL"),
    ):
        pairs = pairs.unionByName(unmatched, allowMissingColumns=True)
    events = pairs.selectExpr(
        _EVENT_TYPE_EXPR, "earlier_id", "cluster_id", *_SIZE_COLUMNS
    )
    return events.filter("event IS NOT NULL").fillna(0, _SIZE_COLUMNS)
