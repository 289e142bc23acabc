"""Incremental story clusters over a raw feed, which grow, merge, shrink and split as posts change.

The weights are frozen, so whether two texts are neighbors never changes. Current posts with the
same tokens are deduplicated into one node, whose id is the offset of the message that introduced
those tokens. Each micro-batch updates only the affected rows, in this order:

1. the post-to-node assignments, and with them each node's copy count;
2. the arcs, which are computed once when a node is created and retracted when it is removed;
3. the neighbor counts, which promote nodes to core or demote them;
4. the connected components of the core nodes (see `connectivity`).

All tables are read by key, and an update is stored as a retraction plus the new row. Retractions
cancel the original rows during journal compaction, so the state shrinks as posts are deleted.
"""

from __future__ import annotations

from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.operators.corpus import Vectors
from storyweave.operators.density import DEFAULT_MIN_PTS, check_min_pts
from storyweave.operators.feed import parse_feed
from storyweave.operators.posts import (
    DEFAULT_LANGUAGE,
    is_original,
    resolve_post_text,
    strip_control_chars,
)
from storyweave.operators.scoring import check_threshold
from storyweave.operators.similarity import (
    DEFAULT_EPS,
    build_term_index,
    similar_between,
    similar_within,
)
from storyweave.operators.skew import lookup
from storyweave.operators.weighting import Vocabulary
from storyweave.sources.journal import Step, Table, retractable_table
from storyweave.sources.scratch import materialize, materialize_and_count, measure
from storyweave.streaming.archive import deciding_message
from storyweave.streaming.connectivity import (
    SMALL_COMPONENT_SIZE,
    LiveComponents,
    ComponentChanges,
)
from storyweave.streaming.job import StreamJob
from storyweave.streaming.routing import (
    POSTINGS_SCHEMA,
    FrozenIndex,
    find_stored_candidates,
)

CONTENT_KEY = "xxhash64(content) AS content_key"


class FeedClusters(StreamJob):
    """Maintains transitive density clusters of the current posts in a feed (feed_offset, payload).

    The highest-offset version of each post is used, provided it is an original in `lang` and the
    post has no deletion notice. Message order does not affect the result, and malformed messages
    are skipped. `weights` provides the vocabulary. Resuming with different settings is an error.
    """

    # SQL expressions for extra message columns that a subclass needs passed through to `news`.
    carried: ClassVar[tuple[str, ...]] = ()
    tables = {
        "posts": Table(
            "post_id bigint, feed_offset bigint, is_deleted boolean, survives boolean, node bigint",
            deciding_message,
            key="post_id",
        ),
        "copies": retractable_table("id bigint, post_id bigint", key="id"),
        "contents": retractable_table(
            "content_key bigint, content string, id bigint", key="content_key"
        ),
        "vectors": retractable_table(f"{Vectors.SCHEMA}, content string", key="id"),
        "postings": retractable_table(POSTINGS_SCHEMA, key="term_key"),
        "arcs": retractable_table("id bigint, other bigint", key="id"),
        # A node takes the minimum cluster id of its anchors: itself if core, else its neighbors.
        "nodes": retractable_table(
            "id bigint, copies bigint, first_post bigint, n_neighbors bigint,"
            " anchors array<bigint>",
            key="id",
        ),
    } | LiveComponents.tables

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weights: FrozenIndex,
        eps: float = DEFAULT_EPS,
        min_pts: int = DEFAULT_MIN_PTS,
        lang: str = DEFAULT_LANGUAGE,
        small_component: int = SMALL_COMPONENT_SIZE,
    ):
        check_threshold(eps)
        check_min_pts(min_pts)
        super().__init__(spark, folder)
        self.pin(eps=eps, min_pts=min_pts, lang=lang)
        self.weights = weights
        self.eps = eps
        self.lang = lang
        self._is_core = f"n_neighbors >= {min_pts}"
        self._components = LiveComponents(self.journal, small_component)

    @classmethod
    def weighed_by(cls, corpus: DataFrame, folder: str, **settings) -> FeedClusters:
        """Create the job with a vocabulary fitted on `corpus` (text) and saved on the first run."""
        weights = FrozenIndex.load_or_build(
            corpus.sparkSession,
            f"{folder}/weights",
            lambda: FrozenIndex.of_vocabulary(Vocabulary.fit(corpus)),
        )
        return cls(corpus.sparkSession, folder, weights, **settings)

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = parse_feed(stream).filter("kind IN ('post', 'delete')")
        posts = messages.selectExpr(
            "*", "named_struct('text', reposted_text) AS reposted"
        )
        flagged = posts.withColumn("survives", is_original(self.lang).eqNullSafe(True))
        return strip_control_chars(resolve_post_text(flagged)).selectExpr(
            "post_id",
            "feed_offset",
            "kind = 'delete' AS is_deleted",
            "survives",
            "if(survives, text, NULL) AS text",
            *self.carried,
        )

    def apply(self, batch: DataFrame, step: Step) -> None:
        self.regroup(batch, step)

    def regroup(self, batch: DataFrame, step: Step) -> ComponentChanges:
        """Apply a micro-batch to the state tables and return the resulting cluster changes."""
        membership_changes, added = self._place_posts(step, self.news(batch, step))
        changed = self._count_copies(step, membership_changes)
        old_arcs = self.journal.read_keys("arcs", changed, carried=("growth", "copies"))
        old_arcs = materialize(old_arcs, "arcs")
        removed = changed.filter("copies = 0")
        removed_arcs = old_arcs.filter("copies = 0")
        new_arcs = self._link(step, added, removed, removed_arcs).filter("sign > 0")
        names = self._count_neighbors(step, changed, old_arcs, new_arcs)
        return self._components.update(step, names)

    def news(self, batch: DataFrame, step: Step) -> DataFrame:
        """Return the messages that supersede their post's stored state, with its `old_node`."""
        incoming = materialize(deciding_message(batch), "arrived")
        stored = self.journal.read_keys("posts", incoming).selectExpr(
            "post_id", "struct(*) AS old"
        )
        supersedes = "old IS NULL OR NOT old.is_deleted AND (is_deleted OR feed_offset > old.feed_offset)"
        updates = incoming.join(stored, "post_id", "left").filter(supersedes)
        return materialize(
            updates.selectExpr(*incoming.columns, "old.node AS old_node"), "news"
        )

    def _place_posts(self, step: Step, updates: DataFrame) -> tuple[DataFrame, Vectors]:
        """Assign posts to nodes. Return the signed membership changes and new nodes' vectors."""
        corpus = self.weights.weigh(updates.selectExpr("*", "feed_offset AS doc_id"))
        groups = corpus.copies.groups.selectExpr("id", "content", CONTENT_KEY)
        existing = self.journal.read_keys("contents", groups).selectExpr(
            "content", "id AS known"
        )
        texts = corpus.vectors.frame.join(groups, "id").join(
            existing, "content", "left"
        )
        texts = materialize(
            texts.selectExpr("*", "coalesce(known, id) AS node"), "texts"
        )
        posts = step.write(
            "posts", corpus.copies.per_document(texts.select("id", "node"))
        )
        old_memberships = updates.selectExpr("old_node AS id", "post_id").dropna()
        changes = step.exchange(
            "copies",
            old_memberships,
            posts.selectExpr("node AS id", "post_id").dropna(),
        )
        return changes, replace(corpus.vectors, frame=texts.filter("known IS NULL"))

    def _count_copies(self, step: Step, membership_changes: DataFrame) -> DataFrame:
        """Return (id, growth, copies, first_post) for the nodes that gained or lost posts."""
        deltas = membership_changes.groupBy("id").agg(
            F.expr("sum(sign) AS growth"),
            F.expr("min(post_id) FILTER (WHERE sign > 0) AS first_joined"),
            F.expr("min(post_id) FILTER (WHERE sign < 0) AS first_left"),
        )
        counts = deltas.join(
            self.journal.read_keys("nodes", membership_changes), "id", "left"
        ).selectExpr(
            "id",
            "growth",
            "coalesce(copies, 0) + growth AS copies",
            "if(first_post = first_left, NULL, least(first_post, first_joined)) AS first_post",
        )
        needs_first_post = "copies > 0 AND first_post IS NULL"
        counts, stats = measure(
            counts, "changed", most=f"max(if({needs_first_post}, copies, 0))"
        )
        if not stats["most"]:
            return counts
        # Only nodes that lost their first post need to scan their remaining posts.
        remaining = step.read_keys(
            "copies", counts.filter(needs_first_post), heaviest=stats["most"]
        )
        joined = counts.join(
            remaining.groupBy("id").agg(F.expr("min(post_id) AS next")), "id", "left"
        )
        updated = joined.withColumn("first_post", F.coalesce("first_post", "next"))
        return materialize(updated.drop("next"), "changed")

    def _link(
        self, step: Step, added: Vectors, removed: DataFrame, removed_arcs: DataFrame
    ) -> DataFrame:
        """Index the `added` nodes and retract the `removed` ones. Return the signed arc changes."""
        removed_vectors = materialize(
            self.journal.read_keys("vectors", removed), "buried"
        )
        vectors = step.exchange("vectors", removed_vectors, added.frame)
        step.write("contents", vectors.selectExpr(CONTENT_KEY, "content", "id", "sign"))
        stale, added = (
            replace(added, frame=_select_vector_columns(df))
            for df in (removed_vectors, added.frame)
        )
        step.exchange(
            "postings",
            build_term_index(stale, self.eps),
            build_term_index(added, self.eps),
        )

        edges = similar_within(added, self.eps)
        if self.journal.n_steps:

            def read_active_vectors(ids: DataFrame) -> DataFrame:
                return _select_vector_columns(
                    self.journal.read_keys("vectors", ids).join(
                        removed, "id", "left_anti"
                    )
                )

            def read_postings(terms: DataFrame) -> DataFrame:
                # No merge needed: a retracted posting only points to a node with no vector left.
                return self.journal.changes_near("postings", terms).filter("sign > 0")

            candidates = find_stored_candidates(
                added, self.eps, read_postings, read_active_vectors
            )
            edges = edges.union(similar_between(added, candidates, self.eps))
        retracted = removed_arcs.selectExpr("id AS src", "other AS dst")
        both_directions = "stack(2, src, dst, dst, src) AS (id, other)"
        return step.exchange(
            "arcs",
            retracted.selectExpr(both_directions).distinct(),
            edges.selectExpr(both_directions),
        )

    def _count_neighbors(
        self, step: Step, changed: DataFrame, old_arcs: DataFrame, new_arcs: DataFrame
    ) -> DataFrame:
        """Update the `nodes` table. Return (id, new_name): the first post if core, else null."""
        neighbors = old_arcs.select("other").union(new_arcs.select("other"))
        stored = self.journal.read_keys("nodes", changed.select("id").union(neighbors))
        affected = stored.selectExpr("id", "struct(*) AS old").join(
            changed, "id", "full"
        )
        nodes = affected.selectExpr(
            "id",
            "old",
            "if(growth IS NULL, old.copies, copies) AS copies",
            "if(growth IS NULL, old.first_post, first_post) AS first_post",
            "coalesce(old.n_neighbors, 0) + coalesce(growth, 0) AS n_neighbors",
        )
        nodes, n_nodes = materialize_and_count(nodes, "nodes")
        # An existing arc contributes the neighbor's change in copies; a new arc its full count.
        new_arc_counts = lookup(
            new_arcs, nodes, ["id"], spread_by="other", heaviest=n_nodes
        )
        contributions = old_arcs.select("other", "growth").union(
            new_arc_counts.select("other", "copies")
        )
        deltas = contributions.groupBy(F.expr("other AS id")).agg(
            F.expr("sum(growth) AS gain")
        )
        after = nodes.join(deltas, "id", "left").selectExpr(
            "id",
            "copies",
            "first_post",
            "n_neighbors + coalesce(gain, 0) AS n_neighbors",
        )
        after = materialize(after, "nodes")

        # Non-core nodes have fewer than `min_pts` neighbors, which bounds the collected lists.
        non_core_arcs = step.read_keys(
            "arcs", after.filter(f"NOT {self._is_core}")
        ).groupBy("id")
        neighbor_lists = non_core_arcs.agg(
            F.expr("sort_array(collect_list(other)) AS others")
        )
        active = after.filter("copies > 0").join(neighbor_lists, "id", "left")
        anchors = f"if({self._is_core}, array(id), others) AS anchors"
        before = nodes.filter("old IS NOT NULL").select("old.*")
        step.exchange("nodes", before, active.selectExpr("*", anchors))
        return after.selectExpr(
            "id", f"if({self._is_core}, first_post, NULL) AS new_name"
        )

    def result(self) -> DataFrame:
        """Return (post_id, n_neighbors, role, cluster_id) per current post, using only lookups."""
        nodes, stats = measure(
            self.journal.read("nodes"), "nodes", largest="coalesce(max(n_neighbors), 0)"
        )
        anchors = nodes.selectExpr("id AS node", "explode(anchors) AS id")
        names = self._components.names()
        max_neighbors = stats["largest"]
        candidates = lookup(
            anchors, names, ["id"], spread_by="node", heaviest=max_neighbors
        )
        clusters = candidates.groupBy("node").agg(F.expr("min(name) AS cluster_id"))
        assignments = nodes.withColumnRenamed("id", "node").join(
            clusters, "node", "left"
        )

        posts = self.journal.read("posts").filter("survives")
        skew_options = {"spread_by": "post_id", "heaviest": max_neighbors}
        role = f"if({self._is_core}, 'core', if(cluster_id IS NULL, 'noise', 'border')) AS role"
        vectorized_posts = lookup(
            posts.filter("node IS NOT NULL"), assignments, ["node"], **skew_options
        )
        empty_posts = posts.filter("node IS NULL").selectExpr(
            "post_id", "0L", "'noise'", "NULL"
        )
        return vectorized_posts.selectExpr(
            "post_id", "n_neighbors", role, "cluster_id"
        ).union(empty_posts)


def _select_vector_columns(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "copies", "norm", "terms", "units", "n_private")
