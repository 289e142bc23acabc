"""Track live stories in the post stream as decaying micro-clusters (after Cao et al., SDM 2006)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.functions import text
from storyweave.functions.vectors import double, round_for_ranking
from storyweave.operators.corpus import Vectors, assemble_vectors
from storyweave.operators.density import one_hop_clusters
from storyweave.operators.graph import Graph
from storyweave.operators.posts import clean_posts, deduplicate_posts
from storyweave.operators.similarity import (
    DEFAULT_EPS,
    similar_within,
    drop_unshared_terms,
)
from storyweave.operators.weighting import Vocabulary
from storyweave.sources.journal import Step, Table
from storyweave.sources.scratch import materialize, materialize_and_count
from storyweave.streaming.job import StreamJob

# Minimum time that post ids are retained for deduplication.
REDELIVERY_WINDOW = "168 hours"


@dataclass(frozen=True)
class Fading:
    """Exponential decay settings and thresholds for micro-clusters.

    A post's mass starts at 1 and halves every `half_life` seconds, measured by `received_at`.
    A cluster absorbs points whose overlap with it exceeds `eps`, and counts as a story while its
    mass is at least `min_mass`. It is evicted when its mass falls below `floor`. A centroid term is
    dropped when the mass of the posts containing it falls below `floor`.
    """

    half_life: int = 1800
    floor: float = 0.125
    eps: float = DEFAULT_EPS
    min_mass: float = 1.5

    def factor(self, timestamp_col: str, now_micros: int) -> str:
        """Return SQL for the decay factor from `timestamp_col` to the epoch time `now_micros`."""
        return f"pow(0.5D, ({now_micros} - unix_micros({timestamp_col})) / {double(self.half_life * 1e6)})"


def _filter_to_redelivery_window(seen: DataFrame) -> DataFrame:
    latest = seen.select(F.max("received_at")).scalar()
    return seen.filter(
        F.col("received_at") >= latest - F.expr(f"INTERVAL {REDELIVERY_WINDOW}")
    )


class LiveStories(StreamJob):
    """Creates, updates, merges and expires story clusters as posts arrive.

    Each micro-batch clusters the live clusters together with all new posts, regardless of age. The
    highest-mass points act as seeds and keep their ids. Eviction runs only after this merge. Total
    mass stays below 1.5 half-lives' worth of posts, and each retained cluster or term has a mass of
    at least `floor`, so state size is bounded by the input rate however long the stream runs.
    Redelivered posts are counted once.
    """

    tables = {
        "seen": Table(
            "post_id bigint, received_at timestamp",
            _filter_to_redelivery_window,
            key="post_id",
        ),
        "terms": Table("term string, mass double, as_of timestamp"),
        "clusters": Table(
            "id bigint, mass double, n_posts bigint, first_seen timestamp, last_seen timestamp,"
            " centre array<struct<term: string, tf: double, share: double>>, as_of timestamp"
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, decay: Fading = Fading()):
        super().__init__(spark, folder)
        self.fading = decay

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).select("post_id", "received_at", "text")

    def apply(self, batch: DataFrame, step: Step) -> None:
        clusters, terms = self.journal.read("clusters"), self.journal.read("terms")
        timestamps = terms.select("as_of").union(batch.select("received_at"))
        now_micros = timestamps.selectExpr(
            "coalesce(max(unix_micros(as_of)), 0)"
        ).first()[0]
        decayed_mass = F.expr(f"mass * {self.fading.factor('as_of', now_micros)}")
        clusters, terms = (
            df.withColumn("mass", decayed_mass).drop("as_of")
            for df in (clusters, terms)
        )
        seen = self.journal.read_near("seen", batch)
        posts = materialize(
            deduplicate_posts(batch).join(seen, "post_id", "left_anti"), "posts"
        )
        step.write("seen", posts)
        new_clusters = materialize(
            self._arrivals(posts, clusters, now_micros), "arrivals"
        )

        is_retained = f"mass >= {double(self.fading.floor)}"
        as_of_expr = f"timestamp_micros({now_micros}) AS as_of"
        # The empty sentinel term is in every post, so its mass serves as the document count N.
        mentions = new_clusters.selectExpr(
            "explode(array_append(centre.term, ''))", "mass"
        )
        term_masses = (
            terms.union(mentions).groupBy("term").agg(F.expr("sum(mass) AS mass"))
        )
        terms = step.write(
            "terms", term_masses.filter(is_retained).selectExpr("*", as_of_expr)
        )
        frequencies = terms.selectExpr(
            "term", f"bigint(ceil({round_for_ranking('mass')})) AS df"
        )
        n_docs = frequencies.selectExpr("coalesce(max(df), 0)").first()[0]
        # Add one to N so a story that makes up the whole stream keeps non-zero IDF weights.
        vocabulary = Vocabulary(frequencies, n_docs + 1)

        points = clusters.unionByName(new_clusters)
        step.write(
            "clusters", self._absorb(points, vocabulary).selectExpr("*", as_of_expr)
        )

    def _arrivals(
        self, posts: DataFrame, clusters: DataFrame, now_micros: int
    ) -> DataFrame:
        """Build one micro-cluster for each group of duplicates among the new posts."""
        posts = posts.selectExpr(
            "*", f"{self.fading.factor('received_at', now_micros)} AS mass"
        )
        new_posts = posts.join(
            clusters.selectExpr("id AS post_id"), "post_id", "left_anti"
        )
        groups = new_posts.groupBy(
            F.expr(f"sort_array({text.tokens('text')}) AS words")
        ).agg(
            F.expr("min(post_id) AS id"),
            F.expr("sum(mass) AS mass"),
            F.expr("count(*) AS n_posts"),
            F.expr("min(received_at) AS first_seen"),
            F.expr("max(received_at) AS last_seen"),
        )
        entry_expr = "struct(each.term, each.tf, 1D AS share)"
        centroid_expr = f"transform({text.term_counts('words')}, each -> {entry_expr})"
        return groups.selectExpr("* EXCEPT (words)", f"{centroid_expr} AS centre")

    def _absorb(self, points: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        entries = vocabulary.weigh(
            points.selectExpr("id", "1L AS copies", "inline(centre)"), "id"
        )
        vectors = drop_unshared_terms(
            Vectors.store(assemble_vectors(entries)), self.fading.eps
        )
        edges = similar_within(vectors, self.fading.eps)
        nodes = points.selectExpr(
            "id", "1L AS copies", f"{round_for_ranking('mass')} AS mass"
        )
        graph = Graph(nodes, *materialize_and_count(edges, "edges"))
        assignments = one_hop_clusters(graph, min_pts=1, priority="-mass").select(
            "id", "cluster_id"
        )
        members = materialize(
            points.join(assignments, "id").withColumn("id", F.col("cluster_id")),
            "members",
        )

        entries = members.selectExpr("id", "mass", "inline(centre)")
        term_sums = entries.groupBy("id", "term").agg(
            F.expr("sum(mass * tf) AS tf"), F.expr("sum(mass * share) AS mass")
        )
        is_retained = f"mass >= {double(self.fading.floor)}"
        ranked_terms_expr = f"sort_array(collect_list(struct(-{round_for_ranking('weight')}, term, tf, mass)))"
        by_cluster = vocabulary.weigh(term_sums.filter(is_retained), "id").groupBy("id")
        centroids = by_cluster.agg(F.expr(f"{ranked_terms_expr} AS sums"))
        totals = members.groupBy("id").agg(
            F.expr("sum(mass) AS mass"),
            F.expr("sum(n_posts) AS n_posts"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
        entry_expr = (
            "struct(each.term, each.tf / mass AS tf, each.mass / mass AS share)"
        )
        centroid_expr = (
            f"transform(coalesce(sums, array()), each -> {entry_expr}) AS centre"
        )
        return (
            totals.filter(is_retained)
            .join(centroids, "id", "left")
            .selectExpr("*", centroid_expr)
        )

    def result(self) -> DataFrame:
        """Return (cluster_id, mass, n_posts, first_seen, last_seen, top_terms) per live story."""
        stories = self.journal.read("clusters").filter(
            f"mass >= {double(self.fading.min_mass)}"
        )
        top_terms_expr = "array_join(slice(centre.term, 1, 5), ' ') AS top_terms"
        return stories.selectExpr(
            "id AS cluster_id",
            "mass",
            "n_posts",
            "first_seen",
            "last_seen",
            top_terms_expr,
        )
