"""Detect coordinated authors, who repeatedly post similar texts at about the same time.

Time is bucketed into periods as long as the maximum delay, so a post can only match posts in the
same or an adjacent period. A slot groups the duplicates of a text within one period. The similarity
join prefixes each slot's terms with a span of periods, which makes time part of the join key.

Post pairs are never enumerated. An author's posts in a slot are aggregated to a time range, whose
first and last timestamps determine exactly whether a post matches any of them. Each author's
busiest post, the one with the most authors in similar slots, is also excluded from the probe side
of the join. An author pair needs several matching posts on each side, so it is still found, and the
busiest posts are then verified per candidate pair. A text that a million accounts each posted once
therefore generates no pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.windows import MINUTE, window_number
from storyweave.operators.codes import CODE_COLUMNS
from storyweave.operators.copies import PART_SIZE
from storyweave.operators.corpus import Corpus, Vectors
from storyweave.operators.graph import ENDPOINT_COLUMNS, with_ends
from storyweave.operators.scoring import check_threshold
from storyweave.operators.similarity import DEFAULT_EPS, similar_within
from storyweave.operators.skew import lookup
from storyweave.session import task_count
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Longer spans replicate fewer boundary slots, but score more pairs that are too far apart in time.
PERIODS_PER_SPAN = 6


@dataclass(frozen=True)
class CoordinationParams:
    """Thresholds for detecting coordinated authors.

    Posts by two authors match (echo) if they score above `eps` and are at most `seconds` apart.
    Two authors are coordinated if each has at least `min_posts` posts matching one of the other's.
    """

    seconds: int = 10 * MINUTE
    min_posts: int = 2
    eps: float = DEFAULT_EPS
    metric: str = "overlap"

    def __post_init__(self) -> None:
        check_threshold(self.eps, self.metric)
        if self.seconds < 1 or self.min_posts < 2:
            raise ValueError(
                "the delay must be at least a second, and min_posts at least 2"
            )

    def is_timely(self, at: str, first: str, last: str | None = None) -> str:
        micros = self.seconds * 1_000_000
        return f"{at} BETWEEN {first} - {micros} AND {last or first} + {micros}"


def find_coordinated_authors(
    corpus: Corpus, echo: CoordinationParams = CoordinationParams()
) -> DataFrame:
    """Return coordinated author pairs as (user_a, user_b, n_a, n_b, share, max_score).

    Documents must have user_id and created_at. `n_a` and `n_b` count each author's posts that match
    the other's, `share` is their fraction of both authors' posts, and `max_score` is the highest
    score among the matches.
    """
    period = window_number("created_at", echo.seconds)
    posts = corpus.copies.members().selectExpr(
        "doc_id",
        "user_id",
        "id",
        "unix_micros(created_at) AS at",
        f"{period} AS period",
    )
    skew_args = {"spread_by": "doc_id", "heaviest": corpus.n_docs}
    post_counts = corpus.copies.docs.groupBy("user_id").agg(
        F.expr("count(*) AS n_posts")
    )
    active = post_counts.filter(f"n_posts >= {echo.min_posts}")
    posts = lookup(
        posts, active, ["user_id"], counted=post_counts, load="n_posts", **skew_args
    )
    posts = materialize(posts, "posts")

    slots = posts.groupBy("id", "period").agg(
        F.expr("count(DISTINCT user_id) AS n_authors")
    )
    slots = materialize(
        slots.selectExpr("*", "monotonically_increasing_id() AS slot"), "slots"
    )
    links = _join_similar_slots(slots, corpus.vectors_to_join, echo)
    arcs = _symmetrize_links(links)
    slot_fanout = slots.join(
        arcs.groupBy("slot").agg(F.expr("sum(n_others) AS crowd")), "slot"
    )
    linked = materialize(
        lookup(posts, slot_fanout, ["id", "period"], **skew_args), "linked"
    )

    authors = linked.groupBy("user_id", "n_posts").agg(
        F.expr("max(struct(crowd, doc_id, slot, at)) AS busiest"),
        F.expr("count(*) AS n_linked"),
    )
    authors = materialize(authors.filter(f"n_linked >= {echo.min_posts}"), "authors")
    flagged = lookup(
        linked, authors.select("user_id", "busiest"), ["user_id"], **skew_args
    ).selectExpr(
        "doc_id",
        "user_id",
        "at",
        "slot",
        "n_authors",
        "doc_id = busiest.doc_id AS is_busiest",
    )
    matches = _echoes(materialize(flagged, "marked"), corpus.n_docs, arcs, echo)
    return _verify_candidate_pairs(_candidates(matches, echo), authors, links, echo)


def _join_similar_slots(
    slots: DataFrame, vectors: Vectors, echo: CoordinationParams
) -> DataFrame:
    """Return one row per pair of similar slots at most one period apart.

    The columns are (src, dst, src_copies, dst_copies, score); the copies hold author counts.
    """
    base = PERIODS_PER_SPAN + 1
    is_near = (
        f"abs(src % {base} - dst % {base}) <= 1 AND src % {base} + dst % {base} > 0"
    )
    bucketed, slot_spans = _build_time_bucketed_vectors(slots, vectors)
    edges = (
        similar_within(bucketed, echo.eps, echo.metric)
        .filter(is_near)
        .select(*ENDPOINT_COLUMNS, "score")
    )
    multi_author_slots = slot_spans.filter(f"copies > 1 AND id % {base} > 0")
    links = edges.union(
        multi_author_slots.selectExpr("id", "id", "copies", "copies", "1D")
    )
    slot_ids = {end: F.expr(f"{end} DIV {base}") for end in ("src", "dst")}
    return materialize(links.withColumns(slot_ids), "links")


def _symmetrize_links(links: DataFrame) -> DataFrame:
    """Return `links` in both directions as (slot, other, n_others, score), self-loops only once."""
    stack_args = "src, dst, dst_copies, nullif(dst, src), src, src_copies"
    arcs = links.selectExpr(
        f"stack(2, {stack_args}) AS (slot, other, n_others)", "score"
    )
    return arcs.filter("slot IS NOT NULL")


def _build_time_bucketed_vectors(
    slots: DataFrame, vectors: Vectors
) -> tuple[Vectors, DataFrame]:
    """Return slot vectors with span-prefixed terms, and their materialized rows (id, copies)."""
    # A duplicated text can occur in several slots, so its private terms count as shared.
    adjusted = vectors.frame.withColumn(
        "n_private", F.expr("if(copies = 1, n_private, 0)")
    )
    if vectors.codebook:
        n_terms = "size(terms) - n_private AS n_terms"
        shared = adjusted.selectExpr("id", *CODE_COLUMNS, n_terms).filter("n_terms > 0")
    else:
        shared = replace(vectors, frame=adjusted).shared_parts().drop("copies")
    # Each id encodes the slot's 1-based position in its span. Slots in the last position are also
    # replicated to the next span, at position 0.
    n = PERIODS_PER_SPAN
    positions = (
        f"if(pmod(period + 1, {n}) = 0, array(0, {n}), array(pmod(period, {n}) + 1))"
    )
    slot_spans = (
        slots.join(shared, "id")
        .selectExpr("*", f"explode({positions}) AS place")
        .selectExpr(
            f"{n + 1} * slot + place AS id",
            "n_authors AS copies",
            f"(period + 1 - place) DIV {n} AS span",
            *shared.drop("id").columns,
        )
    )
    if not vectors.codebook:
        materialized = Vectors.store(_add_time_bucket_to_terms(slot_spans))
        return materialized, materialized.frame
    slot_spans = materialize(slot_spans, "visits")
    # Size statistics depend only on the term count, which is known without decoding the terms.
    size_stats = Vectors.of_stored(
        slot_spans.selectExpr("sequence(1, n_terms) AS terms")
    )
    # Codes need no span prefix, as they are only compared for slots already joined within a span.
    bucketed = _add_time_bucket_to_terms(vectors.codebook.spelled_out(slot_spans))
    return replace(size_stats, frame=bucketed, codebook=vectors.codebook), slot_spans


def _add_time_bucket_to_terms(slot_spans: DataFrame) -> DataFrame:
    terms = F.expr("transform(terms, term -> concat(span, ':', term))")
    return slot_spans.withColumns({"terms": terms, "n_private": F.lit(0)}).drop("span")


def _echoes(
    posts: DataFrame, n_posts: int, arcs: DataFrame, echo: CoordinationParams
) -> DataFrame:
    """Return a row per post and matching `partner` time range, skipping each author's busiest post.

    A hot slot's time ranges are hash-partitioned, and the posts that probe a partition are salted.
    """
    part = f"pmod(xxhash64(user_id), ceil(n_authors / {PART_SIZE})) AS part"
    time_ranges = posts.groupBy(
        *map(F.expr, ("slot AS other", part, "user_id AS partner"))
    ).agg(
        F.expr("min(at) AS first_at"),
        F.expr("max(at) AS last_at"),
        F.expr("max(at) FILTER (WHERE is_busiest) AS busiest_at"),
    )
    parts = arcs.selectExpr(
        "*", f"explode(sequence(0L, (n_others - 1) DIV {PART_SIZE})) AS part"
    )
    probe_posts = posts.filter("NOT is_busiest").select(
        "doc_id", "user_id", "at", "slot"
    )
    load = f"least(n_others, {PART_SIZE})"
    probes, stats = measure(
        lookup(probe_posts, parts, ["slot"], spread_by="doc_id", heaviest=n_posts),
        "probes",
        n_met=f"coalesce(sum({load}), 0)",
    )
    repartitioned = probes.repartition(
        task_count(posts.sparkSession, stats["n_met"]), "doc_id"
    )
    skew_args = {
        "spread_by": "doc_id",
        "heaviest": stats["n_met"],
        "counted": probes,
        "load": load,
    }
    joined = lookup(repartitioned, time_ranges, ["other", "part"], **skew_args)
    return joined.filter(
        f"user_id != partner AND {echo.is_timely('at', 'first_at', 'last_at')}"
    )


def _candidates(echoes: DataFrame, echo: CoordinationParams) -> DataFrame:
    """Return author pairs (src, dst) that could qualify once their busiest posts are counted."""
    # Aggregate by post first to count each post once and to avoid skew from prolific authors.
    by_post = echoes.groupBy("doc_id", "user_id", "partner").agg(
        F.expr("max(score) AS score"),
        F.expr(f"any(({echo.is_timely('at', 'busiest_at')}) IS TRUE) AS meets_busiest"),
    )
    pair_keys = "least(user_id, partner) AS src", "greatest(user_id, partner) AS dst"
    pairs = by_post.groupBy(*map(F.expr, pair_keys)).agg(
        F.expr("count_if(user_id < partner) AS n_a"),
        F.expr("count_if(user_id > partner) AS n_b"),
        F.expr("any(meets_busiest AND user_id > partner) AS busiest_a_echoes"),
        F.expr("any(meets_busiest AND user_id < partner) AS busiest_b_echoes"),
        F.expr("max(score) AS max_score"),
    )
    return pairs.filter(f"least(n_a, n_b) >= {echo.min_posts - 1}")


def _verify_candidate_pairs(
    candidates: DataFrame,
    authors: DataFrame,
    links: DataFrame,
    echo: CoordinationParams,
) -> DataFrame:
    candidates, n_pairs = materialize_and_count(candidates, "author-pairs")
    pairs = with_ends(
        candidates, n_pairs, authors.withColumnRenamed("user_id", "id")
    ).selectExpr(
        "*",
        "least(src_busiest.slot, dst_busiest.slot) AS slot",
        "greatest(src_busiest.slot, dst_busiest.slot) AS other",
    )
    links = links.selectExpr(
        "least(src, dst) AS slot", "greatest(src, dst) AS other", "score"
    )
    scored = lookup(
        pairs, links, ["slot", "other"], "left", spread_by="src, dst", heaviest=n_pairs
    )
    busiest_match = (
        f"(score IS NOT NULL AND {echo.is_timely('src_busiest.at', 'dst_busiest.at')})"
    )
    pair_counts = scored.withColumns(
        {
            f"n_{side}": F.expr(
                f"n_{side} + int(busiest_{side}_echoes OR {busiest_match})"
            )
            for side in ("a", "b")
        }
    )
    return pair_counts.filter(f"least(n_a, n_b) >= {echo.min_posts}").selectExpr(
        "src AS user_a",
        "dst AS user_b",
        "n_a",
        "n_b",
        "(n_a + n_b) / (src_n_posts + dst_n_posts) AS share",
        f"greatest(max_score, if({busiest_match}, score, NULL)) AS max_score",
    )
