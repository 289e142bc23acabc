"""Estimates for sizing or speeding up a run: edge counts, an approximate join, vocabulary growth.

Sampling is based on id hashes, so estimates are deterministic for a given input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions import text
from storyweave.functions.vectors import double
from storyweave.functions.windows import numbered_window_start, window_number
from storyweave.operators.corpus import Corpus, Vectors
from storyweave.operators.graph import Graph, build_similarity_graph
from storyweave.operators.similarity import (
    DEFAULT_EPS,
    similar_within,
    prefix_length_for_bound_sql,
)
from storyweave.sources.scratch import materialize, materialize_and_count, measure

# Target edge count of the initial sample, assuming two neighbours per document.
SAMPLE_EDGES = 1000
# Edges that share an endpoint are sampled together, so this many count as one independent draw.
EDGES_PER_DRAW = 2

# An estimate is accepted if this many standard errors stay within the allowed error.
CONFIDENCE = 4

# HyperLogLog sketches of terms use 2 ** SKETCH_BITS buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
WINDOWS_PER_SECTION = 256

ENDS = ("src", "dst")


def _inclusion_probability_sql(copies: str, rate: float) -> str:
    """Build SQL for a duplicate group's inclusion probability.

    Large groups represent many edges and are always sampled.
    """
    return f"least(1, {copies} * {double(rate)})"


def _initial_sample_rate(vectors: Vectors) -> float:
    return math.sqrt(SAMPLE_EDGES / max(vectors.count, 1))


def _is_sampled_sql(key: str, copies: str, rate: float) -> str:
    return f"pmod(xxhash64({key}, 'sample'), 1000000007) / 1000000007 < {_inclusion_probability_sql(copies, rate)}"


def _sample_weight_sql(rate: float) -> str:
    """Build SQL for the number of document pairs that an edge between sampled groups represents."""
    return " * ".join(
        f"{end}_copies / {_inclusion_probability_sql(f'{end}_copies', rate)}"
        for end in ENDS
    )


def _sample_edges(vectors: Vectors, rate: float, eps: float) -> DataFrame:
    """Return the edges within a sample, with `n`, the number of document pairs each represents."""
    if rate < 1:
        vectors = Vectors.store(
            vectors.frame.filter(_is_sampled_sql("id", "copies", rate))
        )
    return similar_within(vectors, eps).selectExpr(
        "*", f"{_sample_weight_sql(rate)} AS n"
    )


def approximate_graph(
    corpus: Corpus,
    eps: float = DEFAULT_EPS,
    max_miss_rate: float = 0.1,
    exact_above: float = 0.5,
) -> Graph:
    """Build a neighbour graph missing at most `max_miss_rate` of edges, none above `exact_above`.

    The more frequent terms of each text account for half the postings of the exact join and most of
    its comparisons. They only find asymmetric pairs, where the shared terms cover nearly all of one
    text and little of the other. Here only the prefix whose score bound exceeds `exact_above` is
    indexed.

    A small sample of vectors keeps all its postings, so the same pass estimates the miss rate of
    the rest. Unless that is safely below `max_miss_rate`, the join is rerun with longer prefixes.
    The limit is therefore statistical, not a hard guarantee.
    """
    vectors = corpus.vectors
    rate = _initial_sample_rate(corpus.vectors)
    if rate >= 1 or eps >= exact_above:
        return build_similarity_graph(corpus, eps)
    prefix_options = f"{prefix_length_for_bound_sql(eps)}, {prefix_length_for_bound_sql(exact_above)}"
    prefix_length = f"if({_is_sampled_sql('id', 'copies', rate)}, {prefix_options})"
    in_sample = " AND ".join(
        _is_sampled_sql(end, f"{end}_copies", rate) for end in ENDS
    )
    weight = f"if({in_sample}, {_sample_weight_sql(rate)}, NULL)"
    edges, stats = measure(
        similar_within(vectors, eps, n_filed=prefix_length),
        "edges",
        n_edges="count(*)",
        n_draws=f"greatest(count({weight}) / {EDGES_PER_DRAW}, 1)",
        missed=f"coalesce(sum({weight} * int(bound <= {double(exact_above)})) / sum({weight}), 0)",
    )
    n_edges = stats["n_edges"]
    safe_miss_rate = max_miss_rate - CONFIDENCE * math.sqrt(
        max_miss_rate / stats["n_draws"]
    )
    if stats["missed"] >= safe_miss_rate:
        score_bound = eps
        if safe_miss_rate > 0:
            # Truncate bounds to two decimals to limit the percentile's state to a hundred values.
            freq = f"ceil({weight} * {double(100 * rate**2)})"
            quantile = f"percentile(floor(bound * 100) / 100, {double(safe_miss_rate)}, {freq})"
            score_bound = max(
                edges.filter(in_sample).selectExpr(quantile).first()[0], eps
            )
        refined = similar_within(
            vectors, eps, n_filed=prefix_length_for_bound_sql(score_bound)
        )
        edges, n_edges = materialize_and_count(refined, "edges")
    return Graph(vectors.frame.select("id", "copies"), edges.drop("bound"), n_edges)


def estimate_edge_counts(
    corpus: Corpus,
    thresholds: Sequence[float],
    relative_error: float = 0.2,
    absolute_error: int = 20,
) -> dict[float, int]:
    """Estimate the number of document pairs that score above each threshold.

    Duplicate pairs are counted exactly and the rest are sampled (Horvitz and Thompson, 1952).
    Thresholds whose estimate exceeds the allowed error are retried with larger samples, up to the
    whole corpus. These are mostly the high thresholds, where the join is cheap.
    """
    duplicate_pairs = (
        corpus.vectors.frame.selectExpr("sum(copies * (copies - 1) / 2)").first()[0]
        or 0
    )
    counts: dict[float, float] = {}
    rate = _initial_sample_rate(corpus.vectors)
    while pending := [eps for eps in thresholds if eps not in counts]:
        rate = rate if rate < 0.7 else 1.0
        estimates = _estimate_totals(corpus.vectors, rate, pending)
        max_error_ratio = 1.0
        for eps in pending:
            total, variance = estimates.get(eps, (0, 0))
            # Assume one unobserved edge so that an empty sample does not imply zero error.
            error = CONFIDENCE * math.sqrt(variance + (1 - rate) / rate**4)
            tolerance = max(relative_error * (duplicate_pairs + total), absolute_error)
            if error <= tolerance:
                counts[eps] = duplicate_pairs + total
            max_error_ratio = max(max_error_ratio, error / tolerance)
        rate *= max(2.0, max_error_ratio**2)
    return {
        eps: round(max(n for other, n in counts.items() if other >= eps))
        for eps in thresholds
    }


def _estimate_totals(
    vectors: Vectors, rate: float, thresholds: Sequence[float]
) -> dict[float, tuple]:
    """Return the estimated edge count and a conservative variance estimate for each threshold."""
    endpoints = _sample_edges(vectors, rate, min(thresholds)).selectExpr(
        "n",
        "score",
        "stack(2, src, src_copies, dst, dst_copies) AS (id, copies)",
        f"explode(array({', '.join(map(double, thresholds))})) AS eps",
    )
    degrees = (
        endpoints.filter("score > eps")
        .groupBy("eps", "id", "copies")
        .agg(F.expr("sum(n) AS degree"))
    )
    totals = degrees.groupBy("eps").agg(
        F.expr("sum(degree) / 2"),
        F.expr(
            f"sum((1 - {_inclusion_probability_sql('copies', rate)}) * degree * degree)"
        ),
    )
    return {
        eps: (total, variance) for eps, total, variance in totals.take(len(thresholds))
    }


def vocabulary_growth(docs: DataFrame, timestamp_col: str, seconds: int) -> DataFrame:
    """Return (window_start, n_posts, n_terms, n_terms_so_far) per window of `timestamp_col`.

    Terms are counted in HyperLogLog sketches, so only one sketch per task and window is shuffled.
    """
    terms = docs.selectExpr(
        f"{window_number(timestamp_col, seconds)} AS number",
        f"posexplode_outer({text.tokens('text')}) AS (place, term)",
    )
    windows = terms.groupBy("number").agg(
        F.expr(f"floor(number / {WINDOWS_PER_SECTION}) AS section"),
        F.expr("count_if(coalesce(place, 0) = 0) AS n_posts"),
        F.expr(f"hll_sketch_agg(term, {SKETCH_BITS}) AS sketch"),
    )
    windows = materialize(windows, "sketches")
    preceding = (
        "OVER (ORDER BY section ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sections = (
        windows.groupBy("section")
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
        .selectExpr(
            "section",
            f"if(count(*) {preceding} > 0, hll_union_agg(sketch) {preceding}, NULL) AS before",
        )
    )
    cumulative = "hll_union_agg(sketch) OVER (PARTITION BY section ORDER BY number)"
    return windows.join(sections, "section").selectExpr(
        f"{numbered_window_start('number', seconds)} AS window_start",
        "n_posts",
        "hll_sketch_estimate(sketch) AS n_terms",
        f"hll_sketch_estimate(hll_union({cumulative}, coalesce(before, sketch))) AS n_terms_so_far",
    )
