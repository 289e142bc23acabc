"""The exact similarity join: all pairs of document vectors that score above a threshold.

Short vectors meet on their terms. Terms are ordered from rare to common, and a pair is scored at
its rarest shared term. All else that the two share comes later in that order, so the squared length
that remains in each vector from that term on, expressed as its reach (see `scoring`), bounds the
score. A vector is therefore filed only under the terms where its reach exceeds the threshold, and
of two vectors that pass, one must be strong: its reach exceeds the threshold's square root. Common
words come last and leave little reach. They bring almost no pairs together, yet count fully in
every score. This is the length-bounded prefix filter of Anastasiu and Karypis (ICDE 2014).

A vector travels once per term, and among long documents nearly every pair shares terms of high
reach. So each vector takes its own path: pairs with a long one are multiplied in `blocks` instead.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions.vectors import double
from storyweave.operators import blocks, scoring
from storyweave.operators.batches import map_groups
from storyweave.operators.codes import CODE_COLUMNS
from storyweave.operators.corpus import Vectors
from storyweave.operators.scoring import PAIR_SCHEMA, score_postings
from storyweave.operators.skew import lookup, tile_hot_keys
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize

# Neighbours score strictly above this by default.
DEFAULT_EPS = 0.2

# A vector is long above SHORT_LENGTH terms. While the typical one has at most MAX_TYPICAL_LENGTH,
# the long ones are not worth further jobs unless they exceed MAX_LENGTH.
SHORT_LENGTH = 64
MAX_TYPICAL_LENGTH = 128
MAX_LENGTH = 1024

# The terms of a side with at most this many entries are broadcast to thin out the other side.
MAX_BROADCAST_TERMS = 2_000_000

# An entry takes as much room in the postings as this many narrow rows.
ROOM_PER_ENTRY = 4


def similar_within(
    vectors: Vectors,
    eps: float = DEFAULT_EPS,
    metric: str = "overlap",
    sure_above: float = 0.0,
    cliques: DataFrame | None = None,
    n_filed: str | None = None,
) -> DataFrame:
    """(src, dst, src_copies, dst_copies, score, cosine, bound), once per pair above `eps`.

    `bound` is the lesser reach of the two at their rarest shared term, which no score exceeds. The
    pairs within one of the `cliques` (id, clique) are left out. Two arguments make the join cheaper
    and inexact: `sure_above` skips the pairs whose reaches multiply to no more than that, and
    `n_filed` is SQL for how many of its rarest terms a vector is filed under.
    """
    scoring.check_threshold(eps, metric)
    frame = vectors.shared_parts(*(CODE_COLUMNS if vectors.codebook else ()))
    if cliques is not None:
        marked = frame.join(cliques.select("id", "clique"), "id", "left")
        frame = materialize(
            marked.withColumn("clique", F.coalesce("clique", "id")), "marked"
        )
    short, long = _split_by_length(replace(vectors, frame=frame))
    parts = []
    if short:
        floor = max(eps, sure_above)
        postings = _build_postings(short, floor, metric, n_filed)
        if cliques is None:
            roles = (
                "0 AS side",
                "strong AS is_left",
                "true AS is_right",
                "strong AS two_way",
            )
            postings = postings.selectExpr("* EXCEPT (strong)", *roles)
        else:
            postings = _separate_cliques(postings, short.count)
        parts.append(
            _join_on_terms(postings, ["term", "side"], [short], eps, metric, floor)
        )
    if long:
        parts.append(blocks.find_pairs_within(_drop_encoding(long), eps, metric))
    if short and long:
        parts.append(
            blocks.find_pairs_between(
                _drop_encoding(long), _drop_encoding(short), eps, metric
            )
        )
    return reduce(DataFrame.union, parts)


def similar_between(
    left: Vectors, right: Vectors, eps: float = DEFAULT_EPS, metric: str = "overlap"
) -> DataFrame:
    """As `similar_within`, with `src` from `left` and `dst` from `right`.

    Both sides must be weighed by one vocabulary.
    """
    scoring.check_threshold(eps, metric)
    left = _drop_encoding(left)
    right = _drop_encoding(right)
    (short_left, long_left), (short_right, long_right) = map(
        _split_by_length, (left, right)
    )
    parts = []
    if short_left and short_right:
        parts.append(_join_between(short_left, short_right, eps, metric))
    if short_left and long_right:
        parts.append(blocks.find_pairs_between(short_left, long_right, eps, metric))
    if long_left:
        parts.append(blocks.find_pairs_between(long_left, right, eps, metric))
    return reduce(DataFrame.union, parts)


def drop_unshared_terms(
    vectors: Vectors, eps: float, metric: str = "overlap", others: Vectors | None = None
) -> Vectors:
    """`vectors` for an exact join, less the strong terms that none of the `others` holds.

    By default these are the other vectors of the same table. No score changes, but a vector has
    fewer and shorter postings. Vectors whose postings fit a task anyway are left as they are.
    """
    if ROOM_PER_ENTRY * vectors.n_entries <= rows_per_task(vectors.frame.sparkSession):
        return vectors
    # Terms are compared by hash, so a collision can only keep one that is not needed.
    key = "xxhash64(term) AS term_key"
    held = (
        (others or vectors).frame.selectExpr("explode(terms) AS term").selectExpr(key)
    )
    shared = (
        held.distinct()
        if others
        else held.groupBy("term_key").count().filter("count > 1")
    )
    shared = materialize(shared.select("term_key"), "shared-terms")
    strong = f"posexplode(slice(terms, 1, {prefix_length_for_bound_sql(math.sqrt(eps), metric)}))"
    asked = vectors.frame.selectExpr("id", f"{strong} AS (place, term)")
    skew = {"spread_by": "id", "heaviest": vectors.count}
    lone = lookup(
        asked.selectExpr("id", "place", key), shared, ["term_key"], "left_anti", **skew
    )
    places = lone.groupBy("id").agg(F.expr("collect_list(place) AS lone"))
    kept = vectors.frame.join(places, "id", "left").selectExpr(
        "*",
        "array_except(sequence(0, size(terms) - 1), coalesce(lone, array())) AS kept",
    )
    thinned = (
        f"transform(kept, place -> {name}[place]) AS {name}"
        for name in ("terms", "units")
    )
    remaining = kept.filter("size(terms) > coalesce(array_size(lone), 0)")
    return Vectors.store(
        remaining.selectExpr("id", "copies", *thinned, "0 AS n_private")
    )


def prefix_length_sql(share: float) -> str:
    """SQL for how many of a vector's tails hold more than `share` of its squared length."""
    return f"""aggregate(
        reverse(units),
        named_struct('rest', 0D, 'n', 0),
        (seen, unit) -> named_struct(
            'rest', seen.rest + unit * unit,
            'n', seen.n + int(seen.rest + unit * unit > {double(share)}))).n"""


def prefix_length_for_bound_sql(value: float, metric: str = "overlap") -> str:
    """SQL for how many leading terms of a vector have a reach above `value`."""
    return prefix_length_sql(scoring.share_for_bound(value, metric) - scoring.MARGIN)


def build_term_index(
    vectors: Vectors, eps: float = DEFAULT_EPS, metric: str = "overlap"
) -> DataFrame:
    """(term_key, id, strong). A pair above `eps` shares a key under which one of them is strong."""
    return _build_postings(vectors, eps, metric).selectExpr(
        "xxhash64(term) AS term_key", "id", "strong"
    )


def _drop_encoding(vectors: Vectors) -> Vectors:
    if not vectors.codebook:
        return vectors
    return replace(vectors, frame=vectors.frame.drop(*CODE_COLUMNS), codebook=None)


def _split_by_length(vectors: Vectors) -> tuple[Vectors | None, Vectors | None]:
    limit = SHORT_LENGTH if vectors.typical_length > MAX_TYPICAL_LENGTH else MAX_LENGTH
    short, long = vectors.split(limit) if vectors.longest > limit else (vectors, None)
    return (short, long) if long else (vectors, None)


def _build_postings(
    vectors: Vectors, floor: float, metric: str, n_filed: str | None = None
) -> DataFrame:
    """Each vector under every term that can be its rarest shared one in a pair above `floor`."""
    prefixes = vectors.frame.drop("n_private").selectExpr(
        "*",
        f"{n_filed or prefix_length_for_bound_sql(floor, metric)} AS n_filed",
        f"{prefix_length_for_bound_sql(math.sqrt(floor), metric)} AS n_strong",
        f"binary(array_join(terms, string(X'{scoring.SEPARATOR.hex()}'))) AS joined",
    )
    filed = prefixes.selectExpr(
        "*", "posexplode(slice(terms, 1, n_filed)) AS (place, term)"
    )
    filed = filed.selectExpr(
        "* EXCEPT (n_filed, n_strong)", "place < n_strong AS strong"
    )
    if vectors.codebook:
        return filed.selectExpr(
            "* EXCEPT (joined, terms, units)", "size(terms) AS n_terms"
        )
    return filed.drop("norm").selectExpr(
        "* EXCEPT (joined, terms, units)",
        "joined AS terms",
        "slice(units, place + 1, size(units)) AS units",
    )


def _separate_cliques(postings: DataFrame, n_vectors: int) -> DataFrame:
    """Give `postings` roles in which the largest clique under each term does not meet itself.

    On side 0, the strong ones of the others meet all. On side 1, its strong ones meet their weak.
    """
    counts = (
        postings.filter("clique != id")
        .groupBy("term", "clique")
        .count()
        .groupBy("term")
    )
    largest = counts.agg(F.expr("max_by(clique, struct(count, clique)) AS largest"))
    skew = {"spread_by": "id", "heaviest": n_vectors}
    found = lookup(
        postings, materialize(largest, "largest-cliques"), ["term"], "left", **skew
    )
    sides = (
        "if(largest IS NOT NULL AND strong = (clique = largest), array(0, 1), array(0))"
    )
    placed = found.selectExpr(
        "*", "clique <=> largest AS inside", f"explode({sides}) AS side"
    )
    return placed.selectExpr(
        "* EXCEPT (strong, largest, inside)",
        "strong AND inside = (side = 1) AS is_left",
        "side = 0 OR NOT inside AS is_right",
        "strong AND NOT inside AS two_way",
    )


def _filter_by_shared_terms(smaller: Vectors, postings: DataFrame) -> DataFrame:
    if smaller.n_entries > MAX_BROADCAST_TERMS:
        return postings
    terms = smaller.frame.selectExpr("explode(terms) AS term").distinct()
    return postings.join(F.broadcast(terms), "term", "left_semi")


def _join_between(left: Vectors, right: Vectors, eps: float, metric: str) -> DataFrame:
    left = drop_unshared_terms(left, eps, metric, right)
    right = drop_unshared_terms(right, eps, metric, left)
    probes = _build_postings(left, eps, metric)
    index = _build_postings(right, eps, metric)
    if left.n_entries <= right.n_entries:
        index = _filter_by_shared_terms(left, index)
    else:
        probes = _filter_by_shared_terms(right, probes)
    # A strong probe is offered to the strong and to the weak postings, a weak one to the strong.
    offered = probes.withColumn(
        "strong", F.expr("explode(if(strong, array(true, false), array(true)))")
    )
    sides = offered.selectExpr("*", "true AS is_left").unionByName(
        index.selectExpr("*", "false AS is_left")
    )
    postings = sides.selectExpr("*", "NOT is_left AS is_right", "false AS two_way")
    return _join_on_terms(postings, ["term", "strong"], [left, right], eps, metric, eps)


def _join_on_terms(
    postings: DataFrame,
    keys: list[str],
    sides: list[Vectors],
    eps: float,
    metric: str,
    floor: float,
) -> DataFrame:
    n_moved = sum(side.n_entries * side.typical_length for side in sides)
    n_tasks = task_count(postings.sparkSession, n_moved / 8)
    tiled = tile_hot_keys(postings, keys, sum(side.count for side in sides), n_tasks)
    score = partial(
        score_postings, eps=eps, metric=metric, floor=floor, codebook=sides[0].codebook
    )
    return map_groups(tiled, [*keys, "tile"], score, PAIR_SCHEMA, n_tasks, "lane")
