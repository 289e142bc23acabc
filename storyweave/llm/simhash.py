"""SimHash fingerprinting and Hamming distance search in native Spark SQL.

Fingerprints follow Charikar (2002). The search follows Manku, Jain and Das Sarma (2007): split the
64 bits into blocks; fingerprints within distance r differ in at most r blocks, so they collide in a
table keyed by matching blocks. There is one table per combination of blocks, which makes the search
exact. Fingerprints are deduplicated before the search, and hot keys are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import WORD_PATTERN, AliasedTable
from storyweave.operators.skew import lookup, tile_hot_keys
from storyweave.sources.scratch import measure

FINGERPRINT_BITS = 64
DEFAULT_RADIUS = 3
MAX_TABLES = 64
# A term's weight is its capped length times its capped count. Long words are rarer and more
# informative; the caps stop a repeated word or a blob from dominating the fingerprint.
MAX_TERM_LENGTH = 12
MAX_TERM_COUNT = 3


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    max_count: int | None = MAX_TERM_COUNT,
    max_length: int | None = MAX_TERM_LENGTH,
) -> DataFrame:
    """Return the `keys` columns and a 64-bit `fingerprint` for every row, including duplicates.

    Terms are the lowercased words of the full text. Each bit is a weighted majority vote over the
    term hashes, with ties giving 0, so a null text or one without words has fingerprint 0. Weights
    do not depend on the corpus, so fingerprints are comparable across runs.

    A term's weight is its count, capped at `max_count`, times its length, capped at `max_length`.
    None disables a cap, so `max_count=None, max_length=1` gives raw term frequencies. Empty input
    returns no rows, and `fingerprint` overwrites a key column of the same name.
    """
    if any(limit is not None and limit < 1 for limit in (max_count, max_length)):
        raise ValueError("max_count and max_length must be positive, or None")
    source = AliasedTable(docs)
    words = F.sort_array(
        F.regexp_extract_all(F.lower(source.text), F.lit(WORD_PATTERN), 0)
    )
    group_cols = [*(source[key] for key in keys), F.col("text_hash")]
    capped_terms = f"filter(words, (word, i) -> NOT word <=> get(words, i - {max_count or 'NULL'}))"
    weighted_terms = (
        source.rows.select(
            "*", F.xxhash64(source.text).alias("text_hash"), words.alias("words")
        )
        .select(
            *group_cols, F.expr(f"posexplode_outer({capped_terms}) AS (position, term)")
        )
        .selectExpr(
            "*",
            "xxhash64(term) AS hash",
            f"least(coalesce(length(term), 0), {max_length or 'NULL'}) AS weight",
        )
    )
    fingerprint_sql = " | ".join(
        f"if(2 * sum((hash >> {bit} & 1) * weight) > sum(weight), shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    # Each row's terms are aggregated map-side, so only the partial aggregates are shuffled.
    aggregated = weighted_terms.groupBy(*group_cols).agg(
        F.expr(f"{fingerprint_sql} AS fingerprint"),
        F.expr("count_if(coalesce(position, 0) = 0) AS repeats"),
    )
    return source.restore(
        aggregated.selectExpr("*", "explode(sequence(1, repeats))"), "fingerprint"
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 if identical, about 0.5 for unrelated texts."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_pairs(
    fingerprints_df: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Return (fingerprint, other, distance) once per pair of distinct fingerprints within `radius`.

    `fingerprints_df` maps documents to fingerprints through its doc_id and fingerprint columns.
    Null fingerprints and other columns are ignored, and empty input returns no rows.
    """
    groups, stats = _group_by_fingerprint(fingerprints_df)
    neighbors = _search(groups, stats["n_classes"], radius)
    pairs = neighbors.selectExpr("id AS fingerprint", "explode(near.id) AS other")
    distance = "bit_count(fingerprint ^ other) AS distance"
    return pairs.filter("fingerprint < other").selectExpr("*", distance)


def count_near_duplicates(
    fingerprints_df: DataFrame, radius: int = DEFAULT_RADIUS
) -> DataFrame:
    """Add `n_near`, the count of other rows within `radius`, and `first_near_id`, the minimum id.

    The minimum includes the row's own id. Null fingerprints produce nulls. Pairs are not
    materialized. Duplicate rows are preserved, empty input returns no rows, and output columns
    overwrite columns of the same name.
    """
    groups, stats = _group_by_fingerprint(fingerprints_df)
    neighbors = _search(groups, stats["n_classes"], radius).selectExpr(
        "id",
        "aggregate(near.n_docs, 0L, (total, n) -> total + n) AS n_docs",
        "array_min(near.first_id) AS first_id",
    )
    by_fingerprint = groups.unionByName(neighbors).groupBy("id")
    totals = by_fingerprint.agg(
        F.expr("sum(n_docs) - 1 AS n_near"), F.expr("min(first_id) AS first_near_id")
    )
    source = AliasedTable(fingerprints_df)
    keyed_docs = source.rows.withColumns(
        {"id": source["fingerprint"], "doc_id": source["doc_id"]}
    )
    with_counts = lookup(
        keyed_docs,
        totals,
        ["id"],
        "left",
        spread_by="doc_id",
        heaviest=stats["largest"],
    )
    return source.restore(with_counts, "n_near", "first_near_id")


def build_table_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return each table's key bitmask, using the fewest blocks that keep the buckets small."""
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    n_blocks = radius + 1
    while (
        2 ** (FINGERPRINT_BITS * (n_blocks - radius) / n_blocks) < n_fingerprints
        and math.comb(n_blocks + 1, radius) <= MAX_TABLES
    ):
        n_blocks += 1
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        mask - (1 << FINGERPRINT_BITS) if mask >> (FINGERPRINT_BITS - 1) else mask
        for mask in masks
    ]


def _group_by_fingerprint(
    fingerprints_df: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    by_fingerprint = fingerprints_df.filter("fingerprint IS NOT NULL").groupBy(
        F.col("fingerprint").alias("id")
    )
    groups = by_fingerprint.agg(
        F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id")
    )
    return measure(
        groups, "classes", n_classes="count(*)", largest="coalesce(max(n_docs), 0)"
    )


def _search(groups: DataFrame, n_groups: int, radius: int) -> DataFrame:
    """Return (id, near) rows that together list every other group within `radius` of `id` once."""
    masks = f"array({', '.join(f'{mask}L' for mask in build_table_masks(radius, n_groups))})"
    entries = groups.selectExpr("*", f"posexplode({masks}) AS (tab, mask)").selectExpr(
        *groups.columns,
        "tab",
        "id & mask AS key",
        "true AS is_left",
        "true AS is_right",
    )
    tiles = tile_hot_keys(entries, ["tab", "key"], n_groups).repartition(
        "tab", "key", "tile"
    )
    buckets = tiles.groupBy("tab", "key", "tile").agg(
        F.expr("collect_list(id) FILTER (WHERE is_left) AS probes"),
        F.expr(
            "collect_list(struct(id, n_docs, first_id)) FILTER (WHERE is_right) AS members"
        ),
        F.expr("count(*) AS n_entries"),
    )
    # A pair can collide in several tables; deduplicate by keeping only the first.
    neighbors_sql = f"""filter(members, other -> other.id != id AND bit_count(other.id ^ id) <= {radius}
        AND forall(slice({masks}, 1, tab), earlier -> ((other.id ^ id) & earlier) != 0))"""
    probes = buckets.filter("n_entries > 1").selectExpr(
        "tab", "members", "explode(probes) AS id"
    )
    return probes.selectExpr("id", f"{neighbors_sql} AS near").filter("size(near) > 0")
