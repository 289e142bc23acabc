"""Mine maximal sets of frequently co-occurring terms (hypercliques; Xiong et al., 2006).

Every subset of a qualifying set also qualifies, so a repeated 100-word template has 2^100 of them.
These subsets are never enumerated. Terms that occur in exactly the same lines are first merged into
one item. Each itemset is then mined from its most frequent item, the head, which determines its
minimum support:

1. Spark counts the candidate extensions of each head and projects the head's lines onto them.
2. Identical projections are merged, which leaves few patterns even for a very frequent head.
3. A task searches the patterns depth-first, with a lookahead that tests all remaining items
   together before branching (Bayardo, 1998). More frequent items are kept only to check maximality.

A head whose patterns exceed the per-task budget is extended by each of its candidate items, and the
same steps are repeated for the extended heads.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storyweave.functions import text
from storyweave.functions.vectors import threshold_to_decimal
from storyweave.operators.batches import map_groups
from storyweave.operators.copies import DuplicateGroups
from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, materialize_and_count, measure

DEFAULT_MIN_LINES = 3
DEFAULT_MIN_COHESION = 0.5

# Items are (df, term, needed) structs, ordered by those fields. A head stores its terms as one
# string, plus its `first` and `last` item; it can only be extended by items less than `last`.
_HEAD_COLUMNS = ("head", "first", "last")
_RESULT_TYPE = pa.struct(
    {
        "head": pa.string(),
        "df": pa.int64(),
        "n_lines": pa.int64(),
        "example_id": pa.int64(),
    }
)


def cohesive_term_sets(
    docs: DataFrame,
    min_lines: int = DEFAULT_MIN_LINES,
    min_cohesion: float = DEFAULT_MIN_COHESION,
) -> DataFrame:
    """Return (terms, n_terms, n_lines, cohesion, example_id) for maximal sets of two or more terms.

    A set qualifies if at least `min_lines` of `docs` contain all its terms, and those lines make up
    at least `min_cohesion` of the lines containing its most frequent term. `example_id` is the
    smallest doc_id that contains the whole set.
    """
    if min_lines < 1 or not 0 < min_cohesion <= 1:
        raise ValueError(
            "min_lines must be positive, and min_cohesion above 0 and at most 1"
        )
    content = f"array_join(sort_array({text.terms('text')}), ' ')"
    lines = DuplicateGroups.fold(docs.select("doc_id", "text"), content)
    postings = lines.groups.where("content != ''").selectExpr(
        "id", "copies", "explode(split(content, ' ')) AS term"
    )
    term_groups = materialize(_group_equivalent_terms(postings, min_lines), "bundles")
    min_support = f"greatest(bigint(ceil(df * {threshold_to_decimal(min_cohesion)})), {min_lines}) AS needed"
    items = term_groups.selectExpr("term", f"struct(df, term, {min_support}) AS item")
    skew_options = {
        "spread_by": "id",
        "heaviest": lines.n_groups,
        "counted": term_groups,
        "load": "df",
    }
    baskets = lookup(postings, items, ["term"], **skew_options).groupBy("id", "copies")
    baskets = materialize(
        baskets.agg(F.expr("sort_array(collect_list(item)) AS items")), "baskets"
    )

    # Two items can share a set only if the rarer item's df meets the other's minimum support.
    is_compatible = (
        "item != first AND least(item.df, first.df) >= greatest(item, first).needed"
    )
    patterns = baskets.selectExpr("*", "explode(items) AS first").selectExpr(
        "first.term AS head",
        "first",
        "first AS last",
        f"filter(items, item -> {is_compatible}) AS others",
        "copies AS n_lines",
        "id AS example_id",
    )
    itemsets, n_itemsets = materialize_and_count(
        reduce(DataFrame.union, _mine_maximal_sets(patterns, lines.n_groups)),
        "term-sets",
    )
    exploded = itemsets.selectExpr("*", "explode(split(head, ' ')) AS term")
    with_words = lookup(
        exploded,
        term_groups.drop("df"),
        ["term"],
        spread_by="head",
        heaviest=n_itemsets,
    )
    term_sets = with_words.groupBy(itemsets.columns).agg(
        F.expr("flatten(collect_list(words)) AS words")
    )
    return term_sets.where("size(words) > 1").selectExpr(
        "array_join(sort_array(words), ' ') AS terms",
        "bigint(size(words)) AS n_terms",
        "n_lines",
        "n_lines / df AS cohesion",
        "example_id",
    )


def _group_equivalent_terms(postings: DataFrame, min_lines: int) -> DataFrame:
    """Group words that occur in the same lines, compared by a 128-bit hash of the line ids.

    Returns (df, term, words), where `term` is the lexicographically smallest word in the group.
    """
    hashes = [F.expr(f"bit_xor(xxhash64({seed}, id)) AS mark{seed}") for seed in (0, 1)]
    term_stats = postings.groupBy("term").agg(F.expr("sum(copies) AS df"), *hashes)
    by_hash = term_stats.where(f"df >= {min_lines}").groupBy("df", "mark0", "mark1")
    term_groups = by_hash.agg(F.expr("collect_list(term) AS words"))
    return term_groups.selectExpr("df", "array_min(words) AS term", "words")


def _mine_maximal_sets(patterns: DataFrame, n_groups: int) -> Iterator[DataFrame]:
    """Yield the maximal sets for each head in `patterns` (head, ..., others, n_lines, example_id)."""
    spark = patterns.sparkSession
    skew_options = {"spread_by": "example_id", "heaviest": n_groups}
    while True:
        patterns, metrics = measure(
            _prune_patterns(patterns, n_groups),
            "patterns",
            n_cells="coalesce(sum(n_partners), 0)",
        )
        yield patterns.where("n_partners = 0").select(
            "head", "first.df", "n_lines", "example_id"
        )
        extendable = patterns.where("n_open > 0")
        head_stats = extendable.groupBy("head").agg(
            F.expr("sum(n_partners) AS n_cells"),
            F.expr("sum(if(has_all, n_lines, 0)) >= max(first.needed) AS takes_all"),
        )
        large_heads, n_large = materialize_and_count(
            head_stats.where(f"n_cells > {rows_per_task(spark)}"), "large-heads"
        )
        flagged = lookup(extendable, large_heads, ["head"], "left", **skew_options)
        within_budget = flagged.where("takes_all IS NULL").selectExpr(
            "head", "first.*", "others", "size(open) AS n_open", "n_lines", "example_id"
        )
        n_tasks = task_count(spark, 16 * metrics["n_cells"])
        yield map_groups(
            within_budget,
            ["head"],
            _search_heads,
            from_arrow_type(_RESULT_TYPE),
            n_tasks,
        )
        if not n_large:
            return
        patterns = _extend_patterns(flagged.where("takes_all IS NOT NULL"))


def _prune_patterns(patterns: DataFrame, n_groups: int) -> DataFrame:
    """Filter `others` to items that meet minimum support with the head, and merge identical rows."""
    pairs = patterns.selectExpr(*_HEAD_COLUMNS, "n_lines", "explode(others) AS item")
    pair_support = pairs.groupBy(*_HEAD_COLUMNS, "item").agg(
        F.expr("sum(n_lines) AS n_lines")
    )
    extensions = (
        pair_support.where("n_lines >= greatest(first, item).needed")
        .groupBy("head")
        .agg(
            F.expr("collect_list(item.term) AS partners"),
            F.expr("count_if(item < last) AS n_open"),
        )
    )
    joined = lookup(
        patterns,
        extensions,
        ["head"],
        "left",
        spread_by="example_id",
        heaviest=n_groups,
    )
    pruned_exprs = (
        "filter(others, item -> array_contains(partners, item.term)) AS others",
        "coalesce(array_size(partners), 0) AS n_partners",
        "n_open",
    )
    merged = joined.groupBy(*_HEAD_COLUMNS, *map(F.expr, pruned_exprs)).agg(
        F.expr("sum(n_lines) AS n_lines"), F.expr("min(example_id) AS example_id")
    )
    with_candidates = merged.selectExpr(
        "*", "filter(others, item -> item < last) AS open"
    )
    return with_candidates.selectExpr("*", "size(open) = n_open AS has_all")


def _extend_patterns(patterns: DataFrame) -> DataFrame:
    """Extend each head by all its `open` items if that set qualifies, otherwise by each separately."""
    extensions = "if(takes_all, array(open), transform(open, item -> array(item)))"
    extended = patterns.where("has_all OR NOT takes_all").selectExpr(
        "*", f"explode({extensions}) added"
    )
    return extended.selectExpr(
        "concat_ws(' ', head, added.term) AS head",
        "first",
        "added[0] AS last",
        "array_except(others, added) AS others",
        "n_lines",
        "example_id",
    )


def _search_heads(patterns: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
    others = patterns["others"].combine_chunks()
    row_idx = pc.list_parent_indices(others).to_numpy()
    items = others.flatten()
    terms, item_min_support = (
        items.field(name).to_numpy(zero_copy_only=False) for name in ("term", "needed")
    )
    head, df, head_min_support, n_candidates, n_lines, example_ids = (
        patterns[name].to_numpy()
        for name in ("head", "df", "needed", "n_open", "n_lines", "example_id")
    )
    is_candidate = (
        np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        < n_candidates[row_idx]
    )
    results = []
    for start, end in pairwise(np.searchsorted(group, np.arange(group[-1] + 2))):
        item_slice = slice(*np.searchsorted(row_idx, [start, end]))
        unique_terms, first_idx, col_idx = np.unique(
            terms[item_slice], return_index=True, return_inverse=True
        )
        incidence = np.zeros((end - start, len(unique_terms)), bool)
        incidence[row_idx[item_slice] - start, col_idx] = True
        weights = n_lines[start:end]
        thresholds = np.maximum(
            item_min_support[item_slice][first_idx], head_min_support[start]
        )
        for selected, rows in _find_maximal_sets(
            incidence, weights, thresholds, is_candidate[item_slice][first_idx]
        ):
            itemset = " ".join([head[start], *unique_terms[selected]])
            results.append(
                (
                    itemset,
                    df[start],
                    weights[rows].sum(),
                    example_ids[start + rows].min(),
                )
            )
    yield pa.RecordBatch.from_struct_array(pa.array(results, _RESULT_TYPE))


def _find_maximal_sets(
    incidence: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    is_candidate: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (column mask, supporting rows) for each maximal set of candidate columns.

    A set is maximal if no column, candidate or not, can extend it. A column can extend a set if the
    weighted support of the result meets that column's threshold.
    """
    min_support = thresholds[is_candidate][0]
    stack = [(np.zeros(len(thresholds), bool), np.arange(len(incidence)), is_candidate)]
    while stack:
        selected, rows, is_candidate = stack.pop()
        support = weights[rows] @ incidence[rows]
        in_every_row = (
            (support == weights[rows].sum()) & (thresholds == min_support) & ~selected
        )
        if (in_every_row & ~is_candidate).any():
            continue
        selected = selected | in_every_row
        is_candidate = is_candidate & (support >= min_support) & ~in_every_row
        lookahead_rows = rows[incidence[rows][:, is_candidate].all(axis=1)]
        if weights[lookahead_rows].sum() >= min_support:
            if not (weights[lookahead_rows] @ incidence[lookahead_rows] >= thresholds)[
                ~(selected | is_candidate)
            ].any():
                yield selected | is_candidate, lookahead_rows
            continue
        for col_idx in sorted(np.flatnonzero(is_candidate), key=support.item):
            col_mask = np.arange(len(thresholds)) == col_idx
            is_candidate = is_candidate & ~col_mask
            stack.append(
                (selected | col_mask, rows[incidence[rows, col_idx]], is_candidate)
            )
