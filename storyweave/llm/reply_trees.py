"""Select the best root-to-leaf paths in reply trees by pointer jumping in native Spark SQL.

Every message starts as a path of length one whose `up` column points to its parent. Each self-join
appends the path of the referenced ancestor, doubling the length, so a tree of depth d takes log2(d)
joins of narrow rows. Paths that reach their root are excluded from later joins, so deep trees add
no work for shallow ones.

Paths track their message ids only for the first few joins, since a chain of d messages would
otherwise store d^2 / 2 ids. Longer paths are reconstructed from those segments after selection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.skew import lookup, top_per_group
from storyweave.sources.scratch import materialize, measure

# Paths of up to 2^CARRYING_JOINS messages store their message ids inline.
CARRYING_JOINS = 5

PATH = ("conv_id", "branch", "leaf_id", "score")


def select_best_paths(links: DataFrame, branches: int) -> DataFrame:
    """Return the `PATH` columns, `first` and `ids` per segment of each conversation's best paths.

    `links` is (conv_id, message_id, parent_id, score), with non-null scores. `ids` is ordered
    towards the root and starts `first` messages above the leaf. See `chat.format_conversations` for
    the ranking and the handling of malformed trees.
    """
    tables = _build_jump_tables(_init_paths(links))
    complete = reduce(
        DataFrame.union, (table.filter("is_leaf AND up IS NULL") for table in tables)
    )
    scored = complete.selectExpr(
        "*", "tree.conv_id", "id AS leaf_id", "total / length AS score"
    )
    best = top_per_group(
        scored, "conv_id", "score DESC, length DESC, id", branches, "branch"
    )
    columns = [*PATH, "0L AS first", "ids"]
    if not (jump_tables := tables[CARRYING_JOINS:-1]):
        return best.selectExpr(*columns)
    best = materialize(best, "chosen-paths")
    is_long = F.col("length") > 1 << CARRYING_JOINS
    return (
        best.filter(~is_long)
        .selectExpr(*columns)
        .union(_expand_path_segments(best.filter(is_long), jump_tables))
    )


def _init_paths(links: DataFrame) -> DataFrame:
    """Create a length-one path per message. Each row also marks its parent as a non-leaf."""
    message = (
        "struct(message_id AS id, struct(score AS total, parent_id AS up) AS link)"
    )
    parent_marker = "if(parent_id IS NULL, NULL, struct(parent_id AS id, NULL AS link))"
    exploded = links.selectExpr(
        "conv_id", f"inline(array_compact(array({message}, {parent_marker})))"
    )
    messages = exploded.groupBy("conv_id", "id").agg(
        F.max("link").alias("link"), F.expr("every(link IS NOT NULL) AS is_leaf")
    )
    # Wrap conv_id in a struct to make it a null-safe join key.
    paths = messages.filter("link IS NOT NULL").selectExpr(
        "struct(conv_id) AS tree",
        "id",
        "is_leaf",
        "link.*",
        "1L AS length",
        "array(id) AS ids",
    )
    return paths.selectExpr(
        "*", "if(false, struct(id, total, up, length, ids), NULL) AS top"
    )


def _build_jump_tables(paths: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table k holds paths of length 2^k and newly completed shorter ones.

    In a complete path, `up` is null and `top` is the complete ancestor path that led to the root.
    Longer paths can only reach the root via one of those, so each join reads only the last table.
    """
    tables: list[DataFrame] = []
    n_climbing = None
    while True:
        table, stats = measure(paths, "paths", climbing="count(up)")
        tables.append(table)
        # Every join completes a path while any can still reach a root, so stop on no progress.
        if stats["climbing"] in (0, n_climbing):
            return tables
        n_climbing = stats["climbing"]
        paths = _double_paths(table, n_climbing, with_ids=len(tables) <= CARRYING_JOINS)


def _double_paths(table: DataFrame, n_climbing: int, with_ids: bool) -> DataFrame:
    incomplete = table.filter("up IS NOT NULL")
    joined = lookup(
        incomplete,
        _get_ancestor_paths(table),
        ["tree", "up"],
        "left",
        spread_by="id",
        heaviest=n_climbing,
    )
    return joined.selectExpr(
        "tree",
        "id",
        "is_leaf",
        "total + coalesce(above.total, 0) AS total",
        "above.up AS up",
        "length + coalesce(above.length, 0) AS length",
        f"if({with_ids}, concat(ids, coalesce(above.ids, array())), NULL) AS ids",
        "if(above.up IS NULL, above, NULL) AS top",
    )


def _get_ancestor_paths(table: DataFrame) -> DataFrame:
    """Return (tree, up, above) for each distinct ancestor path that `table` may reference."""
    candidates = "array(if(is_leaf, NULL, struct(id, total, up, length, ids)), top)"
    ancestors = table.selectExpr(
        "tree", f"explode(array_compact({candidates})) AS above"
    )
    return ancestors.selectExpr("*", "above.id AS up").dropDuplicates(["tree", "up"])


def _expand_path_segments(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand paths into segments. Each jump, longest first, doubles the known segment starts."""
    start_key = "struct(tree, id) AS start"
    starts = paths.selectExpr(*PATH, start_key, "0L AS first")
    for table in reversed(jump_tables):
        jumps = table.filter("up IS NOT NULL").selectExpr(
            start_key, "tree", "up", "length"
        )
        next_start = "struct(struct(tree, up AS id) AS start, first + length AS first)"
        both_starts = f"inline(array(struct(start, first), {next_start}))"
        starts = (
            starts.join(jumps, "start", "left")
            .selectExpr(*PATH, both_starts)
            .dropna(subset="first")
        )
    leaf_segments = jump_tables[0].filter("is_leaf").select("tree", "id", "ids")
    segments = leaf_segments.union(
        _get_ancestor_paths(jump_tables[0]).select("tree", "above.id", "above.ids")
    )
    return starts.join(segments.selectExpr(start_key, "ids"), "start").select(
        *PATH, "first", "ids"
    )
