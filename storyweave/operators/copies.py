"""Deduplicate rows by content and join per-group results back to the original rows.

Duplicates share the same neighbours and cluster, so expensive steps process each distinct content
once. A group is identified by its minimum `doc_id` (`id`) and contributes `copies` to all document
counts. A text posted a billion times therefore needs only one vector and one node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.operators.skew import lookup, top_per_group
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, measure

# When enumerating document pairs, large groups are split into buckets of roughly this size.
PART_SIZE = 256


@dataclass(frozen=True)
class DuplicateGroups:
    """Documents grouped by identical content.

    `docs` holds the input rows with an added `content` column. `groups` is materialized and has the
    columns (content, any additional grouping keys, id, copies).
    """

    docs: DataFrame
    groups: DataFrame
    n_docs: int
    n_groups: int
    most_copies: int

    @classmethod
    def fold(
        cls,
        docs: DataFrame,
        content_expr: str,
        by: Sequence[str] = (),
        weight: str = "1",
    ) -> DuplicateGroups:
        """Group `docs` by `content_expr` and the `by` columns, all of which must be non-null.

        Each row counts as `weight` documents. `docs` must be deterministic, because it is
        re-evaluated when results are joined back.
        """
        if conflicting_columns := {"id", "content"}.intersection(docs.columns):
            raise ValueError(
                f"rename the columns {sorted(conflicting_columns)}: groups of copies use these names"
            )
        docs = docs.selectExpr("*", f"{content_expr} AS content")
        groups, metrics = measure(
            docs.groupBy("content", *by).agg(
                F.expr("min(doc_id) AS id"), F.expr(f"sum({weight}) AS copies")
            ),
            "groups",
            n_docs="coalesce(sum(copies), 0)",
            n_groups="count(*)",
            most_copies="coalesce(max(copies), 0)",
        )
        return cls(docs, groups, **metrics)

    def members(self) -> DataFrame:
        """Return each document with the `id` of its duplicate group."""
        joined = self._find_repeated("left")
        return joined.selectExpr(
            "* EXCEPT (content, id, _size)", "coalesce(id, doc_id) AS id"
        )

    def per_document(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join per-group `results` to the individual documents on the group `id`."""
        return self._lookup(self.members(), results, ["id"], how)

    def first_members(self, results: DataFrame, group_col: str, k: int) -> DataFrame:
        """Expand each row of `results` to the `k` smallest `doc_id`s of its `group_col` group."""
        top_members = top_per_group(self._find_repeated("inner"), "id", "doc_id", k)
        members = top_members.selectExpr(f"id AS {group_col}", "doc_id")
        joined = lookup(
            results,
            members,
            [group_col],
            "left",
            spread_by=results.columns[0],
            heaviest=self.n_groups,
        )
        return joined.withColumn("doc_id", F.expr(f"coalesce(doc_id, {group_col})"))

    @cached_property
    def parts(self) -> DataFrame:
        """Hash bucket assignments (id, part, doc_id) for documents that have duplicates."""
        bucket_expr = f"pmod(xxhash64(doc_id), ceil(_size / {PART_SIZE})) AS part"
        return materialize(
            self._find_repeated("inner").selectExpr("id", bucket_expr, "doc_id"),
            "copies",
        )

    def _find_repeated(self, how: str) -> DataFrame:
        join_keys = [
            column for column in self.groups.columns if column not in ("id", "copies")
        ]
        hashed = replace(
            self,
            docs=_with_content_digest(self.docs),
            groups=_with_content_digest(self.groups),
        )
        duplicates = hashed.groups.filter("copies > 1").withColumnRenamed(
            "copies", "_size"
        )
        return hashed._lookup(hashed.docs, duplicates, join_keys, how)

    def _lookup(
        self, docs: DataFrame, lookup_df: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        skew_options = {
            "heaviest": self.most_copies,
            "counted": self.groups,
            "load": "copies",
        }
        return lookup(docs, lookup_df, on, how, spread_by="doc_id", **skew_options)


def _with_content_digest(df: DataFrame) -> DataFrame:
    """Replace string `content` with its SHA-256 digest so joins do not reshuffle the full text."""
    if dict(df.dtypes)["content"] != "string":
        return df
    return df.withColumn("content", F.unhex(F.sha2("content", 256)))


def expand_to_document_pairs(
    edges: DataFrame, left: DuplicateGroups, right: DuplicateGroups | None = None
) -> DataFrame:
    """Expand group-level `edges` into document pairs (src, dst, score).

    Without `right`, both endpoints are groups of `left`, a self-loop represents the pairs within a
    group, and each pair appears once with `src < dst`. Only jobs that output the pairs need this.
    To avoid skew, edges between large groups are first split into bucket pairs and repartitioned.
    """
    sides = {"src": left, "dst": right or left}
    bucket_exprs = (
        f"explode(sequence(0L, ({endpoint}_copies - 1) DIV {PART_SIZE}))"
        for endpoint in sides
    )
    keys = ["src", "dst", "src_part", "dst_part"]
    pairs = edges.selectExpr("src", "dst", *bucket_exprs, "score").toDF(*keys, "score")
    max_group_sizes = [side.most_copies for side in sides.values()]
    if max(max_group_sizes) > PART_SIZE:
        n_pairs = math.prod(max_group_sizes) + left.n_docs
        pairs = pairs.repartition(task_count(edges.sparkSession, n_pairs), *keys)
    n_docs = max(side.n_docs for side in sides.values())
    if n_docs > rows_per_task(edges.sparkSession):
        # Materialize so that counting hot keys does not recompute the upstream join.
        pairs = materialize(pairs, "pairs")
    skew_options = {"spread_by": ", ".join(keys), "heaviest": n_docs, "counted": pairs}
    for endpoint, side in sides.items():
        join_keys = [endpoint, f"{endpoint}_part"]
        pairs = lookup(
            pairs,
            side.parts.toDF(*join_keys, f"{endpoint}_doc"),
            join_keys,
            "left",
            **skew_options,
        )
    src = "coalesce(src_doc, src)"
    dst = "coalesce(dst_doc, dst)"
    if right:
        return pairs.selectExpr(f"{src} AS src", f"{dst} AS dst", "score")
    unique_pairs = pairs.filter("src != dst OR src_doc < dst_doc")
    return unique_pairs.selectExpr(
        f"least({src}, {dst}) AS src", f"greatest({src}, {dst}) AS dst", "score"
    )
