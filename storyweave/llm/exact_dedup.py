"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by prefix hash. Only the remaining duplicate candidates are
normalized and hashed in full. The other documents are never shuffled.

Texts are duplicates if they match after ASCII lowercasing, with null treated as an empty string.
Each duplicate group keeps the row with the largest doc_id, with null ids ranked lowest. If several
rows share that id, exactly one is kept. Texts are compared in full regardless of length. Empty
input produces empty output. Other columns pass through unless an added column has the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable, ascii_lower, null_to_empty
from storyweave.llm.sieve import BloomFilter
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize, measure

PREFIX_CHARS = 128


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the normalized text."""
    return F.sha2(ascii_lower(null_to_empty(text)), 256)


def mark_copies(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, with_digests: bool = False
) -> DataFrame:
    """Annotate every row with `keep_id` (the retained id), `group_size` and `kept`; drop its text.

    If `with_digests` is set, also hash unique texts and add a `digest` column for every row.
    """
    aliased = AliasedTable(docs)
    metadata = _mark_duplicate_candidates(aliased, prefix_chars, with_digests).drop(
        aliased["text"]
    )
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    # Materializing makes the generated row ids stable, so they can distinguish identical rows.
    rank = F.struct(
        aliased["doc_id"].alias("doc_id"), row_hash, F.monotonically_increasing_id()
    )
    ranked = materialize(metadata.withColumn("rank", rank), "digests")
    candidates = ranked.filter("survives")
    by_digest = candidates.groupBy("digest")
    groups, stats = measure(
        by_digest.agg(F.max("rank").alias("top"), F.count("*").alias("group_size")),
        "copies",
        largest="coalesce(max(group_size), 0)",
    )
    joined = lookup(
        candidates, groups, ["digest"], spread_by="rank", heaviest=stats["largest"]
    )
    unique_docs = ranked.filter("NOT survives").selectExpr(
        "*", "rank AS top", "1L AS group_size"
    )
    keep_exprs = "top.doc_id AS keep_id", "rank = top AS kept"
    annotated = joined.unionByName(unique_docs).selectExpr("*", *keep_exprs)
    digest_cols = ["digest"] if with_digests else []
    return aliased.restore(annotated, "keep_id", "group_size", "kept", *digest_cols)


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by normalized text, returning the retained rows unchanged."""
    aliased = AliasedTable(docs)
    flagged = _mark_duplicate_candidates(aliased, prefix_chars)
    deduped = aliased.last_of_each(flagged.filter("survives"), ["digest"])
    return aliased.restore(flagged.filter("NOT survives")).union(
        aliased.restore(deduped)
    )


def _mark_duplicate_candidates(
    aliased: AliasedTable, prefix_chars: int, hash_all: bool = False
) -> DataFrame:
    """Flag duplicate candidates in `survives` (false if known unique) and add their `digest`."""
    prefix = ascii_lower(F.substring(aliased.text, 1, prefix_chars))
    df = aliased.rows.select(
        "*",
        F.octet_length(aliased.text).alias("length"),
        F.xxhash64(prefix).alias("prefix"),
    )
    candidates = materialize(df.select("length", "prefix"), "heads")
    for keys in (["length"], ["length", "prefix"]):
        duplicate_keys = BloomFilter(
            candidates.groupBy(*keys).count().filter("count > 1"), keys
        )
        candidates = duplicate_keys.filter(candidates)
    digest = F.when(F.col("survives") | hash_all, text_digest(aliased.text))
    return duplicate_keys.mark(df, "survives").withColumn("digest", digest)
