"""Compare each document's SimHash with those of an edited copy and an unrelated document.

The two distances indicate which Hamming radius separates edited copies from the rest of a corpus.
The unrelated document is the next one by descending doc_id, wrapping around at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyweave.llm.columns import null_to_empty
from storyweave.llm.sections import (
    RangePartitioner,
    document_sort_key,
    estimate_partition_count,
)
from storyweave.llm.simhash import (
    count_near_duplicates,
    fingerprints,
    hamming_similarity,
)
from storyweave.sources.scratch import materialize, measure


def pair_with_next(docs: DataFrame) -> DataFrame:
    """Pair each text with the next one as (section, position, is_guest, doc_id, text, following).

    Range partitions (`section`) are sorted ascending, so the next document is the previous row.
    Each partition starts with an overlap row (`is_guest`), a copy of the previous partition's last
    document; the first partition gets the last document overall. Texts are therefore shuffled only
    once, and no task processes more than one partition. Null text becomes an empty string, a null
    doc_id sorts first, and a single document is paired with itself.
    """
    text = null_to_empty("text")
    df = docs.select(
        "doc_id", text.alias("text"), document_sort_key(F.col("doc_id"), text)
    )
    keys, stats = measure(
        df.select("key", F.octet_length("text").alias("size")),
        "keys",
        n_rows="count(*)",
        n_bytes="coalesce(sum(size), 0)",
    )
    partitioner = RangePartitioner(
        keys, stats["n_rows"], estimate_partition_count(docs.sparkSession, **stats)
    )
    is_last = F.col("key") == keys.agg(F.max("key")).scalar()
    partition_ids = F.array(
        "section",
        F.when(partitioner.is_cut(), F.col("section") + 1),
        F.when(is_last, 0),
    )
    assigned = (
        partitioner.number(df)
        .withColumn("hosts", partition_ids)
        .selectExpr(
            *df.columns, "posexplode_outer(array_compact(hosts)) AS (visit, section)"
        )
        .selectExpr(*df.columns, "section", "visit > 0 AS is_guest")
    )
    window = Window.partitionBy("section").orderBy(F.desc("is_guest"), "key")
    paired = partitioner.partition(assigned).withColumns(
        {
            "following": F.lag("text").over(window),
            "position": F.row_number().over(window),
        }
    )
    return paired.select(
        "section", "position", "is_guest", "doc_id", "text", "following"
    )


def compare_edits(pairs: DataFrame) -> DataFrame:
    """Compare fingerprints for the output of `pair_with_next` with an added `edited` column.

    Returns each document's doc_id, n_chars, edited_sha256, hex-encoded fingerprint and
    edited_fingerprint, and the similarities near_edited and near_next. `n_near` and `first_near_id`
    come from searching all fingerprints within Hamming distance 3. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    versions = pairs.selectExpr(
        "* EXCEPT (text, following, edited)",
        "bigint(length(text)) AS n_chars",
        "stack(2, text, NULL, edited, sha2(edited, 256)) AS (text, edited_sha256)",
    )
    versions = versions.filter("text IS NOT NULL")
    hashed = fingerprints(
        versions, [column for column in versions.columns if column != "text"]
    )
    pivoted = hashed.groupBy(
        "section", "position", "is_guest", "doc_id", "n_chars"
    ).agg(
        F.expr("max(edited_sha256) AS edited_sha256"),
        F.expr("max(fingerprint) FILTER (WHERE edited_sha256 IS NULL) AS fingerprint"),
        F.expr(
            "max(fingerprint) FILTER (WHERE edited_sha256 IS NOT NULL) AS of_edited"
        ),
    )
    next_fingerprint = (
        "lag(fingerprint) OVER (PARTITION BY section ORDER BY position) AS of_next"
    )
    doc_fingerprints = materialize(
        pivoted.selectExpr("*", next_fingerprint).filter("NOT is_guest"), "fingerprints"
    )
    return count_near_duplicates(doc_fingerprints).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.format_string("%016x", "of_edited").alias("edited_fingerprint"),
        hamming_similarity(F.col("fingerprint"), F.col("of_edited")).alias(
            "near_edited"
        ),
        hamming_similarity(F.col("fingerprint"), F.col("of_next")).alias("near_next"),
        "n_near",
        "first_near_id",
    )
