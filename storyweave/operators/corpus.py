"""Index a corpus for similarity search, materializing one TF-IDF vector per duplicate group."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.functions import text
from storyweave.operators.codes import Codebook, encode_entry, with_codes
from storyweave.operators.copies import DuplicateGroups
from storyweave.operators.skew import lookup
from storyweave.operators.weighting import Vocabulary, idf
from storyweave.session import rows_per_task, task_count
from storyweave.sources.scratch import materialize, measure

# The tokens of one text count as this many narrow rows against the per-task row budget.
ROW_BUDGET_PER_TEXT = 32

_WORDS = "split(content, ' ')"
_VECTOR_STATS = {
    "count": "count(*)",
    "n_entries": "coalesce(sum(size(terms)), 0)",
    "typical_length": "coalesce(sum(pow(size(terms), 2)) / sum(size(terms)), 0)",
    "longest": "coalesce(max(size(terms)), 0)",
}


@dataclass(frozen=True)
class Vectors:
    """Materialized nonzero vectors, with the statistics used to choose a join strategy.

    In `frame`, `terms` is sorted by ascending document frequency, `units` holds the term weights
    divided by `norm`, and the first `n_private` terms occur in no other vector of the table.
    `typical_length` is the mean vector length, weighted by entry count. With a `codebook`, the
    frame also has a `codes` column that compactly encodes the entries with document frequency > 1.
    """

    SCHEMA = (
        "id bigint, copies bigint, norm double, terms array<string>, units array<double>,"
        " n_private int"
    )

    frame: DataFrame
    count: int
    n_entries: int
    typical_length: float
    longest: int
    codebook: Codebook | None = None

    @classmethod
    def store(cls, df: DataFrame, codebook: Codebook | None = None) -> Vectors:
        materialized, metrics = measure(df, "vectors", **_VECTOR_STATS)
        return cls(materialized, **metrics, codebook=codebook)

    @classmethod
    def of_stored(cls, df: DataFrame) -> Vectors:
        return cls(df, *df.selectExpr(*_VECTOR_STATS.values()).first())

    def split(self, max_terms: int) -> tuple[Vectors | None, Vectors | None]:
        """Split into vectors of at most `max_terms` terms and the rest; an empty side is None."""
        is_long = F.size("terms") > max_terms
        stats_rows = (
            self.frame.groupBy(is_long)
            .agg(*map(F.expr, _VECTOR_STATS.values()))
            .collect()
        )
        subsets = {
            exceeds_limit: Vectors(
                self.frame.filter(is_long == exceeds_limit), *stats, self.codebook
            )
            for exceeds_limit, *stats in stats_rows
        }
        return subsets.get(False), subsets.get(True)

    def shared_parts(self, *columns: str) -> DataFrame:
        """Return (id, copies, terms, units) and `columns`, dropping terms unique to one vector."""
        return self.frame.filter("size(terms) > n_private").selectExpr(
            "id",
            "copies",
            "slice(terms, n_private + 1, size(terms)) AS terms",
            "slice(units, n_private + 1, size(units)) AS units",
            *columns,
        )


def entries(vectors: DataFrame, *columns: str) -> DataFrame:
    """Explode `vectors` into one row (`columns`, term, unit) per entry."""
    return vectors.selectExpr(
        *columns, "inline(arrays_zip(terms, units)) AS (term, unit)"
    )


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by their tokens (`copies`), with one vector per group (`vectors`).

    A large corpus also has `coded`: the same table, with encoded columns that make joins cheaper.
    """

    copies: DuplicateGroups
    vocabulary: Vocabulary
    vectors: Vectors
    coded: Vectors | None = None

    @property
    def vectors_to_join(self) -> Vectors:
        return self.coded or self.vectors

    @property
    def n_docs(self) -> int:
        return self.copies.n_docs


def index_corpus(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    by: str | None = None,
    weight: str = "1",
) -> Corpus:
    """Deduplicate `docs` (doc_id, text and any other columns) and compute TF-IDF vectors.

    If `vocabulary` is given, its frozen weights are used instead of weights fitted on `docs`. If
    `by` is given, it must name a non-null column, and each value is treated as a separate corpus:
    terms are prefixed as `<value>:<term>`, so none are shared across corpora. Each row counts as
    `weight` documents.
    """
    if vocabulary and by:
        raise ValueError("a frozen vocabulary cannot be split into parts")
    duplicates = DuplicateGroups.fold(
        docs, text.sorted_token_key("text"), [by] if by else [], weight
    )
    groups = duplicates.groups.filter("content != ''")
    tokens_expr = _WORDS
    if by:
        tokens_expr = f"transform({tokens_expr}, word -> concat({by}, ':', word))"
    if vocabulary:
        weights = compute_group_weights(
            duplicates, vocabulary, tokens_expr, duplicates.n_groups
        )
        is_private = "false"
    else:
        postings = groups.selectExpr(
            f"explode(array_distinct({tokens_expr})) AS term", "copies"
        )
        doc_frequencies = postings.groupBy("term").agg(F.expr("sum(copies) AS df"))
        vocabulary = Vocabulary(doc_frequencies, duplicates.n_docs).for_weighing()
        if _is_large(duplicates) and not by and weight == "1":
            return _build_encoded_corpus(duplicates, vocabulary)
        weights = compute_group_weights(duplicates, vocabulary, tokens_expr)
        is_private = "df = copies"
    if by:
        doc_counts = materialize(
            duplicates.groups.groupBy(by).agg(F.expr("sum(copies) AS n_docs")), "parts"
        )
        weights_with_counts = lookup(
            weights,
            doc_counts,
            [by],
            spread_by="id",
            heaviest=duplicates.n_groups,
            counted=groups,
        )
        weights = weights_with_counts.withColumn(
            "weight", F.expr(f"tf * {idf('n_docs')}")
        )
    return Corpus(
        duplicates, vocabulary, Vectors.store(assemble_vectors(weights, is_private))
    )


def _is_large(duplicates: DuplicateGroups) -> bool:
    return ROW_BUDGET_PER_TEXT * duplicates.n_groups > rows_per_task(
        duplicates.groups.sparkSession
    )


def _build_encoded_corpus(
    duplicates: DuplicateGroups, vocabulary: Vocabulary
) -> Corpus:
    vectors_df = assemble_vectors(
        compute_group_weights(duplicates, with_codes(vocabulary)), "df = copies"
    )
    encoded = Vectors.store(vectors_df, Codebook.of(vocabulary))
    unencoded = replace(
        encoded, frame=encoded.frame.drop("length", "codes"), codebook=None
    )
    return Corpus(duplicates, vocabulary, unencoded, encoded)


def compute_group_weights(
    duplicates: DuplicateGroups,
    vocabulary: Vocabulary,
    tokens_expr: str = _WORDS,
    n_input_docs: int = 0,
) -> DataFrame:
    """Compute the TF-IDF weight of each term in each duplicate group, as `Vocabulary.weigh` does.

    For a large corpus, terms stay partitioned by id, ready for vector assembly. Common terms are
    weighted with a broadcast join. Only the remaining terms are shuffled for lookup, and only those
    found in the vocabulary are shuffled back.
    """
    spark = duplicates.groups.sparkSession
    n_rows = ROW_BUDGET_PER_TEXT * duplicates.n_groups
    keys = [column for column in duplicates.groups.columns if column != "content"]
    rare_aliases = {name: f"rare_{name}" for name in vocabulary.facts}
    null_columns = (f"bigint(NULL) AS {alias}" for alias in rare_aliases.values())
    groups = duplicates.groups.filter("content != ''").selectExpr("*", *null_columns)
    common_terms, rare_terms = (
        vocabulary.split() if _is_large(duplicates) else (None, None)
    )
    if rare_terms:
        postings = groups.selectExpr(
            *keys, f"explode(array_distinct({tokens_expr})) AS term"
        )
        unmatched = postings.join(F.broadcast(common_terms), "term", "left_anti")
        joined = rare_terms.find(unmatched, "id", n_input_docs, "inner")
        groups = groups.unionByName(
            joined.withColumnsRenamed({"term": "content"} | rare_aliases)
        )
        tokens_expr = f"if(rare_df IS NULL, {tokens_expr}, array(content))"
    tokens = (
        groups.repartition(task_count(spark, n_rows), "id")
        .selectExpr(
            "* EXCEPT (content)",
            f"size({tokens_expr}) AS length",
            f"{tokens_expr} AS words",
        )
        .selectExpr("* EXCEPT (words)", "explode_outer(words) AS term")
    )
    tf = tokens.groupBy(*keys, "term").agg(
        F.expr("count_if(rare_df IS NULL) AS n"),
        F.expr("count_if(rare_df IS NULL) / max(length) AS tf"),
        *(F.max(alias).alias(alias) for alias in rare_aliases.values()),
        *([F.expr("max(length) AS length")] if "code" in rare_aliases else []),
    )
    if common_terms is None:
        return vocabulary.weigh(tf.drop(*rare_aliases.values()), "id", n_input_docs)
    joined = tf.join(F.broadcast(common_terms), "term", "left")
    merged = joined.withColumns(
        {name: F.coalesce(name, alias) for name, alias in rare_aliases.items()}
    )
    return vocabulary.with_weights(merged.drop(*rare_aliases.values()))


def assemble_vectors(weights: DataFrame, is_private: str = "false") -> DataFrame:
    """Aggregate `weights` (id, copies, term, df, weight) into rows for `Vectors`.

    The number of terms per id must be bounded. If `weights` also has (code, n, length), the result
    includes the encoded columns.
    """
    entry_fields = "df, term, weight"
    length_aggs = []
    encoded_columns = []
    if "code" in weights.columns:
        entry_fields += f", string({encode_entry()}) AS code"
        length_aggs = [F.expr("max(length) AS length")]
        encoded_columns = ["length", "binary(array_join(entries.code, '')) AS codes"]
    aggregated = weights.groupBy("id", "copies").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm"),
        F.expr(f"sort_array(collect_list(struct({entry_fields}))) AS entries"),
        F.expr(f"int(count_if({is_private})) AS n_private"),
        *length_aggs,
    )
    return aggregated.filter("norm > 0").selectExpr(
        "id",
        "copies",
        "norm",
        "entries.term AS terms",
        "transform(entries.weight, weight -> weight / norm) AS units",
        "n_private",
        *encoded_columns,
    )
