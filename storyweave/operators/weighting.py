"""TF-IDF in long format, with one row per document and term.

    tf = n / document token count      idf = log10(N / df)      weight = tf * idf

`docs` is any DataFrame with a unique `doc_id` and a `text` column. N counts all documents,
including blanks and duplicates. No smoothing, normalisation or term filtering is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.functions import text, vectors
from storyweave.operators.skew import lookup, top_per_group
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, measure
from storyweave.sources.tables import publish_together

# The task memory used by one broadcast term, as an equivalent number of narrow rows.
ROW_BUDGET_PER_TERM = 16


def idf(n_docs: int | str, df: str = "df") -> str:
    """Return a SQL expression for the inverse document frequency; 0 for an empty corpus."""
    return f"log10(greatest({n_docs}, 1) / {df})"


@dataclass(frozen=True)
class Vocabulary:
    """The `terms` (term, df) of a corpus of `n_docs` documents."""

    terms: DataFrame
    n_docs: int

    @classmethod
    def fit(cls, docs: DataFrame) -> Vocabulary:
        return cls(document_frequency(docs), docs.count())

    @classmethod
    def from_counts(cls, counts: DataFrame) -> Vocabulary:
        """Build a vocabulary from (term, df) counts of `text.terms_with_sentinel`."""
        n_docs = (
            counts.filter("term = ''").selectExpr("coalesce(sum(df), 0)").first()[0]
        )
        return cls(counts.filter("term != ''"), n_docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        terms = spark.read.schema("term string, df bigint").parquet(f"{path}/terms")
        return cls(
            terms,
            spark.read.schema("n_docs bigint").parquet(f"{path}/size").first().n_docs,
        )

    def save(self, path: str) -> None:
        """Overwrite the vocabulary at `path`, writing the tables `terms` (with idf) and `size` (N)."""
        size = self.terms.sparkSession.sql(f"SELECT {self.n_docs}L AS n_docs")
        publish_together({"terms": self.with_idf(), "size": size}, path)

    def counts(self) -> DataFrame:
        """Return (term, df) in the format of `from_counts`, with N under the empty sentinel term."""
        sentinel = self.terms.sparkSession.sql(f"SELECT '', {self.n_docs}L")
        return self.terms.select("term", "df").union(sentinel)

    def for_weighing(self) -> Vocabulary:
        """Return a materialized copy without the many terms with df 1. Weights are unaffected."""
        return Vocabulary(
            materialize(self.terms.filter("df > 1"), "vocabulary"), self.n_docs
        )

    @property
    def facts(self) -> list[str]:
        """The lookup columns used for weighting: `df` and, if present, `code`."""
        return [name for name in ("df", "code") if name in self.terms.columns]

    def with_idf(self) -> DataFrame:
        return self.terms.selectExpr("*", f"{idf(self.n_docs)} AS idf")

    def split(self) -> tuple[DataFrame, Vocabulary | None]:
        """Return the most frequent terms that fit the broadcast budget, and the remainder or None."""
        terms = self.terms.select("term", *self.facts)
        budget = rows_per_task(terms.sparkSession) // ROW_BUDGET_PER_TERM
        histogram = terms.groupBy(F.expr("length(bin(df))")).count().collect()
        for n_bits, n_terms in sorted(histogram, reverse=True):
            budget -= n_terms
            if budget < 0:
                is_common = F.col("df") >= 1 << n_bits
                return terms.filter(is_common), Vocabulary(
                    terms.filter(~is_common), self.n_docs
                )
        return terms, None

    def weigh(
        self, tf: DataFrame, key: str = "doc_id", n_weighed: int = 0
    ) -> DataFrame:
        """Add known, df, idf and weight to `tf` (`key`, term, tf). Unknown terms default to df 1.

        Set `n_weighed` to the number of documents in `tf` if they are not the fitted corpus.
        """
        return self.with_weights(self.find(tf, key, n_weighed))

    def find(
        self, postings: DataFrame, key: str, n_weighed: int, how: str = "left"
    ) -> DataFrame:
        """Join `postings` (`key`, term) with the vocabulary to add `df`."""
        return lookup(
            postings,
            self.terms,
            ["term"],
            how,
            spread_by=key,
            heaviest=n_weighed or self.n_docs,
            counted=postings if n_weighed else self.terms,
            load="1" if n_weighed else "df",
        )

    def with_weights(self, postings: DataFrame) -> DataFrame:
        """Like `weigh`, but for rows that already have a `df` column (null for unknown terms)."""
        idf_expr = idf(self.n_docs, "coalesce(df, 1)")
        return postings.selectExpr(
            "* EXCEPT (df)",
            "df IS NOT NULL AS known",
            "coalesce(df, 1) AS df",
            f"{idf_expr} AS idf",
            f"tf * {idf_expr} AS weight",
        )


def drop_url_chunks(docs: DataFrame) -> DataFrame:
    """Add `kept_text`, the text with URLs removed."""
    return docs.selectExpr("*", f"{text.remove_urls('text')} AS kept_text")


def tokenize(docs: DataFrame, min_length: int = text.MIN_TOKEN_LENGTH) -> DataFrame:
    """Add a `tokens` array, which is empty if the text is null or has no tokens."""
    return docs.selectExpr("*", f"{text.tokens('text', min_length)} AS tokens")


def corpus_count(docs: DataFrame) -> DataFrame:
    """Return a single row with the document count, `n_docs`."""
    return docs.agg(F.expr("count(*) AS n_docs"))


def corpus_summary(docs: DataFrame) -> DataFrame:
    """Return a single row of document, token and term counts, computed in one pass over `docs`."""
    counts = text.term_counts("sort_array(tokens)")
    entries = tokenize(docs).selectExpr(
        "coalesce(text, '') = '' AS is_empty",
        "size(tokens) AS length",
        f"posexplode_outer({counts}) AS (place, entry)",
    )
    # Count each document once: under its first term, or under the null term if it has none.
    by_term = entries.groupBy("entry.term").agg(
        F.expr("count(*) AS df"),
        F.expr("count_if(coalesce(place, 0) = 0) AS n_docs"),
        F.expr("count_if(is_empty) AS n_empty"),
        F.expr("sum(entry.n) AS n_tokens"),
        F.expr("max(length) AS max_tokens"),
    )
    return by_term.selectExpr(
        "coalesce(sum(n_docs), 0) AS n_docs",
        "coalesce(sum(n_empty), 0) AS n_empty",
        "coalesce(sum(df) FILTER (WHERE term IS NULL), 0) AS n_tokenless",
        "coalesce(sum(n_tokens), 0) AS n_tokens",
        "count(term) AS n_terms",
        "count(term) FILTER (WHERE df = 1) AS n_single_terms",
        "coalesce(max(max_tokens), 0L) AS max_tokens",
    )


def term_frequency(docs: DataFrame) -> DataFrame:
    """Return (doc_id, term, n, tf), computed within each row."""
    counts = text.term_counts(f"sort_array({text.tokens('text')})")
    return docs.selectExpr("doc_id", f"inline({counts})")


def document_frequency(docs: DataFrame) -> DataFrame:
    """Return (term, df), the number of documents that contain each term."""
    terms = docs.selectExpr(f"explode({text.terms('text')}) AS term")
    return terms.groupBy("term").agg(F.expr("count(*) AS df"))


def inverse_document_frequency(docs: DataFrame) -> DataFrame:
    """Return (term, df, idf) for each term in `docs`."""
    return Vocabulary(document_frequency(docs), docs.count()).with_idf()


def tfidf_weights(docs: DataFrame) -> DataFrame:
    """Return (doc_id, term, n, tf, df, idf, weight), using a vocabulary fitted on `docs`."""
    return Vocabulary.fit(docs).for_weighing().weigh(term_frequency(docs)).drop("known")


def pooled_weights(tokenized: DataFrame, key: str) -> DataFrame:
    """Compute TF-IDF, treating all rows (`key`, tokens) with the same key as a single document.

    One key may cover much of the corpus, so its tokens are aggregated per term, never collected.
    """
    tokens = tokenized.selectExpr(key, "explode_outer(tokens) AS term")
    counts = materialize(
        tokens.groupBy(key, "term").agg(F.expr("count(term) AS n")), "pools"
    )
    lengths, metrics = measure(
        counts.groupBy(key).agg(
            F.expr("sum(n) AS length"), F.expr("count(*) AS n_terms")
        ),
        "pool-lengths",
        n_pools="count(*)",
        largest="coalesce(max(n_terms), 0)",
    )
    counts = counts.filter("term IS NOT NULL")
    terms = counts.groupBy("term").agg(F.expr("count(*) AS df"))
    with_lengths = lookup(
        counts, lengths, [key], spread_by="term", heaviest=metrics["largest"]
    )
    vocabulary = Vocabulary(terms, metrics["n_pools"]).for_weighing()
    return vocabulary.weigh(
        with_lengths.selectExpr(key, "term", "n", "n / length AS tf"), key
    ).drop("known")


def document_vectors(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `vector`, a term-to-weight map sorted by term; empty for documents without tokens."""
    vector_expr = (
        "map_from_entries(sort_array(collect_list(struct(term, weight)))) AS vector"
    )
    joined = docs.join(
        weights.groupBy("doc_id").agg(F.expr(vector_expr)), "doc_id", "left"
    )
    return joined.selectExpr(*docs.columns, "coalesce(vector, map()) AS vector")


def vector_norms(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return (doc_id, norm), the L2 norm of each document vector; 0 if it has no tokens."""
    entries = weights.select("doc_id", "weight").union(docs.selectExpr("doc_id", "0D"))
    return entries.groupBy("doc_id").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))


def top_terms(
    weights: DataFrame, key: str, k: int, weight_col: str = "weight"
) -> DataFrame:
    """Return the top `k` terms with positive weight for each `key`, with their `rank`."""
    order = f"{vectors.round_for_ranking(weight_col)} DESC, term"
    return top_per_group(weights.filter(f"{weight_col} > 0"), key, order, k)
