"""Match incoming posts against previously indexed documents using a frozen vocabulary."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.operators.clustering import ClusteringResult
from storyweave.operators.corpus import Corpus, Vectors, index_corpus
from storyweave.operators.graph import ENDPOINT_COLUMNS
from storyweave.operators.posts import clean_posts
from storyweave.operators.similarity import (
    DEFAULT_EPS,
    build_term_index,
    similar_between,
    similar_within,
    drop_unshared_terms,
)
from storyweave.operators.skew import lookup, running_totals
from storyweave.operators.weighting import Vocabulary, document_frequency
from storyweave.session import rows_per_task
from storyweave.sources.files import FileSystem
from storyweave.sources.journal import Step, Table, append, upsert
from storyweave.sources.keyed import near_keys, write_sorted
from storyweave.sources.scratch import materialize, measure
from storyweave.sources.tables import (
    complete_swap,
    empty_table,
    replacing,
    repartition_small_scan,
)
from storyweave.streaming.job import StreamJob

POSTINGS_SCHEMA = "term_key bigint, id bigint, strong boolean"
FREQUENCIES_SCHEMA = "term_key bigint, term string, df bigint"
TERM_KEY = "xxhash64(term) AS term_key"

# Maps a DataFrame of lookup keys to the part of a stored table that contains them.
LookupFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FrozenIndex:
    """Reference `vectors` to match a stream against, and the `vocabulary` that weights both sides.

    A persisted index also has `postings`, valid for thresholds >= DEFAULT_EPS, and `frequencies`
    keyed by term hash. These let a micro-batch read only its own terms and candidate vectors from
    a large index.
    """

    vocabulary: Vocabulary
    vectors: Vectors
    postings: DataFrame | None = None
    frequencies: DataFrame | None = None

    @classmethod
    def of_corpus(cls, corpus: Corpus) -> FrozenIndex:
        return cls(corpus.vocabulary, corpus.vectors)

    @classmethod
    def of_vocabulary(cls, vocabulary: Vocabulary) -> FrozenIndex:
        """Create an index with no vectors, for a stream that is only matched against itself."""
        empty_df = empty_table(vocabulary.terms.sparkSession, Vectors.SCHEMA)
        return cls(vocabulary.for_weighing(), Vectors(empty_df, 0, 0, 0.0, 0))

    @classmethod
    def of_seeds(cls, clustering: ClusteringResult) -> FrozenIndex:
        vectors = clustering.corpus.vectors
        seeds = clustering.assignments.filter("id = cluster_id")
        seed_vectors = replace(
            vectors, frame=vectors.frame.join(seeds, "id", "left_semi")
        )
        return cls(clustering.corpus.vocabulary, seed_vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FrozenIndex:
        frequencies = spark.read.schema(FREQUENCIES_SCHEMA).parquet(
            f"{path}/frequencies"
        )
        return cls(
            Vocabulary.from_counts(frequencies.drop("term_key")),
            Vectors.of_stored(
                spark.read.schema(Vectors.SCHEMA).parquet(f"{path}/vectors")
            ),
            spark.read.schema(POSTINGS_SCHEMA).parquet(f"{path}/postings"),
            frequencies,
        )

    @classmethod
    def load_or_build(
        cls, spark: SparkSession, path: str, build_index: Callable[[], FrozenIndex]
    ) -> FrozenIndex:
        """Load the index at `path`, building it only if it is missing.

        A stream must resume with the same index it started with.
        """
        complete_swap(spark, path)
        if not FileSystem(spark, path).exists(path):
            build_index().save(path)
        return cls.load(spark, path)

    def save(self, path: str) -> None:
        with replacing(self.vectors.frame.sparkSession, path) as staging_path:
            for name, df, key in (
                (
                    "frequencies",
                    self.vocabulary.counts().selectExpr(TERM_KEY, "*"),
                    "term_key",
                ),
                ("vectors", self.vectors.frame, "id"),
                ("postings", build_term_index(self.vectors), "term_key"),
            ):
                write_sorted(df.repartitionByRange(key), key, f"{staging_path}/{name}")

    @cached_property
    def _has_many_terms(self) -> bool:
        stored = self.frequencies
        return stored is not None and stored.count() > rows_per_task(
            stored.sparkSession
        )

    def vocabulary_for(self, docs: DataFrame) -> Vocabulary:
        """Return the vocabulary, pruning a large one to the terms in `docs` to avoid a shuffle."""
        if not self._has_many_terms:
            return self.vocabulary
        doc_terms = materialize(
            document_frequency(docs).selectExpr(TERM_KEY, "term"), "used-terms"
        )
        matched = near_keys(self.frequencies, doc_terms, "term_key").join(
            doc_terms, "term", "left_semi"
        )
        return replace(
            self.vocabulary,
            terms=materialize(matched.select("term", "df"), "vocabulary"),
        )

    def weigh(self, docs: DataFrame) -> Corpus:
        """Vectorize materialized `docs` (doc_id, text, any other columns) with frozen weights."""
        return index_corpus(docs, self.vocabulary_for(docs))

    def matches(self, probes: Vectors, eps: float) -> DataFrame:
        """Return the (probe, indexed vector) pairs with similarity above `eps`."""
        vectors = self.vectors
        is_large = vectors.n_entries > rows_per_task(vectors.frame.sparkSession)
        if is_large and self.postings is not None and eps >= DEFAULT_EPS:
            lookup_postings = partial(near_keys, self.postings, key="term_key")
            lookup_vectors = partial(near_keys, vectors.frame, key="id")
            vectors = find_stored_candidates(
                probes, eps, lookup_postings, lookup_vectors
            )
        return similar_between(probes, vectors, eps)


def find_stored_candidates(
    probes: Vectors, eps: float, lookup_postings: LookupFn, lookup_vectors: LookupFn
) -> Vectors:
    """Return the stored vectors whose similarity to any of `probes` may exceed `eps`."""
    by_term = build_term_index(probes, eps).groupBy("term_key")
    probe_terms = materialize(
        by_term.agg(F.expr("any(strong) AS strong_probe")), "probed-terms"
    )
    matched_postings = (
        lookup_postings(probe_terms)
        .join(probe_terms, "term_key")
        .filter("strong OR strong_probe")
    )
    candidate_ids = materialize(matched_postings.select("id").distinct(), "candidates")
    return Vectors.store(
        lookup_vectors(candidate_ids).join(candidate_ids, "id", "left_semi")
    )


class ClusterRouter(StreamJob):
    """Assigns each cleaned post to its earliest matching seed, as is done for corpus lines."""

    tables = {
        "assignments": Table(
            "post_id bigint, received_at timestamp, n_seeds bigint, cluster_id bigint,"
            " score double",
            append,
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seeds: FrozenIndex,
        eps: float = DEFAULT_EPS,
    ):
        super().__init__(spark, folder)
        self.seeds, self.eps = seeds, eps

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_posts(stream).select("post_id", "received_at", "text")

    def apply(self, batch: DataFrame, step: Step) -> None:
        docs = batch.selectExpr("*", "monotonically_increasing_id() AS doc_id")
        posts = self.seeds.weigh(repartition_small_scan(materialize(docs, "batch")))
        matches = self.seeds.matches(posts.vectors, self.eps)
        assignments = matches.groupBy(F.expr("src AS id")).agg(
            F.expr("count(*) AS n_seeds"),
            F.expr("min(dst) AS cluster_id"),
            F.expr("min_by(score, dst) AS score"),
        )
        step.write(
            "assignments", posts.copies.per_document(assignments).fillna(0, "n_seeds")
        )

    def result(self) -> DataFrame:
        return self.journal.read("assignments")


class FirstMentions(StreamJob):
    """Detects whether each line (doc_id, stored_at, text) is similar to any earlier line.

    Each line is compared with the `corpus` and with preceding stream lines, ordered by `stored_at`
    and `doc_id`. A late-arriving line increments the counts of the matching lines it precedes.
    """

    tables = {
        "lines": Table(
            "doc_id bigint, stored_at timestamp, id bigint", append, key="id"
        ),
        "vectors": Table(Vectors.SCHEMA, append, key="id"),
        "postings": Table(POSTINGS_SCHEMA, append, key="term_key"),
        "verdicts": Table(
            "doc_id bigint, n_corpus bigint, n_earlier bigint, has_weight boolean",
            upsert(
                "doc_id",
                n_corpus="sum(n_corpus)",
                n_earlier="sum(n_earlier)",
                has_weight="any(has_weight)",
            ),
            key="doc_id",
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus: FrozenIndex,
        eps: float = DEFAULT_EPS,
    ):
        super().__init__(spark, folder)
        self.corpus, self.eps = corpus, eps

    def apply(self, batch: DataFrame, step: Step) -> None:
        deduped = materialize(batch.distinct(), "arrived")
        new_docs = deduped.join(
            self.journal.read_near("verdicts", deduped), "doc_id", "left_anti"
        )
        batch_corpus = self.corpus.weigh(materialize(new_docs, "batch"))
        new_lines = step.write("lines", batch_corpus.copies.members()).selectExpr(
            "*", "true AS is_new"
        )
        step.write("vectors", batch_corpus.vectors.frame)
        step.write("postings", build_term_index(batch_corpus.vectors, self.eps))
        edges = materialize(self._stream_edges(batch_corpus.vectors), "edges")
        endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
        stored_lines = self.journal.read_near("lines", endpoints).selectExpr(
            "*", "false"
        )
        earlier_counts = _count_earlier_matches(new_lines.union(stored_lines), edges)
        count_deltas = earlier_counts.selectExpr("doc_id", "0", "n_earlier", "false")
        step.write("verdicts", self._corpus_verdicts(batch_corpus).union(count_deltas))

    def _corpus_verdicts(self, batch_corpus: Corpus) -> DataFrame:
        matches = self.corpus.matches(batch_corpus.vectors, self.eps)
        counts = batch_corpus.vectors.frame.selectExpr("id", "0L AS n").union(
            matches.select("src", "dst_copies")
        )
        lines = batch_corpus.copies.per_document(
            counts.groupBy("id").agg(F.expr("sum(n) AS n"))
        )
        return lines.selectExpr(
            "doc_id",
            "coalesce(n, 0) AS n_corpus",
            "0L AS n_earlier",
            "n IS NOT NULL AS has_weight",
        )

    def _stream_edges(self, new_vectors: Vectors) -> DataFrame:
        """Return the edges and self-loops within the stream that have at least one new endpoint."""
        edges = similar_within(drop_unshared_terms(new_vectors, self.eps), self.eps)
        if self.journal.n_steps:
            lookups = (
                partial(self.journal.read_near, name)
                for name in ("postings", "vectors")
            )
            candidates = find_stored_candidates(new_vectors, self.eps, *lookups)
            edges = edges.union(similar_between(new_vectors, candidates, self.eps))
        self_loops = new_vectors.frame.filter("copies > 1").select(
            "id", "id", "copies", "copies"
        )
        return edges.select(*ENDPOINT_COLUMNS).union(self_loops)

    def result(self) -> DataFrame:
        """Return (doc_id, n_corpus, n_earlier, is_first) for each line."""
        return self.journal.read("verdicts").selectExpr(
            "doc_id",
            "n_corpus",
            "n_earlier",
            "has_weight AND n_corpus + n_earlier = 0 AS is_first",
        )


def _count_earlier_matches(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Return partial counts (doc_id, n_earlier) that sum to each line's earlier matches in `edges`.

    Avoids enumerating line pairs. For each edge, the lines of the smaller duplicate group
    (`visitor`) are merged in time order with those of the larger one (`host`). Running totals then
    give the number of preceding matches for the lines on both sides.
    """
    oriented_edges = edges.selectExpr(
        "if(src_copies < dst_copies, src, dst) AS visitor",
        "if(src_copies < dst_copies, dst, src) AS host",
        "greatest(src_copies, dst_copies) AS copies",
    )
    memberships = oriented_edges.selectExpr(
        "explode(array(visitor, host)) AS id", "host", "copies"
    ).distinct()
    memberships, metrics = measure(
        memberships, "visits", most_copies="coalesce(max(copies), 0)"
    )
    events = lookup(
        lines, memberships, ["id"], spread_by="doc_id", heaviest=metrics["most_copies"]
    )
    count_exprs = {"n_residents": "int(id = host)", "n_visitors": "int(id != host)"}
    totals = running_totals(
        events, ["stored_at", "doc_id"], count_exprs, group=["host"]
    )
    n_earlier_expr = (
        "if(id = host, n_visitors + if(is_new, n_residents - 1, 0), n_residents)"
    )
    return totals.selectExpr("doc_id", f"{n_earlier_expr} AS n_earlier").filter(
        "n_earlier > 0"
    )
