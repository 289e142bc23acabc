"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyweave.operators.corpus import Corpus, index_corpus
from storyweave.sources.tables import read_table, repartition_small_scan


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored corpus (doc_id, stored_at, text)."""
    return repartition_small_scan(read_table(spark, data_dir, "corpus_lines"))


def fresh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newly collected lines, dropping duplicates from replayed batches."""
    return read_table(spark, data_dir, "fresh_lines").distinct()


def load_indexed_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return index_corpus(corpus_lines(spark, data_dir))


def labels(spark: SparkSession, data_dir: str, fold: str) -> DataFrame:
    """Read the human-annotated labels (doc_id, category) for one fold."""
    table = read_table(spark, data_dir, "line_labels")
    return (
        table.filter(table.fold == fold)
        .filter("category IS NOT NULL")
        .select("doc_id", "category")
    )
