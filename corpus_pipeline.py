"""Build a shuffled, tokenized training mixture from raw documents.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <output table>

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages preserve their input columns, regardless of name, except that the last replaces `text` with
`piece_ids` and `n_pieces`. Texts are never truncated, and empty input produces empty output.

The first stage drops null and empty texts, and the second drops duplicate rows. A null source is
treated as a separate source, and deduplication prefers rows with a non-null doc_id. Rows with a
null lang are excluded from language model training. If every lang is null, the first stage warns
and keeps every text that contains a letter; to filter an unlabeled crawl, pass a saved model with
`--language-model`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.llm.exact_dedup import drop_exact_duplicates
from storyweave.llm.language import LanguageModel, filter_language, fit_language_model
from storyweave.llm.mixing import mix_sources
from storyweave.llm.near_dedup import drop_near_duplicates
from storyweave.llm.queries import PIECE_MODEL, read_documents
from storyweave.llm.sentence_pieces import encode_pieces
from storyweave.llm.word_ids import get_tokenizer_path
from storyweave.session import build_session
from storyweave.sources.scratch import scratch_path, scratch_scope
from storyweave.sources.tables import publish, write_table

# Spark config key for the path of a model saved by `LanguageModel.save`.
LANGUAGE_MODEL = "spark.storyweave.languageModel"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by language, using the saved model if set or else one fit on the labels."""
    model_path = spark.conf.get(LANGUAGE_MODEL, None)
    model = (
        LanguageModel.load(spark, model_path)
        if model_path
        else fit_language_model(docs)
    )
    return filter_language(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one document per text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share is proportional to the square root of its size."""
    return mix_sources(docs, annotate=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")
    return encoded.withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized mixture."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="path of the table to publish")
    parser.add_argument(
        "--language-model", default="", help="path of a saved language model"
    )
    args = parser.parse_args()
    spark = build_session(
        "corpus-pipeline", settings={LANGUAGE_MODEL: args.language_model}
    )
    with scratch_scope(spark):
        publish(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
