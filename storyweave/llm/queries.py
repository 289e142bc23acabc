"""Named queries that apply the training-data operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.llm.chat import format_turns, extract_masked_texts, parse_turns
from storyweave.llm.exact_dedup import mark_copies
from storyweave.llm.frames import frames_sha256
from storyweave.llm.infilling import (
    fill_in_middle,
    frame_documents,
    restore_original_text,
)
from storyweave.llm.language import fit_language_model, predict_language
from storyweave.llm.lexical_search import search_documents
from storyweave.llm.licenses import scan_licenses
from storyweave.llm.mixing import mix_sources
from storyweave.llm.near_dedup import NearDedupConfig, mark_near_copies
from storyweave.llm.quality import calibrate_cutoffs, evaluate_quality
from storyweave.llm.sentence_pieces import encode_pieces
from storyweave.llm.sharding import assign_shards
from storyweave.llm.text_counts import count_signals
from storyweave.llm.token_records import read_token_records, write_token_records
from storyweave.llm.word_ids import get_tokenizer_path
from storyweave.sources.scratch import materialize, output_folder
from storyweave.sources.tables import repartition_small_scan

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
N_SHARDS = 24
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 5 <=> 0"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    docs = read_documents(spark, data_dir).withColumn("held_out", F.expr(IS_HELD_OUT))
    model = fit_language_model(docs.filter("NOT held_out"))
    return predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text digest and the id retained from its exact-duplicate group."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    marked = mark_copies(docs, with_digests=True)
    return marked.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def token_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token records, then read back each record's offset, length and CRC."""
    path = f"{output_folder(spark, output)}/tokens"
    docs = read_documents(spark, data_dir)
    write_token_records(docs, path, get_tokenizer_path(WORD_TOKENIZER), END_ID)
    return read_token_records(spark, path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 byte-balanced shards. This layout does not support adding a shard."""
    checksum = "crc32(coalesce(text, '')) AS text_crc32"
    docs = read_documents(spark, data_dir).selectExpr("doc_id", "text", checksum)
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return mark_near_copies(read_documents(spark, data_dir), NearDedupConfig(n_words=4))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_documents(spark, data_dir)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), verify=True).selectExpr(
        "doc_id", "piece_ids", "bigint(size(piece_ids)) AS n_pieces", "round_trip"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses and the supporting matches as JSON."""
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "array_join(licenses, ',') AS licenses",
        "size(matches) AS n_matches",
        "to_json(matches) AS matches",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and loss spans, as parsed back from its formatted text."""
    text = F.col("text")
    parsed = format_turns(turns).select(
        "conv_id",
        parse_turns(text).alias("turns"),
        F.array_join(extract_masked_texts(text, F.col("loss_spans")), "").alias(
            "masked"
        ),
        F.length(text).cast("long").alias("formatted_chars"),
    )
    transcript = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript}, 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search_documents(read_documents(spark, data_dir), items)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts and quality results, with cutoffs fit per language on `labels`."""
    docs = read_documents(spark, data_dir).select("doc_id", "lang", "text")
    counts = materialize(count_signals(docs).drop("text"), "counts")
    cutoffs = calibrate_cutoffs(
        counts, spark.read.parquet(f"{data_dir}/labels.parquet")
    )
    return evaluate_quality(counts, cutoffs).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, with output and restored-text digests."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle(materialize(frame_documents(docs), "framed")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("output").alias("output_sha256"),
        frames_sha256(restore_original_text("output", "form")).alias("restored_sha256"),
    )
