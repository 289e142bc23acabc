"""End-to-end tests of the named queries and the pipeline on full tables."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from storyweave.llm import queries, queries_sql
from storyweave.llm.word_ids import get_tokenizer_path
from tests.llm.samples import FULL_DOCS_SCHEMA, edited, prose
from tests.support import arrow_table, assert_same_rows, data_dir, run_duckdb_query

SCALE = "sf0.01"


@pytest.fixture(scope="module", params=[SCALE, "odd"])
def folder(request):
    if not os.path.isdir(path := data_dir(request.param)):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def documents():
    return read_documents(data_dir(SCALE))


def read_documents(folder: str) -> list[dict]:
    docs = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return [doc | {"text": doc["text"] or ""} for doc in docs]


SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.near_copies: queries_sql.NEAR_COPIES,
    queries.document_shards: queries_sql.DOCUMENT_SHARDS,
    queries.benchmark_matches: queries_sql.BENCHMARK_MATCHES,
    queries.document_quality: queries_sql.DOCUMENT_COUNTS,
    queries.infilling_examples: queries_sql.INFILLING_EXAMPLES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, folder):
    expected = run_duckdb_query(SQL_BY_QUERY[query], folder)
    assert_same_rows(query(spark, folder).select(*expected.column_names), expected)


def test_conversation_digests_match_reference_sql(spark, folder):
    result_df = queries.conversation_digests(
        spark.read.parquet(f"{folder}/conversations.parquet")
    )
    assert_same_rows(
        result_df, run_duckdb_query(queries_sql.CONVERSATION_DIGESTS, folder)
    )


def test_quality_rules_reject_bad_documents_and_keep_good_ones(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    quality_df = queries.document_quality(spark, data_dir("sf0.1")).filter(
        "NOT base_failed"
    )
    outcomes_df = quality_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(NOT kept) AS rejected"
    )
    rejection_rates = dict(outcomes_df.groupBy("quality").avg("rejected").collect())
    assert rejection_rates[0] > 0.95 and rejection_rates[1] < 0.02


def test_language_predictions_are_accurate_and_calibrated_on_holdout(spark, documents):
    predictions_df = queries.document_languages(spark, data_dir(SCALE))
    predictions = {row.doc_id: row for row in predictions_df.collect()}
    held_out = [
        doc for doc in documents if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        i for i, row in predictions.items() if row.held_out
    }
    accuracy = np.mean(
        [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    )
    confidence = np.mean([predictions[doc["doc_id"]].score for doc in held_out])
    assert accuracy > 0.95 and abs(accuracy - confidence) < 0.03


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (i, prose(9, i), "leak" if zlib.crc32(str(i).encode()) % 5 == 0 else "en", None)
        for i in range(40)
    ]
    pq.write_table(arrow_table(FULL_DOCS_SCHEMA, docs), tmp_path / "documents.parquet")
    predictions_df = queries.document_languages(spark, str(tmp_path))
    assert {row.lang_pred for row in predictions_df.collect()} == {"en"}


def test_token_records_match_reference_tokenizer(spark, folder):
    documents = read_documents(folder)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in documents], add_special_tokens=False
    )
    sequences = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(
            documents, accumulate(map(len, sequences), initial=0), sequences
        )
    ]
    assert_same_rows(queries.token_records(spark, folder), expected)


def test_document_pieces_match_sentencepiece(spark, folder):
    documents = read_documents(folder)
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    sequences = processor.encode([doc["text"] for doc in documents])
    expected = [
        (doc["doc_id"], ids, len(ids), True) for doc, ids in zip(documents, sequences)
    ]
    assert_same_rows(queries.document_pieces(spark, folder), expected)


def test_detects_licenses_mentioned_in_text(spark, folder):
    documents = read_documents(folder)
    phrases = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "under the apache license, version 2.0",
        "CC-BY-NC-4.0": "under cc by-nc 4.0",
        "GPL-3.0": "under the gnu general public license, version 3",
        "MIT": "under the mit license",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(name for name in phrases if phrases[name] in doc["text"].lower()),
        )
        for doc in documents
    ]
    assert any(names for _, names in expected)
    result_df = queries.document_licenses(spark, folder)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_source_mixture_approximates_corpus_size(spark, documents):
    mixture_df = queries.source_mixture(spark, data_dir(SCALE))
    assert mixture_df.count() == pytest.approx(len(documents), rel=0.15)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean = [
        (i, prose(100, i), "en", "books" if i % 10 == 0 else "web")
        for i in range(100, 400)
    ]
    no_letters = [(i, f"{i} + {i}", "en", "books") for i in range(20)]
    duplicates = [
        (20 + i, doc[1].upper(), "en", "books") for i, doc in enumerate(clean[:20])
    ]
    near_duplicates = [
        (500 + i, edited(doc[1], 1, i), "en", "books")
        for i, doc in enumerate(clean[:20])
    ]
    table = arrow_table(
        FULL_DOCS_SCHEMA, clean + no_letters + duplicates + near_duplicates
    )
    pq.write_table(table, tmp_path / "documents.parquet")

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    texts = {doc_id: text for doc_id, text, *_ in clean}
    assert all(processor.decode(row.piece_ids) == texts[row.doc_id] for row in actual)
    assert len(actual) == pytest.approx(300, abs=60)
    assert np.mean([row.source == "books" for row in actual]) == pytest.approx(
        0.25, abs=0.08
    )
