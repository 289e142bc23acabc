"""Compare queries that have no SQL equivalent with Python references on full tables."""

from __future__ import annotations

import math
import os
import re
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from storyweave.llm import language, queries
from storyweave.llm.edit_likeness import compare_edits, pair_with_next
from storyweave.llm.ftrl import Ftrl, fit_temperature
from storyweave.llm.license_passages import plain_words
from storyweave.llm.licenses import SENTENCE_END_PATTERN, align_clause, align_name
from tests.llm.test_licenses import NOTICES
from tests.llm.test_mixing import reference_sample_count
from tests.llm.test_queries import read_documents
from tests.llm.test_simhash import (
    hamming_distance,
    reference_fingerprint,
    to_signed_int64,
)
from tests.support import assert_same_rows, data_dir

SPARK_HASH_SEED = 42


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    if not os.path.isdir(path := data_dir(request.param)):
        pytest.skip(f"{path} is absent")
    return path


def test_source_mixture_matches_reference_sample_counts(spark, folder):
    table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    docs, sizes = table.to_pylist(), Counter()
    for doc in docs:
        sizes[doc["source"]] += len((doc["text"] or "").encode()) + 1
    scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    expected = [
        (*doc.values(), copy)
        for doc in docs
        for copy in range(
            reference_sample_count(**doc, rate=scale / math.sqrt(sizes[doc["source"]]))
        )
    ]
    result_df = queries.source_mixture(spark, folder)
    assert_same_rows(result_df.select(*table.column_names, "copy"), expected)


@cache
def feature_of(gram: str) -> int:
    hashed = multiplier = int(language.HASH_MULTIPLIER)
    for char in gram:
        hashed = (hashed ^ ord(char)) * multiplier % 2**32
    return hashed >> (32 - language.FEATURE_BITS)


def reference_vectors(texts: set[str], train_texts: list[str]) -> dict[str, tuple]:
    tf = {}
    for text in texts:
        padded = f" {text.lower()} "
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        tf[text] = np.unique([*map(feature_of, ngrams)], return_counts=True)
    doc_freq = np.zeros(language.N_FEATURES)
    for text in train_texts:
        doc_freq[tf[text][0]] += 1
    idf = 1 + np.log((1 + len(train_texts)) / (1 + doc_freq))
    tfidf = (
        (text, idx, (1 + np.log(counts)) * idf[idx])
        for text, (idx, counts) in tf.items()
    )
    return {text: (idx, values / np.linalg.norm(values)) for text, idx, values in tfidf}


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def dense_ftrl(
    examples: list[tuple], n_classes: int, params: Ftrl = Ftrl()
) -> np.ndarray:
    z, grad_sq_sum, is_seen = np.zeros((3, language.N_FEATURES, n_classes))
    for (features, _), label in examples:
        is_seen[features, label] = 1

    def compute_weights(idx):
        thresholded = -np.sign(z[idx]) * np.maximum(abs(z[idx]) - params.l1, 0)
        return thresholded / (
            (params.beta + np.sqrt(grad_sq_sum[idx])) / params.alpha + params.l2
        )

    for (idx, values), label in examples * params.epochs:
        errors = softmax(values @ compute_weights(idx)) - np.eye(n_classes)[label]
        gradient = np.outer(values, errors) * is_seen[idx]
        sigma = (
            np.sqrt(grad_sq_sum[idx] + gradient**2) - np.sqrt(grad_sq_sum[idx])
        ) / params.alpha
        z[idx] += gradient - sigma * compute_weights(idx)
        grad_sq_sum[idx] += gradient**2
    return compute_weights(slice(None))


def test_language_predictions_match_dense_reference(spark, folder):
    docs = read_documents(folder)
    held_out = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    texts = {doc["text"] for doc in docs if any(map(str.isalpha, doc["text"]))}
    train = [
        (doc["lang"], doc["text"]) for doc in docs if doc["doc_id"] not in held_out
    ]
    train = [(lang, text) for lang, text in train if lang is not None and text in texts]
    vectors = reference_vectors(texts, [text for _, text in train])
    langs = sorted(dict(train))

    def split_key(example: tuple[str, str]) -> int:
        lang, text = (part.encode() for part in example)
        return to_signed_int64(
            xxh64_intdigest(text, xxh64_intdigest(lang, SPARK_HASH_SEED))
        )

    def shuffle_key(example: tuple[str, str]) -> int:
        return to_signed_int64(
            xxh64_intdigest(struct.pack("<q", split_key(example)), SPARK_HASH_SEED)
        )

    ranked = (
        sorted({pair for pair in train if pair[0] == lang}, key=split_key)
        for lang in langs
    )
    calibration_set = {example for examples in ranked for example in examples[4::5]}
    fit_examples, calibration_examples = (
        [
            (vectors[text], langs.index(lang))
            for lang, text in sorted(split, key=shuffle_key)
        ]
        for split in (set(train) - calibration_set, calibration_set)
    )
    weights = dense_ftrl(fit_examples, len(langs))
    logits = np.array(
        [values @ weights[idx] for (idx, values), _ in calibration_examples]
    )
    temperature = fit_temperature(
        logits, np.array([label for _, label in calibration_examples])
    )
    probs = {
        text: softmax(x @ weights[idx] / temperature)
        for text, (idx, x) in vectors.items()
    }
    predictions = {text: (langs[p.argmax()], p.max()) for text, p in probs.items()}
    expected = [
        (
            doc["doc_id"],
            doc["doc_id"] in held_out,
            *predictions.get(doc["text"], ("und", 0.0)),
        )
        for doc in docs
    ]
    assert_same_rows(
        queries.document_languages(spark, folder), expected, tolerance=1e-4
    )


def test_fingerprints_and_near_duplicates_match_brute_force(spark, folder):
    docs = read_documents(folder)
    hashes = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = []
    for i, (doc, simhash) in enumerate(zip(docs, hashes)):
        other_hashes = reference_fingerprint(doc["text"][:200]), hashes[i - 1]
        similarities = (
            1 - hamming_distance(simhash, other) / 64 for other in other_hashes
        )
        near_ids = [
            row["doc_id"]
            for row, other in zip(docs, hashes)
            if hamming_distance(simhash, other) <= 3
        ]
        expected.append(
            (
                doc["doc_id"],
                f"{simhash % 2**64:016x}",
                *similarities,
                len(near_ids) - 1,
                near_ids[0],
            )
        )
    pairs_df = pair_with_next(queries.read_documents(spark, folder))
    result_df = compare_edits(pairs_df.selectExpr("*", "left(text, 200) AS edited"))
    assert_same_rows(
        result_df.drop("n_chars", "edited_sha256", "edited_fingerprint"), expected
    )


def test_licenses_match_brute_force_alignment(spark, folder):
    notices = [
        (
            notice.license,
            align_name if notice.is_name else align_clause,
            plain_words(notice.wording),
        )
        for notice in NOTICES
    ]

    def find_licenses(words: list[str]) -> set[str]:
        matches = [
            (match, name)
            for name, align, pattern in notices
            if (match := align(pattern, words))
        ]
        if not matches:
            return set()
        best, name = max(matches, key=lambda pair: pair[0].quality)
        return {name} | find_licenses(words[: best.first] + words[best.end :])

    expected = []
    for doc in read_documents(folder):
        sentences = map(plain_words, set(re.split(SENTENCE_END_PATTERN, doc["text"])))
        expected.append(
            (
                doc["doc_id"],
                ",".join(sorted(set().union(*map(find_licenses, sentences)))),
            )
        )
    assert any(names for _, names in expected)
    result_df = queries.document_licenses(spark, folder)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
