"""Tests for the compact vector encoding used to shuffle large corpora. All texts are synthetic."""

from __future__ import annotations

import pytest

from storyweave.operators import codes, similarity
from storyweave.operators.copies import expand_to_document_pairs
from storyweave.operators.corpus import index_corpus
from storyweave.operators.echoes import find_coordinated_authors
from storyweave.operators.graph import build_similarity_graph
from tests import brute_force
from tests.samples import WORDS, story_corpus
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    rows,
    spy,
)


@pytest.fixture(scope="module")
def texts():
    long_text = " ".join(WORDS[:1100])
    edge_cases = {
        -1: "echo " * 200 + "once",
        -2: "echo echo twice",
        -3: long_text,
        -4: f"{long_text} echo",
    }
    return story_corpus(80) | edge_cases | {-5: "only copies", -6: "only copies"}


def test_varint_round_trip(spark):
    numbers = [0, 1, 127, 128, 2047, 2048, 16_384, 2**35 + 5, 2**56 - 1]
    table = (
        frame(spark, "n long", [(n,) for n in numbers])
        .selectExpr(codes.encode_varint("n"))
        .toArrow()
    )
    row_indices, values = codes._decode_varints(table.column(0))
    assert (row_indices.tolist(), values.tolist()) == (
        list(range(len(numbers))),
        numbers,
    )


def test_large_corpus_join_uses_only_encoded_vectors(spark, monkeypatch, texts):
    tiling_spy = spy(monkeypatch, similarity, "tile_hot_keys")
    with force_large_input_paths(spark, 1000):
        corpus = index_corpus(documents(spark, texts))
    actual = expand_to_document_pairs(
        build_similarity_graph(corpus).edges_and_loops(), corpus.copies
    )
    assert_same_rows(actual, brute_force.edges(brute_force.vectors(texts)))
    postings = tiling_spy.call_args.args[0]
    assert not {"terms", "units"}.intersection(postings.columns)
    assert postings.selectExpr("sum(length(codes)) / sum(n_terms)").first()[0] < 3


def test_encoding_does_not_change_coordinated_authors(spark, texts):
    timestamp_expr = "timestamp_seconds(doc_id % 50 * 90) AS created_at"
    docs = documents(spark, texts).selectExpr(
        "*", "pmod(doc_id, 5) AS user_id", timestamp_expr
    )
    with force_large_input_paths(spark, 1000):
        corpus = index_corpus(docs)
    expected = rows(find_coordinated_authors(index_corpus(docs)))
    assert corpus.coded and expected
    assert_same_rows(find_coordinated_authors(corpus), expected)
