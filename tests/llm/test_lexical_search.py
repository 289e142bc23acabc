"""Test ranked search against brute-force scoring of all pairs. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from storyweave.llm import lexical_search
from storyweave.llm.dual_tree import TreeLevel, TopKSearch, VectorTree
from storyweave.llm.lexical_search import Bm25, search_documents
from tests.llm.samples import EDGE_CASE_TEXTS, ascii_lower, create_docs_df, words
from tests.support import force_large_input_paths, assert_same_rows, frame

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall("[a-z0-9\x80-\U0010ffff]+", ascii_lower(text)))


def brute_force_search(
    docs: list[tuple], items: list[tuple], k: int, k1: int = 8, b: int = 90
) -> list:
    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in docs if count_terms(text)
    ]
    n_docs = len(doc_terms)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def compute_bm25(term_freqs: Counter, query_terms: Counter) -> int:
        length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms.keys() & term_freqs.keys()
        )

    results = []
    for item_id, text in items:
        hits = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := compute_bm25(term_freqs, count_terms(text)))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1)]
    return results


def build_tree(matrix: np.ndarray) -> VectorTree:
    nodes, terms = np.nonzero(matrix)
    return VectorTree(
        TreeLevel(nodes, terms, matrix[nodes, terms], len(matrix)),
        np.ones(matrix.shape[1]),
    )


def run_and_verify_search(
    items: np.ndarray, docs: np.ndarray, k: int, n_batches: int
) -> TopKSearch:
    """Search `docs` in shuffled batches, assert the hits are the exact top k, and return the search."""
    search = TopKSearch(build_tree(items), items.shape[1], k, np.zeros(len(items), int))
    for ids in np.array_split(
        np.random.default_rng(0).permutation(len(docs)), n_batches
    ):
        search.visit(build_tree(docs[ids]), np.ma.array(ids))
    expected = [
        (item, doc, scores[doc])
        for item, scores in enumerate(items @ docs.T)
        for doc in np.argsort(-scores, kind="stable")[:k]
        if scores[doc]
    ]
    assert sorted(zip(*search.hits())) == sorted(expected)
    return search


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 40), st.integers(3, 300), st.integers(1, 12), st.integers(0, 2**32)
)
def test_finds_top_k_with_many_ties_for_any_tree_shape(n_items, n_docs, k, seed):
    rng = np.random.default_rng(seed)
    items, docs = (rng.choice(3, (n, 9), p=[0.7, 0.2, 0.1]) for n in (n_items, n_docs))
    for matrix in (items, docs):
        matrix[np.arange(len(matrix)), rng.integers(9, size=len(matrix))] = 1
    run_and_verify_search(items, docs, k, n_batches=3)


def test_prunes_most_pairs_when_texts_cluster_by_topic():
    rng = np.random.default_rng(1)

    def make_topic_vectors(n: int) -> np.ndarray:
        topic_mask = np.arange(400) // 40 == rng.integers(10, size=(n, 1))
        return rng.integers(1, 50, (n, 400)) * (
            topic_mask & (rng.random((n, 400)) < 0.4)
        )

    assert (
        run_and_verify_search(
            make_topic_vectors(100), make_topic_vectors(8000), 5, 8
        ).n_scored
        < 0.15 * 100 * 8000
    )


def corpus() -> tuple[list[tuple], list[tuple]]:
    rng, vocabulary = random.Random(0), words(120, 0)
    weights = [1 / rank for rank in range(1, 121)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))
        for _ in range(400)
    ]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "snake_case Ünï-ÜNÏ x2"], -20),
        *((doc_id, "tied copies") for doc_id in (None, *range(1200, 1000, -1), 1001)),
        (None, "nameless"),
        (2**63 - 1, "filler " * 300_000 + "needle"),
    ]
    queries = [
        *texts[:6],
        *EDGE_CASE_TEXTS,
        "TIED tied",
        "needle",
        "nameless",
        "unheard",
        "case ÜNÏ",
    ]
    return docs, [*enumerate(queries), (0, texts[0]), (None, "copies")]


def test_handles_edge_case_rows_ties_and_long_texts(spark):
    docs, items = corpus()
    items_df = frame(spark, ITEMS_SCHEMA, items).selectExpr(
        "*", "1 AS terms", "2 AS row", "3 AS doc_id"
    )
    assert_same_rows(
        search_documents(create_docs_df(spark, docs), items_df),
        brute_force_search(docs, items, 10),
    )


def test_handles_multiple_item_blocks_and_custom_bm25_parameters(spark):
    docs, items = corpus()
    with force_large_input_paths(spark, 64 * 60):
        result_df = search_documents(
            create_docs_df(spark, docs),
            frame(spark, ITEMS_SCHEMA, items),
            2,
            Bm25(12, 75),
        )
        assert len({file.rsplit("/", 1)[0] for file in result_df.inputFiles()}) > 1
        assert_same_rows(result_df, brute_force_search(docs, items, 2, k1=12, b=75))


def test_item_blocks_share_corpus_scans(spark, monkeypatch):
    # Each item fills a block. One has no matches, and most documents match only one block.
    queries = ["red green", "green blue", "never said", "blue black", "white red"]
    docs = [
        *enumerate(
            ["red", "green green", "blue sky", "black", "white red", "grey", None] * 3
        )
    ]
    count_spy = Mock(wraps=lexical_search._count)
    monkeypatch.setattr(lexical_search, "_count", count_spy)
    monkeypatch.setattr(lexical_search, "BLOCKS_PER_PASS", 4)
    with force_large_input_paths(spark, 2 * lexical_search.BLOCKS_PER_TASK):
        result_df = search_documents(
            create_docs_df(spark, docs),
            frame(spark, ITEMS_SCHEMA, enumerate(queries)),
            4,
        )
        assert_same_rows(result_df, brute_force_search(docs, [*enumerate(queries)], 4))
    assert [len(call.args[1]) for call in count_spy.call_args_list] == [4, 1]


def test_empty_items_return_no_rows(spark):
    result_df = search_documents(
        create_docs_df(spark, [(1, "some text")]), frame(spark, ITEMS_SCHEMA, [])
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )
