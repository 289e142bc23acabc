"""Test approximate algorithms against exact results."""

from __future__ import annotations

from itertools import accumulate, islice, product
from string import ascii_lowercase
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from storyweave.operators import estimates
from storyweave.operators.copies import expand_to_document_pairs
from storyweave.operators.corpus import index_corpus
from storyweave.plans import neighbors_sql
from tests import brute_force
from tests.samples import WORDS, story_corpus
from tests.support import at, data_dir, documents, run_duckdb_query, frame, rows


@pytest.fixture(scope="module")
def true_edges():
    edges = run_duckdb_query(neighbors_sql.SIMILARITY_JOIN, data_dir("sf0.01"))
    return {(src, dst): score for src, dst, score in rows(edges)}


def approximate_edges(spark, monkeypatch, texts) -> tuple[set, int]:
    """Run the approximate join and return the matched pairs and the number of passes."""
    join_spy = Mock(wraps=estimates.similar_within)
    monkeypatch.setattr(estimates, "similar_within", join_spy)
    monkeypatch.setattr(estimates, "SAMPLE_EDGES", 400)
    corpus = index_corpus(documents(spark, texts))
    pairs_df = expand_to_document_pairs(
        estimates.approximate_graph(corpus).edges_and_loops(), corpus.copies
    )
    return {(src, dst) for src, dst, _ in rows(pairs_df)}, join_spy.call_count


def test_single_pass_on_rare_terms_has_high_recall_for_typical_posts(
    spark, monkeypatch, true_edges
):
    lines = pq.read_table(
        f"{data_dir('sf0.01')}/corpus_lines.parquet", columns=["doc_id", "text"]
    )
    actual, n_passes = approximate_edges(spark, monkeypatch, dict(rows(lines)))
    assert (
        n_passes == 1
        and actual < true_edges.keys()
        and len(actual) > 0.95 * len(true_edges)
    )


def test_asymmetric_pairs_are_recovered_in_second_pass(spark, monkeypatch):
    # Single-term posts, plus longer posts in which the same term has a low weight.
    words = ("".join(letters) for letters in product(ascii_lowercase, repeat=3))
    texts = []
    for shared_term in islice(words, 40):
        texts += [" ".join([shared_term] * n) for n in range(1, 5)]
        texts += [" ".join([*islice(words, 4), shared_term]) for _ in range(12)]
    texts = dict(enumerate(texts))
    expected = {
        (src, dst) for src, dst, _ in brute_force.edges(brute_force.vectors(texts))
    }
    actual, n_passes = approximate_edges(spark, monkeypatch, texts)
    assert n_passes == 2 and actual == expected


def test_estimates_large_edge_counts_from_sample(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SAMPLE_EDGES", 300)
    texts = story_corpus(900)
    scores = [score for _, _, score in brute_force.edges(brute_force.vectors(texts))]
    counts = estimates.estimate_edge_counts(
        index_corpus(documents(spark, texts)), [0.2, 0.8], relative_error=0.4
    )
    assert counts[0.2] != len(scores)
    assert counts == pytest.approx(
        {eps: sum(score > eps for score in scores) for eps in counts}, rel=0.2
    )


def test_vocabulary_growth(spark):
    # The windows span several partitions of the cumulative union, and the first has no tokens.
    seconds = [0, 600, 200_000, 200_001, 900_000]
    terms = [[], WORDS[:700], WORDS[500:900], WORDS[:3], WORDS[800:]]
    docs = frame(
        spark,
        "instant timestamp, text string",
        [(at(s), " ".join(t)) for s, t in zip(seconds, terms)],
    )
    actual = rows(estimates.vocabulary_growth(docs, "instant", 600))
    window_vocabs = [set(), set(terms[1]), {*terms[2], *terms[3]}, set(terms[4])]
    assert [row[:2] for row in actual] == [
        (at(0), 1),
        (at(600), 1),
        (at(199_800), 2),
        (at(900_000), 1),
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [len(vocab) for vocab in window_vocabs], rel=0.05
    )
    assert [row[3] for row in actual] == pytest.approx(
        [len(vocab) for vocab in accumulate(window_vocabs, set.union)], rel=0.05
    )
