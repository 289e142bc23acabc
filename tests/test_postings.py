"""Tests for the postings the similarity join shuffles to its tasks. All texts are synthetic."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

from storyweave.operators import similarity
from storyweave.operators.corpus import index_corpus
from storyweave.operators.skew import tile_hot_keys
from tests import brute_force
from tests.samples import make_texts_with_unique_words
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    rows,
    spy,
)


def test_large_join_prunes_strong_terms_missing_from_other_side(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BROADCAST_TERMS", 0)
    tiling_spy = spy(monkeypatch, similarity, "tile_hot_keys")
    old_texts = make_texts_with_unique_words(30, "x")
    new_texts = make_texts_with_unique_words(40, "y")
    corpus = index_corpus(documents(spark, old_texts))
    new_corpus = index_corpus(documents(spark, new_texts), corpus.vocabulary)
    with force_large_input_paths(spark, 2000):
        edges = similarity.similar_between(new_corpus.vectors, corpus.vectors)
    expected = brute_force.matches(
        brute_force.vectors(new_texts, old_texts), brute_force.vectors(old_texts)
    )
    assert len(expected) == 60
    assert_same_rows(edges.select("src", "dst", "score"), expected)
    posting_stats = tiling_spy.call_args.args[0].selectExpr(
        "count(*)", "sum(size(units))"
    )
    # Shared terms give 90 postings. Ten unmatched texts keep three weak terms and their suffixes.
    assert rows(posting_stats) == [(90 + 10 * 3, 90 + 10 * (3 + 2 + 1))]


def test_larger_side_rows_use_one_lane_across_unbalanced_keys(spark):
    key_id_pairs = product(range(4), range(99))
    input_rows = [
        (key, n, (n < 2) == (key < 2), (n < 2) != (key < 2)) for key, n in key_id_pairs
    ]
    df = frame(spark, "key int, id long, is_left boolean, is_right boolean", input_rows)
    with force_large_input_paths(spark, 25):
        tiled = rows(tile_hot_keys(df, ["key"], heaviest=99, n_lanes=3))
    lanes = defaultdict(set)
    tiles = defaultdict(lambda: ([], []))
    for key, n, is_left, _, tile, lane in tiled:
        lanes[n].add(lane)
        tiles[key, tile, lane][is_left].append(n)
    assert [len(lanes[n]) for n in range(99)] == [3] * 2 + [1] * 97
    pairs = [
        (key, *sorted(pair))
        for (key, *_), sides in tiles.items()
        for pair in product(*sides)
    ]
    assert sorted(pairs) == list(product(range(4), range(2), range(2, 99)))
