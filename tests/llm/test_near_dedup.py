from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storyweave.llm import near_dedup
from storyweave.llm.lsh_forest import ForestConfig, find_candidate_regions
from storyweave.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_copies,
)
from storyweave.llm.shingles import compute_shingle_sets, find_spanning_edges
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_docs_df,
    edited,
    prose,
    words,
)
from tests.support import force_large_input_paths, assert_same_rows, rows


def reference_shingles(text: str | None, n_words: int) -> set[tuple]:
    tokens = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    starts = range(max(len(tokens) - n_words + 1, bool(tokens)))
    return {tuple(tokens[i : i + n_words]) for i in starts}


def reference_components(sets: list[set]) -> list[int]:
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def reference_duplicate_labels(texts: list[str | None], n_words: int) -> list[tuple]:
    sets = [reference_shingles(text, n_words) for text in texts]
    labels = reference_components(sets)
    return [
        (i, len(sets[i]), label, i == label, labels.count(label))
        for i, label in enumerate(labels)
    ]


LINE = words(400, 7)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "Two words",
    "two\n WORDS",
    "Été fini",
    "été fini",
    # 100 four-word shingles, then subsets of 80 (meets the Jaccard threshold) and 63 (below it).
    *(prose(n + 3, 1) for n in (100, 80, 63)),
    # A transitive chain of near duplicates whose first and last texts share no shingles.
    *(" ".join(LINE[start : start + 100]) for start in range(0, 300, 8)),
]


def test_duplicate_groups_match_brute_force(spark):
    result_df = mark_near_copies(
        create_docs_df(spark, enumerate(TEXTS)), NearDedupConfig(n_words=4)
    )
    assert_same_rows(result_df, reference_duplicate_labels(TEXTS, 4))


@pytest.mark.parametrize("thin_above", [0, 1000])
def test_regions_spanning_many_blocks_match_brute_force(spark, monkeypatch, thin_above):
    monkeypatch.setattr("storyweave.llm.near_dedup.MAX_OUTSIDER_BLOCKS", thin_above)
    base_text = prose(120, 1)
    shared_passage = prose(100, 2)
    texts = [edited(base_text, 1 + i % 4, i) for i in range(90)]
    # These texts are pairwise below the similarity threshold, but the first 20 each get a near duplicate.
    distinct_texts = [f"{shared_passage} {prose(25, 100 + i)}" for i in range(40)]
    texts += distinct_texts + [f"{text} more" for text in distinct_texts[:20]]
    random.Random(0).shuffle(texts)
    coarse_config = NearDedupConfig(
        forest=ForestConfig(trees=8, min_depth=1, max_depth=1)
    )
    with force_large_input_paths(spark, 24_000):
        result_df = mark_near_copies(
            create_docs_df(spark, enumerate(texts)), coarse_config
        )
        assert_same_rows(result_df, reference_duplicate_labels(texts, 5))


@pytest.mark.parametrize("n_pages", [600, 1200])
def test_templated_pages_match_near_duplicates_without_all_pairs_comparison(
    spark, monkeypatch, n_pages
):
    template = prose(103, 0)
    pages = [
        f"{template} {prose(12, 1 + i // 2)} {prose(13, 9000 + i)}"
        for i in range(n_pages)
    ]
    original_link = near_dedup._CandidateVerifier._link
    comparison_counts = []

    def link_spy(verifier, tiled_df, capacity):
        tile_counts_df = tiled_df.groupBy("region", "tile").agg(
            F.expr("count_if(probes) * count(*) AS n")
        )
        comparison_counts.append(tile_counts_df.agg(F.sum("n")).first()[0])
        return original_link(verifier, tiled_df, capacity)

    monkeypatch.setattr(near_dedup._CandidateVerifier, "_link", link_spy)
    coarse_config = NearDedupConfig(
        4, forest=ForestConfig(trees=12, min_depth=1, max_depth=1)
    )
    with force_large_input_paths(spark, 60_000):
        result_df = mark_near_copies(
            create_docs_df(spark, enumerate(pages)), coarse_config
        )
        expected = [(i, i - i % 2) for i in range(n_pages)]
        assert_same_rows(result_df.select("doc_id", "component_id"), expected)
    assert len(comparison_counts) == 2 and 0 < comparison_counts[1] < 12 * n_pages


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b = prose(200, 1), prose(200, 2)
    expected = [
        (3, text_a),
        (3, text_b),
        (None, "no id"),
        (8, None),
        (8, None),
        (9, " "),
        (10, "alone"),
    ]
    duplicates = [
        (3, text_a),
        (4, edited(text_a, 1, 1)),
        (None, edited(text_b, 1, 2)),
        (None, "no id"),
    ]
    assert_same_rows(
        drop_near_duplicates(create_docs_df(spark, expected + duplicates)), expected
    )


def test_lsh_depth_adapts_to_region_density(spark):
    def make_label(root, level_1, level_2):
        return [root << 16 | level_1 << 8 | level_2]

    sparse_labels = [make_label(1, 0, 0), make_label(1, 9, 9)]
    dense_labels = [
        make_label(2, 1, 1),
        make_label(2, 1, 2),
        make_label(2, 3, 0),
        *[make_label(2, 4, 4)] * 4,
        make_label(2, 4, 5),
    ]
    labels = [*sparse_labels, *dense_labels, make_label(3, 0, 0)]
    labels_df = create_docs_df(
        spark, enumerate(labels), "tag bigint, labels array<bigint>"
    )
    regions_df = find_candidate_regions(
        labels_df, len(labels), ForestConfig(trees=1, leaf_size=3)
    )
    assert rows(regions_df) == [
        (0, 0),
        (0, 1),
        (2, 2),
        (2, 3),
        (5, 5),
        (5, 6),
        (5, 7),
        (5, 8),
    ]


def test_label_collision_rate_follows_jaccard_similarity():
    forest = ForestConfig()
    rng = np.random.default_rng(0)
    unions = rng.integers(-(2**63), 2**63, size=(300, 1000))
    left = forest.labels(list(unions[:, :900]))
    right = forest.labels(list(unions[:, 100:]))
    assert np.mean(left == right) == pytest.approx(0.8**7, abs=0.02)
    assert np.mean(left >> 16 == right >> 16) == pytest.approx(0.8**5, abs=0.02)
    assert max(forest.miss_chances(0.8)) < 0.001


@settings(deadline=None)
@given(
    st.lists(st.text("aAb \t\n\x0b\x1c "), min_size=2, max_size=5), st.integers(1, 5)
)
def test_hashing_shingles_preserves_intersection_sizes(texts, n_words):
    hashed_sets = [
        set(shingles)
        for shingles in compute_shingle_sets(pa.array(["", *texts])[1:], n_words)
    ]
    reference_sets = [reference_shingles(text, n_words) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    )
    assert actual == expected


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(0, 11), max_size=5), min_size=1, max_size=12))
def test_block_edges_form_spanning_forest(exclusions):
    sets = [set(range(12)) - excluded for excluded in exclusions]
    all_indices = np.arange(len(exclusions))
    arrays = [np.array(sorted(shingles)) for shingles in sets]
    labels = list(all_indices)
    for a, b in find_spanning_edges(arrays, all_indices, all_indices, 80):
        low, high = sorted((labels[a], labels[b]))
        assert low != high
        labels = [low if label == high else label for label in labels]
    assert labels == reference_components(sets)
