from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from storyweave.llm.edit_likeness import compare_edits, pair_with_next
from storyweave.llm.simhash import (
    count_near_duplicates,
    fingerprints,
    find_near_pairs,
    build_table_masks,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_docs_df, edited, prose
from tests.support import force_large_input_paths, assert_same_rows, get_query_plan


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(
    text: str | None, max_count: float = 3, max_length: int = 12
) -> int:
    votes = [0] * 64
    for term, n in Counter(re.findall(r"[^ \t-\r]+", (text or "").lower())).items():
        term_hash = xxhash.xxh64_intdigest(term.encode(), seed=42)
        for bit in range(64):
            votes[bit] += (
                min(n, max_count)
                * min(len(term), max_length)
                * (1 if term_hash >> bit & 1 else -1)
            )
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_fingerprints_match_reference(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, prose(500, 1), "ho " * 9 + "hum"]),
        *[(None, "twice")] * 2,
    ]
    result_df = fingerprints(create_docs_df(spark, docs))
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )
    assert_same_rows(
        result_df, [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    )
    tf_weighted_df = fingerprints(
        create_docs_df(spark, docs), max_count=None, max_length=1
    )
    assert_same_rows(
        tf_weighted_df,
        [(doc_id, reference_fingerprint(text, 1e9, 1)) for doc_id, text in docs],
    )


def test_hamming_distance_increases_with_edit_count(spark):
    text = prose(400, 1)
    docs_df = create_docs_df(spark, [(n, edited(text, n, 0)) for n in (0, 2, 100, 400)])
    hashes = dict(fingerprints(docs_df).collect())
    distances = [hamming_distance(hashes[0], hashes[n]) for n in (2, 100, 400)]
    assert distances == sorted(distances) and distances[0] <= 5 and distances[2] >= 20


@pytest.mark.parametrize("n_texts", [0, 1, 40])
def test_edited_and_next_document_similarities_match_reference(spark, n_texts):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", *(prose(30, i) for i in range(40))][
        :n_texts
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        simhash, edited_hash = reference_fingerprint(text), reference_fingerprint(
            f"{text or ''} appendix"
        )
        similarities = (
            1 - hamming_distance(simhash, x) / 64
            for x in (edited_hash, reference_fingerprint(texts[doc_id - 1]))
        )
        expected.append(
            (doc_id, len(text or ""), f"{simhash % 2**64:016x}", *similarities)
        )
    docs_df = create_docs_df(spark, list(enumerate(texts))).selectExpr(
        "*", "0 AS section", "0 AS key"
    )
    with force_large_input_paths(spark, 8):
        result_df = compare_edits(
            pair_with_next(docs_df).selectExpr("*", "text || ' appendix' AS edited")
        )
        columns = "doc_id", "n_chars", "fingerprint", "near_edited", "near_next"
        assert_same_rows(result_df.select(*columns), expected)


@pytest.mark.parametrize(
    "radius, rows_per_task", [(0, 10**6), (3, 10**6), (3, 16), (6, 10**6)]
)
def test_near_duplicate_search_matches_brute_force(spark, radius, rows_per_task):
    rng = random.Random(radius)
    centres = [0, 0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 4)) for _ in range(300))
    hashes = [
        to_signed_int64(rng.choice(centres) ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    ]
    hashes_df = create_docs_df(
        spark, [*enumerate(hashes), (-1, None)], "doc_id bigint, fingerprint bigint"
    )
    pairs = (
        (a, b, hamming_distance(a, b)) for a, b in combinations(sorted(set(hashes)), 2)
    )
    neighbours = [
        [j for j, b in enumerate(hashes) if hamming_distance(a, b) <= radius]
        for a in hashes
    ]
    counts = [(i, hashes[i], len(ids) - 1, ids[0]) for i, ids in enumerate(neighbours)]
    with force_large_input_paths(spark, rows_per_task):
        assert_same_rows(
            find_near_pairs(hashes_df, radius),
            [pair for pair in pairs if pair[2] <= radius],
        )
        assert_same_rows(
            count_near_duplicates(hashes_df, radius), [*counts, (-1, None, None, None)]
        )


@pytest.mark.parametrize(
    "n_fingerprints, n_tables", [(1000, 4), (10**6, 10), (10**9, 20)]
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(n_fingerprints, n_tables):
    masks = build_table_masks(3, n_fingerprints)
    assert len(masks) == n_tables
    for bits in combinations(range(64), 3):
        assert not all(mask & sum(1 << bit for bit in bits) for mask in masks)
