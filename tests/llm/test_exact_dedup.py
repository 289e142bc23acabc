from __future__ import annotations

from storyweave.llm import exact_dedup
from storyweave.llm.columns import AliasedTable
from storyweave.llm.exact_dedup import drop_exact_duplicates, mark_copies
from storyweave.llm.sieve import BloomFilter
from tests.llm.samples import create_docs_df, prose
from tests.support import force_large_input_paths, assert_same_rows, rows

SHARED_PREFIX = "h" * 300
# Each input row, followed by its expected keep_id, group_size and whether it is kept.
CASES = [
    (1, "Same Text", 3, 3, False),
    (3, "same text", 3, 3, True),
    (None, "SAME TEXT", 3, 3, False),
    (4, "same test", 4, 1, True),
    (5, "Été", 5, 1, True),
    (6, "été", 6, 1, True),
    (7, None, 8, 2, False),
    (8, "", 8, 2, True),
    (9, f"{SHARED_PREFIX}a", 11, 2, False),
    (10, f"{SHARED_PREFIX}b", 10, 1, True),
    (11, f"{SHARED_PREFIX}A", 11, 2, True),
    (12, "twice", 12, 2, True),
    (12, "twice", 12, 2, False),
    (12, "the same id with another text", 12, 1, True),
    (None, "no id", None, 1, True),
]


def test_marks_and_drops_exact_duplicates(spark):
    docs_df = create_docs_df(spark, [case[:2] for case in CASES])
    assert_same_rows(mark_copies(docs_df), [(case[0], *case[2:]) for case in CASES])
    assert_same_rows(
        drop_exact_duplicates(docs_df), [case[:2] for case in CASES if case[4]]
    )


def test_marks_duplicates_in_skewed_group(spark):
    docs = [(i, "spam" if i % 3 == 0 else f"text {i}") for i in range(600)]
    expected = [
        (i, 597, 200, i == 597) if i % 3 == 0 else (i, i, 1, True) for i in range(600)
    ]
    with force_large_input_paths(spark, 30):
        assert_same_rows(mark_copies(create_docs_df(spark, docs)), expected)


def test_only_duplicate_candidates_are_fully_hashed(spark):
    same_length_docs = [(i, prose(100, i)[:200]) for i in range(100, 300)]
    docs_df = create_docs_df(
        spark, same_length_docs + [case[:2] for case in CASES[8:11]]
    )
    hashed_df = exact_dedup._mark_duplicate_candidates(
        AliasedTable(docs_df), 128
    ).filter("digest IS NOT NULL")
    assert 3 <= hashed_df.count() <= 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    keys_df = spark.range(0, 20_000, 10)
    probe_df = spark.range(20_000)
    matched_keys = {
        key for (key,) in rows(BloomFilter(keys_df, ["id"]).filter(probe_df))
    }
    assert matched_keys >= set(range(0, 20_000, 10)) and len(matched_keys) < 2060
    monkeypatch.setattr("storyweave.llm.sieve.MAX_SLOTS", 1)
    assert BloomFilter(keys_df, ["id"]).filter(probe_df).count() == 20_000


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr("storyweave.llm.sieve.MAX_SLOTS", 1)
    docs = [(i, f"text {i % 300}") for i in range(400)]
    assert_same_rows(drop_exact_duplicates(create_docs_df(spark, docs)), docs[100:])
