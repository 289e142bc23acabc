"""Tests for finding hashtags with similar co-occurring words. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from storyweave.operators.hashtags import related_hashtags
from tests import brute_force
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    documents,
    frame,
    rows,
)


@pytest.mark.parametrize("rows_per_task", [10**6, 4])
def test_handles_null_texts_duplicate_ids_and_empty_contexts(spark, rows_per_task):
    lines = [
        (1, "#rain #storm wet cold"),
        (1, "#rain #storm wet cold"),
        (None, "#Storm #storm wet wind"),
        (2, "#sun warm cold"),
        (3, "#alone"),
        (4, None),
        (5, ""),
        (6, "# no tag"),
    ]
    context_by_hashtag = {
        "#rain": "wet cold wet cold",
        "#storm": "wet cold wet cold wet wind",
        "#sun": "warm cold",
        "#alone": "",
    }
    (edge,) = brute_force.edges(brute_force.vectors(context_by_hashtag))
    docs = frame(spark, "doc_id bigint, text string", lines)
    with force_large_input_paths(spark, rows_per_task):
        assert_same_rows(related_hashtags(docs), [(*edge, 2)])


def test_empty_input_returns_no_pairs(spark):
    assert rows(related_hashtags(documents(spark, {}))) == []
