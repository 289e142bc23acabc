"""Tests for mapping documents to their duplicate groups. All texts are synthetic."""

from __future__ import annotations

import random

from storyweave.operators.copies import DuplicateGroups
from tests.support import (
    force_large_input_paths,
    documents,
    rows,
    measure_shuffle_bytes,
)


def test_duplicate_group_lookup_does_not_shuffle_text(spark):
    groups = [n // 2 if n < 60 else 99 for n in range(100)] + [100]
    texts = {
        n: random.Random(group).randbytes(2000).hex() for n, group in enumerate(groups)
    }
    duplicate_groups = DuplicateGroups.fold(documents(spark, texts), "text")
    actual = []
    with force_large_input_paths(spark, 25):
        members = duplicate_groups.members().select("doc_id", "id")
        assert measure_shuffle_bytes(
            spark, lambda: actual.extend(rows(members))
        ) < 200 * len(texts)
    assert sorted(actual) == [
        (n, groups.index(group)) for n, group in enumerate(groups)
    ]
