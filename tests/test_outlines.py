"""Tests for the bound that prunes candidate pairs before scoring. All terms are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storyweave.operators import scoring
from tests.support import spy


def test_prunes_most_pairs_sharing_one_low_weight_term(monkeypatch):
    n = 200
    scoring_spy = spy(monkeypatch, scoring, "pairs_above")
    flags = dict.fromkeys(("is_left", "is_right", "two_way"), [True] * n)
    vectors = {
        "id": range(n),
        "copies": [1] * n,
        "place": [0] * n,
        "terms": [
            scoring.SEPARATOR.join([b"light", b"%d" % (i // 2)]) for i in range(n)
        ],
        "units": [[0.28, 0.96]] * n,
    }
    batches = scoring.score_postings(
        pa.table(vectors | flags), np.zeros(n, int), 0.2, "overlap", 0.2
    )
    pairs = [(row["src"], row["dst"]) for batch in batches for row in batch.to_pylist()]
    assert sorted(pairs) == [(i, i + 1) for i in range(0, n, 2)]
    assert (
        sum(len(call.args[3]) for call in scoring_spy.call_args_list)
        < n * (n - 1) / 2 / 5
    )
