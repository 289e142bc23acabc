"""Tests for scoring vectors that share a high-frequency term. All terms are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from storyweave.operators import scoring
from tests.support import spy


def test_prunes_most_candidate_pairs_when_long_vectors_share_hot_term(monkeypatch):
    n = 1200
    scoring_spy = spy(monkeypatch, scoring, "pairs_above")
    rng = np.random.default_rng(0)
    term_ids = np.repeat(
        [rng.choice(8000, 12, replace=False) for _ in range(n // 2)], 2, axis=0
    )
    vectors = dict.fromkeys(("is_left", "is_right", "two_way"), [True] * n) | {
        "id": range(n),
        "copies": [1] * n,
        "place": [0] * n,
        "terms": [
            scoring.SEPARATOR.join([b"all", *(b"%d" % t for t in row)])
            for row in term_ids
        ],
        "units": [[0.2] + [0.08**0.5] * 12] * n,
    }
    batches = scoring.score_postings(
        pa.table(vectors), np.zeros(n, int), 0.2, "overlap", 0.2
    )
    pairs = [[row["src"], row["dst"]] for batch in batches for row in batch.to_pylist()]

    doc_term_matrix = np.zeros((n, 8000), np.float32)
    np.put_along_axis(doc_term_matrix, term_ids, 1, axis=1)
    assert (
        sorted(pairs)
        == np.argwhere(np.triu(doc_term_matrix @ doc_term_matrix.T, 1)).tolist()
    )
    assert (
        sum(len(call.args[3]) for call in scoring_spy.call_args_list)
        < n * (n - 1) / 2 / 2
    )
