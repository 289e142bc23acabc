"""Test that jobs return the same rows after repeated shuffle output loss as in a failure-free run."""

from __future__ import annotations

import pytest

import corpus_pipeline
from storyweave.llm import queries
from tests.failures import losing_shuffles
from tests.support import assert_same_rows, data_dir, rows, settings

# Keep multiple tasks per stage so that shuffle loss also affects partially completed stages.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, queries.token_records, queries.document_shards],
    ids=["pipeline", "token_records", "document_shards"],
)
def test_shuffle_loss_does_not_change_results(spark, job):
    input_dir = data_dir("sf0.001")
    expected = rows(job(spark, input_dir))
    with settings(spark, NO_COALESCE_CONF), losing_shuffles(spark):
        actual = rows(job(spark, input_dir))
    assert_same_rows(actual, expected)
