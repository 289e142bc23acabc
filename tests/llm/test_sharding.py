from __future__ import annotations

from collections import Counter

import pytest

from storyweave.llm.sections import RangePartitioner
from storyweave.llm.sharding import assign_shards, write_shards
from tests.llm.samples import create_docs_df
from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    get_query_plan,
    rows,
)

DOCS = [
    (None, "no id"),
    *((i**5, None if i % 17 == 0 else "é" * (i * 7 % 90)) for i in range(300)),
    *[(2**62, "thrice")] * 3,
]


def reference_shards(docs, n_shards):
    sizes = [len((text or "").encode()) + 8 for _, text in docs]
    offset, rows_per_shard = 0, Counter()
    for doc, size in zip(docs, sizes):
        shard = (2 * offset + size) * n_shards // (2 * sum(sizes))
        yield (*doc, size, shard, rows_per_shard[shard])
        offset += size
        rows_per_shard[shard] += 1


@pytest.mark.parametrize("n_shards, rows_per_task", [(1, 10**6), (7, 10**6), (24, 11)])
def test_shard_assignment_matches_sequential_reference(spark, n_shards, rows_per_task):
    with force_large_input_paths(spark, rows_per_task):
        result_df = assign_shards(create_docs_df(spark, DOCS), n_shards)
        assert "Python" not in get_query_plan(
            result_df
        ) and "SinglePartition" not in get_query_plan(result_df)
        assert_same_rows(result_df, list(reference_shards(DOCS, n_shards)))


def test_oversized_document_leaves_empty_shards(spark):
    docs_df = create_docs_df(spark, [(1, "a"), (2, "b" * 1000), (3, "c")])
    assert rows(assign_shards(docs_df, 5).select("shard", "slot")) == [
        (0, 0),
        (2, 0),
        (4, 0),
    ]
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(create_docs_df(spark, DOCS), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    result_df = written_df.select("doc_id", "text", "size", "shard", "slot")
    assert_same_rows(result_df, list(reference_shards(DOCS, 4)))


def test_range_partitioner_balances_skewed_keys(spark):
    keys_df = spark.range(5000).selectExpr("id * id * id * id AS key")
    sizes_df = (
        RangePartitioner(keys_df, 5000, 10).number(keys_df).groupBy("section").count()
    )
    assert max(n for _, n in rows(sizes_df)) < 1000
