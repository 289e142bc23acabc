"""Tests for scratch storage, table publishing and the journal."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from storyweave.sources import journal
from storyweave.sources.files import FileSystem
from storyweave.sources.journal import Journal, Table, append, retractable_table, upsert
from storyweave.sources.keyed import ROWS_PER_PAGE, near_keys, write_sorted
from storyweave.sources.scratch import materialize, scratch_path, scratch_scope
from storyweave.sources.tables import publish, replacing
from tests.support import frame, rows

TABLES = {
    "sums": Table("key int, n bigint", upsert("key", n="sum(n)")),
    "last": Table("n bigint"),
}


def add(spark, store, n):
    with store.step() as step:
        changes = frame(spark, "key int, n bigint", [(n % 2, n)])
        step.write("sums", changes)
        step.write("last", changes)


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch_scope(spark):
        file = Path(
            urlparse(materialize(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_publish_replaces_table_only_after_successful_write(spark, tmp_path):
    path = f"{tmp_path}/with space/table"
    publish(spark.range(5), path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish(
            spark.range(5).selectExpr("if(id = 4, raise_error('lost'), id) AS id"), path
        )
    assert spark.read.parquet(path).count() == 5
    assert rows(publish(spark.range(2), path)) == [(0,), (1,)]


def test_compaction_preserves_data_and_reduces_directory_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "FOLD_EVERY", 3)
    add(spark, Journal(spark, str(tmp_path), TABLES), 0)
    store = Journal(spark, str(tmp_path), TABLES)
    for n in range(1, 11):
        add(spark, store, n)
        assert dict(rows(store.read("sums"))) == {
            key: sum(range(key, n + 1, 2)) for key in (0, 1)
        }
    assert rows(store.read("last")) == [(10,)]
    # Step 0 is also compacted, but it is retained because an earlier run wrote it.
    assert [int(name) for name in store.files.names(f"{tmp_path}/steps")] == [
        0,
        8,
        9,
        10,
    ]


def test_incomplete_step_is_not_committed(spark, tmp_path):
    store = Journal(spark, str(tmp_path), TABLES)
    add(spark, store, 4)
    with pytest.raises(ValueError, match="last"), store.step() as step:
        step.write("sums", store.read("sums"))
    reopened = Journal(spark, str(tmp_path), TABLES)
    assert reopened.n_steps == 1
    assert rows(reopened.read("sums")) == [(0, 4)]


@pytest.mark.parametrize("n_renames, n_rows", [(0, 5), (1, 2), (2, 2)])
def test_next_run_recovers_from_interrupted_table_swap(
    spark, tmp_path, monkeypatch, n_renames, n_rows
):
    path = f"{tmp_path}/table"
    allowed_renames = iter(range(n_renames))
    original_move = FileSystem.move
    publish(spark.range(5), path)

    def failing_move(*args):
        if next(allowed_renames, None) is None:
            raise OSError("the process was lost")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(FileSystem, "move", failing_move)
        publish(spark.range(2), path)
    with pytest.raises(KeyboardInterrupt), replacing(spark, path):
        raise KeyboardInterrupt
    assert spark.read.parquet(path).count() == n_rows


def test_key_lookup_scan_size_does_not_grow_with_history(spark, tmp_path):
    store = Journal(spark, str(tmp_path), {"ids": Table("id bigint", append, key="id")})
    scanned_row_counts = []
    for n in range(30):
        with store.step() as step:
            step.write("ids", spark.range(5000 * n, 5000 * (n + 1), numPartitions=1))
        if n % 7 == 1:
            lookup_keys = [(7,), (5000 * n + 7,)]
            filtered_df = store.read_near("ids", frame(spark, "id bigint", lookup_keys))
            assert sorted(filtered_df.collect()) == lookup_keys
            scan = (
                filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
    assert set(scanned_row_counts) == {2 * ROWS_PER_PAGE}


@pytest.mark.parametrize("n_keys", [0, 300, 6000])
def test_key_filter_has_no_false_negatives(spark, n_keys):
    df = spark.range(-9000, 9000).selectExpr("id * id * id * 9999999 AS id")
    keys = df.orderBy(df.id % 97, "id").limit(n_keys)
    assert set(rows(keys)) <= set(rows(near_keys(df, keys, "id")))


@pytest.mark.parametrize("stride, n_passed", [(1000, 100), (50, 99_951)])
def test_key_filter_is_exact_for_few_keys_and_one_range_for_many_uniform_keys(
    spark, stride, n_passed
):
    keys = spark.range(0, 100_000, stride)
    assert near_keys(spark.range(-50, 200_000), keys, "id").count() == n_passed


def test_hashed_key_lookup_reads_one_page_per_key(spark, tmp_path):
    postings = spark.range(4_000_000).selectExpr("xxhash64(id DIV 4) AS key", "id")
    write_sorted(postings.repartitionByRange("key"), "key", f"{tmp_path}/index")
    keys = spark.range(0, 1_000_000, 1000).selectExpr("xxhash64(id) AS key")
    filtered_df = near_keys(spark.read.parquet(f"{tmp_path}/index"), keys, "key")
    expected_ids = {4000 * n + i for n in range(1000) for i in range(4)}
    assert {row.id for row in filtered_df.collect()} == expected_ids
    scans = filtered_df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (
        scans.apply(n).metrics().apply("numOutputRows") for n in range(scans.size())
    )
    assert sum(metric.value() for metric in metrics) < 1.05 * 1000 * ROWS_PER_PAGE


def test_compaction_removes_retracted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "FOLD_EVERY", 2)
    store = Journal(
        spark, str(tmp_path), {"ids": retractable_table("id bigint", key="id")}
    )
    with store.step() as step:
        step.exchange("ids", spark.range(0), spark.range(10))
    with store.step() as step:
        assert step.exchange("ids", spark.range(9), spark.range(7, 9)).count() == 7
        assert rows(step.read_keys("ids", spark.range(6, 8))) == [(7,)]
        assert rows(store.read_keys("ids", spark.range(6, 8))) == [(6,), (7,)]
    assert rows(store.changes("ids")) == [(7, 1), (8, 1), (9, 1)]
