"""Helpers to build small inputs and to compare results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import ModuleType
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storyweave.operators import similarity
from storyweave.session import ROWS_PER_TASK
from storyweave.sources.tables import SCHEMAS

START = datetime(2024, 3, 9, 21, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; `schema` is a DDL string or input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", texts.items())


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    folder.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_input_paths(spark: SparkSession, rows_per_task: int):
    """Temporarily configure Spark so that small inputs exercise the large-input code paths."""
    return settings(
        spark,
        {ROWS_PER_TASK: rows_per_task, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


def spy(monkeypatch: pytest.MonkeyPatch, module: ModuleType, name: str) -> Mock:
    """Record the calls that `module` makes to a function."""
    monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    return getattr(module, name)


def record_posting_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that collects the posting count of each subsequent similarity join."""
    counts, original = [], similarity.tile_hot_keys

    def count_and_tile(postings_df: DataFrame, *args) -> DataFrame:
        counts.append(postings_df.count())
        return original(postings_df, *args)

    monkeypatch.setattr(similarity, "tile_hot_keys", count_and_tile)
    return counts


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run `job` and return the total size of the shuffle files it leaves (local mode only)."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    job()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, comparing floats last so the order is robust to rounding."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            str(_to_utc(value)) for value in row if not isinstance(value, float)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(result, key=sort_key)


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    if isinstance(expected, pa.Table):
        columns = (
            actual.column_names if isinstance(actual, pa.Table) else actual.columns
        )
        assert columns == expected.column_names
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair, tolerance) for pair in pairs
        ), f"{actual_row} instead of {expected_row}"
