"""Incrementally updated tables with exactly-once commits on plain Parquet.

Each step writes its changes to all tables into one numbered directory, committed by a single
rename. Steps are therefore atomic, and a replay is detected by its step number.

Tables are merge-on-read, so an upsert writes only its own rows. To limit read amplification,
every 8th step also compacts the last 8 steps, every 64th the last 64, and so on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyweave.operators.skew import lookup
from storyweave.session import rows_per_task
from storyweave.sources.files import OwnedFolders
from storyweave.sources.keyed import near_keys, stored_bytes, write_sorted
from storyweave.sources.tables import empty_table

FOLD_EVERY = 8

Merge = Callable[[DataFrame], DataFrame]


class Table(NamedTuple):
    """A table's schema and its `merge` function, which must be associative and commutative.

    Without `merge`, every step overwrites the whole table. The optional `key` is an integer column
    that `merge` groups by; the table is stored sorted by it to enable data skipping.
    """

    schema: str
    merge: Merge | None = None
    key: str | None = None

    def store(self, df: DataFrame, path: str) -> None:
        if self.key:
            write_sorted(df, self.key, path)
        else:
            df.write.parquet(path)


def append(changes: DataFrame) -> DataFrame:
    """Return `changes` as is. This is the merge function for append-only tables."""
    return changes


def upsert(*keys: str, **aggregates: str) -> Merge:
    """Build a merge function that groups by `keys` and computes the named SQL `aggregates`."""

    def merge(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*keys).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )

    return merge


def retractable_table(schema: str, key: str) -> Table:
    """Define a keyed table with retractions: a row with `sign` -1 cancels a matching row."""

    def merge(changes: DataFrame) -> DataFrame:
        grouped = changes.groupBy(changes.drop("sign").columns)
        return grouped.agg(F.expr("sum(sign) AS sign")).filter("sign != 0")

    return Table(f"{schema}, sign bigint", merge, key)


def _step_span(step: int) -> int:
    """Return the number of steps covered by the directory of `step`, including `step` itself."""
    span = 1
    while (step + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span


def _get_covering_steps(first: int, stop: int) -> list[int]:
    """Return the steps, latest first, whose directories cover [`first`, `stop`) without overlap."""
    steps = []
    while stop > first:
        steps.append(stop - 1)
        stop -= _step_span(stop - 1)
    return steps


class Journal:
    """A change log for the `tables` stored in `folder`. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, Table]):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self.files = OwnedFolders(spark, folder)
        self.n_steps = (
            max(map(int, self.files.names(f"{folder}/steps")), default=-1) + 1
        )

    def step_folder(self, step: int) -> str:
        return f"{self.folder}/steps/{step:010}"

    def changes(self, name: str) -> DataFrame:
        """Read a table's stored rows without merging them."""
        return self._scan(name, self._parts(name))

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed step."""
        paths = self._parts(name)
        df = self._scan(name, paths)
        return self.tables[name].merge(df) if len(paths) > 1 else df

    def read_near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows matching `keys` from a keyed table, skipping the rest."""
        table, df = self.tables[name], self.changes(name)
        return table.merge(near_keys(df, keys, table.key)) if self.n_steps else df

    def changes_near(
        self, name: str, keys: DataFrame, staged_paths: Sequence[str] = ()
    ) -> DataFrame:
        """Read a superset of the unmerged `changes` matching `keys` from a keyed table."""
        df = self._scan(name, [*self._parts(name), *staged_paths])
        min_bytes = rows_per_task(self.spark)
        # For a table of a few megabytes, a full scan is faster than collecting the keys.
        if stored_bytes(df, min_bytes) < min_bytes:
            return df
        return near_keys(df, keys, self.tables[name].key)

    def read_keys(
        self,
        name: str,
        keys: DataFrame,
        heaviest: int = 0,
        staged_paths: Sequence[str] = (),
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Read exactly the rows matching `keys` from a keyed table, dropping any `sign` column.

        `heaviest` is an upper bound on rows per key, for skewed keys that may not fit in one task.
        The `carried` columns are joined in from `keys`, which must then have no duplicate keys.
        """
        table = self.tables[name]
        df = self.changes_near(name, keys, staged_paths)
        skew_options = {"spread_by": ", ".join(df.columns), "heaviest": heaviest}
        how = "inner" if carried else "left_semi"
        matched = lookup(
            df, keys.select(table.key, *carried), [table.key], how, **skew_options
        )
        return table.merge(matched).select(*df.drop("sign").columns, *carried)

    @contextmanager
    def step(self) -> Iterator[Step]:
        """Stage the next step, which must write every table, and commit it after the block."""
        step = Step(
            self, self.n_steps, f"{self.folder}/steps/_staging-{uuid.uuid4().hex}"
        )
        yield step
        if missing := self.tables.keys() - step.written:
            raise ValueError(f"the step did not write {sorted(missing)}")
        self.files.move(step.folder, self.files.claim(self.step_folder(step.number)))
        self.n_steps += 1
        # Delete this run's superseded steps one step after compaction; readers may still use them.
        live_steps = {
            *_get_covering_steps(0, step.number),
            *_get_covering_steps(0, self.n_steps),
        }
        self.files.release(keep=frozenset(map(self.step_folder, live_steps)))

    def _parts(self, name: str, first: int = 0) -> list[str]:
        steps = _get_covering_steps(first, self.n_steps)
        if not self.tables[name].merge:
            return [f"{self.step_folder(step)}/{name}" for step in steps[:1]]
        return [
            f"{self.step_folder(step)}/{name}{'.folded' * (_step_span(step) > 1)}"
            for step in steps
        ]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = self.tables[name].schema
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, step: Step, name: str, changes: DataFrame) -> DataFrame:
        table = self.tables[name]
        path = f"{step.folder}/{name}"
        table.store(
            (table.merge or append)(changes).select(self._scan(name, []).columns), path
        )
        if table.merge and (span := _step_span(step.number)) > 1:
            prior_paths = self._parts(name, first=step.number + 1 - span)
            table.store(
                table.merge(self._scan(name, [path, *prior_paths])), f"{path}.folded"
            )
        return self._scan(name, [path])


class Step:
    """A step being staged in `folder`. Its writes are not visible in the journal until commit."""

    def __init__(self, journal: Journal, number: int, folder: str):
        self._journal = journal
        self.number = number
        self.folder = folder
        self.written: set[str] = set()

    def write(self, name: str, changes: DataFrame) -> DataFrame:
        """Merge this step's `changes` among themselves, write them and return the written rows."""
        self.written.add(name)
        return self._journal._write(self, name, changes)

    def exchange(self, name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Retract `old_df` from a retractable table and add `new_df`; unchanged rows cancel out."""
        columns = self._journal._scan(name, []).drop("sign").columns
        retractions = old_df.selectExpr(*columns, "-1L AS sign")
        return self.write(name, retractions.union(new_df.selectExpr(*columns, "1L")))

    def read_keys(self, name: str, keys: DataFrame, heaviest: int = 0) -> DataFrame:
        """Like `Journal.read_keys`, but include this step's uncommitted changes to the table."""
        return self._journal.read_keys(name, keys, heaviest, [f"{self.folder}/{name}"])
