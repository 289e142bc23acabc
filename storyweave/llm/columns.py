"""Helpers for passing input columns through an operator, and document text expressions."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class AliasedTable:
    """An input DataFrame whose columns are aliased to avoid collisions with intermediate columns.

    `restore` reapplies the original names. Added columns overwrite input columns of the same name.
    """

    def __init__(self, df: DataFrame):
        self._names = {
            f"_in{position}": name for position, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        for alias, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return F.col(alias)
        raise ValueError(f"the table has no column {name!r}")

    @property
    def text(self) -> Column:
        return null_to_empty(self["text"])

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns still in `df` under their original names, then `added_cols`."""
        remaining = set(df.columns)
        overwritten = {name.lower() for name in added_cols}
        input_cols = (
            F.col(alias).alias(original_name)
            for alias, original_name in self._names.items()
            if alias in remaining and original_name.lower() not in overwritten
        )
        return df.select(*input_cols, *added_cols)

    def last_of_each(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the row with the largest doc_id per group of `keys`, breaking ties by row hash.

        Partial aggregation means each task shuffles one row per group, regardless of group size.
        """
        row = F.struct(*self._names)
        sort_key = F.struct(self["doc_id"], F.xxhash64(row.cast("string")))
        return (
            df.groupBy(*keys)
            .agg(F.max_by(row, sort_key).alias("row"))
            .select(*keys, "row.*")
        )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
