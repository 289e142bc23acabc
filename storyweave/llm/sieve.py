"""A Bloom filter for prefiltering a wide table by key without shuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.sources.scratch import materialize_and_count

KEYS_PER_SLOT = 2
BITS_PER_KEY = 4
# Maximum number of rows to broadcast, at two longs per row.
MAX_SLOTS = 1 << 22


class BloomFilter:
    """A blocked Bloom filter over the `on` columns of `keys`, stored as a table of bounded size.

    There are no false negatives. The false positive rate is about 0.1% below eight million keys
    and rises gradually beyond that, so the filter must be followed by an exact match.
    """

    def __init__(self, keys: DataFrame, on: Sequence[str]):
        self._hash = F.xxhash64(*on).alias("_hash")
        hashes, n_keys = materialize_and_count(keys.select(self._hash), "sieve-keys")
        self._slot = (
            f"pmod(_hash >> 32, {min(n_keys // KEYS_PER_SLOT + 1, MAX_SLOTS)}) AS _slot"
        )
        self._mask = " | ".join(
            f"shiftleft(1L, int((_hash >> {6 * bit}) & 63))"
            for bit in range(BITS_PER_KEY)
        )
        bits = F.expr(f"bit_or({self._mask}) AS _bits")
        self._slots = hashes.groupBy(F.expr(self._slot)).agg(bits)

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add the boolean column `flag_col`, indicating whether each row passes the filter."""
        with_slot = df.select("*", self._hash).selectExpr("*", self._slot)
        might_contain = F.expr(f"(({self._mask}) & ~coalesce(_bits, 0L)) = 0")
        joined = with_slot.join(F.broadcast(self._slots), "_slot", "left")
        return joined.select(*df.columns, might_contain.alias(flag_col))

    def filter(self, df: DataFrame) -> DataFrame:
        return self.mark(df, "_passes").filter("_passes").drop("_passes")
