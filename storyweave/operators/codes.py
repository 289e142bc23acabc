"""Compact TF-IDF encoding (about two bytes per entry) for joins that shuffle a vector many times.

Term ids are assigned by descending document frequency, so frequent terms get short varints and an
id also determines the term's IDF. A vector's `codes` store 2 * id for each term, followed by
2 * n + 1 if it occurs n > 1 times. Together with the vector's `length` in tokens and its `norm`,
they reconstruct its normalized weights bit for bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storyweave.operators.batches import concat_ranges
from storyweave.operators.skew import running_totals
from storyweave.operators.weighting import Vocabulary
from storyweave.sources.scratch import materialize

CODE_COLUMNS = ("norm", "length", "codes")


def encode_varint(value: str) -> str:
    """Build SQL encoding `value` as a varint: 7 bits per byte, high bit set on the last byte."""
    bit_groups = " | ".join(
        f"shiftleft(({value}) & {127 << 7 * n}L, {n})" for n in range(8)
    )
    return f"unhex(hex({bit_groups} | 128))"


def encode_entry(code: str = "code", count: str = "n") -> str:
    """Build SQL encoding `count` occurrences of the term with `code` as bytes."""
    return f"concat({encode_varint(code)}, if({count} = 1, X'', {encode_varint(f'2 * {count} + 1')}))"


def with_codes(vocabulary: Vocabulary) -> Vocabulary:
    """Return a materialized copy of `vocabulary` with a `code` for each term."""
    terms = vocabulary.terms.selectExpr("term", "df", "-df AS rarity")
    ranked = running_totals(terms, ["rarity", "term"], {"rank": "1"})
    encoded = ranked.selectExpr("term", "df", "2 * (rank - 1) AS code")
    return Vocabulary(materialize(encoded, "codes"), vocabulary.n_docs)


class Codebook(NamedTuple):
    """The exclusive end of the term id range and the `idf` per document frequency, descending."""

    ends: np.ndarray
    idf: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> Codebook:
        # Safe to collect: the number of distinct frequencies is below sqrt(2 * their sum).
        histogram = vocabulary.with_idf().groupBy("df", "idf").count().toArrow()
        histogram = histogram.sort_by([("df", "descending")])
        return cls(
            np.cumsum(histogram["count"].to_numpy()), histogram["idf"].to_numpy()
        )

    def entries(self, vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode each vector's last `n_terms` entries from the `CODE_COLUMNS`.

        The result has the same format as `batches.flatten_sparse_vectors`.
        """
        lengths, terms, weights = self._decode(vectors)
        return lengths, terms.indices.to_numpy(), weights

    def spelled_out(self, vectors: DataFrame) -> DataFrame:
        """Append the decoded entries to `vectors` as `terms` (numeric term ids) and `units`."""

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths, terms, weights = self._decode(pa.table(batch))
                offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
                for name, values in (
                    ("terms", terms.dictionary_decode()),
                    ("units", weights),
                ):
                    batch = batch.append_column(
                        name, pa.ListArray.from_arrays(offsets, values)
                    )
                yield batch

        decoded_schema = "terms array<bigint>, units array<double>"
        return vectors.mapInArrow(
            decode_batches, f"{vectors.schema.toDDL()}, {decoded_schema}"
        )

    def _decode(
        self, vectors: pa.Table
    ) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
        row_idx, values = _decode_varints(vectors["codes"])
        is_term = values & 1 == 0
        n_terms, positions = vectors["n_terms"].to_numpy(), np.flatnonzero(is_term)
        positions = positions[
            concat_ranges(np.cumsum(np.bincount(row_idx[positions])) - n_terms, n_terms)
        ]
        counts = np.append(np.where(is_term, 1, values >> 1), 1)[positions + 1]
        terms = pa.array(values[positions] >> 1).dictionary_encode()
        idf = self.idf[np.searchsorted(self.ends, terms.dictionary.to_numpy(), "right")]
        length, norm = (
            vectors[name].to_numpy()[row_idx[positions]] for name in ("length", "norm")
        )
        return n_terms, terms, counts / length * idf[terms.indices.to_numpy()] / norm


def _decode_varints(codes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every varint in `codes` (see `encode_varint`)."""
    data = np.frombuffer(b"".join(codes.to_numpy()), np.uint8)
    last_byte_idx = np.flatnonzero(data >= 128)
    values = (data[last_byte_idx] & 127).astype(np.int64)
    n_bytes = np.diff(last_byte_idx, prepend=-1)
    for offset in range(1, n_bytes.max(initial=0)):
        remaining = np.flatnonzero(n_bytes > offset)
        values[remaining] |= (
            data[last_byte_idx[remaining] - offset].astype(np.int64) << 7 * offset
        )
    return (
        np.repeat(np.arange(len(codes)), pc.binary_length(codes).to_numpy())[
            last_byte_idx
        ],
        values,
    )
