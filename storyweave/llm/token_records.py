"""Token ids stored as length-delimited binary records, with an offset index for random access.

A dataset is a directory containing `records/part-<n>.rec` and the Parquet table `index`, which is
written last and serves as the completion marker. All numbers are little-endian:

    record  = length: uint64, checksum(length): uint32, payload, checksum(payload): uint32
    payload = doc_id: int64, has_id: uint8, width: uint8, ids: unsigned integers of `width` bytes

Checksums are masked (rotated and offset) CRC-32s, since plain CRCs are weak on data that contains
CRCs. Files are ordered by name, and records are sorted by ascending doc_id across all files.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storyweave.llm.columns import null_to_empty
from storyweave.llm.sections import (
    RangePartitioner,
    estimate_partition_count,
    exclusive_prefix_sums,
)
from storyweave.llm.text_batches import (
    CHUNK_BYTES,
    limit_arrow_batch_bytes,
    chunk_texts,
)
from storyweave.llm.word_ids import WordEncoder, make_worker_loader
from storyweave.operators.batches import chunk_by_cost
from storyweave.sources.files import FileSystem
from storyweave.sources.scratch import materialize
from storyweave.sources.tables import write_table

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
PAYLOAD_HEADER_FORMAT = "<q?B"
# The conventional CRC masking constant for record files.
CHECKSUM_MASK = 0xA282EAD8

INDEX_SCHEMA = (
    "doc_id long, part int, offset long, n_bytes long, n_tokens long, start long"
)

OTHER_WHITESPACE = "\t\n\v\f\r"
TRAILING_PUNCTUATION = ".,;:!?"
MEMO_BYTES = 112 << 20


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize every document, append `end_id`, and write a dataset to the new directory `path`.

    Returns the index: doc_id, part (file number), offset and n_bytes (the record's byte range),
    n_tokens, and start (global token offset). `tokenizer_path` is a `tokenizers` library file.
    Files are range-partitioned by doc_id only; the default count is about the shuffle partition count.

    Every row produces one record, including duplicates; a null or empty text yields only `end_id`.
    Null doc_ids sort first, and ties on doc_id are broken by text hash. Empty input produces an
    empty index. Files are renamed into place only when complete, and retried tasks write identical
    bytes, so lost executors leave behind only hidden temporary files.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a 31-bit number")
    fs = FileSystem(docs.sparkSession, path)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.make_folder(f"{path}/records")
    limit_arrow_batch_bytes(docs.sparkSession)
    write_partition = partial(
        _write_file,
        folder=fs.uri(f"{path}/records"),
        encoder=make_worker_loader(docs.sparkSession, tokenizer_path, TextEncoder),
        end_id=end_id,
    )
    input_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )
    write_results = _partition_by_file(input_df, n_files).mapInArrow(
        write_partition, INDEX_SCHEMA.removesuffix(", start long")
    )
    entries = materialize(write_results, "records")
    file_totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    local_start_sql = (
        "sum(n_tokens) OVER (PARTITION BY part ORDER BY offset) - n_tokens"
    )
    index = entries.join(exclusive_prefix_sums(file_totals, "part"), "part").selectExpr(
        *entries.columns, f"tokens_before + {local_start_sql} AS start"
    )
    return write_table(index, f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read all records as (doc_id, start, ids). Tasks raise `CorruptRecordError` on corrupt data.

    With a `seed`, records are returned in random order; only the index is shuffled. With `packed`,
    ids is a single binary value of little-endian 32-bit integers instead of an array.
    """
    fs = FileSystem(spark, path)
    n_files = max(len(fs.names(f"{path}/records")), 1)
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    sort_key = F.col("start") if seed is None else F.xxhash64(F.lit(seed), "start")
    entries = index.repartitionByRange(n_files, sort_key).sortWithinPartitions(sort_key)
    read_partition = partial(
        _read_entries, folder=fs.uri(f"{path}/records"), packed=packed
    )
    ids_type = "binary" if packed else "array<int>"
    return entries.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize a token sequence as a record, using 16-bit ids if they all fit."""
    width = 2 if ids.max(initial=0) < 2**16 else 4
    header = struct.pack(PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
    payload = header + ids.astype(f"<u{width}").tobytes()
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join((length, _checksum(length), payload, _checksum(payload)))


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record and return its doc_id and token ids."""
    payload_start = LENGTH_BYTES + CHECKSUM_BYTES
    length = record[:LENGTH_BYTES]
    payload = record[payload_start:-CHECKSUM_BYTES]
    length_matches = int.from_bytes(length, "little") == len(payload)
    if record[LENGTH_BYTES:payload_start] != _checksum(length) or not length_matches:
        raise CorruptRecordError("the length of a record is wrong")
    if record[-CHECKSUM_BYTES:] != _checksum(payload):
        raise CorruptRecordError("a record does not match its checksum")
    doc_id, has_id, width = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


class TextEncoder:
    """Encodes full texts to the same ids as the tokenizer, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits punctuation from words, each distinct
    word is encoded once and cached. With other tokenizers, and for texts containing an added token,
    the full text is passed to the tokenizer.
    """

    def __init__(self, serialized: bytes):
        self._tokenizer = Tokenizer.from_buffer(serialized)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = "|".join(re.escape(token.content) for token in added_tokens)
        self._plain = bytes.maketrans(
            (ascii_uppercase + OTHER_WHITESPACE).encode(),
            (ascii_lowercase + " " * len(OTHER_WHITESPACE)).encode(),
        )
        boundaries = np.zeros((256, 256), bool)
        boundaries[:, ord(" ")] = True
        boundaries[
            np.ix_(list(ascii_letters.encode()), list(TRAILING_PUNCTUATION.encode()))
        ] = True
        word_encoder = WordEncoder(boundaries, self._encode_words, MEMO_BYTES)
        self._by_word = word_encoder if self._goes_by_word() else None

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._by_word is None:
            return [np.array(self._ids(text), np.int32) for text in texts.to_pylist()]
        normalized = [
            text.translate(self._plain) for text in texts.cast(pa.binary()).to_pylist()
        ]
        ids = list(self._by_word.encode(normalized).to_numpy(zero_copy_only=False))
        if self._added:
            has_added_token = pc.match_substring_regex(
                texts, self._added, ignore_case=True
            )
            for row in np.flatnonzero(has_added_token):
                ids[row] = np.array(self._ids(texts[row].as_py()), np.int32)
        return ids

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        model = self._tokenizer.model
        for word in words:
            # Words of only a to z are unchanged by the normaliser and pre-tokenizer, so skip both.
            stripped = word.lstrip(" ")
            is_ascii_alpha = stripped.isascii() and stripped.isalpha()
            ids = (
                [token.id for token in model.tokenize(stripped)]
                if is_ascii_alpha
                else self._ids(stripped)
            )
            yield array("i", ids).tobytes()

    def _goes_by_word(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return False
        cases = [
            (punct, space)
            for punct in TRAILING_PUNCTUATION
            for space in ["  ", *OTHER_WHITESPACE]
        ]
        probe = "".join(f"{ascii_uppercase}{punct}{space}" for punct, space in cases)
        tokens = [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(probe)
            )
        ]
        return tokens == [
            word for punct, _ in cases for word in (ascii_lowercase, punct)
        ]


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + CHECKSUM_MASK) % 2**32).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _file_name(part: int) -> str:
    return f"part-{part:07d}.rec"


def _partition_by_file(df: DataFrame, n_files: int | None) -> DataFrame:
    """Split `df` into one sorted partition per file. Computing the range bounds reads no text."""
    keyed_docs = df.withColumn("key", F.struct("doc_id"))
    n_rows = df.count()
    n_partitions = n_files or estimate_partition_count(
        df.sparkSession, n_rows, n_bytes=0
    )
    partitioner = RangePartitioner(keyed_docs.select("key"), n_rows, n_partitions)
    partitioned = partitioner.partition(partitioner.number(keyed_docs).drop("key"))
    return partitioned.sortWithinPartitions("doc_id", F.xxhash64("text")).select(
        df.columns
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to its file, and yield their index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, root = _resolve_filesystem(folder)
    part = TaskContext.get().partitionId()
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    offset = 0
    with fs.open_output_stream(temp_path, compression=None) as output:
        for batch in chain([first_batch], batches):
            for docs in (batch[chunk] for chunk in chunk_texts(batch["text"])):
                sequences = [
                    np.append(ids, end_id) for ids in encoder().encode(docs["text"])
                ]
                records = list(map(frame_record, docs["doc_id"].to_pylist(), sequences))
                n_bytes = np.array([len(record) for record in records])
                entries = {
                    "doc_id": docs["doc_id"],
                    "part": np.full(len(docs), part, np.int32),
                    "offset": offset + np.cumsum(n_bytes) - n_bytes,
                    "n_bytes": n_bytes,
                    "n_tokens": [len(ids) for ids in sequences],
                }
                offset += output.write(b"".join(records))
                yield pa.record_batch(entries)
    fs.move(temp_path, f"{root}/{_file_name(part)}")


def _read_entries(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        for entries in (
            batch[chunk]
            for chunk in chunk_by_cost(batch["n_bytes"].to_numpy(), CHUNK_BYTES)
        ):
            parts, offsets, sizes = (
                entries[c].to_numpy() for c in ("part", "offset", "n_bytes")
            )
            doc_ids, sequences = [None] * len(entries), [None] * len(entries)
            for part in np.unique(parts):
                rows = np.flatnonzero(parts == part)
                rows = rows[np.argsort(offsets[rows])]
                with fs.open_input_file(f"{root}/{_file_name(part)}") as file:
                    for row, record in zip(
                        rows, _read_spans(file, offsets[rows], sizes[rows])
                    ):
                        doc_ids[row], ids = parse_record(record)
                        sequences[row] = ids.astype("<i4")
            if packed:
                ids_array = pa.array([ids.tobytes() for ids in sequences], pa.binary())
            else:
                ids_array = pa.array(sequences, pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": ids_array,
                }
            )


def _read_spans(
    file: pa.NativeFile, offsets: np.ndarray, sizes: np.ndarray
) -> Iterator[bytes]:
    """Yield the byte ranges at the ascending `offsets`, coalescing adjacent ones into one read."""
    ends = offsets + sizes
    for group in np.split(
        np.arange(len(ends)), np.flatnonzero(offsets[1:] != ends[:-1]) + 1
    ):
        start = offsets[group[0]]
        data = file.read_at(ends[group[-1]] - start, start)
        yield from (data[offsets[row] - start : ends[row] - start] for row in group)
