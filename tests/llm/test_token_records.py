from __future__ import annotations

import struct
import zlib
from itertools import accumulate
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from storyweave.llm import token_records
from storyweave.llm.queries import WORD_TOKENIZER
from storyweave.llm.token_records import (
    CorruptRecordError,
    TextEncoder,
    frame_record,
    parse_record,
    read_token_records,
    write_token_records,
)
from storyweave.llm.word_ids import get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, create_docs_df, prose

DOCS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, "twice")] * 2,
    *((i, prose(i, i)) for i in range(60, 100)),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str().encode())


@pytest.fixture
def folder(spark, tmp_path):
    path = tmp_path / "data set"
    write_token_records(
        create_docs_df(spark, DOCS), str(path), get_tokenizer_path(WORD_TOKENIZER), 1, 4
    )
    return path


def expected_records():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in DOCS
    ]
    return list(
        zip([doc_id for doc_id, _ in DOCS], accumulate(map(len, ids), initial=0), ids)
    )


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17 & 0xFFFFFFFF)) + 0xA282EAD8) & 0xFFFFFFFF


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("aAsSt'.,!? \n\x1ćé1<|>"), max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    texts = texts + EDGE_CASE_TEXTS[1:-1]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [list(ids) for ids in encoder.encode(pa.array(texts))] == expected


def test_record_files_are_readable_without_index(folder):
    files = sorted((folder / "records").iterdir())
    data = b"".join(file.read_bytes() for file in files)
    actual = []
    while data:
        length, length_crc = struct.unpack_from("<QI", data)
        payload = data[12 : 12 + length]
        assert length_crc == masked(data[:8])
        assert struct.unpack_from("<I", data, 12 + length) == (masked(payload),)
        doc_id, has_id, width = struct.unpack_from("<q?B", payload)
        actual.append(
            (
                doc_id if has_id else None,
                list(np.frombuffer(payload[10:], f"<u{width}")),
            )
        )
        data = data[16 + length :]
    assert len(files) == 4 and actual == [
        (doc_id, ids) for doc_id, _, ids in expected_records()
    ]


def test_sequential_and_shuffled_reads(spark, folder):
    # Simulate a partial file left behind by a lost executor.
    (folder / "records" / ".draft-lost").write_bytes(b"half a record")
    expected = expected_records()
    assert (
        list(map(tuple, read_token_records(spark, str(folder)).collect())) == expected
    )
    shuffled = list(
        map(tuple, read_token_records(spark, str(folder), seed=1).collect())
    )
    assert shuffled != expected and sorted(shuffled, key=lambda row: row[1]) == expected
    packed = read_token_records(spark, str(folder), seed=1, packed=True).collect()
    assert [list(np.frombuffer(row.ids, "<u4")) for row in packed] == [
        row[2] for row in shuffled
    ]


def test_rejects_overwrite_and_detects_corruption(spark, folder):
    with pytest.raises(FileExistsError):
        write_token_records(
            create_docs_df(spark, DOCS),
            str(folder),
            get_tokenizer_path(WORD_TOKENIZER),
            1,
        )
    file = next((folder / "records").iterdir())
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, str(folder)).collect()


def test_failed_task_commits_no_file_and_retries_are_idempotent(
    encoders, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    batches = [
        pa.record_batch({"doc_id": [i], "text": [prose(9, i)]}) for i in range(3)
    ]

    def attempt_write():
        return token_records._write_file(
            iter(batches), str(tmp_path), lambda: encoders[1], 1
        )

    next(attempt_write())
    assert not list(tmp_path.glob("part-*"))
    results = [
        (list(attempt_write()), (tmp_path / "part-0000003.rec").read_bytes())
        for _ in range(2)
    ]
    assert results[0] == results[1]


def test_wide_ids_round_trip_and_any_corrupt_byte_is_detected():
    record = frame_record(-7, np.array([5, 70_000]))
    doc_id, ids = parse_record(record)
    assert (doc_id, list(ids)) == (-7, [5, 70_000])
    for offset in range(len(record)):
        with pytest.raises(CorruptRecordError):
            parse_record(
                record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
            )


def test_adjacent_records_are_read_in_one_request():
    file = Mock(wraps=pa.BufferReader(b"0123456789"))
    spans = token_records._read_spans(
        file, np.array([0, 2, 3, 7, 9]), np.array([2, 1, 3, 2, 1])
    )
    assert (
        list(spans) == [b"01", b"2", b"345", b"78", b"9"]
        and file.read_at.call_count == 2
    )
