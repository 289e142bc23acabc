from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from storyweave.llm.queries import PIECE_MODEL
from storyweave.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from storyweave.llm.word_ids import get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import assert_same_rows, rows

# Appending this field to a serialized model sets its type to unigram, keeping pieces and scores.
UNIGRAM_MODEL_TYPE_BYTES = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def serialized():
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def models(serialized):
    return SentencePieceProcessor(model_proto=serialized), PieceModel(serialized)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.text("aeinst ") | st.text(" =-.*\n\r▁", max_size=60), min_size=1
    )
)
def test_encode_matches_sentencepiece(models, texts):
    reference, model = models
    assert model.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_unigram_model_finds_most_likely_segmentation(serialized):
    reference = SentencePieceProcessor(
        model_proto=serialized + UNIGRAM_MODEL_TYPE_BYTES
    )
    texts = [f"{prose(3, i)} 🧬" for i in range(300)]
    encoded = (
        PieceModel(serialized + UNIGRAM_MODEL_TYPE_BYTES)
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert reference.decode(encoded) == texts
    for actual, expected in zip(encoded, reference.encode(texts)):
        assert sum(map(reference.get_score, actual)) == sum(
            map(reference.get_score, expected)
        )


def test_shared_prefix_is_searched_once(serialized):
    model, visited = PieceModel(serialized), []
    step = model._step
    model._step = lambda pieces, last, path: visited.append(last) or step(
        pieces, last, path
    )
    list(model.encode_sorted([" inter", " internal", " internet"]))
    assert "".join(visited) == " inter" + "nal" + "et"


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705), min_size=1)
)
def test_decode_matches_sentencepiece(models, ids):
    reference, model = models
    assert model.decode(pa.array([ids])).to_pylist() == [reference.decode(ids)]


def test_cache_eviction_does_not_change_encoding(serialized, models, monkeypatch):
    monkeypatch.setattr("storyweave.llm.sentence_pieces.MEMO_BYTES", 0)
    monkeypatch.setattr("storyweave.llm.sentence_pieces.MAX_REMEMBERED_PAIRS", 1)
    reference = models[0]
    model = PieceModel(serialized)
    for text in (prose(50, 1), prose(80, 1)):
        assert model.encode(pa.array([text])).to_pylist() == [reference.encode(text)]


def test_dataframe_encode_decode_round_trip(spark, models):
    path = get_tokenizer_path(PIECE_MODEL)
    docs = [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice")] * 2]
    result_df = decode_pieces(encode_pieces(create_docs_df(spark, docs), path), path)
    assert_same_rows(
        result_df, [(i, models[0].encode(text or ""), text or "") for i, text in docs]
    )


def test_invalid_ids_decode_to_null(spark):
    sequences = enumerate([None, [None], [-1], [32_000], [], [1, 264, 2]])
    pieces_df = create_docs_df(
        spark, sequences, "doc_id bigint, piece_ids array<bigint>"
    )
    result_df = decode_pieces(pieces_df, get_tokenizer_path(PIECE_MODEL)).drop(
        "piece_ids"
    )
    assert [text for _, text in rows(result_df)] == [None, None, None, None, "", "a"]


def test_verify_flags_text_containing_whitespace_marker(spark):
    docs_df = create_docs_df(spark, [(1, "a b"), (2, "a▁b"), (3, None)])
    result_df = encode_pieces(docs_df, get_tokenizer_path(PIECE_MODEL), verify=True)
    assert rows(result_df.select("doc_id", "round_trip")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
