"""Test every operator and pipeline stage against empty and dirty input tables."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from corpus_pipeline import STAGES
from storyweave.llm.exact_dedup import mark_copies
from storyweave.llm.infilling import fill_in_middle, frame_documents
from storyweave.llm.language import fit_language_model, predict_language
from storyweave.llm.lexical_search import search_documents
from storyweave.llm.licenses import scan_licenses
from storyweave.llm.mixing import mix_sources
from storyweave.llm.near_dedup import mark_near_copies
from storyweave.llm.quality import calibrate_cutoffs, evaluate_quality
from storyweave.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from storyweave.llm.sentence_pieces import decode_pieces, encode_pieces
from storyweave.llm.sharding import assign_shards
from storyweave.llm.simhash import count_near_duplicates, fingerprints
from storyweave.llm.text_counts import count_signals
from storyweave.llm.token_records import read_token_records, write_token_records
from storyweave.llm.word_ids import get_tokenizer_path
from storyweave.sources.scratch import materialize, scratch_path
from tests.llm.samples import FULL_DOCS_SCHEMA, EDGE_CASE_TEXTS, create_docs_df, prose

# Column names that operators use internally or return, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "_in0 _hash _slot blocks copy count digest draw fingerprint Kept key labels lang_pred length"
    " licenses n_near origin piece_ids position rank rate row row_key Score section shard size"
    " survives values words a.b back`tick cutoffs Form framed lines n n_words output signals terms"
).split()
# The conflicting columns that an operator may overwrite with its own output.
OUTPUT_COLUMNS = set(
    "copy fingerprint lang_pred licenses n n_near n_words output piece_ids rank rate shard"
    " size".split()
)

DIRTY_ROWS = [
    *((i, text, "en", "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, prose(30, 1), "en", "web")] * 2,
    (20, prose(30, 2), None, None),
    (None, prose(30, 3, "xyz"), "fr", None),
    (None, None, None, None),
    (2**63 - 1, prose(250_000, 4), "en", "books"),
    (-(2**63), "Released under the MIT License.", "en", ""),
]


def through_records(docs):
    path = scratch_path(docs.sparkSession, f"tokens {uuid.uuid4().hex}")
    write_token_records(docs, path, get_tokenizer_path(WORD_TOKENIZER), 1)
    return read_token_records(docs.sparkSession, path)


def through_pieces(docs):
    model_path = get_tokenizer_path(PIECE_MODEL)
    return decode_pieces(encode_pieces(docs, model_path), model_path)


def through_quality(docs):
    signal_counts = materialize(count_signals(docs), "counts")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    return evaluate_quality(signal_counts, calibrate_cutoffs(signal_counts, labels))


ROW_PRESERVING_OPERATORS = {
    "languages": lambda docs: predict_language(docs, fit_language_model(docs)),
    "copies": mark_copies,
    "records": through_records,
    "fingerprints": lambda docs: count_near_duplicates(
        fingerprints(docs, ["doc_id", "key", "n_near"])
    ),
    "shards": lambda docs: assign_shards(docs, 4),
    "near_copies": mark_near_copies,
    "pieces": through_pieces,
    "licenses": scan_licenses,
    "quality": through_quality,
    "infilling": lambda docs: fill_in_middle(frame_documents(docs)),
}
OPERATORS = {
    **ROW_PRESERVING_OPERATORS,
    "search": lambda docs: search_documents(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "mixture": lambda docs: mix_sources(docs, temperature=1),
    **{
        name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
        for name, stage in STAGES
    },
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = create_docs_df(spark, DIRTY_ROWS, FULL_DOCS_SCHEMA)
    extra_columns = [
        f"map('made', 'up') AS `{name.replace('`', '``')}`"
        for name in CONFLICTING_COLUMNS
    ]
    dirty = materialize(docs.selectExpr("*", *extra_columns), "dirty")
    return {"dirty": dirty, "empty": materialize(dirty.limit(0), "empty")}


@pytest.fixture(scope="module")
def results(tables):
    """Run every operator on every table concurrently, since small jobs are mostly idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, table_name): pool.submit(
                lambda operator=operator, df=df: operator(df).toArrow()
            )
            for name, operator in OPERATORS.items()
            for table_name, df in tables.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_dirty_and_empty_tables(tables, results, name):
    dirty = results[name, "dirty"].result()
    empty = results[name, "empty"].result()
    assert len(empty) == 0 and empty.column_names == dirty.column_names
    assert len({column.lower() for column in dirty.column_names}) == dirty.num_columns
    assert (
        len(dirty) == len(DIRTY_ROWS)
        if name in ROW_PRESERVING_OPERATORS
        else len(dirty) > 0
    )
    if name in dict(STAGES[:-1]):
        assert dirty.column_names == tables["dirty"].columns
    output_columns = set() if name in dict(STAGES[:-1]) else OUTPUT_COLUMNS
    for column in (
        set(CONFLICTING_COLUMNS).intersection(dirty.column_names) - output_columns
    ):
        assert all(
            value == [("made", "up")] for value in dirty[column].to_pylist()
        ), column
