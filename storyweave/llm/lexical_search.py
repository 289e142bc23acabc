"""Ranked lexical search: exact top-k documents per query item, using integer BM25 scores.

Items are processed in size-bounded blocks, and each block is searched against all documents:

1. One pass over the texts materializes document lengths and term counts for several blocks. Spark
   aggregates the corpus statistics from that table, and those blocks read only that table.
2. Each task builds trees over its documents and searches them against the item tree (see
   `dual_tree`). It emits at most k hits per item, so documents are never shuffled.
3. The search runs in two waves. The k-th best scores from a small first wave become thresholds for
   all second-wave tasks, letting them prune far more than their own partitions would allow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable, ascii_lower
from storyweave.llm.dual_tree import TreeLevel, TopKSearch, VectorTree
from storyweave.llm.text_batches import limit_arrow_batch_bytes, chunk_texts
from storyweave.operators.skew import running_totals, top_per_group
from storyweave.session import rows_per_task
from storyweave.sources.scratch import materialize, measure
from storyweave.sources.tables import empty_table

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Equivalent translation table for UTF-8 bytes: maps separators to spaces and lowercases A-Z.
TERM_BYTES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()

# An item block holds up to `rowsPerTask` / BLOCKS_PER_TASK terms, plus at most one extra item.
BLOCKS_PER_TASK = 64
# Number of blocks that share one pass over the texts.
BLOCKS_PER_PASS = 16
# Tree size limit: documents per tree times distinct terms in the block.
TREE_CELLS = 1 << 23
FIRST_WAVE_ONE_IN = 16

_HITS = "item long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation k1 in tenths, length normalization b in percent.

    Given N documents with terms, L total terms and document length n, each term contributes

        floor(1000 ln((2 N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + k1_tenths * m))
        where m = 100 - b_percent + b_percent * n * N div L
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_percent be from 0 to 100"
            )

    def damping(self, n_docs: int, n_terms: int) -> str:
        """Return a SQL expression that computes k1_tenths * m from the `length` column."""
        relative_length = (
            f"CAST(length AS decimal(19)) * {self.b_percent * n_docs} DIV {n_terms}"
        )
        return f"{self.k1_tenths} * ({100 - self.b_percent} + {relative_length})"


class _CorpusTermCounts(NamedTuple):
    """Materialized `docs` (doc_id, length, terms, counts, damping); terms index `vocabulary`."""

    docs: DataFrame
    vocabulary: pa.Array
    weights: np.ndarray


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the top `k` docs of each item (item_id, text).

    Scores are summed over the item's distinct terms, and only positive scores are returned. Ties
    are broken by ascending doc_id, nulls last. Texts are never truncated. Documents with null text
    or no terms are excluded from statistics and results, and such items return no hits. Rows in
    both inputs are treated independently, including duplicates and rows with null IDs. Other
    columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    limit_arrow_batch_bytes(docs.sparkSession)
    source = AliasedTable(docs)
    texts = source.rows.select(
        source["doc_id"].cast("long").alias("doc_id"), source.text
    )
    empty_df = empty_table(
        docs.sparkSession, "item_id: long, rank: int, doc_id: long, score: long"
    )
    results = []
    for blocks in batched(_iter_item_blocks(items), BLOCKS_PER_PASS):
        term_counts = _count(texts, blocks, bm25)
        results += [_search_block(term_counts, block, k) for block in blocks]
    return reduce(DataFrame.union, results, empty_df)


def _iter_item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    """Iterate over size-bounded blocks of (item_id, terms), skipping items with no terms."""
    source = AliasedTable(items)
    terms = F.array_distinct(
        F.regexp_extract_all(ascii_lower(source.text), F.lit(TERM), 0)
    )
    tokenized_df = source.rows.select(
        source["item_id"].cast("long").alias("item_id"),
        terms.alias("terms"),
        F.monotonically_increasing_id().alias("row"),
    )
    items_df, stats = measure(
        tokenized_df, "items", n_entries="coalesce(sum(size(terms)), 0)"
    )
    block_size = max(rows_per_task(items.sparkSession) // BLOCKS_PER_TASK, 1)
    blocks = [items_df]
    if stats["n_entries"] > block_size:
        offsets_df = materialize(
            running_totals(items_df, ["row"], {"stop": "size(terms)"}), "item-blocks"
        )
        starts = range(0, stats["n_entries"], block_size)
        blocks = [
            offsets_df.filter(F.col("stop").between(start + 1, start + block_size))
            for start in starts
        ]
    filtered_blocks = (
        df.filter("size(terms) > 0").select("item_id", "terms") for df in blocks
    )
    return filter(len, (df.toArrow() for df in filtered_blocks))


def _count(
    texts: DataFrame, blocks: Sequence[pa.Table], bm25: Bm25
) -> _CorpusTermCounts:
    vocabulary = pc.unique(pc.list_flatten(pa.concat_tables(blocks)["terms"]))
    counts, stats = measure(
        texts.mapInArrow(
            partial(_count_terms, vocabulary=vocabulary),
            "doc_id long, length long, terms array<int>, counts array<int>",
        ),
        "term-counts",
        n_docs="count_if(length > 0)",
        n_terms="greatest(sum(length), 1)",
    )
    docs = counts.filter("size(terms) > 0").withColumn(
        "damping", F.expr(bm25.damping(**stats))
    )
    return _CorpusTermCounts(
        docs, vocabulary, _term_weights(counts, stats["n_docs"], len(vocabulary))
    )


def _search_block(counted: _CorpusTermCounts, block: pa.Table, k: int) -> DataFrame:
    term_lists = block["terms"].combine_chunks()
    vocab_ids, terms = np.unique(
        pc.index_in(term_lists.flatten(), counted.vocabulary), return_inverse=True
    )
    docs = counted.docs
    weights = counted.weights[vocab_ids]
    term_id_map = np.full(len(counted.vocabulary), -1, np.int32)
    term_id_map[vocab_ids] = np.arange(len(vocab_ids))
    vectors = TreeLevel(
        pc.list_parent_indices(term_lists).to_numpy(), terms, weights[terms], len(block)
    )
    item_tree = VectorTree(vectors, np.ones(len(weights)))
    search = partial(
        _search_partition, items=item_tree, numbers=term_id_map, weights=weights, k=k
    )

    is_first_wave = F.pmod(F.xxhash64("doc_id", "length"), FIRST_WAVE_ONE_IN) == 0
    thresholds = np.zeros(len(block), np.int64)
    first_wave_df = docs.filter(is_first_wave).mapInArrow(
        partial(search, floors=thresholds.copy()), _HITS
    )
    first_wave_df = materialize(_top_k_hits(first_wave_df, k), "first-wave")
    kth_hits = first_wave_df.filter(f"rank = {k}").toArrow()
    thresholds[kth_hits["item"].to_numpy()] = kth_hits["score"].to_numpy()
    second_wave_df = docs.filter(~is_first_wave).mapInArrow(
        partial(search, floors=thresholds), _HITS
    )

    item_lookup = pa.table({"item": np.arange(len(block)), "item_id": block["item_id"]})
    hits_df = _top_k_hits(first_wave_df.drop("rank").union(second_wave_df), k)
    result_df = hits_df.join(
        F.broadcast(docs.sparkSession.createDataFrame(item_lookup)), "item"
    )
    return materialize(result_df.select("item_id", "rank", "doc_id", "score"), "hits")


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(hits_df, "item", "score DESC, doc_id NULLS LAST", k)


def _term_weights(counts: DataFrame, n_docs: int, n_terms: int) -> np.ndarray:
    by_term = counts.selectExpr("explode(terms) AS term").groupBy("term")
    idf_expr = f"floor(1000 * ln({2 * n_docs + 2}D / (2 * count(*) + 1))) AS weight"
    idf_table = by_term.agg(F.expr(idf_expr)).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return weights


def _count_terms(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Compute each document's length in terms and its term frequencies for `vocabulary`."""
    for batch in batches:
        for chunk in chunk_texts(batch.column(1)):
            ids, texts = batch[chunk].columns
            token_lists = pc.ascii_split_whitespace(_normalize_separators(texts))
            tokens = token_lists.flatten()
            doc_idx = pc.list_parent_indices(token_lists)
            lengths = np.bincount(
                doc_idx.filter(pc.not_equal(tokens, "")), minlength=len(texts)
            )
            term_ids = pc.index_in(tokens, vocabulary)
            keys = doc_idx.filter(term_ids.is_valid()).to_numpy() << 32
            keys, counts = np.unique(
                keys | term_ids.drop_null().to_numpy(), return_counts=True
            )
            offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, x.astype(np.int32))
                for x in (keys, counts)
            )
            yield pa.record_batch(
                [ids, lengths, *list_arrays], ["doc_id", "length", "terms", "counts"]
            )


def _normalize_separators(texts: pa.Array) -> pa.Array:
    _, offsets, data = pa.concat_arrays([texts]).buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES))
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, translated])


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    items: VectorTree,
    numbers: np.ndarray,
    weights: np.ndarray,
    k: int,
    floors: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield up to `k` top hits per item from one partition.

    `numbers` maps each vocabulary index to its term index in the `items` tree, or -1 if absent.
    """
    search = TopKSearch(items, len(weights), k, floors)
    docs_per_tree = max(TREE_CELLS // len(weights), 1)
    for batch in batches:
        for start in range(0, len(batch), docs_per_tree):
            vectors, ids = _build_impact_vectors(
                batch[start : start + docs_per_tree], numbers
            )
            if vectors.size:
                search.visit(VectorTree(vectors, weights), ids)
    yield pa.record_batch(
        [pa.array(col) for col in search.hits()], ["item", "doc_id", "score"]
    )


def _build_impact_vectors(
    docs: pa.RecordBatch, numbers: np.ndarray
) -> tuple[TreeLevel, np.ma.MaskedArray]:
    """Return the impact vectors and IDs of the `docs` that contain at least one query term."""
    terms = numbers[docs["terms"].flatten().to_numpy()]
    is_query_term = terms >= 0
    doc_idx = pc.list_parent_indices(docs["terms"]).to_numpy()[is_query_term]
    counts = docs["counts"].flatten().to_numpy()[is_query_term].astype(np.int64)
    impacts = 10**9 * counts // (1000 * counts + docs["damping"].to_numpy()[doc_idx])
    is_doc_start = np.diff(doc_idx, prepend=-1) > 0
    ids = docs["doc_id"].take(doc_idx[is_doc_start])
    vectors = TreeLevel(
        np.cumsum(is_doc_start) - 1, terms[is_query_term], impacts, len(ids)
    )
    null_mask = ids.is_null().to_numpy(zero_copy_only=False)
    return vectors, np.ma.array(ids.fill_null(0).to_numpy(), mask=null_mask)
