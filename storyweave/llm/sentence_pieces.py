"""SentencePiece encoding, using a shared-prefix Viterbi search, and decoding.

Each task normalises its texts, splits them into words that keep their leading space marker, and
sorts the distinct words. Sorted order is the depth-first order of their trie, so each word's
forward pass resumes from its common prefix with the previous word.

In a unigram model, a prefix's forward score is the maximum sum of log-probabilities. BPE scores are
merge ranks, which cannot be meaningfully summed. The BPE encoding is the unique path on which every
adjacent pair of pieces is stable: re-encoding the pair in isolation yields the same two pieces. A
BPE step therefore scores 0 if stable and minus infinity otherwise, and the same traversal
reproduces the model's ids exactly.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from contextlib import suppress
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storyweave.llm.columns import AliasedTable
from storyweave.llm.text_batches import (
    SMALL_CHUNK_BYTES,
    limit_arrow_batch_bytes,
    chunk_texts,
)
from storyweave.llm.word_ids import WordEncoder, make_worker_loader

SPACE_MARK = "▁"
INVALID_UTF8_BYTE = b"\xff"
# An out-of-vocabulary character scores this much below the least likely piece.
UNKNOWN_PENALTY = 10.0
MAX_REMEMBERED_PAIRS = 300_000
MEMO_BYTES = 48 << 20


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add `piece_ids`, the token ids of each full text under a unigram or BPE model.

    With `verify`, also decode the ids and add `round_trip`: whether the result matches the text.

    Rows are encoded independently, without a shuffle. Duplicate rows are preserved, and empty input
    returns no rows. Null and empty texts produce no ids. An out-of-vocabulary character falls back
    to its bytes, or to the unknown id if the model has no byte pieces. Ties go to the leftmost
    merge, or to the longer last piece. Control symbols such as `<s>` are treated as ordinary text;
    user-defined symbols are not supported. Output columns overwrite columns of the same name.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    get_model = make_worker_loader(docs.sparkSession, model_path, PieceModel)
    output_cols = ["piece_ids", "round_trip"]

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = get_model().encode(texts)
        decoded = (
            get_model().decode(ids) if verify else pa.nulls(len(texts), pa.string())
        )
        return pa.StructArray.from_arrays([ids, pc.equal(decoded, texts)], output_cols)

    @F.arrow_udf("piece_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                encode_chunk(texts[chunk])
                for chunk in chunk_texts(texts, SMALL_CHUNK_BYTES)
            )

    source = AliasedTable(docs)
    encoded = source.rows.withColumn("encoded", encode(source.text)).select(
        "*", "encoded.*"
    )
    return source.restore(encoded, *output_cols[: 1 + verify])


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "piece_ids", output_col: str = "text"
) -> DataFrame:
    """Decode `ids_col` into `output_col`. A null sequence or an invalid id produces null.

    Decoding inverts encoding, except for changes made by the model's normalisation. These include
    the character U+2581, which SentencePiece treats as a space.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    get_model = make_worker_loader(df.sparkSession, model_path, PieceModel)

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return get_model().decode(sequences)

    source = AliasedTable(df)
    return source.restore(
        source.rows.withColumn(output_col, decode(source[ids_col])), output_col
    )


class PieceModel:
    """A vocabulary indexed for Viterbi search. The space marker is stored as a plain space."""

    def __init__(self, serialized: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        self._ids = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i for i in regular_ids
        }
        self._scores = {piece: model.get_score(i) for piece, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._has_bytes = model.is_byte(self._byte_ids[0])

        # Map each prefix of a piece to its suffixes that are multi-character pieces.
        prefixes = {piece[:n] for piece in self._ids for n in range(len(piece) + 1)}
        self._endings = {
            prefix: tuple(
                prefix[n:] for n in range(len(prefix) - 1) if prefix[n:] in self._ids
            )
            for prefix in prefixes
        }
        self._step = self._likeliest_step if _is_unigram(model) else self._stable_step
        self._stable: dict[tuple[str, str], bool] = {}
        self._by_word = WordEncoder(self._cuts(), self.encode_sorted, MEMO_BYTES)

        id_to_bytes = {i: piece.encode() for piece, i in self._ids.items()}
        if self._has_bytes:
            id_to_bytes |= {i: bytes([byte]) for byte, i in enumerate(self._byte_ids)}
        self._spellings = np.array(
            [id_to_bytes.get(i, INVALID_UTF8_BYTE) for i in range(len(model))], object
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = (self._model.normalize(text) for text in texts.to_pylist())
        return self._by_word.encode(
            [text.replace(SPACE_MARK, " ").encode() for text in normalized]
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        return pa.array(
            (self._text_of(sequence.values) for sequence in sequences), pa.string()
        )

    def encode_sorted(self, words: list[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        `path[n]` is the Viterbi state for the first n characters: their score, their last piece,
        and the earliest position at which an incomplete piece could start.
        """
        path, prev_word = [(0.0, "", 0)], ""
        for word in words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            start = path[prefix_len][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while (pieces := self._endings.get(word[start:end])) is None:
                    start += 1
                score, piece = self._step(pieces, word[end - 1], path)
                path.append((score, piece, start))
            yield self._trace_back(path)
            prev_word = word

    def _likeliest_step(
        self, pieces: tuple, last_char: str, path: list
    ) -> tuple[float, str]:
        candidates = (
            (path[-len(piece)][0] + self._scores.get(piece, self._unknown_score), piece)
            for piece in (*pieces, last_char)
        )
        return max(candidates, key=itemgetter(0))

    def _stable_step(
        self, pieces: tuple, last_char: str, path: list
    ) -> tuple[float, str]:
        for piece in pieces:
            pair = path[-len(piece)][1], piece
            if (is_stable := self._stable.get(pair)) is None:
                if len(self._stable) >= MAX_REMEMBERED_PAIRS:
                    self._stable.clear()
                is_stable = self._stable[pair] = (
                    self._merged("".join(pair))[-1] == piece
                )
            if is_stable:
                return 0.0, piece
        return 0.0, last_char

    def _text_of(self, sequence: pa.Array | None) -> str | None:
        if sequence is None or sequence.null_count:
            return None
        ids = sequence.to_numpy()
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._spellings):
            return None
        # Defer to the model's own handling of the leading space, special ids and invalid UTF-8.
        if len(ids) and (first_piece := self._model.decode([int(ids[0])])):
            with suppress(UnicodeDecodeError):
                return (
                    first_piece + b"".join(self._spellings[ids[1:]].tolist()).decode()
                )
        return self._model.decode(ids.tolist()) if len(ids) else ""

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _trace_back(self, path: list) -> bytes:
        ids, end = array("i"), len(path) - 1
        while end:
            piece = path[end][1]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._has_bytes:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif not ids or ids[-1] != self._model.unk_id():
                ids.append(self._model.unk_id())
            end -= len(piece)
        return ids[::-1].tobytes()

    def _cuts(self) -> np.ndarray:
        """Build the word boundary table: split between characters whose byte pair is in no piece."""
        boundaries = np.ones((256, 256), bool)
        boundaries[:, 0x80:0xC0] = False
        if not self._has_bytes:
            # Consecutive unknown characters share one id, so it is only safe to split at a space.
            boundaries[:, np.arange(256) != ord(" ")] = False
        internal_pairs = {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }
        for left_byte, right_byte in internal_pairs:
            boundaries[left_byte, right_byte] = False
        return boundaries


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False
