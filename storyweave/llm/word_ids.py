"""Word-level tokenization of Arrow batches, cached so a worker encodes each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Python's memory overhead per cache entry, excluding the word's characters and ids.
MEMO_BYTES_PER_WORD = 110


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def make_worker_loader[T](
    spark: SparkSession, path: str, load: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary file and return a function that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def get_or_load() -> T:
        # A worker keeps its own copy of a broadcast value for as long as its tasks use it.
        worker_cache = broadcast.value
        if "loaded" not in worker_cache:
            worker_cache["loaded"] = load(worker_cache["file"])
        return worker_cache["loaded"]

    return get_or_load


class WordEncoder:
    """Encodes texts by concatenating the token ids of their words.

    `boundaries[a, b]` marks a word boundary between bytes a and b, meaning no token spans them.
    `encode_words` maps sorted, distinct words to their ids, packed as 32-bit integers.
    The word cache is limited to approximately `max_bytes`.
    """

    def __init__(
        self,
        boundaries: np.ndarray,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int,
    ):
        self._cuts = boundaries.ravel()
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        ).dictionary_encode()

        packed_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offsets, values = (
            pa.array(packed_ids, pa.large_binary()).take(words.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(word_starts, text_starts)]
            // 4
        )
        ids = np.frombuffer(values, np.int32, token_offsets[-1])
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _look_up(self, words: list[str]) -> list[bytes]:
        cache = self._memo
        if self._memo_bytes > self._max_bytes:
            # Evict the newest entries first (LIFO), since common words tend to be cached early.
            while self._memo_bytes > self._max_bytes * 3 // 4:
                word, ids = cache.popitem()
                self._memo_bytes -= MEMO_BYTES_PER_WORD + len(word) + len(ids)
        cache_misses = sorted(word for word in words if word not in cache)
        for word, ids in zip(
            cache_misses, self._encode_words(cache_misses), strict=True
        ):
            cache[word] = ids
            self._memo_bytes += MEMO_BYTES_PER_WORD + len(word) + len(ids)
        return [cache[word] for word in words]
