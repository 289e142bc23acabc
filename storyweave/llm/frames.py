"""Seekable text compression using independent Zstandard frames.

A framed text is a struct of `frames` and `ends`, the cumulative code point offset at the end of
each frame. A position is located by binary search, and only the frame containing it is
decompressed. Each frame has a checksum, and the concatenated frames form a valid Zstandard file.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHARS_PER_FRAME = 4096
COMPRESSION_LEVEL = 3

FRAMED_TEXT_TYPE = pa.struct(
    {"frames": pa.list_(pa.binary()), "ends": pa.list_(pa.int64())}
)


class FramedText(NamedTuple):
    frames: list[bytes]
    ends: list[int]


def joined(parts: Iterable[FramedText]) -> FramedText:
    """Concatenate `parts` without decompressing any frames."""
    result = FramedText([], [])
    for part in parts:
        offset = result.ends[-1] if result.ends else 0
        result.frames.extend(part.frames)
        result.ends.extend(offset + end for end in part.ends)
    return result


class FrameCodec:
    """Encodes and decodes frames, holding one decompressed frame besides its input and output."""

    def __init__(self):
        self.compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        ).compress
        self.decompress = zstandard.ZstdDecompressor().decompress

    def pack(self, text: str, chars_per_frame: int = CHARS_PER_FRAME) -> FramedText:
        offsets = [*range(0, len(text), chars_per_frame), len(text)]
        return FramedText(
            [self.compress(text[a:b].encode()) for a, b in pairwise(offsets)],
            offsets[1:],
        )

    def stream(self, text: FramedText) -> Iterator[bytes]:
        return map(self.decompress, text.frames)

    def split(self, text: FramedText, offsets: Sequence[int]) -> list[FramedText]:
        """Split `text` at ascending `offsets`, decompressing only frames that must be split."""
        parts = [FramedText([], []) for _ in range(len(offsets) + 1)]
        starts = [0, *offsets]
        for frame, (start, end) in zip(text.frames, pairwise([0, *text.ends])):
            splits = sorted(
                set(offsets[bisect_right(offsets, start) : bisect_left(offsets, end)])
            )
            subframes = [frame]
            if splits:
                chars, spans = self.decompress(frame).decode(), pairwise(
                    [start, *splits, end]
                )
                subframes = [
                    self.compress(chars[a - start : b - start].encode())
                    for a, b in spans
                ]
            for subframe, stop in zip(subframes, [*splits, end]):
                part_idx = bisect_left(offsets, stop)
                parts[part_idx].frames.append(subframe)
                parts[part_idx].ends.append(stop - starts[part_idx])
        return parts

    def find(self, text: FramedText, substrings: Sequence[str]) -> dict[str, int]:
        """Return the first offset of each substring found, including matches that span frames."""
        offsets: dict[str, int] = {}
        window, overlap = "", max(map(len, substrings))
        for chunk, end in zip(self.stream(text), text.ends):
            window = window[-overlap:] + chunk.decode()
            for substring in substrings:
                if substring not in offsets and (pos := window.find(substring)) >= 0:
                    offsets[substring] = end - len(window) + pos
            if len(offsets) == len(substrings):
                break
        return offsets

    def sha256(self, text: FramedText) -> str:
        digest = hashlib.sha256()
        for chunk in self.stream(text):
            digest.update(chunk)
        return digest.hexdigest()

    def unpack(self, text: FramedText) -> str:
        return b"".join(self.stream(text)).decode()


def apply_to_frames(
    func: Callable, return_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply `func(codec, framed_text, *args)` to each row of `columns`. Null text returns null."""

    @F.arrow_udf(from_arrow_type(return_type))
    def apply(*arrays: pa.Array) -> pa.Array:
        codec = FrameCodec()
        rows = zip(*(array.to_pylist() for array in arrays))
        results = [
            text and func(codec, FramedText(**text), *args) for text, *args in rows
        ]
        return pa.array(results, return_type)

    return apply(*columns)


def to_frames(text: Column, chars_per_frame: int = CHARS_PER_FRAME) -> Column:
    """Compress `text` into a framed text. Null or empty input produces no frames."""
    if chars_per_frame < 1:
        raise ValueError("chars_per_frame must be at least 1")

    @F.arrow_udf(from_arrow_type(FRAMED_TEXT_TYPE))
    def pack(texts: pa.Array) -> pa.Array:
        codec = FrameCodec()
        framed = [
            codec.pack(value or "", chars_per_frame) for value in texts.to_pylist()
        ]
        return pa.array(framed, FRAMED_TEXT_TYPE)

    return pack(text)


def from_frames(framed: Column | str) -> Column:
    """Decompress a framed text into a string."""
    return apply_to_frames(FrameCodec.unpack, pa.string(), framed)


def frames_sha256(framed: Column | str) -> Column:
    """Return the hex SHA-256 of the text's UTF-8 bytes, streaming one frame at a time."""
    return apply_to_frames(FrameCodec.sha256, pa.string(), framed)


def frames_length(framed: Column) -> Column:
    """Return the text length in code points, using only the stored offsets."""
    return F.coalesce(F.try_element_at(framed["ends"], F.lit(-1)), F.lit(0))
