"""Test compressed frames and fill-in-the-middle against string slicing. All texts are synthetic."""

from __future__ import annotations

import hashlib
import io
from itertools import pairwise
from unittest.mock import Mock

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from storyweave.llm.frames import (
    FrameCodec,
    frames_sha256,
    from_frames,
    joined,
    to_frames,
)
from storyweave.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    frame_documents,
    restore_original_text,
)
from storyweave.sources.scratch import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, create_docs_df, prose
from tests.support import assert_same_rows, get_query_plan

DOCS = [
    *enumerate(EDGE_CASE_TEXTS * 3, -9),
    *((100 + i, "<P<S<MP>S>M><") for i in range(30)),
    *(
        (200 + i, f"spells {marker} itself")
        for i, marker in enumerate(["<P>", "<S>", "<M>"])
    ),
    *[(300, "said twice")] * 2,
    (None, "has no id"),
    (2**63 - 1, prose(5_000, 1, "aé日😀")),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_infill(
    doc_id: int | None, text: str | None, config: InfillingConfig
) -> tuple:
    """Return the expected (n, form, prefix_chars, middle_chars, output) for a document."""
    text, digest = text or "", sha256(f"{config.seed}:{doc_id}")
    h1, h2, h3, h4 = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    has_marker = any(marker in text for marker in ("<P>", "<S>", "<M>"))
    if doc_id is None or not text or has_marker or h3 % 100 >= config.percent:
        return len(text), "plain", None, None, text
    start, end = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    if h4 % 100 < config.spm_percent:
        return len(text), "spm", start, end - start, suffix + prefix + middle
    return len(text), "psm", start, end - start, prefix + suffix + middle


@settings(deadline=None)
@given(
    st.text("ab<é😀", max_size=40),
    st.integers(1, 9),
    st.lists(st.integers(0, 40), max_size=5),
)
def test_frame_split_join_and_find_match_string_operations(
    text, chars_per_frame, offsets
):
    codec = FrameCodec()
    split_points = sorted(offset % (len(text) + 1) for offset in offsets)
    parts = codec.split(codec.pack(text, chars_per_frame), split_points)
    expected = [text[a:b] for a, b in pairwise([0, *split_points, len(text)])]
    assert [codec.unpack(part) for part in parts] == expected
    reordered = joined(parts[::-1])
    expected_text = "".join(expected[::-1])
    assert reordered.ends[-1:] == [len(text)] * bool(text) and codec.sha256(
        reordered
    ) == sha256(expected_text)
    substrings = ["ab", "<é😀"]
    assert codec.find(reordered, substrings) == {
        s: expected_text.index(s) for s in substrings if s in expected_text
    }


def test_split_decompresses_only_frames_containing_split_points():
    codec = FrameCodec()
    framed = codec.pack("x" * 1000, 10)
    codec.decompress = Mock(wraps=codec.decompress)
    codec.split(framed, [255, 257, 500, 871])
    assert codec.decompress.call_count == 2


def test_frames_form_valid_zstd_stream_and_corruption_is_detected():
    codec, text = FrameCodec(), prose(300, 0)
    frames = codec.pack(text, 100).frames
    stream = io.BytesIO(b"".join(frames))
    reader = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True)
    assert reader.read().decode() == text
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        codec.decompress(frames[0][:30] + bytes([frames[0][30] ^ 1]) + frames[0][31:])


@pytest.mark.parametrize(
    "chars_per_frame, rates",
    [(4096, InfillingConfig()), (5, InfillingConfig(100, 50, 7))],
)
def test_infilling_matches_reference_and_is_reversible(spark, chars_per_frame, rates):
    framed_df = materialize(
        frame_documents(create_docs_df(spark, DOCS), chars_per_frame), "framed"
    )
    examples_df = fill_in_middle(framed_df, rates)
    assert "Exchange" not in get_query_plan(examples_df)
    # With two code points per frame, every marker spans a frame boundary.
    reframed = to_frames(from_frames("output"), 2)
    result_df = examples_df.select(
        *examples_df.columns[:-1],
        from_frames("output").alias("example"),
        frames_sha256(restore_original_text("output", "form")).alias("digest"),
        from_frames(restore_original_text(reframed, "form")).alias("undone"),
    )
    expected = [
        (i, *reference_infill(i, text, rates), sha256(text or ""), text or "")
        for i, text in DOCS
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(result_df, expected)
