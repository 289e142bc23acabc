"""Fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) from seekable compressed text.

`frame_documents` compresses a corpus once. `fill_in_middle` then builds each epoch's examples from
that table by reordering frames, decompressing at most the two frames per text that contain the
split points. All random choices derive from a hash of the seed and doc_id, so task retries are
deterministic. No shuffle is required.

    plain   the original text
    psm     <P> prefix <S> suffix <M> middle
    spm     <S> suffix <P> prefix <M> middle
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyweave.llm.columns import AliasedTable
from storyweave.llm.frames import (
    CHARS_PER_FRAME,
    FRAMED_TEXT_TYPE,
    FrameCodec,
    FramedText,
    frames_length,
    joined,
    apply_to_frames,
    to_frames,
)
from storyweave.llm.text_batches import limit_arrow_batch_bytes

# Segment markers in document order, followed by their order in each FIM format.
MARKERS = PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_FORMAT = "plain"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM rates: `percent` of texts are transformed, and `spm_percent` of those use SPM format."""

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")


def frame_documents(
    docs: DataFrame, chars_per_frame: int = CHARS_PER_FRAME
) -> DataFrame:
    """Replace `text` with `framed` (see `frames`) and `has_marker` (whether it contains a marker).

    Null text is treated as empty and has no frames; long text spans multiple frames. Duplicate rows
    are preserved, empty input returns no rows, and added columns overwrite any of the same name.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    source = AliasedTable(docs)
    framed_df = source.rows.select(
        "*",
        to_frames(source.text, chars_per_frame).alias("framed"),
        F.exists(
            F.lit(list(MARKERS)), lambda marker: source.text.contains(marker)
        ).alias("has_marker"),
    )
    return source.restore(framed_df.drop(source["text"]), "framed", "has_marker")


def fill_in_middle(
    framed_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace `framed` from `frame_documents` with `output`, the training example as frames.

    Also adds `n` (text length in code points), `form`, `prefix_chars` and `middle_chars`; the last
    two are null for the plain format. The first four 32-bit words of the SHA-256 of
    `<seed>:<doc_id>` determine the two split points, whether to apply FIM, and the format. Equal
    split points produce an empty middle. A text stays plain if it is empty, contains a marker or
    has a null doc_id. Duplicate rows produce identical examples, empty input returns no rows, and
    added columns overwrite any of the same name.
    """
    limit_arrow_batch_bytes(framed_df.sparkSession)
    source = AliasedTable(framed_df)
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), source["doc_id"].cast("string")), 256
    )
    hashed_df = source.rows.select(
        "*",
        digest.alias("digest"),
        frames_length(source["framed"]).alias("n"),
        source["has_marker"].alias("is_marked"),
    )
    split_hash_a, split_hash_b, fim_hash, format_hash = (
        f"bigint(conv(substring(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    )
    use_fim = f"n > 0 AND NOT is_marked AND {fim_hash} % 100 < {config.percent}"
    format_expr = f"if({format_hash} % 100 < {config.spm_percent}, 'spm', 'psm')"
    plan_df = hashed_df.selectExpr(
        "*",
        f"if({use_fim}, {format_expr}, '{PLAIN_FORMAT}') AS form",
        f"if({use_fim}, least({split_hash_a} % (n + 1), {split_hash_b} % (n + 1)), NULL) AS prefix_chars",
        f"if({use_fim}, abs({split_hash_a} % (n + 1) - {split_hash_b} % (n + 1)), NULL) AS middle_chars",
    )
    plan_cols = "form", "prefix_chars", "middle_chars"
    examples_df = plan_df.withColumn(
        "output",
        apply_to_frames(_rearrange, FRAMED_TEXT_TYPE, source["framed"], *plan_cols),
    )
    return source.restore(
        examples_df.drop(source["framed"], source["has_marker"]),
        "n",
        *plan_cols,
        "output",
    )


def restore_original_text(output: Column | str, form: Column | str) -> Column:
    """Recover the original framed text from an example and its format, for any frame boundaries."""
    return apply_to_frames(_restore, FRAMED_TEXT_TYPE, output, form)


def _rearrange(
    codec: FrameCodec, text: FramedText, form: str, n_prefix: int, n_middle: int
) -> FramedText:
    if form == PLAIN_FORMAT:
        return text
    parts = dict(zip(MARKERS, codec.split(text, [n_prefix, n_prefix + n_middle])))
    return joined(
        part
        for marker in FIM_FORMATS[form]
        for part in (codec.pack(marker), parts[marker])
    )


def _restore(codec: FrameCodec, output: FramedText, form: str) -> FramedText:
    if form == PLAIN_FORMAT:
        return output
    # Markers cannot overlap, so a segment followed by a marker never forms a spurious marker.
    offsets = codec.find(output, MARKERS)
    if tuple(sorted(offsets, key=offsets.get)) != FIM_FORMATS[form]:
        raise ValueError(f"the example does not have the markers of the form {form}")
    splits = [
        pos
        for marker in FIM_FORMATS[form]
        for pos in (offsets[marker], offsets[marker] + len(marker))
    ]
    parts = dict(zip(FIM_FORMATS[form], codec.split(output, splits)[2::2]))
    return joined(parts[marker] for marker in MARKERS)
