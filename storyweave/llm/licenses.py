"""License detection using conditional compression.

Full license texts and file headers (see `license_passages`) are matched first, along with SPDX
tags. Matched spans are not scanned again, so licenses mentioned inside another are not reported.

In the remaining text, sentences with a legal cue word are candidates for short notices. They are
deduplicated in Spark, since the same notice appears in many documents. Each candidate is compressed
with every name and clause as a raw Zstandard dictionary, and the templates that save the most bytes
are verified by word-level alignment. A name saves only a few bytes, so if none of the top-ranked
templates match, the next batch is tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from itertools import batched, chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from storyweave.llm.columns import AliasedTable
from storyweave.llm.license_passages import (
    COMPRESSION_LEVEL,
    LicenseMatch,
    PassageMatcher,
    encoded,
    tokenize_with_spans,
    plain_words,
    primed_with,
)
from storyweave.llm.license_templates import LicenseTemplate, build_standard_templates
from storyweave.llm.text_batches import limit_arrow_batch_bytes
from storyweave.operators.skew import lookup
from storyweave.sources.scratch import materialize, measure

LICENSE_CUE_PATTERN = (
    r"(?i)licen[cs]|rights\W+reserved|permission|redistribut|public\W+domain|creative\W+commons"
    r"|cc\W*(?:by|0)|gpl|bsd|\bmpl\b|apache"
)
# A sentence ends at a blank line, or at terminal punctuation not followed by a version number.
SENTENCE_END_PATTERN = r"[.!?](?=\s)(?!\s+\d)|\n[ \t\r#*/]*\n"
# Longer sentences are scanned in sliding windows of this size with 50% overlap.
MAX_BLOCK_CHARS = 2000

_SPDX_ID_PATTERN = r"\(*[A-Za-z0-9][\w.+-]*\)*"
SPDX_TAG_PATTERN = rf"(?i)SPDX-License-Identifier:[ \t]*({_SPDX_ID_PATTERN}(?: +(?:AND|OR|WITH) +{_SPDX_ID_PATTERN})*)"

# A name alone is too short to improve compression, so its dictionary includes common grant phrases.
NOTICE_TEMPLATE = (
    "It is licensed under {0}. Under the terms of {0}. License {0}. Governed by {0}."
)
GRANT_WORDS = frozenset({"under", "licensed", "license", "terms", "governed"})
NEGATION_WORDS = frozenset({"no", "not", "never", "neither", "nor", "except"})
# Number of words before a license name to search for a grant word or a negation.
GRANT_WINDOW_WORDS = 8
NEGATION_WINDOW_WORDS = 4

CANDIDATES_PER_STEP = 12
# Allow one difference per this many words of a clause. Numbers and negations must match exactly.
WORDS_PER_DIFFERENCE = 8

_EVIDENCE_FIELDS = {
    "license": pa.string(),
    "wording": pa.string(),
    "saving": pa.int32(),
    "differences": pa.list_(pa.string()),
}
_NOTICE_TYPE = pa.struct({"block": pa.string(), "at": pa.int32()} | _EVIDENCE_FIELDS)
_TEXT_PARTS_TYPE = pa.struct(
    {
        "quoted": pa.list_(
            pa.struct({"start": pa.int32(), "end": pa.int32()} | _EVIDENCE_FIELDS)
        ),
        "blocks": pa.list_(pa.struct({"start": pa.int32(), "block": pa.string()})),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cue: str | None = None,
) -> DataFrame:
    """Return every row without its text, adding `licenses` (sorted, distinct) and their `matches`.

    Each match has zero-based `start` and `end` offsets in code points; the `license` and the
    template's `wording` or title; the compression `saving` in bytes; and a word-level diff against
    the template, as `-missing` and `+added`. Texts of any length are searched around every match of
    `cue`, which is derived from the templates by default. Null, empty and unmatched texts get empty
    arrays, duplicate rows are preserved, and empty input returns no rows. Ties between templates go
    to the one that saves more bytes, then to the one that sorts last. The two added columns
    overwrite existing columns of the same name.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    table, templates = AliasedTable(docs), templates or build_standard_templates()
    cue = cue or build_cue_pattern(templates)

    @F.arrow_udf(from_arrow_type(_TEXT_PARTS_TYPE))
    def extract_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = PassageMatcher([t for t in templates if t.title], cue)
        for texts in batches:
            yield pa.array(
                [
                    extract_matches_and_candidates(text, matcher, cue)
                    for text in texts.to_pylist()
                ],
                _TEXT_PARTS_TYPE,
            )

    parts = extract_parts(F.when(table.text.rlike(cue), table.text).otherwise(""))
    # Once materialized, the row IDs are stable and distinguish duplicate rows.
    indexed_df = table.rows.withColumns(
        {"parts": parts, "row": F.monotonically_increasing_id()}
    )
    parts_df, stats = measure(
        indexed_df.drop(table["text"]),
        "blocks",
        n_blocks="coalesce(sum(size(parts.blocks)), 0)",
    )
    blocks_df = parts_df.selectExpr("row", "inline(parts.blocks)")
    match_notices = partial(
        _match_blocks, templates=[t for t in templates if not t.title]
    )
    distinct_blocks_df = blocks_df.select("block").distinct()
    notices_df = materialize(
        distinct_blocks_df.mapInArrow(match_notices, from_arrow_type(_NOTICE_TYPE)),
        "notices",
    )
    matches_df = lookup(
        blocks_df, notices_df, ["block"], spread_by="row", heaviest=stats["n_blocks"]
    )
    # Deduplicate by position: overlapping windows of a long sentence can match a notice twice.
    fields = (
        "start, start + length(block) AS end, license, wording, saving, differences"
    )
    deduped_df = matches_df.groupBy("row", F.expr("start + at")).agg(
        F.expr(f"min(struct({fields})) AS found")
    )
    row_matches_df = deduped_df.groupBy("row").agg(
        F.collect_list("found").alias("found")
    )
    matches_expr = (
        "sort_array(concat(parts.quoted, coalesce(found, array()))) AS matches"
    )
    scanned_df = parts_df.join(row_matches_df, "row", "left").selectExpr(
        "*", matches_expr
    )
    result_df = scanned_df.selectExpr(
        "*", "sort_array(array_distinct(matches.license)) AS licenses"
    )
    return table.restore(result_df, "licenses", "matches")


def extract_matches_and_candidates(
    text: str, matcher: PassageMatcher, cue: str = LICENSE_CUE_PATTERN
) -> tuple[list[LicenseMatch], list[tuple[int, str]]]:
    """Return the passage and SPDX tag matches in `text`, and the candidate blocks outside them."""
    if not text:
        return [], []
    matches = [*matcher.matches(text), *find_spdx_licenses(text)]
    gaps, gap_start = [], 0
    for start, end, *_ in [*sorted(matches), (len(text), len(text))]:
        gaps.append((gap_start, text[gap_start:start]))
        gap_start = max(gap_start, end)
    return matches, [
        (offset + pos, block)
        for offset, gap in gaps
        for pos, block in find_candidate_blocks(gap, cue)
    ]


def find_candidate_blocks(
    text: str, cue: str = LICENSE_CUE_PATTERN
) -> Iterator[tuple[int, str]]:
    """Yield (offset, block) for each sentence or sentence window of `text` that matches `cue`."""
    sentence_ends = (match.end() for match in re.finditer(SENTENCE_END_PATTERN, text))
    has_cue = re.compile(cue).search
    stride = MAX_BLOCK_CHARS // 2
    for sentence_start, sentence_end in pairwise(
        chain([0], sentence_ends, [len(text)])
    ):
        for start in range(
            sentence_start, max(sentence_end - stride, sentence_start + 1), stride
        ):
            window = text[start : min(start + MAX_BLOCK_CHARS, sentence_end)]
            if has_cue(window):
                yield start + len(window) - len(window.lstrip()), window.strip()


def find_spdx_licenses(text: str) -> Iterator[LicenseMatch]:
    """Yield the licenses in SPDX expressions, stripping exceptions, `-only` and `-or-later`."""
    for tag in re.finditer(SPDX_TAG_PATTERN, text):
        expression = re.sub(r"(?i) +WITH +\S+|[()]", "", tag[1])
        for name in dict.fromkeys(re.split(r"(?i) +(?:AND|OR) +", expression)):
            license_id = re.sub(r"(?:-only|-or-later|\+)?[.-]*$", "", name)
            yield LicenseMatch(*tag.span(), license_id, tag[0], 0, [])


def build_cue_pattern(templates: Sequence[LicenseTemplate]) -> str:
    """Build a regex of the legal cue words plus the longest word of each template that has none."""
    unmatched = (
        plain_words(t.wording)
        for t in templates
        if not re.search(LICENSE_CUE_PATTERN, t.wording)
    )
    return "|".join(
        [
            LICENSE_CUE_PATTERN,
            *sorted({re.escape(max(words, key=len)) for words in unmatched if words}),
        ]
    )


class Alignment(NamedTuple):
    """The word span [`first`, `end`) of a block that matches a template, with its `differences`."""

    first: int
    end: int
    differences: list[str]

    @property
    def quality(self) -> int:
        return self.end - self.first - 2 * len(self.differences)


def align_name(name: list[str], words: list[str]) -> Alignment | None:
    """Find the first exact match of `name` in `words` that follows a non-negated grant word."""
    for start, word in enumerate(words):
        if word == name[0] and words[start : start + len(name)] == name:
            preceding = words[max(start - GRANT_WINDOW_WORDS, 0) : start]
            if GRANT_WORDS.intersection(preceding) and NEGATION_WORDS.isdisjoint(
                preceding[-NEGATION_WINDOW_WORDS:]
            ):
                return Alignment(start, start + len(name), [])
    return None


def align_clause(clause: list[str], words: list[str]) -> Alignment | None:
    """Fuzzy-match `clause` in `words`, returning None if they differ too much to be equivalent."""
    max_diffs = len(clause) // WORDS_PER_DIFFERENCE
    if len(set(clause).difference(words)) > max_diffs:
        return None
    anchor = SequenceMatcher(None, clause, words, autojunk=False).find_longest_match()
    offset = max(anchor.b - anchor.a - max_diffs, 0)
    window = words[offset : anchor.b - anchor.a + len(clause) + max_diffs]
    opcodes = SequenceMatcher(None, clause, window, autojunk=False).get_opcodes()
    equal_ops = [opcode for opcode in opcodes if opcode[0] == "equal"]
    start, end, differences = equal_ops[0][3], equal_ops[-1][4], []
    for op, clause_start, clause_end, window_start, window_end in opcodes:
        if op != "equal":
            differences += [f"-{word}" for word in clause[clause_start:clause_end]]
            differences += [
                f"+{word}"
                for word in window[max(window_start, start) : min(window_end, end)]
            ]
    changes_meaning = any(
        word[1].isdigit() or word[1:] in NEGATION_WORDS for word in differences
    )
    if len(differences) > max_diffs or changes_meaning:
        return None
    return Alignment(offset + start, offset + end, differences)


class TemplateMatcher:
    """Match blocks using one dictionary compressor per template. Wordless templates are skipped."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._plain = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        self._words = {t: words for t in templates if (words := plain_words(t.wording))}
        self._primed = {}
        for template in self._words:
            text = (
                NOTICE_TEMPLATE.format(template.wording)
                if template.is_name
                else template.wording
            )
            self._primed[template] = primed_with(plain_words(text))

    def ranking(self, words: list[str]) -> list[tuple[int, LicenseTemplate]]:
        """Rank all templates by the bytes they save when compressing `words`, highest first."""
        block = encoded(words)
        baseline_size = len(self._plain.compress(block))
        savings = (
            (baseline_size - len(zstd.compress(block)), t)
            for t, zstd in self._primed.items()
        )
        return sorted(savings, reverse=True)

    def align(self, template: LicenseTemplate, words: list[str]) -> Alignment | None:
        return (align_name if template.is_name else align_clause)(
            self._words[template], words
        )

    def matches(
        self, block: str
    ) -> Iterator[tuple[LicenseTemplate, int, list[str], int]]:
        """Yield the best verified match with its offset, then repeat on the rest of the block."""
        tokens = tokenize_with_spans(block)
        while verified := self._confirm_winners([word for word, _, _ in tokens]):
            alignment, bytes_saved, template = max(
                verified, key=lambda match: match[0].quality
            )
            yield template, bytes_saved, alignment.differences, tokens[alignment.first][
                1
            ]
            del tokens[alignment.first : alignment.end]

    def _confirm_winners(
        self, words: list[str]
    ) -> list[tuple[Alignment, int, LicenseTemplate]]:
        """Verify ranked templates in batches and return the first non-empty batch of matches."""
        for candidates in batched(self.ranking(words), CANDIDATES_PER_STEP):
            verified = [
                (alignment, bytes_saved, t)
                for bytes_saved, t in candidates
                if (alignment := self.align(t, words))
            ]
            if verified:
                return verified
        return []


def _match_blocks(
    batches: Iterator[pa.RecordBatch], templates: Sequence[LicenseTemplate]
) -> Iterator[pa.RecordBatch]:
    matcher = TemplateMatcher(templates)
    for batch in batches:
        notices = [
            (
                block,
                offset,
                template.license,
                template.wording,
                bytes_saved,
                differences,
            )
            for block in batch["block"].to_pylist()
            for template, bytes_saved, differences, offset in matcher.matches(block)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(notices, _NOTICE_TYPE))
