"""Detect full license texts and file headers in a document using conditional compression.

Passages around keywords are split into chunks of a few lines, and each chunk is compressed with
every template as a raw Zstandard dictionary. A chunk that appears in the template compresses to a
few bytes, so the savings identify both the license and its location. Only the few templates with
the highest savings are then verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import batched
from typing import NamedTuple

import numpy as np
import zstandard

from storyweave.llm.license_templates import LicenseTemplate

# Differences ignored during matching, in addition to case, whitespace and punctuation.
IGNORED_WORDS = frozenset({"a", "the", "v", "version"})
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "noderivs": "noderivatives",
}
WORD_OR_NUMBER_PATTERN = r"\d+(?:\.\d+)*|(?:(?![vV]\d)[^\W\d_])+"

COMPRESSION_LEVEL = 6
WORDS_PER_CHUNK = 20
# A chunk matches a template that saves at least this fraction of its compressed size; unrelated
# English saves less. A template is a candidate if matching chunks reach MIN_COVERAGE of its length.
MIN_COMPRESSION_SAVING = 0.5
MIN_COVERAGE = 0.4
N_TOP_CANDIDATES = 4
# A candidate is confirmed if neither deletions nor insertions exceed this fraction of its words.
MAX_EDIT_RATIO = 0.2
# Words that distinguish one GNU license from another.
DISTINGUISHING_WORDS = frozenset({"affero", "lesser"})
# Shorter runs of equal words at either end of a match are treated as coincidental.
MIN_RUN_LENGTH = 3


class LicenseMatch(NamedTuple):
    """A code point span from `start` to `end` that matches a template except for `differences`."""

    start: int
    end: int
    license: str
    wording: str
    saving: int
    differences: list[str]


def tokenize_with_spans(text: str) -> list[tuple[str, int, int]]:
    """Return words and numbers with spans, normalized so `GPLv3.0` matches `GPL, version 3`."""
    tokens = (
        (match[0].lower(), *match.span())
        for match in re.finditer(WORD_OR_NUMBER_PATTERN, text)
    )
    normalized = (
        (SPELLING_VARIANTS.get(word, word).removesuffix(".0"), *span)
        for word, *span in tokens
    )
    return [token for token in normalized if token[0] not in IGNORED_WORDS]


def plain_words(text: str) -> list[str]:
    return [word for word, _, _ in tokenize_with_spans(text)]


def encoded(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def primed_with(words: Sequence[str]) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        encoded(words).rjust(8), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict)


class PassageMatcher:
    """Matches long license `templates`, each of which must contain `keyword_pattern`."""

    def __init__(self, templates: Sequence[LicenseTemplate], keyword_pattern: str):
        self._templates = templates
        self._cue = re.compile(keyword_pattern)
        self._words = [plain_words(template.wording) for template in templates]
        self._compressors = [zstandard.ZstdCompressor(COMPRESSION_LEVEL)]
        self._compressors += map(primed_with, self._words)
        # Maximum distance from any template word to a keyword, with a margin for indentation.
        gaps = (
            len(gap)
            for template in templates
            for gap in self._cue.split(template.wording)
        )
        self._reach = 3 * max(gaps, default=0) // 2

    def matches(self, text: str) -> Iterator[LicenseMatch]:
        """Yield non-overlapping license matches in `text`."""
        passages: list[list[int]] = []
        for keyword in self._cue.finditer(text) if self._templates else ():
            if not passages or passages[-1][1] < keyword.start() - self._reach:
                passages.append([max(keyword.start() - self._reach, 0), 0])
            passages[-1][1] = keyword.end() + self._reach
        for start, end in passages:
            for match in self._in_passage(text[start:end]):
                yield match._replace(start=start + match.start, end=start + match.end)

    def ranking(self, savings: np.ndarray) -> list[tuple[int, int, int]]:
        """Rank templates by the compression savings of their best window, highest first.

        Returns (bytes saved, template index, first chunk index) tuples.
        """
        candidates = []
        for template_idx in np.flatnonzero(savings.any(axis=0)):
            window_size = len(self._words[template_idx]) // WORDS_PER_CHUNK + 2
            matched_chunks = np.flatnonzero(savings[:, template_idx])
            stops = np.searchsorted(matched_chunks, matched_chunks + window_size)
            totals = np.append(0, np.cumsum(savings[matched_chunks, template_idx]))
            best = (totals[stops] - totals[:-1]).argmax()
            if (stops[best] - best) * WORDS_PER_CHUNK >= MIN_COVERAGE * len(
                self._words[template_idx]
            ):
                candidates.append(
                    (
                        int(totals[stops[best]] - totals[best]),
                        template_idx,
                        matched_chunks[best],
                    )
                )
        return sorted(candidates, reverse=True)

    def _in_passage(self, passage: str) -> Iterator[LicenseMatch]:
        if not (tokens := tokenize_with_spans(passage)):
            return
        words = [word for word, _, _ in tokens]
        chunks = map(encoded, batched(words, WORDS_PER_CHUNK))
        sizes = np.array(
            [[len(zstd.compress(c)) for zstd in self._compressors] for c in chunks]
        )
        savings = sizes[:, :1] - sizes[:, 1:]
        savings[savings < MIN_COMPRESSION_SAVING * sizes[:, :1]] = 0
        while candidates := self.ranking(savings)[:N_TOP_CANDIDATES]:
            confirmed = []
            for saving, template_idx, chunk_idx in candidates:
                if alignment := self._compare(
                    template_idx, words, chunk_idx * WORDS_PER_CHUNK
                ):
                    confirmed.append(
                        (*alignment, saving, self._templates[template_idx])
                    )
                else:
                    n_rejected = (
                        len(self._words[template_idx]) // WORDS_PER_CHUNK // 2 + 1
                    )
                    savings[chunk_idx : chunk_idx + n_rejected, template_idx] = 0
            if confirmed:
                _, start, end, differences, saving, template = max(confirmed)
                span = tokens[start][1], tokens[end - 1][2]
                yield LicenseMatch(
                    *span, template.license, template.title, saving, differences
                )
                words[start:end] = [""] * (end - start)
                savings[-(-start // WORDS_PER_CHUNK) : end // WORDS_PER_CHUNK] = 0

    def _compare(self, template_idx: int, words: list[str], pos: int) -> tuple | None:
        """Return (score, start, end, differences) if the `words` near `pos` match the template."""
        template_words = self._words[template_idx]
        max_edits = int(MAX_EDIT_RATIO * len(template_words))
        offset = max(pos - max_edits - WORDS_PER_CHUNK, 0)
        window = words[offset : pos + len(template_words) + max_edits + WORDS_PER_CHUNK]
        edits = SequenceMatcher(
            None, template_words, window, autojunk=False
        ).get_opcodes()
        runs = np.flatnonzero(
            [tag == "equal" and b - a >= MIN_RUN_LENGTH for tag, a, b, *_ in edits]
        )
        if not len(runs):
            return None
        edits = edits[runs[0] : runs[-1] + 1]
        changes = [
            (template_words[a:b], window[c:d])
            for tag, a, b, c, d in edits
            if tag != "equal"
        ]
        changes = [
            (template_words[: edits[0][1]], []),
            *changes,
            (template_words[edits[-1][2] :], []),
        ]
        n_missing, n_added = (sum(map(len, side)) for side in zip(*changes))
        name_words = plain_words(self._templates[template_idx].license)
        if max(n_missing, n_added) > max_edits or any(
            _is_disqualifying_change(*c, name_words) for c in changes
        ):
            return None
        diff = [
            sign + w
            for change in changes
            for sign, side in zip("-+", change)
            for w in side
        ]
        score = len(template_words) - 2 * n_missing - n_added
        return score, offset + edits[0][3], offset + edits[-1][4], diff


def _is_disqualifying_change(
    missing: list[str], added: list[str], name_words: list[str]
) -> bool:
    """Check whether a change indicates another license or version, or overlaps an earlier match."""
    is_substitution = len(missing) == len(added) == 1
    is_version_change = (
        is_substitution and missing[0] in name_words and added[0][:1].isdigit()
    )
    return (
        is_version_change or "" in added or not DISTINGUISHING_WORDS.isdisjoint(added)
    )
