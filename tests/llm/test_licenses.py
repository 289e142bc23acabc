"""All license notices in this module are synthetic test data and do not license anything."""

from __future__ import annotations

import textwrap
from itertools import pairwise

import pytest

from storyweave.llm.license_passages import PassageMatcher
from storyweave.llm.license_templates import (
    CLAUSES,
    LicenseTemplate,
    license_texts,
    build_standard_templates,
)
from storyweave.llm.licenses import (
    LICENSE_CUE_PATTERN,
    TemplateMatcher,
    scan_licenses,
    extract_matches_and_candidates,
)
from tests.llm.samples import create_docs_df, prose
from tests.support import force_large_input_paths, rows

NOTICES = [template for template in build_standard_templates() if not template.title]
PASSAGES = [template for template in build_standard_templates() if template.title]
PASSAGE_MATCHER = PassageMatcher(PASSAGES, LICENSE_CUE_PATTERN)


@pytest.fixture(scope="module")
def matcher():
    return TemplateMatcher(NOTICES)


def match_licenses(matcher, text):
    passage_matches, candidate_blocks = extract_matches_and_candidates(
        text, PASSAGE_MATCHER
    )
    notice_matches = (
        template
        for _, block in candidate_blocks
        for template, *_ in matcher.matches(block)
    )
    return sorted({match.license for match in (*passage_matches, *notice_matches)})


@pytest.mark.parametrize("n_words", [0, 1007])
def test_full_text_or_header_matches_only_its_own_license(matcher, n_words):
    for template in PASSAGES:
        comment = textwrap.indent(textwrap.fill(template.wording, 60), " * ")
        text = f"{prose(n_words, 1)}\n{comment}\n{prose(n_words, 2)}"
        assert match_licenses(matcher, text) == [template.license]


def test_consecutive_licenses_match_with_separate_spans():
    names = ["BSD-3-Clause", "BSD-2-Clause", "MIT", "MIT", "LGPL-3.0", "GPL-3.0", "ISC"]
    matches = sorted(
        PASSAGE_MATCHER.matches("\n\n".join(license_texts()[name] for name in names))
    )
    assert [(match.license, match.differences) for match in matches] == [
        (name, []) for name in names
    ]
    assert all(
        0 < current.start - previous.end < 40 for previous, current in pairwise(matches)
    )


def test_reports_differences_for_modified_clause_in_long_license():
    modified_text = license_texts()["Apache-2.0"].replace(
        "royalty-free, irrevocable", "revocable", 1
    )
    (match,) = PASSAGE_MATCHER.matches(modified_text)
    assert match.license == "Apache-2.0" and match.saving > 4000
    assert match.differences == ["-royalty", "-free", "-irrevocable", "+revocable"]


def test_size_reduction_ranking_determines_match(monkeypatch):
    text = license_texts()["LGPL-2.1"]
    original_ranking = PASSAGE_MATCHER.ranking
    assert [(m.license, m.wording) for m in PASSAGE_MATCHER.matches(text)] == [
        ("LGPL-2.1", "license text")
    ]
    monkeypatch.setattr(
        PASSAGE_MATCHER, "ranking", lambda savings: original_ranking(savings)[::-1]
    )
    assert [(m.license, m.wording) for m in PASSAGE_MATCHER.matches(text)] != [
        ("LGPL-2.1", "license text")
    ]


@pytest.mark.parametrize(
    "lead", ["Licensed under", "You may use this under the terms of the"]
)
@pytest.mark.parametrize("n_words", [0, 20, 700])
def test_every_template_matches_regardless_of_surrounding_text(matcher, lead, n_words):
    for seed, template in enumerate(NOTICES):
        notice = f"{lead} {template.wording}" if template.is_name else template.wording
        text = f"{prose(n_words, seed)} {notice} {prose(n_words, -seed)}"
        assert match_licenses(matcher, text) == [template.license], notice


@pytest.mark.parametrize(
    "text, expected",
    [
        ("RELEASED UNDER THE MIT LICENCE", ["MIT"]),
        ("License: GPLv3", ["GPL-3.0"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
        ("/* SPDX-License-Identifier: MIT-0 */", ["MIT-0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-only WITH some-note) AND Zlib.",
            ["GPL-2.0", "Zlib"],
        ),
        ("Under the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        (
            "Licensed under the MIT License or the Apache License 2.0.",
            ["Apache-2.0", "MIT"],
        ),
        (
            "(c) Nobody. All rights reserved. Under CC BY 4.0.",
            ["All-Rights-Reserved", "CC-BY-4.0"],
        ),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("This is not licensed under the MIT License.", []),
        ("They say that the MIT License is short.", []),
        (
            "The MIT License is short, so this code is released under the MIT License.",
            ["MIT"],
        ),
        ("Some rights reserved. A driving license gives permission to drive.", []),
    ],
)
def test_notice_wording_determines_matched_licenses(matcher, text, expected):
    assert match_licenses(matcher, text) == expected


def test_notice_matches_after_mention_with_higher_compression_saving(matcher):
    distractor = "Creative Commons Attribution-NonCommercial-ShareAlike was considered, but they put it"
    for template in NOTICES:
        if template.is_name:
            assert match_licenses(
                matcher, f"{distractor} under {template.wording}"
            ) == [template.license]


def test_template_without_words_matches_nothing():
    wordless_matcher = TemplateMatcher(
        [LicenseTemplate("Blank", "..."), LicenseTemplate("Bare", "the", is_name=True)]
    )
    assert match_licenses(wordless_matcher, "Licensed under the MIT License...") == []


def test_reports_differences_and_rejects_negated_clause(matcher):
    wrapped = textwrap.indent(textwrap.fill(CLAUSES["MIT"], 60), " * ")
    ((template, saving, differences, _),) = matcher.matches(
        wrapped.replace("person", "kind soul")
    )
    assert (template.license, differences) == ("MIT", ["-person", "+kind", "+soul"])
    assert saving > 100
    assert match_licenses(matcher, wrapped.replace("is hereby", "is not hereby")) == []


def test_scan_handles_skew_from_repeated_notice(spark):
    notice = "Licensed under CC BY-NC 4.0."
    docs = [(i, f"é😀 {prose(i, i)}.\n{notice} {prose(5, i)}") for i in range(60)]
    with force_large_input_paths(spark, 10):
        results = scan_licenses(
            create_docs_df(spark, [*docs, docs[0], (99, None), (99, "clean")])
        ).collect()
    assert len(results) == 63
    for row in results:
        assert row.licenses == ([] if row.doc_id == 99 else ["CC-BY-NC-4.0"])
        assert len(row.matches) == len(row.licenses)
        for match in row.matches:
            assert docs[row.doc_id][1][match.start : match.end] == notice


def test_scan_supports_custom_templates(spark):
    docs_df = create_docs_df(
        spark, [(1, "Feel free to whistle this tune anywhere."), (2, "Do not whistle.")]
    )
    custom_templates = [LicenseTemplate("Whistle", "free to whistle this tune")]
    result_df = scan_licenses(docs_df, custom_templates).select("doc_id", "licenses")
    assert rows(result_df) == [(1, ["Whistle"]), (2, [])]


def test_notice_in_overlapping_windows_is_deduplicated_alongside_full_license(spark):
    notice = f"{prose(250, 1)} licensed under the ISC License {prose(600, 2)}."
    docs_df = create_docs_df(spark, [(1, f"{notice} {license_texts()['CC0-1.0']}")])
    (row,) = scan_licenses(docs_df).collect()
    assert [match.license for match in row.matches] == ["ISC", "CC0-1.0"]
