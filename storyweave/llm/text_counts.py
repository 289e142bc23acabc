"""Per-row text statistics for the quality rules, computed in native Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storyweave.llm.columns import WORD_PATTERN, AliasedTable

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Base quality rules: minimum word count and maximum percentage of repeated words.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)


def count_signals(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` for each full text, and `base_failed`: whether it fails a base rule.

    Words are split on ASCII whitespace and compared exactly. `word_chars` counts their code points,
    of which `n_capitals` are uppercase letters and `n_non_letters` are neither letters nor combining
    marks. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once.

    A null or empty text has all counts 0, and fails. Complexity is O(n log n) for n words.
    Duplicate rows are preserved, empty input returns no rows, and output columns overwrite columns
    of the same name.
    """
    source = AliasedTable(docs)
    lines_sql = rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    tokenized = source.rows.select("*", source.text.alias("text")).selectExpr(
        "*",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0) AS words",
        f"{lines_sql} AS lines",
    )
    count_exprs = (
        "size(words)",
        "length(array_join(words, ''))",
        f"regexp_count(text, r'{SYMBOL_PATTERN}')",
        "size(lines) - size(array_distinct(lines))",
        _count_repeated_words("windows"),
        "size(lines)",
        r"regexp_count(text, r'\p{Lu}')",
        r"regexp_count(text, r'[^\p{L}\x20\x09-\x0D\p{M}]')",
    )
    fields_sql = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in zip(COUNT_COLUMNS, count_exprs)
    )
    with_hashes = tokenized.selectExpr(
        "*", f"{_sorted_window_hashes('words')} AS hashes"
    )
    with_windows = with_hashes.selectExpr(
        "*", f"{_candidate_repeat_windows('words', 'hashes')} AS windows"
    )
    # Use a generator so the optimizer does not copy the counts into every downstream filter.
    with_counts = with_windows.selectExpr(
        *source.rows.columns, f"inline(array(struct({fields_sql})))"
    )
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return source.restore(
        with_counts.selectExpr("*", f"{failed_sql} AS base_failed"),
        *COUNT_COLUMNS,
        "base_failed",
    )


def _window_words_sql(words_col: str) -> str:
    return ", ".join(f"{words_col}[at + {offset}]" for offset in range(WINDOW_WORDS))


def _sorted_window_hashes(words_col: str) -> str:
    """Build SQL packing each n-gram's hash (high bits) and position into a long for fast sorting."""
    first_words = (
        f"slice({words_col}, 1, greatest(size({words_col}) - {WINDOW_WORDS - 1}, 0))"
    )
    sort_key = f"shiftleft(bigint(hash({_window_words_sql(words_col)})), 32) | at"
    return f"sort_array(transform({first_words}, (word, at) -> {sort_key}))"


def _candidate_repeat_windows(words_col: str, hashes_col: str) -> str:
    """Build SQL for the sorted (run, at) of n-grams sharing a hash; only these compare as text."""
    neighbor_checks = (
        f"(own ^ get({hashes_col}, i {offset})) >> 32 = 0" for offset in ("- 1", "+ 1")
    )
    candidates = f"filter({hashes_col}, (own, i) -> {' OR '.join(neighbor_checks)})"
    positions = f"transform({candidates}, own -> int(own & {2**32 - 1}))"
    window = f"struct(concat_ws(' ', {_window_words_sql(words_col)}) AS run, at)"
    return f"sort_array(transform({positions}, at -> {window}))"


def _count_repeated_words(windows_col: str) -> str:
    is_repeated = f"own.run = get({windows_col}, i - 1).run OR own.run = get({windows_col}, i + 1).run"
    starts = f"filter({windows_col}, (own, i) -> {is_repeated}).at"
    covered_positions = (
        f"flatten(transform({starts}, at -> sequence(at, at + {WINDOW_WORDS - 1})))"
    )
    return f"size(array_distinct({covered_positions}))"
