"""Text cleaning and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Tokenization and cleaning rules: the substring that identifies a URL, the allowed token
# characters, the minimum token length, and the hashtag and control character patterns.
URL_MARKER = "http"
TOKEN_CHARACTERS = "a-z|^#"
MIN_TOKEN_LENGTH = 2
HASHTAG_PATTERN = "^#[a-z]+$"
CONTROL_CHARACTERS = r"[\x00-\x1F]"


def remove_control_chars(text: str) -> str:
    """Remove U+0000 to U+001F from `text` so it fits on one line."""
    return f"regexp_replace({text}, r'{CONTROL_CHARACTERS}', '')"


def remove_urls(text: str) -> str:
    """Split `text` on spaces, drop URLs and rejoin the remaining chunks with single spaces."""
    chunks = f"split(coalesce({text}, ''), ' ')"
    predicate = f"chunk != '' AND NOT contains(chunk, '{URL_MARKER}')"
    return f"array_join(filter({chunks}, chunk -> {predicate}), ' ')"


def tokens(text: str, min_length: int = MIN_TOKEN_LENGTH) -> str:
    """Extract lowercased words and hashtags, skipping URLs and preserving order and duplicates."""
    # Lowercase ASCII letters only: `lower` would convert the Kelvin sign to the letter k.
    lowercased = (
        f"translate({remove_urls(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return (
        f"regexp_extract_all({lowercased}, '[{TOKEN_CHARACTERS}]{{{min_length},}}', 0)"
    )


def terms(text: str) -> str:
    """Return the distinct tokens of `text`."""
    return f"array_distinct({tokens(text)})"


def terms_with_sentinel(text: str) -> str:
    """Return `terms` plus an empty sentinel term, whose document frequency is the corpus size."""
    return f"array_append({terms(text)}, '')"


def sorted_token_key(text: str) -> str:
    """Join the sorted tokens into a bag-of-words key. Texts with equal keys have equal vectors."""
    return f"array_join(sort_array({tokens(text)}), ' ')"


def term_counts(sorted_tokens: str) -> str:
    """Compute an array of (term, n, tf) from a sorted token array in one pass, with no shuffle."""
    # Bind each value to a lambda variable via a one-element array so it is evaluated only once.
    return f"""transform(array({sorted_tokens}), words -> transform(
        array(filter(sequence(0, size(words)), i -> i = 0 OR NOT get(words, i) <=> words[i - 1])),
        cuts -> transform(slice(cuts, 2, size(cuts)), (stop, k) -> named_struct(
            'term', words[stop - 1],
            'n', bigint(stop - cuts[k]),
            'tf', (stop - cuts[k]) / size(words))))[0])[0]"""


def is_hashtag(token: str) -> str:
    """Check whether `token` is a single `#` followed only by letters."""
    return f"({token} RLIKE '{HASHTAG_PATTERN}')"
