"""Small test inputs for the training-data operators. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "12345 !!!",
    "  Two  spaces,\ta tab\r\nand a line break. ",
    "İstanbul K ΟΔΟΣ ß ǅ é ́mark 日本語 😀 🧬 \x00    end",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|>x it's ... a.b,c!? 3.14",
    "a" * 3000 + " " * 70 + "b",
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def words(n_words: int, seed: int, alphabet: str = ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def prose(n_words: int, seed: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(n_words, seed, alphabet))


def edited(text: str, n_edits: int, seed: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    for position in positions:
        tokens[position] = f"edit{seed}at{position}"
    return " ".join(tokens)


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return frame(spark, schema, rows).repartition(3)
