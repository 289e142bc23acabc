"""Arithmetic on numbers and on arrays of doubles."""

from __future__ import annotations

# Rankings compare scores at this many decimals, so that the order of a sum cannot break a tie.
RANKING_DECIMALS = 9


def double(value: float) -> str:
    """`value` as a SQL literal of type double; a bare number would be read as a decimal."""
    return f"{float(value)!r}D"


def threshold_to_decimal(value: float) -> str:
    """A threshold as a SQL decimal with one digit before the point, fit to be a key of a report."""
    digits = f"{value:.9f}".rstrip("0")
    scale = max(len(digits) - 2, 1)
    return f"CAST('{digits}' AS decimal({scale + 1}, {scale}))"


def round_for_ranking(value: str) -> str:
    """`value` as rankings compare it."""
    return f"round({value}, {RANKING_DECIMALS})"


def squared_norm(values: str) -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + x * x)"


def norm(values: str) -> str:
    """The Euclidean length of an array of doubles, however large or small they are."""
    return f"aggregate({values}, 0D, (length, x) -> hypot(length, x))"


def dot(left: str, right: str) -> str:
    """The dot product of two equally long arrays of doubles."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def is_finite(values: str) -> str:
    """Whether the array is present and holds no null, NaN or infinite element."""
    return f"coalesce(forall({values}, x -> abs(x) < double('inf')), false)"


def shared_entries(
    left_terms: str, left_values: str, right_terms: str, right_values: str
) -> str:
    """An array of (term, x, y): the terms that two sparse vectors share, with both values."""
    return f"""transform(array_intersect({left_terms}, {right_terms}), term -> named_struct(
        'term', term,
        'x', {left_values}[array_position({left_terms}, term) - 1],
        'y', {right_values}[array_position({right_terms}, term) - 1]))"""


def overlap(xy: str, xx: str, yy: str) -> str:
    """The overlap score of two unit vectors, from the sums of products over their shared terms."""
    return f"2 * {xy} / sqrt((1 + {xx}) * (1 + {yy}))"
