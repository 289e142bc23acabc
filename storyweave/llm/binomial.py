"""Exact binomial tails and confidence bounds as Spark SQL, for any number of trials."""

from __future__ import annotations

from storyweave.functions.vectors import double

# Counts further from the mean than this many standard deviations, plus the same number of terms,
# are negligible at double precision.
MAX_TAIL_TERMS = 40
BISECTION_STEPS = 40
MAX_EXACT_FACTORIAL = 20


def binomial_cdf(k: str, n: str, rate: str) -> str:
    """Compute the probability of at most `k` successes in `n` trials, for 0 < `rate` < 1."""
    mean = f"bigint({n} * {rate})"
    radius = f"ceil({MAX_TAIL_TERMS} * (sqrt({n} * {rate}) + 1))"
    counts = f"sequence(greatest(least({k}, {mean}) - {radius}, 0), least({k}, {mean} + {radius}))"
    log_coeff = (
        f"{_log_factorial(n)} - {_log_factorial('j')} - {_log_factorial(f'({n} - j)')}"
    )
    pmf = f"exp({log_coeff} + j * ln({rate}) + ({n} - j) * log1p(-{rate}))"
    return f"least(aggregate({counts}, 0D, (total, j) -> total + {pmf}), 1D)"


def clopper_pearson_upper_bound(k: str, n: str, alpha: float) -> str:
    """Find the Clopper-Pearson upper bound by bisection: the rate at which P(X <= k) = `alpha`."""
    midpoint = "((known.low + known.high) / 2)"
    return f"""aggregate(
        sequence(1, {BISECTION_STEPS}),
        named_struct('low', 0D, 'high', 1D),
        (known, pass) -> if({binomial_cdf(k, n, midpoint)} > {double(alpha)},
            named_struct('low', {midpoint}, 'high', known.high),
            named_struct('low', known.low, 'high', {midpoint}))).high"""


def _log_factorial(n: str) -> str:
    """Compute ln(n!), using Stirling's series (accurate to 12 decimals) if n! overflows a long."""
    x = f"double({n})"
    series = f"1 / (12 * {x}) - 1 / (360 * pow({x}, 3)) + 1 / (1260 * pow({x}, 5))"
    stirling = f"{x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + {series}"
    return f"if({n} <= {MAX_EXACT_FACTORIAL}, ln(factorial(int({n}))), {stirling})"
