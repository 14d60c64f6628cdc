"""Statistical tests for whether a string could have been drawn uniformly from its alphabet."""

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import mul
from string import ascii_lowercase, ascii_uppercase, digits

_MIN_P_VALUE = 1e-300


@dataclass(frozen=True)
class Encoding:
    """An alphabet ordered by symbol value and split into character classes."""

    name: str
    classes: tuple[str, ...]

    @cached_property
    def values(self) -> dict[str, int]:
        """Mapping from each symbol to its numeric value."""
        return {symbol: value for value, symbol in enumerate("".join(self.classes))}


_SINGLE_CASE_ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex", (digits, "ABCDEF")),
    Encoding("base32", (ascii_uppercase, "234567")),
    Encoding("base32", (ascii_lowercase, "234567")),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36", (digits, ascii_uppercase)),
)
_MIXED_CASE_ENCODINGS = (
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits, "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits, "-_")),
)


def infer_encoding(token: str) -> Encoding | None:
    """Return the smallest common encoding whose alphabet covers the token, or None.

    A token without digits is far more likely to be a word than a single-case key, so it is tested
    against the mixed-case encodings only.
    """
    symbols = set(token)
    candidates = (
        _MIXED_CASE_ENCODINGS
        if symbols.isdisjoint(digits)
        else _SINGLE_CASE_ENCODINGS + _MIXED_CASE_ENCODINGS
    )
    return next(
        (encoding for encoding in candidates if symbols <= encoding.values.keys()), None
    )


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine the four tests' p-values by Fisher's method. Small values indicate non-randomness."""
    values = [encoding.values[symbol] for symbol in token]
    alphabet_size = len(encoding.values)
    counts = Counter(token)
    class_counts = [
        sum(counts.get(symbol, 0) for symbol in chars) for chars in encoding.classes
    ]
    p_values = (
        uniformity_p_value(
            [counts.get(symbol, 0) for symbol in encoding.values], [1] * alphabet_size
        ),
        uniformity_p_value(class_counts, list(map(len, encoding.classes))),
        runs_p_value([2 * value >= alphabet_size for value in values]),
        serial_correlation_p_value(values),
    )
    statistic = -2 * sum(math.log(max(p_value, _MIN_P_VALUE)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_p_value(counts: list[int], widths: list[int]) -> float:
    """Return the p-value of Pearson's chi-squared test that bin counts scale with bin widths."""
    density = sum(counts) / sum(widths)
    statistic = (
        sum(count * count / width for count, width in zip(counts, widths)) / density
    )
    return chi_squared_tail(statistic - sum(counts), len(counts) - 1)


def runs_p_value(flags: list[bool]) -> float:
    """Return the two-sided Wald-Wolfowitz p-value for too few or too many runs of equal flags."""
    n, n_true = len(flags), sum(flags)
    expected_runs = 1 + 2 * n_true * (n - n_true) / n
    if expected_runs <= 2:
        return min((n + 1) * 2.0 ** (1 - n), 1.0)
    runs = 1 + sum(previous != current for previous, current in pairwise(flags))
    variance = (expected_runs - 1) * (expected_runs - 2) / (n - 1)
    return math.erfc(abs(runs - expected_runs) / math.sqrt(2 * variance))


def serial_correlation_p_value(values: list[int]) -> float:
    """Return the two-sided p-value of Knuth's test for circular lag-1 serial correlation."""
    n, squared_sum = len(values), sum(values) ** 2
    denominator = n * sum(map(mul, values, values)) - squared_sum
    if not denominator:
        return 0.0
    correlation = (
        n * sum(map(mul, values, values[1:] + values[:1])) - squared_sum
    ) / denominator
    stddev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return math.erfc(abs(correlation + 1 / (n - 1)) / stddev / math.sqrt(2))


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-squared survival function at ``statistic`` using its finite series."""
    half_statistic = statistic / 2
    if half_statistic <= 0:
        return 1.0
    tail = math.erfc(math.sqrt(half_statistic)) if degrees_of_freedom % 2 else 0.0
    power = degrees_of_freedom % 2 / 2
    term = math.exp(-half_statistic) * half_statistic**power / math.gamma(power + 1)
    for _ in range(degrees_of_freedom // 2):
        tail, power = tail + term, power + 1
        term *= half_statistic / power
    return min(tail, 1.0)
