"""Statistical randomness tests for short tokens, implemented as Column expressions.

The symbols of a generated key are drawn uniformly and independently from its encoding's alphabet.
Words, names and paths instead have skewed symbol frequencies, cluster in one part of the alphabet,
or contain ascending sequences. Each test returns a score that is approximately standard normal for
a random token (Knuth, The Art of Computer Programming, 3.3.2).
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    exp,
    greatest,
    lit,
    position,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tallyhouse.llm.expressions import let

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_BASE62_ALPHABET = _DIGITS + _UPPER + _LOWER

# (name, pattern, alphabet). The first matching pattern determines a token's encoding. Plain numbers
# and words are tested against the smallest key alphabet that could have produced them by chance.
ENCODINGS = (
    ("number", "[0-9]+", _DIGITS + "abcdef"),
    ("word", "[A-Za-z]+", _BASE62_ALPHABET),
    ("hex", "[0-9a-f]+", _DIGITS + "abcdef"),
    ("upper_hex", "[0-9A-F]+", _DIGITS + "ABCDEF"),
    ("base32", "[2-7A-Z]+", "234567" + _UPPER),
    ("base36", "[0-9a-z]+", _DIGITS + _LOWER),
    ("upper_base36", "[0-9A-Z]+", _DIGITS + _UPPER),
    ("base62", "[0-9A-Za-z]+", _BASE62_ALPHABET),
    ("base64", "[0-9A-Za-z+/]+", "+/" + _BASE62_ALPHABET),
    ("base64url", "[0-9A-Za-z_-]+", "-_" + _BASE62_ALPHABET),
    ("mixed", ".*", "+/-_" + _BASE62_ALPHABET),
)
N_TESTS = 4


def detect_encoding(token: Column) -> Column:
    """Return the name of the first encoding that matches the token."""
    matches = (
        when(token.rlike(f"^{pattern}$"), name) for name, pattern, _ in ENCODINGS
    )
    return coalesce(*matches)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of `symbols`, `classes`, `runs` and `serial` scores for an ASCII token."""
    alphabet_expr = coalesce(
        *(when(encoding == name, chars) for name, _, chars in ENCODINGS)
    )

    def compute_scores(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")
        return let(
            transform(split(token, ""), lambda symbol: position(symbol, alphabet) - 1),
            lambda values: struct(
                _symbol_uniformity(values, alphabet_size).alias("symbols"),
                _class_uniformity(token, alphabet).alias("classes"),
                _runs_test(values, alphabet_size).alias("runs"),
                _serial_correlation(values, alphabet_size).alias("serial"),
            ),
        )

    return let(alphabet_expr, compute_scores)


def chi_squared_statistic(scores: Column) -> Column:
    """Sum the squared scores. For a random token this is approximately chi-squared(N_TESTS)."""
    tests = ("symbols", "classes", "runs", "serial")
    return let(scores, lambda score: sum(score[test] * score[test] for test in tests))


def structured_p_value(observed: Column, length: Column, effect_size: float) -> Column:
    """Return P(statistic <= `observed`) when each symbol adds `effect_size` to the non-centrality.

    The statistic is non-central chi-squared, so its square root is nearly normal with variance 1.
    Only short structured tokens can look random by chance, so the p-value decreases with length.
    """
    z_score = sqrt(length * effect_size + (N_TESTS - 1)) - sqrt(observed)
    # Page's approximation of the normal tail probability.
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z * (1 + 0.04417 * z * z))))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _sum_adjacent_pairs(values: Column, combine) -> Column:
    """Sum `combine` over all pairs of adjacent values."""
    n_pairs = size(values) - 1
    return _array_sum(
        zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), combine)
    )


def _symbol_uniformity(values: Column, alphabet_size: Column) -> Column:
    """Compute chi-squared over symbol counts, normalized by the Wilson-Hilferty transformation."""

    def update_counts(acc: Column, value: Column) -> Column:
        n_repeats = when(acc["last"] == value, acc["equal"] + 1).otherwise(0.0)
        return _count_accumulator(value, n_repeats, acc["squares"] + 2 * n_repeats + 1)

    initial = _count_accumulator(lit(-1), lit(0.0), lit(0.0))
    sum_squares = aggregate(sort_array(values), initial, update_counts)["squares"]
    chi_squared = sum_squares * alphabet_size / size(values) - size(values)
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _count_accumulator(last: Column, n_repeats: Column, sum_squares: Column) -> Column:
    return struct(
        last.alias("last"), n_repeats.alias("equal"), sum_squares.alias("squares")
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the square root of chi-squared over uppercase, lowercase and other characters.

    A short token has too few symbols to cover the alphabet, but enough for these three classes.
    """

    def chi_squared_term(pattern: str) -> Column:
        proportion = regexp_count(alphabet, lit(pattern)) / F.length(alphabet)
        observed = regexp_count(token, lit(pattern))
        return let(
            proportion * F.length(token),
            lambda expected: try_divide(F.pow(observed - expected, 2), expected),
        )

    terms_expr = F.filter(
        array(*map(chi_squared_term, ("[A-Z]", "[a-z]", "[^A-Za-z]"))),
        lambda c: c.isNotNull(),
    )
    # Three classes have one more degree of freedom than a squared score, raising the mean by one.
    return let(
        terms_expr,
        lambda terms: sqrt(greatest(_array_sum(terms) - size(terms) + 2, lit(0.0))),
    )


def _runs_test(values: Column, alphabet_size: Column) -> Column:
    """Return the standardized number of runs in the lower or upper half of the alphabet."""
    n_transitions = _sum_adjacent_pairs(
        values,
        lambda a, b: ((a < alphabet_size / 2) != (b < alphabet_size / 2)).cast(
            "double"
        ),
    )
    n_pairs = size(values) - 1
    return (2 * n_transitions - n_pairs) / sqrt(n_pairs)


def _serial_correlation(values: Column, alphabet_size: Column) -> Column:
    """Return the standardized lag-1 autocorrelation of the symbol values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return sum_products / variance / sqrt(size(values) - 1)
