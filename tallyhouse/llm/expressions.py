"""Column expressions shared by the operators that run without Python on the executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `seed` and `columns` to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def powers_of_two(length: Column) -> Column:
    """Return the array 1, 2, 4, ... up to `length`, for folds whose stride doubles each step."""
    max_exponent = F.length(F.bin(greatest(length, lit(1)))) - 1
    return transform(
        sequence(lit(0), max_exponent), lambda exponent: F.pow(2, exponent).cast("int")
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums in O(n log n). Appending one at a time would be O(n^2)."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        numbers,
        lambda values: aggregate(powers_of_two(size(values)), values, add_shifted),
    )
