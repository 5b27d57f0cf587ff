"""Column expressions for monetary amounts.

Amounts stay decimal end to end, so totals are exact and do not depend on row order.
Only averages and ratios become doubles, through a single division of exact totals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, try_mod

ONE_CENT = Decimal("0.01")


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def net_revenue() -> Column:
    """Return a line item's reported revenue: its price after discount and before tax, unrounded."""
    return (col("l_extendedprice") * (1 - col("l_discount"))).cast("decimal(38,4)")


def with_tax(amount: Column | str) -> Column:
    """Return `amount` plus the line item's tax, unrounded."""
    return _column(amount) * (1 + col("l_tax"))


def tax_inclusive_revenue() -> Column:
    """Return a line item's price after discount and tax, unrounded."""
    return with_tax(net_revenue()).cast("decimal(38,6)")


def floor_to_cents(amount: Column | str) -> Column:
    """Round down to whole cents. Negative amounts (credits) round away from zero."""
    return floor(amount, lit(2))


def billed_amount() -> Column:
    """Return a line's contribution to the order total, floored after discount and again after tax."""
    return floor_to_cents(with_tax(floor_to_cents(net_revenue()))).cast("decimal(38,2)")


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null `amount` with a zero of the same type."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null for a group with no non-null values."""
    return zero_if_null(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def rankable_mean(amount: Column | str, count: Column | str) -> Column:
    """Return `amount / count` as a double that is identical for equivalent fractions.

    Floating-point division gives different results for 0.3 / 3 and 0.1 / 1, so tied values would
    rank differently, and Spark keeps only six decimal places when dividing a 38-digit decimal.
    The remainder is therefore divided separately.
    """
    amount, count = _column(amount), _column(count)
    remainder = try_mod(amount, count)
    quotient = try_divide(amount - remainder, count)
    return quotient.cast("double") + try_divide(remainder, count).cast("double")
