"""Calendar period expressions. A null date produces a null period."""

import calendar
import datetime
import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, isnull, lit, month, trunc


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month")


def month_label(date: Column | str) -> Column:
    """Format the date as yyyy-MM. Formatting is slow, so group by `month_start` first."""
    return date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Return a sequential index that increases by one with each calendar month."""
    return F.year(date) * 12 + month(date) - 1


def in_year(date: str, year: int) -> Column:
    """Build a year filter that supports predicate pushdown, unlike `year(date) = ...`."""
    return col(date).between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))


def in_months(date: str, month_starts: Collection[datetime.date | None]) -> Column:
    """Build a filter for the given months, using date ranges to allow predicate pushdown.

    Include None in `month_starts` to match rows with a null date.
    """
    date_ranges: list[list[datetime.date]] = []
    for start in sorted(filter(None, month_starts)):
        end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
        if date_ranges and (start - date_ranges[-1][1]).days == 1:
            date_ranges[-1][1] = end
        else:
            date_ranges.append([start, end])
    predicates = (col(date).between(first, last) for first, last in date_ranges)
    return reduce(
        operator.or_, predicates, isnull(date) if None in month_starts else lit(False)
    )


def month_window(date: Column | str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window bounded by calendar month offsets from each row's month.

    The window is unpartitioned, so it is intended for small DataFrames with one row per month.
    """
    return Window.orderBy(month_number(date)).rangeBetween(start_offset, end_offset)
