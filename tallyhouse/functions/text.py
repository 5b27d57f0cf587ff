"""Text expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_like, regexp_replace, trim, when

_INTEGER_PATTERN = "-?[0-9]+"
_TYPE_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether `text` is null, empty or only spaces."""
    return trim_to_null(text).isNull()


def phone_digits(phone: Column | str) -> Column:
    """Extract a phone number's digits, returning null for placeholders with no nonzero digit."""
    return when(regexp_like(phone, lit("[1-9]")), regexp_replace(phone, "[^0-9]", ""))


def parse_strictly(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range.

    A plain cast is too lenient for financial data: it accepts '1e3', rounds '1.005' and parses
    '1998' as a date. Numbers must use ASCII digits with an optional minus sign and must not exceed
    the type's scale. Dates must be formatted as yyyy-MM-dd.
    """
    if data_type == "string":
        return text
    if decimal_match := re.fullmatch(r"decimal\(\d+,([1-9]\d*)\)", data_type):
        pattern = rf"{_INTEGER_PATTERN}(\.[0-9]{{1,{decimal_match[1]}}})?"
    elif data_type in _TYPE_PATTERNS:
        pattern = _TYPE_PATTERNS[data_type]
    else:
        raise ValueError(f"no strict spelling is defined for {data_type}")
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
