"""Test money and text expressions, and parsing and type conversion of source rows."""

import datetime
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.money import billed_amount, rankable_mean
from tallyhouse.functions.text import is_blank, parse_strictly, phone_digits
from tallyhouse.ledger import AMOUNT_TYPE, LINEITEM
from tallyhouse.operators.conform import conform_types, parse_delimited
from tallyhouse.operators.frames import create_local_df
from tests.ledgers import expected_billed_amount, create_df, make_line_item


def evaluate(spark, expression, values, data_type="string") -> list:
    rows = (
        create_local_df(spark, zip(values), f"value {data_type}")
        .select(expression)
        .collect()
    )
    return [row[0] for row in rows]


def test_billed_amount_floors_after_discount_and_after_tax(spark):
    lines = [
        make_line_item(1, 1, "100.01", "0.01", "0.08"),
        make_line_item(1, 2, "1.15"),
        make_line_item(1, 3, "-100.01", "0.01", "0.08"),
        make_line_item(1, 4, "5.00", tax=None),
    ]
    amounts = [
        row[0]
        for row in create_df(spark, LINEITEM, lines).select(billed_amount()).collect()
    ]
    assert amounts == [Decimal("106.92"), Decimal("1.15"), Decimal("-106.94"), None]


def test_billed_amount_is_exact_up_to_max_precision(spark):
    rng = random.Random(0)

    def random_amount(digits: int) -> Decimal:
        return Decimal(rng.randrange(1 - 10**digits, 10**digits)).scaleb(-2)

    lines = [
        make_line_item(
            1, n, random_amount(rng.randint(1, 18)), random_amount(3), random_amount(3)
        )
        for n in range(2000)
    ]
    amounts = [
        row[0]
        for row in create_df(spark, LINEITEM, lines).select(billed_amount()).collect()
    ]
    assert amounts == [expected_billed_amount(row) for row in lines]


def test_rankable_mean_is_identical_for_equivalent_fractions(spark):
    large_amount = Decimal("123456789012345.6789")
    totals = [
        (Decimal("0.1"), 1),
        (Decimal("0.3"), 3),
        (large_amount, 7),
        (large_amount * 11, 77),
        (None, 0),
    ]
    totals_df = create_local_df(spark, totals, "amount decimal(38,4), n bigint")
    a, b, c, d, empty_mean = (
        row[0] for row in totals_df.select(rankable_mean("amount", "n")).collect()
    )
    assert a == b == 0.1
    assert c == d == pytest.approx(float(large_amount / 7), rel=1e-15)
    assert empty_mean is None


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    values = [None, "", "  ", "\t", " ", " x "]
    assert evaluate(spark, is_blank("value"), values) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_phone_digits_keeps_only_ascii_digits(spark):
    # The phone numbers are synthetic.
    phones = ["(555) 010-0", "000-000", "n/a", "٥٥٥", None]
    assert evaluate(spark, phone_digits("value"), phones) == [
        "5550100",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["+1", "1.0", "2147483648", "1\n"],
        ),
        ("bigint", {"0" * 30 + "1": 1}, ["9223372036854775808", "٣", "1e3", "-"]),
        (
            AMOUNT_TYPE,
            {"-1.5": Decimal("-1.5"), "3": 3},
            ["1.", ".5", "1.005", "NaN", "1" + "0" * 16],
        ),
        (
            "date",
            {"0001-01-01": datetime.date.min, "1996-02-29": datetime.date(1996, 2, 29)},
            ["0000-01-01", "1997-02-29", "1998-1-1", "1998", "1998-01-01T00"],
        ),
    ],
)
def test_strict_parsing(spark, data_type, accepted, refused):
    parsed = evaluate(
        spark, parse_strictly(col("value"), data_type), [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_parse_delimited_assigns_first_matching_status(spark):
    # The malformed lines are synthetic.
    lines = [" id |anything|else", "1", "", "1|a|b", "x|a", ' 1 | "a ', "|"]
    raw_df = create_local_df(spark, zip(lines), "text string")
    parsed_df = parse_delimited(raw_df, "text", {"id": "int", "note": "string"}).drop(
        "text"
    )
    assert parsed_df.collect() == [
        ("header", None, None),
        *[("field_count", None, None)] * 3,
        ("bad_value", None, None),
        ("ok", 1, '"a'),
        ("ok", None, None),
    ]


def test_conform_types_rounds_doubles_from_shortest_repr(spark):
    rng = random.Random(0)
    numbers = [1.005, 2.675, -0.005, -0.0, 1e16, math.nan, -math.inf, None]
    numbers += [rng.randrange(10 ** rng.randint(1, 19)) / 1000 for _ in range(5000)]

    def expected_row(number: float | None) -> tuple:
        if number is None or not abs(number) < 1e16:
            return None, number is not None
        rounded = Decimal(repr(number)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded, rounded != Decimal(repr(number))

    conformed_df = conform_types(
        create_local_df(spark, zip(numbers), "price double"), {"price": AMOUNT_TYPE}
    )
    assert conformed_df.collect() == [expected_row(number) for number in numbers]


def test_conform_types_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="price"):
        conform_types(spark.range(1), {"id": "int", "price": AMOUNT_TYPE})
