"""Small ledger datasets for tests. All names, phones, addresses and malformed records are synthetic."""

import datetime
import math
import random
from collections.abc import Iterable, Mapping
from decimal import ROUND_FLOOR, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ledger import (
    AMOUNT_TYPE,
    LINE_CHANGES,
    LINEITEM,
    ORDER_CHANGES,
    ORDERS,
    TABLES,
    Table,
)

type Ledger = dict[str, list[dict]]

START_TIME = datetime.datetime(1998, 8, 3)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(18, 2),
}
ORDER_LANDING = Table(
    "order_landing",
    {"record_id": "bigint", "file_name": "string", "raw_line": "string"},
    (),
)
LINEITEM_WITH_DOUBLES = Table(
    "lineitem",
    {c: "double" if t == AMOUNT_TYPE else t for c, t in LINEITEM.types.items()},
    (),
)


def to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table. Missing columns are null; amounts and dates may be strings."""
    parsers = {AMOUNT_TYPE: Decimal, "date": datetime.date.fromisoformat}

    def cast_value(value: object, data_type: str) -> object:
        parse = parsers.get(data_type)
        return parse(str(value)) if parse and value is not None else value

    records = [
        {c: cast_value(row.get(c), t) for c, t in table.types.items()} for row in rows
    ]
    schema = pa.schema((c, ARROW_TYPES[t]) for c, t in table.types.items())
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def create_table_dfs(spark: SparkSession, ledger: Ledger) -> dict[str, DataFrame]:
    return {
        name: create_df(spark, table, ledger.get(name, ()))
        for name, table in TABLES.items()
    }


def write(output_dir: Path, ledger: Ledger) -> str:
    """Write all query input tables as Parquet. Tables missing from `ledger` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            to_arrow_table(table, ledger.get(name, ())),
            output_dir / f"src_{name}.parquet",
        )
        pq.write_table(
            to_arrow_table(table, ()).remove_column(1), output_dir / f"{name}.parquet"
        )
    for table in (ORDER_CHANGES, LINE_CHANGES, ORDER_LANDING):
        pq.write_table(
            to_arrow_table(table, ledger.get(table.name, ())),
            output_dir / f"{table.name}.parquet",
        )
    float_line_items = to_arrow_table(
        LINEITEM_WITH_DOUBLES, ledger.get("floating_lines", ())
    )
    pq.write_table(float_line_items, output_dir / "lineitem.parquet")
    return str(output_dir)


def make_order(
    order_key, customer_key, total_price, date="1997-01-15", **extra_columns
) -> dict:
    return dict(
        o_orderkey=order_key,
        o_custkey=customer_key,
        o_totalprice=total_price,
        o_orderdate=date,
        **extra_columns,
    )


def make_line_item(
    order_key,
    line_number,
    price,
    discount="0",
    tax="0",
    supplier=1,
    part=1,
    quantity="1",
) -> dict:
    values = (order_key, part, supplier, line_number, quantity, price, discount, tax)
    return dict(zip(LINEITEM.columns, values))


def make_customer(key, segment="BUILDING", name=None, **extra_columns) -> dict:
    return dict(
        c_custkey=key,
        c_name=name or f"Buyer {key}",
        c_mktsegment=segment,
        **extra_columns,
    )


def make_change(
    change_id: int, op: str, minute: int, row: Mapping, delay_seconds: float = 0
) -> dict:
    changed_at = START_TIME + datetime.timedelta(minutes=minute)
    received_at = changed_at + datetime.timedelta(seconds=delay_seconds)
    return dict(
        row, change_id=change_id, op=op, changed_at=changed_at, received_at=received_at
    )


def expected_billed_amount(row: Mapping) -> Decimal | None:
    """Compute a line item's billed amount without Spark."""
    amounts = [row[column] for column in ("l_extendedprice", "l_discount", "l_tax")]
    if None in amounts:
        return None
    price, discount, tax = map(Decimal, amounts)
    net = (price * (1 - discount)).quantize(Decimal("0.01"), ROUND_FLOOR)
    return (net * (1 + tax)).quantize(Decimal("0.01"), ROUND_FLOOR)


def make_clean_ledger() -> Ledger:
    """Build a ledger that passes every check and can be verified by hand. Net revenue is 280.1599."""
    return {
        "region": [{"r_regionkey": 0, "r_name": "Inland"}],
        "nation": [{"n_nationkey": 0, "n_name": "Examplia", "n_regionkey": 0}],
        "customer": [
            make_customer(1, "BUILDING", c_nationkey=0),
            make_customer(2, "MACHINERY", c_nationkey=0),
            make_customer(3, "BUILDING", c_nationkey=0),
        ],
        "supplier": [
            {"s_suppkey": k, "s_name": f"Seller {k}", "s_nationkey": 0}
            for k in (1, 2, 3)
        ],
        "part": [{"p_partkey": 1, "p_retailprice": "50"}],
        "partsupp": [
            {"ps_partkey": 1, "ps_suppkey": k, "ps_supplycost": "20"} for k in (1, 2)
        ],
        "orders": [
            make_order(10, 1, "98.35", "1997-01-15", o_comment=' two\nlines\t"é" | '),
            make_order(11, 1, "10.00", "1997-02-01"),
            make_order(12, 2, "106.93", "1997-02-10"),
            make_order(13, 2, "45.00", "1998-03-05"),
            make_order(14, 1, "45.00", "1998-03-20"),
        ],
        "lineitem": [
            make_line_item(10, 1, "100.00", "0.10", "0.08"),
            make_line_item(10, 2, "1.15", supplier=2),
            make_line_item(12, 1, "100.01", "0.01", "0.08"),
            make_line_item(13, 1, "50.00", "0.10", supplier=2),
            make_line_item(14, 1, "45.00", supplier=2),
        ],
    }


def make_dirty_ledger(seed: int) -> Ledger:
    """Generate a random, low-cardinality ledger with frequent nulls, duplicates, ties and key conflicts."""
    rng = random.Random(seed)
    choice, large_key = rng.choice, 2**40 + 1
    order_keys = [-3, *range(60), large_key]
    customer_keys = [*range(16), large_key]
    dates = [
        "1899-12-31",
        "1995-03-01",
        "1996-02-29",
        "1997-01-01",
        "1997-12-31",
        "1998-02-28",
    ]
    texts = ["a", "A", "a ", "", "é", "é", "𝄞", "～"]

    def random_line_item(order_key: int, line_number: int) -> dict:
        price = choice(
            ["1.15", "100.01", "50.00", "50.00", "987654321.09"] * 4 + ["0", "-20.55"]
        )
        discount = choice(["0", "0.01", "0.10"] * 7 + ["0.11", "5"])
        tax = choice(["0", "0.08"] * 10 + ["-0.02"])
        return make_line_item(
            order_key,
            line_number,
            price,
            discount,
            tax,
            choice(range(8)),
            choice(range(4)),
            choice("1137"),
        )

    def random_order(order_key: int, line_items: list[dict]) -> dict:
        billing_error = choice([{}] * 6 + [{"l_tax": "0"}, {"l_discount": "0"}])
        total = sum(
            expected_billed_amount(row | billing_error) or 0 for row in line_items
        )
        total += Decimal(choice(["0"] * 5 + ["0.01", "-0.01", "0.02", "50"]))
        return make_order(
            order_key,
            choice(customer_keys),
            total,
            choice(dates),
            o_clerk=choice(texts),
        )

    def corrupt_rows(rows: list[dict], fraction: float = 0.08) -> list[dict]:
        """Null out some values, then add exact duplicates and duplicates with one column resampled."""
        rows = [
            r | {choice(list(r)): None} if rng.random() < 2 * fraction else r
            for r in rows
        ]
        n_extra = math.ceil(len(rows) * fraction)
        columns = rng.choices(list(rows[0]), k=n_extra)
        conflicting_rows = [
            choice(rows) | {column: choice(rows)[column]} for column in columns
        ]
        return rows + rng.choices(rows, k=n_extra) * 2 + conflicting_rows

    def make_change_log(make_row) -> list[dict]:
        delays = [0, 0, 3600, 3600.000001, 90_000]
        changes = [
            make_change(
                i,
                choice("IUUUD"),
                choice([0, 0, 1, 2, 1440]),
                make_row(),
                choice(delays),
            )
            for i in rng.sample(range(1000), 120)
        ]
        return rng.sample(changes + rng.choices(changes, k=25), 145)

    def maybe_inject_null(row: dict, key_columns: tuple[str, ...]) -> dict:
        return (
            row | {choice([c for c in row if c not in key_columns]): None}
            if rng.random() < 0.2
            else row
        )

    lines_by_order = {
        key: [random_line_item(key, n) for n in range(choice([0, 1, 1, 2, 3]))]
        for key in order_keys
    }
    changed_keys = [*order_keys[30:], *range(100, 125)]
    segments = ["BUILDING", "MACHINERY", "FURNITURE"] * 6 + [
        "building",
        " BUILDING",
        "  ",
        "\t",
    ]
    phones = [
        "555-0100",
        "(555) 0100",
        "000-000",
        "n/a",
        *(f"555-01{n}" for n in range(10, 30)),
    ]
    addresses = [
        " ",
        "",
        *(f"{pad}{n} Mock Lane" for n in range(9) for pad in ("", " ", "\t")),
    ]
    float_values = [0.1, 0.104, 1.005, 2.675, -0.005, -0.0, 1e-9, 9999.995, 1e16]
    float_values += [math.nan, math.inf, None]
    nation_keys = [0, 1] * 8 + [2, 3, 4, 7]
    return {
        "region": [
            {"r_regionkey": k, "r_name": choice(texts)} for k in (0, 1, 2, 2, None)
        ],
        "nation": [
            {"n_nationkey": k, "n_name": choice([*texts, None]), "n_regionkey": region}
            for k, region in (
                (0, 0),
                (1, 1),
                (2, 2),
                (2, 0),
                (3, None),
                (4, 9),
                (None, 0),
            )
        ],
        "customer": corrupt_rows(
            [
                make_customer(
                    k, choice(segments), choice(texts), c_nationkey=choice(nation_keys)
                )
                | {"c_phone": choice(phones), "c_address": choice(addresses)}
                for k in [*customer_keys[1:], 2, 3]
            ]
        ),
        "supplier": corrupt_rows(
            [
                {"s_suppkey": k, "s_name": choice(texts), "s_nationkey": k % 2}
                for k in range(1, 10)
            ]
        ),
        "part": corrupt_rows(
            [
                {"p_partkey": k, "p_brand": choice("XY"), "p_retailprice": 8 - k}
                for k in range(10)
            ]
        ),
        "partsupp": corrupt_rows(
            [
                {
                    "ps_partkey": p,
                    "ps_suppkey": s,
                    "ps_supplycost": choice(["0.33", "7"]),
                }
                for p in range(5)
                for s in range(9)
                if rng.random() < 0.95
            ]
        ),
        "orders": corrupt_rows(
            [
                random_order(key, lines_by_order[key])
                for key in [*order_keys[2:], 20, 40]
            ]
        ),
        "lineitem": corrupt_rows(
            [row for rows in lines_by_order.values() for row in rows]
        ),
        "order_changes": make_change_log(
            lambda: maybe_inject_null(
                random_order(k := choice(changed_keys), lines_by_order.get(k, [])),
                ORDERS.key,
            )
        ),
        "line_changes": make_change_log(
            lambda: maybe_inject_null(
                random_line_item(choice(changed_keys), choice([0, 1])), LINEITEM.key
            )
        ),
        "order_landing": [
            {
                "record_id": i,
                "file_name": f"export{i % 3}.txt",
                "raw_line": _make_fuzzed_export_line(rng),
            }
            for i in range(300)
        ],
        "floating_lines": [
            make_line_item(
                i,
                1,
                *rng.choices([1.5] * 30 + float_values, k=3),
                quantity=choice(float_values),
            )
            for i in range(80)
        ],
    }


def _make_fuzzed_export_line(rng: random.Random) -> str:
    """Build an export line with one field set to an edge-case value, occasionally truncating the line."""
    fields = ["7", "8", "F", "10.50", "1998-02-28", "1-RUSH", "Desk-1", "0", "note"]
    numbers = ["007", "-1", "+1", "1e3", "1.0", "1.", ".5", "1.234", "1,50", "NaN"]
    numbers += ["٣", "1\n", "\t1"]
    boundary_values = [
        "2147483648",
        "9223372036854775807",
        "9223372036854775808",
        "9" * 16,
        "1" + "0" * 16,
    ]
    dates = ["1998-02-30", "0000-01-01", "0001-01-01", "1582-10-10"]
    dates += ["1998-1-1", "01/02/1998", "1998"]
    strings = ["", "  ", " 5 ", "a|b", '"a|b"', "o_orderkey", " o_orderkey"]
    position = rng.choice([0, 0, 1, 3, 3, 4, 4, 7, 8])
    fields[position] = rng.choice(
        (dates if position == 4 else numbers + boundary_values) + strings
    )
    return "|".join(fields[: rng.choice([9] * 20 + [0, 4])])
