"""Schemas for the order ledger's eight tables and two change data capture (CDC) feeds.

Primary keys and required columns describe business rules that the source does not enforce, so
every job must handle nulls, duplicate rows and duplicate keys.
"""

from collections.abc import Mapping
from dataclasses import dataclass

AMOUNT_TYPE = "decimal(18,2)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: ordered columns and their types, primary key and required columns."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    required_besides_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.required_besides_key

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# Column names and their order follow the TPC-H schema.
REGION = Table(
    "region",
    {"r_regionkey": "bigint", "r_name": "string", "r_comment": "string"},
    key=("r_regionkey",),
)
NATION = Table(
    "nation",
    {
        "n_nationkey": "bigint",
        "n_name": "string",
        "n_regionkey": "bigint",
        "n_comment": "string",
    },
    key=("n_nationkey",),
    required_besides_key=("n_regionkey",),
)
CUSTOMER = Table(
    "customer",
    {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "bigint",
        "c_phone": "string",
        "c_acctbal": AMOUNT_TYPE,
        "c_mktsegment": "string",
        "c_comment": "string",
    },
    key=("c_custkey",),
    required_besides_key=("c_nationkey", "c_mktsegment"),
)
SUPPLIER = Table(
    "supplier",
    {
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_address": "string",
        "s_nationkey": "bigint",
        "s_phone": "string",
        "s_acctbal": AMOUNT_TYPE,
        "s_comment": "string",
    },
    key=("s_suppkey",),
    required_besides_key=("s_nationkey",),
)
PART = Table(
    "part",
    {
        "p_partkey": "bigint",
        "p_name": "string",
        "p_mfgr": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_container": "string",
        "p_retailprice": AMOUNT_TYPE,
        "p_comment": "string",
    },
    key=("p_partkey",),
    required_besides_key=("p_retailprice",),
)
PARTSUPP = Table(
    "partsupp",
    {
        "ps_partkey": "bigint",
        "ps_suppkey": "bigint",
        "ps_availqty": "int",
        "ps_supplycost": AMOUNT_TYPE,
        "ps_comment": "string",
    },
    key=("ps_partkey", "ps_suppkey"),
)
ORDERS = Table(
    "orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": AMOUNT_TYPE,
        "o_orderdate": "date",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "int",
        "o_comment": "string",
    },
    key=("o_orderkey",),
    required_besides_key=("o_custkey", "o_totalprice", "o_orderdate"),
)
LINEITEM = Table(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": AMOUNT_TYPE,
        "l_extendedprice": AMOUNT_TYPE,
        "l_discount": AMOUNT_TYPE,
        "l_tax": AMOUNT_TYPE,
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
    },
    key=("l_orderkey", "l_linenumber"),
    required_besides_key=(
        "l_partkey",
        "l_suppkey",
        "l_quantity",
        "l_extendedprice",
        "l_discount",
        "l_tax",
    ),
)

TABLES = {
    table.name: table
    for table in (REGION, NATION, CUSTOMER, SUPPLIER, PART, PARTSUPP, ORDERS, LINEITEM)
}

# A CDC record is this header followed by the row's full after-image. `op` is I, U or D; deletes
# populate only the key. Rows that share a change_id are duplicate deliveries of the same change.
CHANGE_HEADER = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}
ORDER_CHANGES = Table(
    "order_changes", {**CHANGE_HEADER, **ORDERS.types}, key=("change_id",)
)
LINE_CHANGES = Table(
    "line_changes", {**CHANGE_HEADER, **LINEITEM.types}, key=("change_id",)
)


def get_table(name: str) -> Table:
    """Look up a ledger table by name, raising ValueError if it is unknown."""
    if name not in TABLES:
        raise ValueError(
            f"{name!r} is not a ledger table; expected one of {sorted(TABLES)}"
        )
    return TABLES[name]
