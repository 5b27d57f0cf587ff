"""The 50 data quality checks for the silver layer, and their settings."""

from dataclasses import dataclass
from decimal import Decimal

from tallyhouse.finance.reconciliation import reconcile_orders
from tallyhouse.functions.money import ONE_CENT
from tallyhouse.ledger import TABLES
from tallyhouse.operators.checks import (
    Check,
    ForeignKey,
    QueryCheck,
    RowRule,
    UniqueKey,
)


@dataclass(frozen=True)
class RuleSettings:
    """Validation settings. Bounds are inclusive; the defaults are the TPC-H value domains."""

    market_segments: tuple[str, ...] = (
        "AUTOMOBILE",
        "BUILDING",
        "FURNITURE",
        "HOUSEHOLD",
        "MACHINERY",
    )
    discount_range: tuple[Decimal, Decimal] = (Decimal("0.00"), Decimal("0.10"))
    tax_range: tuple[Decimal, Decimal] = (Decimal("0.00"), Decimal("0.08"))
    tolerance: Decimal = ONE_CENT


DEFAULT_SETTINGS = RuleSettings()
ORDER_TOTAL_CHECK_NAME = "order-total reconciliation"


def _foreign_key(
    child: str, parent: str, *columns: str, name: str | None = None
) -> ForeignKey:
    return ForeignKey(
        name or f"{child} -> {parent}", child, columns, parent, TABLES[parent].key
    )


PRIMARY_KEYS = tuple(
    UniqueKey(
        f"{name} {'composite ' if len(table.key) > 1 else ''}PK unique", name, table.key
    )
    for name, table in TABLES.items()
)
SINGLE_COLUMN_FOREIGN_KEYS = (
    _foreign_key("nation", "region", "n_regionkey"),
    _foreign_key("customer", "nation", "c_nationkey"),
    _foreign_key("supplier", "nation", "s_nationkey"),
    _foreign_key("partsupp", "part", "ps_partkey"),
    _foreign_key("partsupp", "supplier", "ps_suppkey"),
    _foreign_key("orders", "customer", "o_custkey"),
    _foreign_key("lineitem", "orders", "l_orderkey"),
    _foreign_key("lineitem", "part", "l_partkey"),
    _foreign_key("lineitem", "supplier", "l_suppkey"),
)
LINEITEM_PARTSUPP_FK = _foreign_key(
    "lineitem",
    "partsupp",
    "l_partkey",
    "l_suppkey",
    name="lineitem(part, supplier) -> partsupp",
)
FOREIGN_KEYS = (*SINGLE_COLUMN_FOREIGN_KEYS, LINEITEM_PARTSUPP_FK)


def not_null_rules() -> list[RowRule]:
    """Return a not-null rule for each required column."""
    return [
        RowRule.not_null(name, column)
        for name, table in TABLES.items()
        for column in table.required
    ]


def domain_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[RowRule]:
    """Return rules that restrict columns to a set of allowed values."""
    segments = settings.market_segments
    return [
        RowRule.one_of("market segment allowed", "customer", "c_mktsegment", segments)
    ]


def range_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[RowRule]:
    """Return range rules for discount and tax rates."""
    return [
        RowRule.between(
            "discount range", "lineitem", "l_discount", *settings.discount_range
        ),
        RowRule.between("tax range", "lineitem", "l_tax", *settings.tax_range),
    ]


def positive_rules() -> list[RowRule]:
    """Return rules that require positive prices, totals and quantities."""
    return [
        RowRule.positive("retail price positive", "part", "p_retailprice"),
        RowRule.positive("order total positive", "orders", "o_totalprice"),
        RowRule.positive("quantity positive", "lineitem", "l_quantity"),
        RowRule.positive("extended price positive", "lineitem", "l_extendedprice"),
    ]


def line_value_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[RowRule]:
    """Return the four rules for line rates and amounts, which also apply to line changes."""
    return [
        rule
        for rule in range_rules(settings) + positive_rules()
        if rule.table == "lineitem"
    ]


def row_rules(settings: RuleSettings = DEFAULT_SETTINGS) -> list[RowRule]:
    """Return all 31 row-level rules."""
    return (
        not_null_rules()
        + domain_rules(settings)
        + range_rules(settings)
        + positive_rules()
    )


def order_total_check(settings: RuleSettings = DEFAULT_SETTINGS) -> QueryCheck:
    """Return the check that reconciles each order total with its billed line amounts."""
    return QueryCheck(
        ORDER_TOTAL_CHECK_NAME,
        "orders + lineitem",
        lambda tables: reconcile_orders(
            tables["orders"], tables["lineitem"], settings.tolerance
        ).filter("is_mismatched"),
        f"tolerance={settings.tolerance}",
    )


def table_local_checks(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Check]:
    """Return the 39 single-table checks of the first validation phase."""
    return [*PRIMARY_KEYS, *row_rules(settings)]


def cross_table_checks(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Check]:
    """Return the second-phase checks: ten foreign keys and the order total reconciliation."""
    return [*FOREIGN_KEYS, order_total_check(settings)]


def all_checks(settings: RuleSettings = DEFAULT_SETTINGS) -> list[Check]:
    """Return the checks of both validation phases."""
    return table_local_checks(settings) + cross_table_checks(settings)
