"""The four revenue marts, and the order-level revenue that three of them are built from.

Inputs may contain duplicates and nulls. Results follow standard join semantics: duplicate rows are
counted, duplicate keys multiply matches and null keys never match. To avoid join fan-out, line
items are pre-aggregated and customers and suppliers are deduplicated with counts before each join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, when, year

from tallyhouse.functions.money import (
    billed_amount,
    net_revenue,
    zero_if_null,
    rankable_mean,
    safe_divide,
    tax_inclusive_revenue,
)
from tallyhouse.operators.frames import deduplicate_with_counts, sum_by
from tallyhouse.operators.joins import lookup_join, lookup_join_grouped

CUSTOMER_GRAIN = ("c_custkey", "c_name", "c_mktsegment")
SUPPLIER_GRAIN = ("s_suppkey", "s_name")
# Net revenue column of each mart that accounts for all net revenue.
NET_REVENUE_COLUMNS = {
    "customer_revenue": "total_net_revenue",
    "yearly_revenue": "net_revenue_discount",
    "supplier_performance": "supplier_net_revenue",
}


def line_amounts(lineitem: DataFrame) -> DataFrame:
    """Return the gross, net, tax-inclusive and billed amounts of each line item."""
    return lineitem.select(
        "l_orderkey",
        "l_linenumber",
        col("l_extendedprice").alias("gross_revenue"),
        net_revenue().alias("net_revenue"),
        tax_inclusive_revenue().alias("tax_inclusive_revenue"),
        billed_amount().alias("line_total"),
    )


def with_line_totals(
    orders: DataFrame, lineitem: DataFrame, how: str = "inner", **measures: Column
) -> DataFrame:
    """Sum line item `measures` by order and join them to `orders`. A left join keeps all orders."""
    order_totals = sum_by(lineitem, "l_orderkey", **measures)
    return lookup_join_grouped(orders, order_totals, "o_orderkey", "l_orderkey", how)


def with_order_period(lines: DataFrame, orders: DataFrame, period: Column) -> DataFrame:
    """Join line items to dated orders, adding the order's `period` and row count (`copies`)."""
    periods = deduplicate_with_counts(
        orders.filter(isnotnull("o_orderdate")), "o_orderkey", period
    )
    return lookup_join(lines, periods, {"l_orderkey": "o_orderkey"})


def order_revenue(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return each order row with its `line_count` and `gross`, `net` and `tax_inclusive` revenue.

    All four are null for orders without line items. Spark prunes any that are unused.
    """
    headers = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    return with_line_totals(headers, lineitem, "left", **_revenue_components())


def order_metrics(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return `order_revenue` plus the header and calculated totals, for reuse by monitoring."""
    headers = orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    measures = _revenue_components() | {"calculated_order_total": billed_amount()}
    return with_line_totals(headers, lineitem, "left", **measures)


def _revenue_components() -> dict[str, Column]:
    return {
        "line_count": lit(1),
        "gross": col("l_extendedprice"),
        "net": net_revenue(),
        "tax_inclusive": tax_inclusive_revenue(),
    }


def filter_orders_with_lines(revenue: DataFrame) -> DataFrame:
    """Filter `order_revenue` to rows with at least one line item."""
    return revenue.filter(col("line_count").isNotNull())


def with_customers(
    revenue: DataFrame, customer: DataFrame, *attributes: str
) -> DataFrame:
    """Add customer `attributes` and the number of customer rows that share them (`copies`)."""
    customers = deduplicate_with_counts(customer, "c_custkey", *attributes)
    return lookup_join(revenue, customers, {"o_custkey": "c_custkey"})


def aggregate_by_account(revenue: DataFrame) -> DataFrame:
    """Sum the additive customer measures by `o_custkey`."""
    return sum_by(
        revenue.filter(isnotnull("o_custkey")),
        "o_custkey",
        net=col("net"),
        keyed_orders=isnotnull("o_orderkey").cast("int"),
        orders=lit(1),
    )


def customer_revenue(customer: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute net revenue, order count and average order value per customer.

    Customers without orders get zeros. An order without line items counts as a zero-value order.
    """
    return build_customer_mart(customer, aggregate_by_account(revenue))


def build_customer_mart(customer: DataFrame, account_totals: DataFrame) -> DataFrame:
    """Build the customer mart from the output of `aggregate_by_account`."""
    customers = deduplicate_with_counts(customer, *CUSTOMER_GRAIN)
    return lookup_join_grouped(
        customers, account_totals, "c_custkey", "o_custkey", "left"
    ).select(
        *CUSTOMER_GRAIN,
        zero_if_null(col("net") * col("copies")).alias("total_net_revenue"),
        zero_if_null(col("keyed_orders") * col("copies")).alias("total_orders"),
        zero_if_null(safe_divide("net", "orders")).alias("avg_order_value"),
    )


def yearly_revenue(revenue: DataFrame) -> DataFrame:
    """Aggregate gross, net and tax-inclusive revenue by order year."""
    return (
        filter_orders_with_lines(revenue)
        .groupBy(year("o_orderdate").alias("year"))
        .agg(
            F.sum("gross").cast("decimal(38,2)").alias("gross_revenue"),
            F.sum("net").alias("net_revenue_discount"),
            F.sum("tax_inclusive").alias("net_revenue_discount_tax"),
        )
    )


def aggregate_by_supplier(
    lineitem: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Sum the additive supplier measures by `l_suppkey`. A `weight` of -1 retracts a line item."""
    measures = {
        "line_count": lit(1),
        "net": net_revenue(),
        "discount_sum": col("l_discount").cast("decimal(38,2)"),
        "discount_count": isnotnull("l_discount").cast("int"),
    }
    if weight is not None:
        measures = {name: measure * weight for name, measure in measures.items()}
    return sum_by(lineitem.filter(isnotnull("l_suppkey")), "l_suppkey", **measures)


def supplier_performance(supplier: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Compute net revenue and unweighted mean discount per supplier (zero if it has no lines)."""
    suppliers = deduplicate_with_counts(supplier, *SUPPLIER_GRAIN)
    totals = aggregate_by_supplier(lineitem)
    return lookup_join_grouped(
        suppliers, totals, "s_suppkey", "l_suppkey", "left"
    ).select(
        *SUPPLIER_GRAIN,
        zero_if_null(col("net") * col("copies")).alias("supplier_net_revenue"),
        zero_if_null(safe_divide("discount_sum", "discount_count")).alias(
            "avg_discount"
        ),
    )


def segment_yearly_order_value(customer: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute average order value and distinct order count by year and market segment.

    Unlike the customer mart, this excludes orders without line items.
    """
    copies, net = col("copies"), col("net")
    mean = rankable_mean(F.sum(net * copies), F.sum(when(net.isNotNull(), copies)))
    return (
        with_customers(filter_orders_with_lines(revenue), customer, "c_mktsegment")
        .groupBy(year("o_orderdate").alias("year"), "c_mktsegment")
        .agg(
            mean.alias("avg_order_value"),
            count_distinct("o_orderkey").alias("order_count"),
        )
    )


def build_marts(
    tables: Mapping[str, DataFrame], revenue: DataFrame
) -> dict[str, DataFrame]:
    """Build all four marts, keyed by table name, from the ledger and its `order_revenue`."""
    return {
        "customer_revenue": customer_revenue(tables["customer"], revenue),
        "yearly_revenue": yearly_revenue(revenue),
        "supplier_performance": supplier_performance(
            tables["supplier"], tables["lineitem"]
        ),
        "segment_yearly_order_value": segment_yearly_order_value(
            tables["customer"], revenue
        ),
    }
