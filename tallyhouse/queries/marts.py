"""Queries for line-level revenue, order-level revenue and the four gold marts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance import marts
from tallyhouse.functions.money import zero_if_null
from tallyhouse.queries.sql_terms import (
    BILLED_AMOUNT,
    NET_REVENUE,
    ORDER_LINES,
    customer_mart_sql,
)
from tallyhouse.sources.extract import Source


def load_order_revenue(source: Source) -> DataFrame:
    """Compute `order_revenue` from the source orders and line items."""
    return marts.order_revenue(*source.open("orders", "lineitem"))


def load_customers_and_revenue(source: Source) -> tuple[DataFrame, DataFrame]:
    """Return the customer table and the `order_revenue` computed from the source."""
    customer, orders, lineitem = source.open("customer", "orders", "lineitem")
    return customer, marts.order_revenue(orders, lineitem)


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's gross, net, tax-inclusive and billed amounts as exact decimals."""
    return marts.line_amounts(Source.folder(spark, data_dir)["lineitem"])


LINE_REVENUE_SQL = f"""
    SELECT l_orderkey, l_linenumber, l_extendedprice AS gross_revenue, {NET_REVENUE} AS net_revenue,
           {NET_REVENUE} * (1 + l_tax) AS tax_inclusive_revenue, {BILLED_AMOUNT} AS line_total
    FROM src_lineitem
"""


def line_total_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's billed amount and the truncation error from flooring to cents."""
    return line_revenue(spark, data_dir).selectExpr(
        "l_orderkey",
        "l_linenumber",
        "line_total",
        "tax_inclusive_revenue - line_total AS truncated",
    )


LINE_TOTAL_TRUNCATED_SQL = f"""
    SELECT l_orderkey, l_linenumber, {BILLED_AMOUNT} AS line_total,
           {NET_REVENUE} * (1 + l_tax) - {BILLED_AMOUNT} AS truncated
    FROM src_lineitem
"""


def order_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's line count and net revenue, both zero if it has no line items."""
    return load_order_revenue(Source.folder(spark, data_dir)).select(
        "o_orderkey",
        "o_custkey",
        "o_orderdate",
        zero_if_null("line_count").alias("line_count"),
        zero_if_null("net").alias("order_net_revenue"),
    )


ORDER_NET_REVENUE_SQL = f"""
    SELECT o_orderkey, o_custkey, o_orderdate, coalesce(lines, 0) AS line_count,
           coalesce(net, 0) AS order_net_revenue
    FROM src_orders LEFT JOIN (
        SELECT l_orderkey, count(*) AS lines, sum({NET_REVENUE}) AS net FROM src_lineitem GROUP BY ALL
    ) ON l_orderkey = o_orderkey
"""


def gold_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer mart: net revenue, order count and average order value per customer."""
    source = Source.folder(spark, data_dir)
    return marts.customer_revenue(*load_customers_and_revenue(source))


GOLD_CUSTOMER_REVENUE_SQL = customer_mart_sql()


def gold_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly mart: gross, net and tax-inclusive revenue per order year."""
    return marts.yearly_revenue(load_order_revenue(Source.folder(spark, data_dir)))


GOLD_YEARLY_REVENUE_SQL = f"""
    SELECT year(o_orderdate)::INT AS year, sum(l_extendedprice) AS gross_revenue,
           sum({NET_REVENUE}) AS net_revenue_discount, sum({NET_REVENUE} * (1 + l_tax)) AS net_revenue_discount_tax
    FROM {ORDER_LINES} GROUP BY ALL
"""


def gold_supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier mart: net revenue and average discount per supplier."""
    source = Source.folder(spark, data_dir)
    return marts.supplier_performance(*source.open("supplier", "lineitem"))


GOLD_SUPPLIER_PERFORMANCE_SQL = f"""
    SELECT s_suppkey, s_name, coalesce(sum({NET_REVENUE}), 0) AS supplier_net_revenue,
           coalesce(avg(l_discount), 0) AS avg_discount
    FROM src_supplier LEFT JOIN src_lineitem ON l_suppkey = s_suppkey GROUP BY ALL
"""


def gold_segment_yearly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the segment mart: average order value and order count per year and market segment."""
    source = Source.folder(spark, data_dir)
    return marts.segment_yearly_order_value(*load_customers_and_revenue(source))


GOLD_SEGMENT_YEARLY_ORDER_VALUE_SQL = f"""
    SELECT year(o_orderdate)::INT AS year, c_mktsegment, avg(net) AS avg_order_value,
           count(DISTINCT o_orderkey) AS order_count
    FROM (SELECT l_orderkey, sum({NET_REVENUE}) AS net FROM src_lineitem GROUP BY ALL)
    JOIN src_orders ON l_orderkey = o_orderkey JOIN src_customer ON o_custkey = c_custkey
    GROUP BY ALL
"""
