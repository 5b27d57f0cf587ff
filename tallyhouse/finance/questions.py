"""Queries for the finance team's four recurring business questions, each based on one mart."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, desc_nulls_last

from tallyhouse.finance import marts
from tallyhouse.functions.money import safe_divide
from tallyhouse.functions.periods import in_year
from tallyhouse.operators.ranking import top_k, top_k_with_total

REPORT_YEAR = 1997
TOP_CUSTOMERS = 10
TOP_SUPPLIERS = 5

# Dashboard labels for the yearly mart's three revenue columns.
REVENUE_METHODS = {
    "gross_revenue": "Gross Extended Price",
    "net_revenue_discount": "Net of Discount",
    "net_revenue_discount_tax": "Net of Discount & Tax",
}


def get_top_customers(customer_revenue: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top `k` customers by net revenue, with individual and combined revenue shares."""
    top_customers = top_k_with_total(
        customer_revenue, k, "total_net_revenue", marts.CUSTOMER_GRAIN
    )
    combined_revenue = F.sum("total_net_revenue").over(Window.partitionBy())
    return top_customers.withColumnRenamed("total", "total_revenue").withColumns(
        {
            "revenue_share": safe_divide("total_net_revenue", "total_revenue"),
            f"top_{k}_revenue_share": safe_divide(combined_revenue, "total_revenue"),
        }
    )


def get_revenue_for_year(
    orders: DataFrame, lineitem: DataFrame, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the yearly mart's row for `year`, if any, without reading other years' orders.

    Order keys are sequential, so filtering on the year's key range also prunes most line items.
    """
    year_orders = orders.filter(in_year("o_orderdate", year))
    min_key, max_key = (
        year_orders.agg(agg_func("o_orderkey")).scalar() for agg_func in (F.min, F.max)
    )
    lines = lineitem.filter(col("l_orderkey").between(min_key, max_key))
    return marts.yearly_revenue(marts.order_revenue(year_orders, lines))


def revenue_bridge(yearly_revenue: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the year's three revenue measures and their differences; tax appears as negative."""
    gross, net, tax_inclusive = (col(method) for method in REVENUE_METHODS)
    return yearly_revenue.filter(col("year") == year).withColumns(
        {
            "gross_minus_discount": gross - net,
            "discount_minus_tax_inclusive": net - tax_inclusive,
        }
    )


def rank_segments(
    segment_yearly_order_value: DataFrame, segments: Iterable[str]
) -> DataFrame:
    """Rank `segments` by average order value within each year. Ties share a rank."""
    year_window = Window.partitionBy("year").orderBy(desc_nulls_last("avg_order_value"))
    return (
        segment_yearly_order_value.dropna(subset="year")
        .filter(col("c_mktsegment").isin(*segments))
        .withColumn("segment_rank", dense_rank().over(year_window))
        .withColumn("is_leader", col("segment_rank") == 1)
    )


def get_top_suppliers(
    supplier_performance: DataFrame, k: int = TOP_SUPPLIERS
) -> DataFrame:
    """Return the top `k` suppliers by net revenue, with their average discount."""
    return top_k(
        supplier_performance, k, [desc("supplier_net_revenue"), *marts.SUPPLIER_GRAIN]
    )
