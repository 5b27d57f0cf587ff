"""Metric views for the revenue dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_set,
    count_distinct,
    inline,
    isnull,
    sort_array,
    struct,
)

from tallyhouse.finance import questions
from tallyhouse.finance.marts import filter_orders_with_lines, with_customers
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import sum_by, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.metrics import MetricView
from tallyhouse.sources.scratch import materialize


def top_customers_view(
    customer_revenue: DataFrame, k: int = questions.TOP_CUSTOMERS
) -> MetricView:
    """Build a view of the top `k` customers. Those sharing a name are merged after ranking."""
    return MetricView(
        questions.get_top_customers(customer_revenue, k),
        dimensions={"customer_name": col("c_name")},
        measures={
            "net_revenue": F.sum("total_net_revenue"),
            "_whole": F.max("total_revenue"),
        },
        derived={"revenue_share": safe_divide("net_revenue", "_whole")},
    )


def revenue_methods_view(
    yearly_revenue: DataFrame, year: int = questions.REPORT_YEAR
) -> MetricView:
    """Build a view of one year's revenue under each of the three revenue methods."""
    method_columns = [
        col(method).cast("decimal(38,6)").alias(label)
        for method, label in questions.REVENUE_METHODS.items()
    ]
    return MetricView(
        yearly_revenue.filter(col("year") == year).unpivot(
            [], method_columns, "label", "amount"
        ),
        dimensions={"metric_name": col("label")},
        measures={"revenue_value": F.sum("amount")},
    )


def segment_trend_view(segment_yearly_order_value: DataFrame) -> MetricView:
    """Build a view of average order value by year and segment. Rollups give a mean of means."""
    return MetricView(
        segment_yearly_order_value,
        dimensions={"year": col("year"), "c_mktsegment": col("c_mktsegment")},
        measures={"avg_order_value": avg("avg_order_value")},
    )


def top_suppliers_view(
    supplier_performance: DataFrame, k: int = questions.TOP_SUPPLIERS
) -> MetricView:
    """Build a view of the top `k` suppliers. Those sharing a name merge, giving a mean of means."""
    return MetricView(
        questions.get_top_suppliers(supplier_performance, k),
        dimensions={"supplier_name": col("s_name")},
        measures={
            "total_revenue": F.sum("supplier_net_revenue"),
            "avg_discount": avg("avg_discount"),
        },
    )


def revenue_view(customer: DataFrame, revenue: DataFrame) -> MetricView:
    """Build a view of revenue measures that aggregate correctly at every grain.

    Orders are pre-aggregated per customer before any rollup. Duplicate order keys are handled
    separately because one key can span several (year, segment) cells: they are counted per set of
    cells, and each output group sums the counts of the distinct sets that it overlaps.
    """
    dimension_columns = ("year", "c_mktsegment")
    orders = materialize(
        with_customers(
            filter_orders_with_lines(revenue), customer, "c_mktsegment"
        ).selectExpr(
            "o_orderkey",
            "o_custkey",
            "year(o_orderdate) year",
            "c_mktsegment",
            "net * copies net",
        )
    )
    duplicate_keys = materialize(find_duplicate_keys(orders, ["o_orderkey"]))
    flagged_orders = lookup_join(orders, duplicate_keys, ["o_orderkey"], "left")
    is_unique = isnull("copies")
    customer_totals = sum_by(
        flagged_orders,
        *dimension_columns,
        "o_custkey",
        net=col("net"),
        sole_keys=is_unique.cast("int")
    )
    duplicate_key_counts = (
        flagged_orders.filter(~is_unique)
        .groupBy("o_orderkey")
        .agg(sort_array(collect_set(struct(*dimension_columns))).alias("cells"))
        .groupBy("cells")
        .count()
        .select(inline("cells"), struct("cells", "count").alias("keys"))
    )
    cell_set_counts = collect_set("keys")["count"]
    return MetricView(
        union_all([customer_totals, duplicate_key_counts]),
        dimensions={name: col(name) for name in dimension_columns},
        measures={
            "net_revenue": total("net"),
            "order_count": aggregate(
                cell_set_counts, total("sole_keys"), lambda acc, x: acc + x
            ),
            "customer_count": count_distinct("o_custkey"),
        },
        overall={"_all_revenue": "net_revenue"},
        derived={
            "avg_order_value": safe_divide("net_revenue", "order_count"),
            "revenue_share": safe_divide("net_revenue", "_all_revenue"),
        },
    )
