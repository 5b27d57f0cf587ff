"""Control totals: net revenue must reconcile across all layers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.finance.marts import NET_REVENUE_COLUMNS
from tallyhouse.functions.money import ONE_CENT, net_revenue, safe_divide, total
from tallyhouse.operators.frames import deduplicate_with_counts, sum_by, union_all
from tallyhouse.operators.joins import lookup_join


def compute_control_total(lineitem: DataFrame) -> DataFrame:
    """Return one row with the total `net_revenue`, which is null if there are no values to sum."""
    return sum_by(lineitem, net_revenue=net_revenue())


def offset_excluded_lines(lineitem: DataFrame, excluded_lines: DataFrame) -> DataFrame:
    """Return the `lineitem` amounts plus an offsetting credit for each row of `excluded_lines`."""
    credits = excluded_lines.select(-col("l_extendedprice"), "l_discount")
    return lineitem.select("l_extendedprice", "l_discount").union(credits)


def revenue_by_outcome(classified_lines: DataFrame) -> DataFrame:
    """Aggregate line count and net revenue by quarantine `outcome`. The totals match bronze."""
    outcomes = sum_by(
        classified_lines, "outcome", line_count=lit(1), net_revenue=net_revenue()
    )
    grand_total = F.sum("net_revenue").over(Window.partitionBy())
    return outcomes.fillna(0).withColumn(
        "revenue_share", safe_divide("net_revenue", grand_total)
    )


def _combine_totals(**totals: DataFrame) -> DataFrame:
    """Combine single-value DataFrames into one row, with one column per input."""
    unioned = union_all(df.toDF(name) for name, df in totals.items())
    return unioned.agg(*(F.max(name).alias(name) for name in totals))


def _with_bronze_silver_difference(totals: DataFrame) -> DataFrame:
    abs_diff = F.abs(col("bronze_revenue") - col("silver_revenue"))
    return totals.withColumns(
        {
            "bronze_silver_difference": abs_diff,
            "revenue_preserved": abs_diff.eqNullSafe(0),
        }
    )


def compare_bronze_and_silver(
    bronze_lines: DataFrame, silver_lines: DataFrame
) -> DataFrame:
    """Return both totals in one row; `revenue_preserved` is true if they are non-null and equal."""
    return _with_bronze_silver_difference(
        _combine_totals(
            bronze_revenue=compute_control_total(bronze_lines),
            silver_revenue=compute_control_total(silver_lines),
        )
    )


def compare_layers(
    bronze_lines: DataFrame,
    silver_lines: DataFrame,
    customer_revenue: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return one row of layer totals, with `passed` if none is null and adjacent ones reconcile."""
    totals = _combine_totals(
        bronze_revenue=compute_control_total(bronze_lines),
        silver_revenue=compute_control_total(silver_lines),
        gold_revenue=customer_revenue.agg(F.sum("total_net_revenue")),
    )
    silver_gold_diff = F.abs(col("silver_revenue") - col("gold_revenue"))
    is_reconciled = (col("bronze_silver_difference") <= tolerance) & (
        silver_gold_diff <= tolerance
    )
    return _with_bronze_silver_difference(totals).select(
        *totals.columns,
        "bronze_silver_difference",
        silver_gold_diff.alias("silver_gold_difference"),
        "revenue_preserved",
        is_reconciled.eqNullSafe(True).alias("passed"),
    )


def compare_marts(
    lineitem: DataFrame, marts: Mapping[str, DataFrame], tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return one row flagging whether each mart covering all net revenue matches `lineitem`."""
    mart_totals = {
        name: marts[name].agg(F.sum(column))
        for name, column in NET_REVENUE_COLUMNS.items()
    }
    checks = {
        name: F.abs(col(name) - col("lines")) <= tolerance for name in mart_totals
    }
    totals = _combine_totals(lines=compute_control_total(lineitem), **mart_totals)
    return totals.select(
        [check.eqNullSafe(True).alias(name) for name, check in checks.items()]
    )


def explain_gold_difference(
    customer: DataFrame, orders: DataFrame, lineitem: DataFrame
) -> DataFrame:
    """Break down line revenue by whether the customer mart's joins drop, keep or duplicate it.

    The `gap` column sums to total line revenue minus total mart revenue.
    """
    customer_orders = lookup_join(
        orders,
        deduplicate_with_counts(customer, "c_custkey"),
        {"o_custkey": "c_custkey"},
        "left",
    )
    order_fanout = customer_orders.groupBy(col("o_orderkey").alias("l_orderkey")).agg(
        total("copies").alias("weight")
    )
    line_totals = sum_by(lineitem, "l_orderkey", lines=lit(1), net=net_revenue())
    fanout = col("weight")
    cause = (
        when(fanout.isNull(), "no_order")
        .when(fanout == 0, "no_customer")
        .when(fanout == 1, "counted_once")
        .otherwise("multiplied")
    )
    return (
        line_totals.join(order_fanout, "l_orderkey", "left")
        .groupBy(cause.alias("cause"))
        .agg(
            F.sum("lines").alias("line_count"),
            total("net").alias("silver_revenue"),
            total(col("net") * fanout).alias("gold_revenue"),
        )
        .withColumn("gap", col("silver_revenue") - col("gold_revenue"))
    )
