"""Reconcile order header totals against the billed amounts of their line items."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnull,
    month,
    when,
    year,
)

from tallyhouse.finance.marts import with_line_totals
from tallyhouse.functions.money import (
    ONE_CENT,
    billed_amount,
    floor_to_cents,
    net_revenue,
    safe_divide,
    tax_inclusive_revenue,
    with_tax,
)
from tallyhouse.functions.periods import month_label
from tallyhouse.operators.frames import deduplicate_with_counts
from tallyhouse.operators.keyset import KeySet
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.operators.ranking import top_k
from tallyhouse.sources.scratch import materialize

COMPARISON_COLUMNS = (
    "o_orderkey",
    "o_totalprice",
    "o_orderdate",
    "calculated_order_total",
    "difference",
)


def difference(total_col: str = "o_totalprice") -> Column:
    """Return the absolute difference of `total_col` and the calculated total; null if either is."""
    return F.abs(col(total_col) - col("calculated_order_total"))


def reconcile_orders(
    orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Add `calculated_order_total`, `difference` and `is_mismatched` to each order row.

    Orders without line items are dropped. A difference equal to `tolerance` is not a mismatch.
    `is_mismatched` is null when `difference` is null.
    """
    order_totals = with_line_totals(
        orders, lineitem, calculated_order_total=billed_amount()
    )
    return flag_mismatches(order_totals, tolerance)


def flag_mismatches(
    order_totals: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Add `difference` and `is_mismatched` to orders that already have `calculated_order_total`."""
    return order_totals.withColumn("difference", difference()).withColumn(
        "is_mismatched", col("difference") > tolerance
    )


def order_period_columns(date_col: str = "o_orderdate") -> dict[str, Column]:
    """Return the year, month and year-month columns used to monitor orders over time."""
    return {
        "order_year": year(date_col),
        "order_month": month(date_col),
        "order_year_month": month_label(date_col),
    }


def reconciliation_stats(reconciled: DataFrame) -> DataFrame:
    """Summarize the reconciliation in one row. Difference metrics cover all compared orders."""
    mismatch_count = count_if("is_mismatched")
    return reconciled.agg(
        count("*").alias("compared_orders"),
        mismatch_count.alias("mismatched_orders"),
        F.max("difference").alias("max_difference"),
        safe_divide(F.sum("difference"), count("difference")).alias("avg_difference"),
        (mismatch_count == 0).alias("passed"),
    )


def _mismatch_sort_order() -> list[Column | str]:
    return [desc_nulls_last("difference"), "o_orderkey", "o_totalprice", "o_orderdate"]


def largest_differences(reconciled: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` orders with the largest `difference`, mismatched or not."""
    return top_k(reconciled.select(*COMPARISON_COLUMNS), k, _mismatch_sort_order())


def rank_mismatches(reconciled: DataFrame) -> DataFrame:
    """Rank mismatched orders by descending `difference`, with the row number in `place`."""
    mismatched = reconciled.filter("is_mismatched").select(*COMPARISON_COLUMNS)
    return add_row_numbers(mismatched, _mismatch_sort_order(), "place").select(
        "place", *COMPARISON_COLUMNS
    )


def unreconciled_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return order keys that cannot be fully reconciled, with the first applicable `reason`."""
    headers = orders.groupBy(col("o_orderkey").alias("order_key")).agg(
        count("*").alias("header_rows"),
        count("o_totalprice").alias("headers_with_total"),
        F.sum("o_totalprice").cast("decimal(38,2)").alias("header_total"),
    )
    lines = (
        lineitem.withColumn("billed", billed_amount())
        .groupBy(col("l_orderkey").alias("order_key"))
        .agg(
            count("*").alias("line_rows"),
            count("billed").alias("priced_lines"),
            F.sum("billed").alias("billed_total"),
        )
    )
    reason = (
        when(isnull("header_rows"), "no_header")
        .when(isnull("line_rows"), "no_lines")
        .when(col("headers_with_total") < col("header_rows"), "no_total")
        .when(col("priced_lines") < col("line_rows"), "unpriced_line")
    )
    return (
        headers.join(lines, "order_key", "full")
        .withColumn("reason", reason)
        .dropna(subset=["order_key", "reason"])
        .fillna(0, ["header_rows", "line_rows"])
        .select(
            "order_key",
            "reason",
            "header_rows",
            "line_rows",
            "header_total",
            "billed_total",
        )
    )


def explain_mismatches(
    orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return each mismatched order with its likely `cause`.

    The cause is the first billing error that reproduces the header total. Error scenarios are
    evaluated only for the line items of mismatched orders.
    """
    mismatched = materialize(
        reconcile_orders(orders, lineitem, tolerance)
        .filter("is_mismatched")
        .select("o_orderkey", "o_totalprice", "difference")
    )
    candidate_lines = KeySet(mismatched.select("o_orderkey")).pick(
        lineitem, "l_orderkey"
    )
    lines = deduplicate_with_counts(
        candidate_lines,
        "l_orderkey",
        "l_linenumber",
        "l_extendedprice",
        "l_discount",
        "l_tax",
    )
    copies = col("copies")
    scenarios = {
        "repeated_lines": billed_amount(),
        "tax_omitted": floor_to_cents(net_revenue()) * copies,
        "discount_omitted": floor_to_cents(with_tax("l_extendedprice")) * copies,
        "not_truncated": tax_inclusive_revenue() * copies,
    }
    unpriced = billed_amount().isNull().cast("int")
    scenario_totals = with_line_totals(
        mismatched, lines, unpriced=unpriced, **scenarios
    )
    causes = (
        when(F.abs(col("o_totalprice") - col(name)) <= tolerance, name)
        for name in scenarios
    )
    fallback = when(col("unpriced") > 0, "unpriced_line").otherwise("unexplained")
    return scenario_totals.select(
        *mismatched.columns, coalesce(*causes, fallback).alias("cause")
    )
