"""Net revenue trends. Windows run over daily, monthly or yearly aggregates, never order rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    dayofmonth,
    explode,
    expr,
    lead,
    month,
    sequence,
    when,
    year,
)

from tallyhouse.finance.corrections import Corrections
from tallyhouse.finance.marts import filter_orders_with_lines, order_revenue
from tallyhouse.functions.money import zero_if_null, safe_divide, total
from tallyhouse.functions.periods import month_label, month_start, month_window
from tallyhouse.operators.frames import union_all


def revenue_by_month(revenue: DataFrame) -> DataFrame:
    """Return `net_revenue` per `month_start`, zero-filling gaps between months with line items."""
    monthly_totals = (
        filter_orders_with_lines(revenue)
        .filter(col("o_orderdate").isNotNull())
        .groupBy(month_start("o_orderdate").alias("month"))
        .agg(F.sum("net").alias("net"))
    )
    fill_end = coalesce(
        add_months(lead("month").over(Window.orderBy("month")), -1), "month"
    )
    filled = monthly_totals.withColumn("until", fill_end).withColumn(
        "month_start", explode(sequence("month", "until", expr("INTERVAL 1 MONTH")))
    )
    observed_revenue = when(col("month_start") == col("month"), col("net"))
    return filled.select(
        "month_start", zero_if_null(observed_revenue).alias("net_revenue")
    )


def monthly_revenue_trend(revenue: DataFrame) -> DataFrame:
    """Return monthly net revenue with year-to-date, trailing 12-month and year-over-year metrics."""
    revenue_sum = F.sum("net_revenue")
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    prior_year_revenue = revenue_sum.over(month_window("month_start", -12, -12))
    return revenue_by_month(revenue).withColumns(
        {
            "year_to_date": revenue_sum.over(ytd_window),
            "trailing_12_months": revenue_sum.over(month_window("month_start", -11, 0)),
            "year_over_year": safe_divide("net_revenue", prior_year_revenue),
        }
    )


def comparable_periods(revenue: DataFrame) -> DataFrame:
    """Compare each year's year-to-date revenue with the same period of the prior year.

    The cutoff is the month and day of the latest order date in the ledger.
    """

    def to_month_day(date: Column) -> Column:
        return month(date) * 100 + dayofmonth(date)

    order_date = col("o_orderdate")
    daily_totals = (
        revenue.filter(order_date.isNotNull())
        .groupBy(order_date)
        .agg(F.sum("net").alias("net"), F.sum("line_count").alias("line_count"))
        .withColumn("last_date", F.max(order_date).over(Window.partitionBy()))
    )
    is_in_period = to_month_day(order_date) <= to_month_day(col("last_date"))
    grouped_by_year = filter_orders_with_lines(daily_totals).groupBy(
        year(order_date).alias("year")
    )
    prior_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    return (
        grouped_by_year.agg(
            total("net").alias("year_revenue"),
            total(when(is_in_period, col("net"))).alias("period_revenue"),
        )
        .withColumn(
            "previous_period_revenue", F.sum("period_revenue").over(prior_year_window)
        )
        .withColumn(
            "growth_ratio", safe_divide("period_revenue", "previous_period_revenue")
        )
    )


def restate_revenue(corrections: Corrections) -> DataFrame:
    """Return reported and restated revenue by month, with the effect of each change feed.

    Effects are computed from changed orders only, so other line items are never joined to the feeds.
    """
    reported = order_revenue(corrections.orders, corrections.lineitem)
    effect_cols = ("line_effect", "header_effect")
    return (
        union_all([reported, corrections.effects("o_orderdate")])
        .groupBy(month_start("o_orderdate").alias("month"))
        .agg(
            total("net").alias("reported_revenue"),
            *(total(c).alias(c) for c in effect_cols),
        )
        .select(
            month_label("month").alias("order_year_month"),
            "reported_revenue",
            *effect_cols,
            expr("reported_revenue + line_effect + header_effect").alias(
                "restated_revenue"
            ),
        )
    )
