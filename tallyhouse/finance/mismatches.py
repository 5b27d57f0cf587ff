"""Trend monitoring and alerting for order total mismatches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_date, sqrt, when

from tallyhouse.finance.reconciliation import order_period_columns
from tallyhouse.functions.money import zero_if_null, safe_divide, total
from tallyhouse.functions.periods import month_start, month_window
from tallyhouse.operators.metrics import MetricView


def total_discrepancy() -> Column:
    """Return an aggregate that sums `difference` over mismatched orders, or 0 if there are none."""
    return total(when(col("is_mismatched"), col("difference")))


def monthly_trend(reconciled: DataFrame) -> DataFrame:
    """Aggregate order counts and mismatch metrics by order month; null dates form one row.

    The discrepancy sums mismatched orders only, while `max_difference` covers all compared orders.
    """
    measures = {
        "total_orders": count("*"),
        "mismatched_orders_count": count_if("is_mismatched"),
        "total_discrepancy_amount": total_discrepancy(),
        "max_difference": F.max("difference"),
        "mismatch_rate_pct": safe_divide(100 * count_if("is_mismatched"), count("*")),
    }
    return (
        reconciled.groupBy(month_start("o_orderdate").alias("month"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(order_period_columns("month"))
        .select("order_year_month", "order_year", "order_month", *measures)
    )


def months_with_mismatches(trend: DataFrame) -> DataFrame:
    """Filter the trend to months with at least one mismatched order."""
    return trend.filter(col("mismatched_orders_count") > 0)


def summarize_trend(trend: DataFrame) -> DataFrame:
    """Summarize the trend in one row. `status` is ALERT if there is any mismatch, otherwise OK."""
    mismatch_count = F.sum("mismatched_orders_count")
    return trend.agg(
        F.sum("total_orders").alias("total_orders_all_months"),
        mismatch_count.alias("total_mismatched_orders"),
        F.sum("total_discrepancy_amount").alias("total_discrepancy_amount"),
        F.max("max_difference").alias("max_difference_overall"),
        F.max("mismatch_rate_pct").alias("max_mismatch_rate_pct"),
        when(mismatch_count > 0, "ALERT").otherwise("OK").alias("status"),
    )


def build_alert(trend: DataFrame) -> DataFrame:
    """Return the alert `status` and the `mismatched_orders` count."""
    mismatch_count = zero_if_null("total_mismatched_orders").alias("mismatched_orders")
    return summarize_trend(trend).select("status", mismatch_count)


def detect_rate_spikes(
    trend: DataFrame, baseline_months: int = 12, sigmas: float = 3.0
) -> DataFrame:
    """Flag months whose mismatch rate exceeds the control limit of a trailing baseline (p-chart).

    Unlike the basic alert, this one can clear even if some mismatches are always present.
    """
    baseline_window = month_window(
        make_date("order_year", "order_month", lit(1)), -baseline_months, -1
    )
    rates = trend.dropna(subset="order_year_month").select(
        "order_year_month",
        "total_orders",
        safe_divide("mismatched_orders_count", "total_orders").alias("mismatch_rate"),
        safe_divide(
            F.sum("mismatched_orders_count").over(baseline_window),
            F.sum("total_orders").over(baseline_window),
        ).alias("baseline_rate"),
    )
    rates_with_limit = rates.withColumn("upper_limit", _control_limit(sigmas))
    return rates_with_limit.withColumn("is_spike", _is_above_limit())


def mismatch_rates_by_desk(reconciled: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compare each billing desk's mismatch rate with a control limit based on all other desks."""
    order_count = col("total_orders")
    mismatch_count = col("mismatched_orders")
    return MetricView(
        reconciled,
        dimensions={"o_clerk": col("o_clerk")},
        measures={
            "total_orders": count("*"),
            "mismatched_orders": count_if("is_mismatched"),
            "discrepancy_amount": total_discrepancy(),
        },
        overall={"_orders": "total_orders", "_mismatches": "mismatched_orders"},
        derived={
            "mismatch_rate": safe_divide(mismatch_count, order_count),
            "baseline_rate": safe_divide(
                col("_mismatches") - mismatch_count, col("_orders") - order_count
            ),
            "upper_limit": _control_limit(sigmas),
            "is_outlier": _is_above_limit(),
        },
    ).by("o_clerk")


def _control_limit(sigmas: float) -> Column:
    p = col("baseline_rate")
    return p + sigmas * sqrt(p * (1 - p) / col("total_orders"))


def _is_above_limit() -> Column:
    return (col("mismatch_rate") > col("upper_limit")).eqNullSafe(True)
