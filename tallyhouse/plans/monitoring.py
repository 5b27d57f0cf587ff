"""Monitor order total mismatches: store and backfill the monthly trend, and test the alert."""

import datetime
import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance.corrections import Corrections
from tallyhouse.finance.mismatches import (
    total_discrepancy,
    monthly_trend,
    summarize_trend,
)
from tallyhouse.finance.reconciliation import (
    COMPARISON_COLUMNS,
    difference,
    largest_differences,
    reconcile_orders,
)
from tallyhouse.functions.money import ONE_CENT
from tallyhouse.functions.periods import in_months, month_label, month_start
from tallyhouse.operators.checks import ChecksFailedError
from tallyhouse.operators.frames import filter_unique_key_rows
from tallyhouse.plans.progress import PendingChanges, reset_progress
from tallyhouse.plans.reporting import log, log_report
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

TREND = "order_mismatch_monthly_trend"
DRILL_ORDERS = 5
DRILL_OFFSET = Decimal("50.00")


@dataclass(frozen=True)
class MonitoringRun:
    """The stored trend, its one-row summary with the alert status, and the largest differences."""

    trend: DataFrame
    summary: DataFrame
    largest_differences: DataFrame


@dataclass(frozen=True)
class Drill:
    """Result of a successful drill: alert status, newly detected orders and a monthly summary."""

    status: str
    caught: DataFrame
    months: DataFrame


def evaluate_alert(trend: DataFrame) -> DataFrame:
    """Summarize the trend and log its alert status.

    An alert is a data quality finding, so it does not fail the job.
    """
    summary = log_report("Mismatch summary", summarize_trend(trend))
    row = summary.first()
    level = logging.WARNING if row.status == "ALERT" else logging.INFO
    log.log(
        level,
        "%s: %d orders are mismatched",
        row.status,
        row.total_mismatched_orders or 0,
    )
    return summary


def store_trend(reconciled: DataFrame, lake: Lakehouse) -> DataFrame:
    """Overwrite and return the stored monthly trend."""
    with lake.together() as staged:
        reset_progress(staged, TREND)
        staged.replace(Layer.MONITORING, TREND, monthly_trend(reconciled))
    return lake.read(Layer.MONITORING, TREND)


@scratch_scope()
def publish(
    orders: DataFrame,
    lineitem: DataFrame,
    lake: Lakehouse,
    tolerance: Decimal = ONE_CENT,
) -> MonitoringRun:
    """Reconcile the full order history, overwrite the stored trend and evaluate the alert."""
    reconciled = reconcile_orders(orders, lineitem, tolerance).select(
        *COMPARISON_COLUMNS, "is_mismatched"
    )
    return publish_reconciled(materialize(reconciled), lake)


def publish_reconciled(reconciled: DataFrame, lake: Lakehouse) -> MonitoringRun:
    """Like `publish`, but for already reconciled orders. The input is read twice."""
    trend, top_differences = run_concurrently(
        lake.spark,
        lambda: store_trend(reconciled, lake),
        lambda: log_report("Largest differences", largest_differences(reconciled)),
    )
    return MonitoringRun(trend, evaluate_alert(trend), top_differences)


@scratch_scope()
def backfill(
    corrections: Corrections, lake: Lakehouse, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Restate the months that a newly changed order is or was in, and return the stored trend.

    `corrections` holds the extract that the trend was built from, and all subsequent changes. Other
    months are left unchanged, and their orders are not read. The alert is then evaluated on the
    full trend.
    """
    with lake.together() as staged:
        trend = KeyedTable(
            staged, Layer.MONITORING, TREND, ["order_year_month"]
        ).require()
        pending = PendingChanges(staged, TREND, corrections)
        order_dates = pending.after().values_ever_held("o_orderdate")
        month_starts = order_dates.select(
            month_start("o_orderdate").alias("start")
        ).distinct()
        labelled_months = month_starts.withColumn(
            "order_year_month", month_label("start")
        )
        affected_months = log_report("Months to restate", labelled_months)
        orders = materialize(
            get_orders_in_months(
                corrections, [row.start for row in affected_months.collect()]
            )
        )
        restated = monthly_trend(
            reconcile_orders(orders, corrections.lines_after(orders), tolerance)
        )
        run_concurrently(
            lake.spark,
            lambda: trend.replace_keys(affected_months, restated),
            pending.record,
        )
    evaluate_alert(trend.read())
    return trend.read()


def get_orders_in_months(
    corrections: Corrections, month_starts: list[datetime.date | None]
) -> DataFrame:
    """Return the totals and dates of the orders in the given months, with changes applied."""
    month_filter = in_months("o_orderdate", month_starts)
    filtered = replace(corrections, orders=corrections.orders.filter(month_filter))
    return filtered.orders_after("o_totalprice", "o_orderdate").filter(month_filter)


def select_drill_keys(
    orders: DataFrame,
    lineitem: DataFrame,
    tolerance: Decimal = ONE_CENT,
    count: int = DRILL_ORDERS,
) -> list[int]:
    """Return the smallest order keys with exactly one header whose total matches its line items."""
    unique_orders = filter_unique_key_rows(
        orders.select("o_orderkey", "o_totalprice"), "o_orderkey"
    )
    matched = reconcile_orders(unique_orders, lineitem, tolerance).filter(
        "NOT is_mismatched"
    )
    return [
        key for (key,) in matched.select("o_orderkey").orderBy("o_orderkey").take(count)
    ]


def inflate_totals(
    orders: DataFrame, keys: Collection[int], offset: Decimal
) -> DataFrame:
    """Return the orders with `offset` added to the totals for a small set of `keys`."""
    adjustment = when(col("o_orderkey").isin(*keys), offset).otherwise(0)
    return orders.withColumn("o_totalprice", col("o_totalprice") + adjustment)


@scratch_scope()
def drill(
    orders: DataFrame,
    lineitem: DataFrame,
    tolerance: Decimal = ONE_CENT,
    count: int = DRILL_ORDERS,
    offset: Decimal = DRILL_OFFSET,
) -> Drill:
    """Inject mismatches into a few valid orders, and verify that exactly those are newly detected.

    All orders are reconciled, with existing mismatches as the baseline. No stored data is modified.
    """
    target_keys = select_drill_keys(orders, lineitem, tolerance, count)
    drill_orders = inflate_totals(
        orders.withColumn("entered", col("o_totalprice")), target_keys, offset
    )
    was_mismatched = (difference("entered") > tolerance).alias("was_mismatched")
    mismatches = materialize(
        reconcile_orders(drill_orders, lineitem, tolerance)
        .select(*COMPARISON_COLUMNS, "is_mismatched", was_mismatched)
        .filter("is_mismatched OR was_mismatched")
    )

    new_mismatches = mismatches.filter("NOT was_mismatched")
    is_target = col("o_orderkey").isin(*target_keys)
    true_positives, false_positives = new_mismatches.agg(
        count_if(is_target), count_if(~is_target)
    ).first()
    errors = {
        "raised but not detected": len(target_keys) - true_positives,
        "detected but not raised": false_positives,
    }
    if any(errors.values()):
        raise ChecksFailedError(
            "alert drill", {name: n for name, n in errors.items() if n}
        )

    summary, detected_orders, monthly_summary = run_concurrently(
        orders.sparkSession,
        lambda: summarize_trend(monthly_trend(mismatches)).first(),
        lambda: log_report(
            "Orders caught in the drill", new_mismatches.select(*COMPARISON_COLUMNS)
        ),
        lambda: log_report("Drill by month", _summarize_drill_by_month(mismatches)),
    )
    log.info(
        "Drill passed with status %s: %d raised orders detected",
        summary.status,
        true_positives,
    )
    return Drill(summary.status, detected_orders, monthly_summary)


def _summarize_drill_by_month(mismatches: DataFrame) -> DataFrame:
    baseline_count = count_if("was_mismatched")
    drill_count = count_if("is_mismatched")
    return (
        mismatches.groupBy(month_label("o_orderdate").alias("order_year_month"))
        .agg(
            baseline_count.alias("baseline_mismatches"),
            drill_count.alias("drill_mismatches"),
            (drill_count - baseline_count).alias("detected"),
            total_discrepancy().alias("drill_discrepancy_amount"),
        )
        .filter(col("drill_mismatches") > 0)
    )
