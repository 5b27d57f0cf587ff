"""Per-order state and reconciliation results derived from the change feeds.

Each order's results depend only on its own rows and changes, so the streaming jobs can update them
incrementally by recomputing just the orders affected by a micro-batch.
"""

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from tallyhouse.finance.corrections import BILLED_LINE_COLUMNS
from tallyhouse.finance.marts import with_line_totals
from tallyhouse.finance.reconciliation import difference
from tallyhouse.functions.money import ONE_CENT, billed_amount, zero_if_null
from tallyhouse.ledger import LINEITEM, ORDERS
from tallyhouse.operators.changes import (
    apply_changes,
    is_delete,
    latest_value,
    get_latest_changes,
)
from tallyhouse.operators.frames import alias_columns, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import make_grouped_scan

STATE_COLUMNS = ("o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate")
HEADER_GRACE_PERIOD = datetime.timedelta(hours=1)


def order_states(order_changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed order, keeping deletes as null-valued tombstones."""
    values = {column: when(~is_delete(), col(column)) for column in STATE_COLUMNS}
    state = struct(
        col("change_id").alias("last_change_id"),
        is_delete().alias("is_deleted"),
        *alias_columns(values),
    )
    return (
        order_changes.select(
            "o_orderkey", "change_id", "changed_at", "op", *STATE_COLUMNS
        )
        .distinct()
        .groupBy("o_orderkey")
        .agg(latest_value(state).alias("state"), count("*").alias("change_count"))
        .select("o_orderkey", "state.*", "change_count")
    )


def order_verdicts(
    lineitem: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Classify changed, non-deleted headers as matched, mismatched or pending (missing amounts)."""
    price_changes = order_changes.select(
        "change_id", "op", "changed_at", "o_orderkey", "o_totalprice"
    )
    headers = get_latest_changes(price_changes, ORDERS.key).filter(~is_delete())
    order_totals = with_line_totals(
        headers.select("o_orderkey", "o_totalprice"),
        apply_changes(
            lineitem.select(*BILLED_LINE_COLUMNS), line_changes, LINEITEM.key
        ),
        "left",
        line_count=lit(1),
        calculated_order_total=billed_amount(),
    )
    diff = difference()
    status = (
        when(diff.isNull(), "pending")
        .when(diff > tolerance, "mismatched")
        .otherwise("matched")
    )
    return order_totals.withColumns(
        {"line_count": zero_if_null("line_count"), "difference": diff, "status": status}
    )


def lines_without_header(
    orders: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    grace: datetime.timedelta = HEADER_GRACE_PERIOD,
) -> DataFrame:
    """Find line changes with no match in `orders` whose header is missing or over `grace` late."""
    join_keys = {"l_orderkey": "o_orderkey"}
    lines = line_changes.filter(~is_delete()).select(
        "change_id", *LINEITEM.key, "received_at"
    )
    unmatched_lines = lookup_join(
        lines.distinct(), orders.select("o_orderkey").distinct(), join_keys, "anti"
    )
    headers = (
        order_changes.filter(~is_delete())
        .groupBy("o_orderkey")
        .agg(F.min("received_at").alias("header_received_at"))
    )
    header_received_at = col("header_received_at")
    is_late = header_received_at > col("received_at") + lit(grace)
    status = when(header_received_at.isNull(), "no_header").when(is_late, "late_header")
    classified_lines = lookup_join(
        unmatched_lines, headers, join_keys, "left"
    ).withColumn("status", status)
    return classified_lines.dropna(subset="status")


def verdict_flips(
    orders: DataFrame,
    lineitem: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Return each order's transitions into (ALERT) and out of (OK) the mismatched state.

    Reaggregating an order's lines at every timestamp would be quadratic. Instead, each change is
    converted to a delta from the previous amount, and running sums give the state at any time.
    """
    changed_keys = order_changes.select("o_orderkey").union(
        line_changes.select("l_orderkey")
    )
    scan_each_order = make_grouped_scan(changed_keys, ORDERS.key)
    amount_history = scan_each_order(
        _build_amount_history(orders, lineitem, order_changes, line_changes),
        ["changed_at"],
        group_by=["o_orderkey", "is_header", "l_linenumber"],
        previous={"replaced": col("amount")},
    )
    is_header = col("is_header")
    amount_delta = zero_if_null("amount") - zero_if_null("replaced")
    count_delta = isnotnull("amount").cast("int") - isnotnull("replaced").cast("int")
    deltas = {
        "gap": when(is_header, amount_delta).otherwise(-amount_delta),
        "totals": when(is_header, count_delta).otherwise(0),
        "priced_lines": when(is_header, 0).otherwise(count_delta),
    }
    deltas_by_timestamp = amount_history.groupBy("o_orderkey", "changed_at").agg(
        *(F.sum(delta).alias(f"{name}_step") for name, delta in deltas.items())
    )
    running_totals = scan_each_order(
        deltas_by_timestamp,
        ["changed_at"],
        sums={name: col(f"{name}_step") for name in deltas},
    )

    def compute_abs_diff(
        signed_diff: Column, header_count: Column, line_count: Column
    ) -> Column:
        return when((header_count > 0) & (line_count > 0), F.abs(signed_diff))

    diff_after = compute_abs_diff(*(col(name) for name in deltas))
    diff_before = compute_abs_diff(
        *(col(name) - col(f"{name}_step") for name in deltas)
    )
    is_mismatched, was_mismatched = (
        (diff > tolerance).eqNullSafe(True) for diff in (diff_after, diff_before)
    )
    return running_totals.filter(
        col("changed_at").isNotNull() & (is_mismatched != was_mismatched)
    ).select(
        "o_orderkey",
        "changed_at",
        when(is_mismatched, "ALERT").otherwise("OK").alias("status"),
        diff_after.alias("difference"),
    )


def _build_amount_history(
    orders: DataFrame,
    lineitem: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
) -> DataFrame:
    """Return each header and line `amount`, initially (null `changed_at`) and after each change."""

    def build_history(
        snapshot: DataFrame,
        changes: DataFrame,
        key: tuple[str, ...],
        initial_amount: Column,
        amount: Column,
    ) -> DataFrame:
        latest_amount = latest_value(when(~is_delete(), amount))
        return union_all(
            [
                snapshot.groupBy(*key).agg(initial_amount.alias("amount")),
                changes.groupBy(*key, "changed_at").agg(latest_amount.alias("amount")),
            ]
        )

    header_amount = col("o_totalprice")
    line_amount = billed_amount()
    headers = build_history(
        orders, order_changes, ORDERS.key, F.max(header_amount), header_amount
    )
    lines = build_history(
        lineitem, line_changes, LINEITEM.key, F.sum(line_amount), line_amount
    )
    lines = lines.withColumnRenamed("l_orderkey", "o_orderkey")
    return union_all(
        [
            headers.withColumn("is_header", lit(True)),
            lines.withColumn("is_header", lit(False)),
        ]
    )
