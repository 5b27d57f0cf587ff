"""Test the validated refresh, monthly close and load diff against hand-calculated results."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from tallyhouse.ledger import LINE_CHANGES, ORDER_CHANGES
from tallyhouse.operators.checks import ChecksFailedError
from tallyhouse.operators.diff import diff_loads
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans import closing, gold, medallion, refresh, silver
from tallyhouse.sources.lakehouse import Layer
from tests.comparing import rows_of
from tests.ledgers import (
    make_change,
    create_df,
    create_table_dfs,
    make_line_item,
    make_order,
    make_clean_ledger,
)
from tests.test_merges import make_corrections

MINUTES_PER_MONTH = 31 * 24 * 60


def test_refresh_rejects_invalid_changes_and_keeps_marts_consistent(spark, lake):
    def run_refresh(order_changes: list, line_changes: list) -> None:
        feeds = create_df(spark, ORDER_CHANGES, order_changes), create_df(
            spark, LINE_CHANGES, line_changes
        )
        refresh.refresh_layers(*feeds, lake)

    def get_revenue_totals() -> list[tuple]:
        return rows_of(
            medallion.build_inventory(lake, (Layer.SILVER, Layer.GOLD)).dropna(),
            "net_revenue",
        )

    def get_quarantined_lines() -> list[tuple]:
        return rows_of(lake.read(Layer.QUARANTINE, "lineitem"), "l_orderkey", "outcome")

    ledger = make_clean_ledger()
    ledger["lineitem"].append(make_line_item(20, 1, "7.00", supplier=2))
    silver.publish_valid_rows(create_table_dfs(spark, ledger), lake)
    gold.store_marts(lake.read_all(Layer.SILVER), lake)

    # Inserting order 20 resolves its orphaned line item. Order 13 no longer matches its line
    # item, and order 14 gets an out-of-range discount.
    order_changes = [make_change(1, "I", 1, make_order(20, 3, "7.00", "1999-05-01"))]
    line_changes = [
        make_change(2, "U", 2, make_line_item(13, 1, "60.00")),
        make_change(3, "U", 2, make_line_item(14, 1, "45", "5.00")),
    ]
    run_refresh(order_changes, line_changes)
    assert get_revenue_totals() == [(Decimal("242.1599"),)] * 4
    assert get_quarantined_lines() == [(13, "mismatch")]

    # A corrupted mart makes the next refresh fail without committing any changes.
    order_changes += [make_change(2, "U", 3, make_order(13, 2, "60.00", "1998-03-05"))]
    order_changes += [make_change(3, "D", 3, {"o_orderkey": 20})]
    line_changes += [make_change(1, "U", 1, make_line_item(13, 1, "1.00"))]
    yearly_table = (Layer.GOLD, "yearly_revenue")
    negate_template = "if(year = 1997, -{0}, {0})"
    negated_revenue = expr(negate_template.format("net_revenue_discount"))
    lake.replace(
        *yearly_table,
        lake.read(*yearly_table).withColumn("net_revenue_discount", negated_revenue)
    )
    with pytest.raises(ChecksFailedError, match="yearly_revenue total"):
        run_refresh(order_changes, line_changes)
    lake.replace(
        *yearly_table,
        lake.read(*yearly_table).withColumn("net_revenue_discount", negated_revenue)
    )
    assert get_revenue_totals() == [(Decimal("242.1599"),)] * 4

    run_refresh(order_changes, line_changes)
    assert get_revenue_totals() == [(Decimal("295.1599"),)] * 4
    assert rows_of(lake.read(*yearly_table), "year") == [(1997,), (1998,)]
    assert get_quarantined_lines() == [(20, "orphan")]
    rejected = rows_of(
        lake.read(*refresh.rejected_changes_table("lineitem")),
        "change_id",
        "failed_checks",
    )
    assert rejected == [(3, ["discount range"])]


def test_late_correction_is_posted_as_adjustment_in_arrival_month(spark, lake):
    august_changes = [make_change(1, "I", 1, make_order(20, 1, "5", "1998-08-03"))]
    date_change = make_change(
        2, "U", 2, make_order(14, 1, "45", "1998-09-01"), 60 * MINUTES_PER_MONTH
    )
    line_changes = [
        make_change(1, "I", 1, make_line_item(20, 1, "5")),
        make_change(2, "U", MINUTES_PER_MONTH, make_line_item(20, 1, "4")),
    ]
    corrections = make_corrections(spark, [*august_changes, date_change], line_changes)
    closing.open_books(corrections.orders, corrections.lineitem, lake)
    closing.close_month(corrections, datetime.date(1998, 8, 1), lake)
    assert rows_of(closing.close_all_months(corrections, lake)) == [
        ("1998-08", 20, "1998-08", 5, False),
        ("1998-09", 14, "1998-03", -45, True),
        ("1998-09", 14, "1998-09", 45, False),
        ("1998-09", 20, "1998-08", -1, True),
    ]


def test_monthly_close_fails_when_books_do_not_reconcile(spark, lake):
    corrections = make_corrections(
        spark, line_changes=[make_change(1, "U", 1, make_line_item(14, 1, "44"))]
    )
    closing.open_books(
        corrections.orders.filter("o_orderkey != 13"), corrections.lineitem, lake
    )
    with pytest.raises(ChecksFailedError, match="1998-08, which is off by 45"):
        closing.close_all_months(corrections, lake)
    assert (
        lake.read(*closing.JOURNAL_TABLE).isEmpty()
        and lake.read(*closing.CLOSED_MONTHS_TABLE).isEmpty()
    )


def test_diff_loads_handles_changed_values_duplicates_and_nulls(spark):
    unchanged = [(1, "a", 1), (1, "b", None)]
    before = [
        *unchanged,
        (None, None, 2),
        (2, "x", 3),
        (3, "twice", 4),
        (3, "twice", 4),
        (4, "gone", 5),
    ]
    after = [
        *unchanged[::-1],
        (None, "", 2),
        (2, "X", None),
        (3, "twice", 4),
        (5, "new", None),
    ]
    loads = (
        create_local_df(spark, rows, "key int, note string, x int")
        for rows in (before, after)
    )
    assert rows_of(diff_loads(*loads, ["key"], col("x"))) == [
        (None, "updated", 1, 1, ["note"], 0),
        (2, "updated", 1, 1, ["note", "x"], -3),
        (3, "updated", 2, 1, [], -4),
        (4, "deleted", 1, 0, [], -5),
        (5, "inserted", 0, 1, [], 0),
    ]
