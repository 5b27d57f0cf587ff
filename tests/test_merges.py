"""Test merges and incremental refreshes with repeated and out-of-order batches."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from tallyhouse import Source
from tallyhouse.finance.corrections import Corrections
from tallyhouse.finance.marts import customer_revenue, order_revenue
from tallyhouse.finance.mismatches import monthly_trend
from tallyhouse.finance.reconciliation import reconcile_orders
from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDER_CHANGES, ORDERS
from tallyhouse.plans import gold, merge, monitoring
from tallyhouse.queries.changes import ORDERS_MERGE_SQL
from tallyhouse.sources.lakehouse import Layer
from tests.comparing import assert_matches_sql, rows_of
from tests.ledgers import (
    make_change,
    create_df,
    create_table_dfs,
    make_line_item,
    make_order,
    make_clean_ledger,
    make_dirty_ledger,
)


def make_corrections(spark, order_changes=(), line_changes=()) -> Corrections:
    tables = create_table_dfs(spark, make_clean_ledger())
    change_feeds = create_df(spark, ORDER_CHANGES, order_changes), create_df(
        spark, LINE_CHANGES, line_changes
    )
    return Corrections(tables["orders"], tables["lineitem"], *change_feeds)


def test_overlapping_out_of_order_batches_match_single_merge(spark, lake, folders):
    change_log = make_dirty_ledger(seed=1)["order_changes"]
    merge.store_snapshot(
        ORDERS, Source.folder(spark, folders["unruly"])["orders"], lake
    )
    for batch in (change_log[90:], change_log[:60], change_log[40:100]):
        merged_df = merge.merge_changes(
            ORDERS, create_df(spark, ORDER_CHANGES, batch), lake
        )
    assert_matches_sql(merged_df, ORDERS_MERGE_SQL, folders["unruly"])


def test_rerun_completes_merge_interrupted_between_writes(spark, lake, monkeypatch):
    def interrupt_write(*_):
        raise InterruptedError

    merge.store_snapshot(
        ORDERS,
        create_df(spark, ORDERS, [make_order(1, 1, "1"), make_order(2, 1, "2")]),
        lake,
    )
    changes_df = create_df(
        spark, ORDER_CHANGES, [make_change(1, "U", 5, make_order(1, 1, "9"))]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lake, "write_partitions", interrupt_write)
        merge.merge_changes(ORDERS, changes_df, lake)
    merged_df = merge.merge_changes(ORDERS, changes_df, lake)
    assert rows_of(merged_df, "o_orderkey", "o_totalprice") == [(1, 9), (2, 2)]


def test_new_snapshot_resets_merge_state(spark, lake):
    snapshot_df = create_df(spark, ORDERS, [make_order(1, 1, "1")])
    for minute in (9, 5):
        merge.store_snapshot(ORDERS, snapshot_df, lake)
        changes_df = create_df(
            spark,
            ORDER_CHANGES,
            [make_change(minute, "U", minute, make_order(1, 1, minute))],
        )
        assert rows_of(
            merge.merge_changes(ORDERS, changes_df, lake), "o_totalprice"
        ) == [(minute,)]


def test_invalid_change_is_quarantined_once_and_valid_changes_apply(spark, lake):
    merge.store_snapshot(
        LINEITEM,
        create_df(
            spark, LINEITEM, [make_line_item(1, 1, "1"), make_line_item(1, 2, "2")]
        ),
        lake,
    )
    invalid_change = make_change(
        2, "U", 2, make_line_item(1, 1, "7", discount="0.5", tax=None)
    )
    delete_change = make_change(3, "D", 1, {"l_orderkey": 1, "l_linenumber": 2})
    changes_df = create_df(
        spark,
        LINE_CHANGES,
        [
            make_change(1, "U", 1, make_line_item(1, 1, "5")),
            invalid_change,
            invalid_change,
            delete_change,
        ],
    )
    for _ in range(2):
        merged_df = merge.merge_valid_line_changes(changes_df, lake)
        assert rows_of(merged_df, "l_linenumber", "l_extendedprice") == [(1, 5)]
        quarantined_rows = rows_of(
            lake.read(Layer.QUARANTINE, merge.REJECTED_LINE_CHANGES_TABLE),
            "change_id",
            "failed_checks",
        )
        assert quarantined_rows == [(2, ["discount range", "tax range"])]


def test_merge_raises_if_target_table_is_missing(spark, lake):
    with pytest.raises(LookupError, match="current_orders"):
        merge.merge_changes(ORDERS, create_df(spark, ORDER_CHANGES, []), lake)


def test_order_reassigned_twice_is_removed_from_previous_customers(spark, lake):
    tables = create_table_dfs(spark, make_clean_ledger())
    gold.store_customer_revenue(tables, lake)
    reassignments = [
        make_change(1, "U", 1, make_order(14, 2, "45")),
        make_change(2, "U", 2, make_order(14, 3, "45")),
    ]
    for change_log in (reassignments[:1], reassignments, reassignments):
        mart_df = gold.refresh_customer_revenue(
            tables["customer"], make_corrections(spark, change_log), lake
        )
    revenues = rows_of(mart_df, "c_custkey", "total_net_revenue")
    assert revenues == [(1, Decimal("91.15")), (2, Decimal("144.0099")), (3, 45)]


def test_refresh_leaves_unaffected_customers_unchanged(spark, lake):
    tables = create_table_dfs(spark, make_clean_ledger())
    mart_df = customer_revenue(
        tables["customer"], order_revenue(tables["orders"], tables["lineitem"])
    )
    lake.replace(
        Layer.GOLD, "customer_revenue", mart_df.withColumn("total_orders", expr("-1L"))
    )
    corrections = make_corrections(
        spark, line_changes=[make_change(1, "U", 1, make_line_item(13, 1, "10"))]
    )
    refreshed_df = gold.refresh_customer_revenue(tables["customer"], corrections, lake)
    assert rows_of(refreshed_df, "c_custkey", "total_orders") == [
        (1, -1),
        (2, 2),
        (3, -1),
    ]


def test_refresh_after_full_reload_uses_new_extract(spark, lake):
    tables = create_table_dfs(spark, make_clean_ledger())
    gold.store_customer_revenue(
        tables | {"lineitem": create_df(spark, LINEITEM, [])}, lake
    )
    gold.store_marts(tables, lake)
    corrections = make_corrections(
        spark, line_changes=[make_change(1, "U", 1, make_line_item(13, 1, "10"))]
    )
    refreshed_df = gold.refresh_customer_revenue(tables["customer"], corrections, lake)
    assert (2, Decimal("109.0099")) in rows_of(
        refreshed_df, "c_custkey", "total_net_revenue"
    )


def test_backfill_overwrites_only_affected_months_and_drops_empty_months(spark, lake):
    tables = create_table_dfs(spark, make_clean_ledger())
    trend_df = monthly_trend(reconcile_orders(tables["orders"], tables["lineitem"]))
    sentinel_df = trend_df.withColumn("total_orders", expr("-1L"))
    lake.replace(Layer.MONITORING, monitoring.TREND, sentinel_df)
    corrections = make_corrections(
        spark,
        [make_change(1, "U", 1, make_order(10, 1, "98.35", date=None))],
        [make_change(1, "U", 1, make_line_item(13, 1, "10"))],
    )
    for _ in range(2):
        backfilled_df = monitoring.backfill(corrections, lake)
        monthly_rows = rows_of(
            backfilled_df, "order_year_month", "total_orders", "mismatched_orders_count"
        )
        assert monthly_rows == [(None, 1, 0), ("1997-02", -1, 0), ("1998-03", 2, 1)]


def test_second_refresh_processes_only_new_changes(spark, lake):
    tables = create_table_dfs(spark, make_clean_ledger())
    gold.store_customer_revenue(tables, lake)
    monitoring.store_trend(reconcile_orders(tables["orders"], tables["lineitem"]), lake)
    line_changes = [
        make_change(1, "U", 1, make_line_item(13, 1, "10")),
        make_change(2, "U", 2, make_line_item(10, 2, "2.15")),
    ]
    for change_log in (line_changes[:1], line_changes):
        for table in (gold.CUSTOMER_MART, (Layer.MONITORING, monitoring.TREND)):
            lake.replace(
                *table, lake.read(*table).withColumn("total_orders", expr("-1L"))
            )
        corrections = make_corrections(spark, line_changes=change_log)
        mart_df = gold.refresh_customer_revenue(tables["customer"], corrections, lake)
        trend_df = monitoring.backfill(corrections, lake)
    assert rows_of(mart_df, "c_custkey", "total_orders") == [(1, 3), (2, -1), (3, -1)]
    monthly_rows = rows_of(trend_df, "order_year_month", "total_orders")
    assert monthly_rows == [("1997-01", 1), ("1997-02", -1), ("1998-03", -1)]
