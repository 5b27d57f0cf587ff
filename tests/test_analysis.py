"""Tests for variance, cohort and anomaly analyses on synthetic data with known results."""

import datetime
import random
from decimal import Decimal

from tallyhouse.finance import customers, marts, mismatches, movements, profiles
from tallyhouse.finance.reconciliation import reconcile_orders
from tallyhouse.ledger import LINEITEM, ORDER_CHANGES, ORDERS
from tallyhouse.operators.audits import audit_contents
from tallyhouse.operators.digits import run_benford_test
from tallyhouse.operators.frames import create_local_df
from tests.comparing import assert_same_rows, rows_of
from tests.ledgers import make_change, create_df, make_line_item, make_order


def create_order_and_line_dfs(spark, orders, lines):
    return create_df(spark, ORDERS, orders), create_df(spark, LINEITEM, lines)


def test_variance_effects_sum_to_year_over_year_revenue_change(spark):
    orders = [make_order(year, 1, "1", f"{year}-06-01") for year in (1995, 1996, 1998)]
    lines = [
        make_line_item(1995, 1, "100", part=1, quantity="10"),
        make_line_item(1995, 2, "7", part=2),
        make_line_item(1995, 3, "3", part=None),
        make_line_item(1996, 1, "240", "0.10", part=1, quantity="20"),
        make_line_item(1996, 2, "5", part=3),
        make_line_item(1996, 3, "-9", part=1),
        make_line_item(1996, 4, "2", part=1, quantity="0"),
        make_line_item(1998, 1, "1", part=1),
    ]
    variance_df = movements.revenue_variance(
        *create_order_and_line_dfs(spark, orders, lines)
    )
    assert_same_rows(
        variance_df.collect(), [(1996, 110, 100.0, 40.0, -24.0, 5, -7, -10, 214)]
    )
    mart_df = marts.yearly_revenue(
        marts.order_revenue(*create_order_and_line_dfs(spark, orders, lines))
    )
    assert rows_of(mart_df, "year", "net_revenue_discount")[:2] == [
        (1995, 110),
        (1996, 214),
    ]


def test_only_shipped_lines_reduce_backlog(spark):
    lines = [
        make_line_item(1, 1, "10") | {"l_linestatus": "F", "l_shipdate": "1997-03-02"},
        make_line_item(1, 2, "20") | {"l_linestatus": "O", "l_shipdate": "1997-03-02"},
        make_line_item(1, 3, "40") | {"l_linestatus": "F"},
    ]
    backlog_df = movements.backlog_rollforward(
        *create_order_and_line_dfs(spark, [make_order(1, 1, "70")], lines)
    )
    assert rows_of(backlog_df) == [
        (datetime.date(1997, 1, 1), 0, 70, 0, 70),
        (datetime.date(1997, 3, 1), 70, 0, 10, 60),
    ]


def test_returning_customer_stays_in_original_cohort(spark):
    purchases = [(1, 1995), (2, 1995), (1, 1997), (3, 1997)]
    orders = [
        make_order(key, customer_key, "1", f"{year}-06-01")
        for key, (customer_key, year) in enumerate(purchases)
    ]
    lines = [
        make_line_item(key, 1, price)
        for key, price in enumerate(["10", "10", "30", "1"])
    ]
    assert rows_of(
        customers.cohort_retention(
            marts.order_revenue(*create_order_and_line_dfs(spark, orders, lines))
        )
    ) == [
        (1995, 1995, 2, 20, 1.0, 1.0),
        (1995, 1997, 1, 30, 0.5, 1.5),
        (1997, 1997, 1, 1, 1.0, 1.0),
    ]


def test_desk_with_high_mismatch_rate_is_flagged_as_outlier(spark):
    mismatches_by_desk = {"careful": 2, "ordinary": 4, "careless": 30}
    entries = [
        (desk, n < count)
        for desk, count in mismatches_by_desk.items()
        for n in range(100)
    ]
    orders = [
        make_order(key, 1, 1 + is_mismatch, o_clerk=desk)
        for key, (desk, is_mismatch) in enumerate(entries)
    ]
    lines = [make_line_item(key, 1, "1") for key in range(len(orders))]
    rates_df = mismatches.mismatch_rates_by_desk(
        reconcile_orders(*create_order_and_line_dfs(spark, orders, lines))
    )
    assert rows_of(rates_df.filter("is_outlier"), "o_clerk", "baseline_rate") == [
        ("careless", 0.03)
    ]


def test_benford_flags_uniform_amounts_only_with_sufficient_samples(spark):
    rng = random.Random(0)
    amounts = {
        "natural": [10 ** rng.uniform(0, 5) for _ in range(3000)],
        "invented": [rng.uniform(100, 999) for _ in range(3000)],
        "too few": [rng.uniform(100, 999) for _ in range(9)] + [0.5, -20, 0],
    }
    rows = [
        (desk, round(Decimal(x), 2)) for desk, values in amounts.items() for x in values
    ]
    totals_df = create_local_df(spark, rows, "desk string, total decimal(18,2)")
    result_df = run_benford_test(totals_df, "total", ["desk"])
    assert rows_of(result_df, "desk", "value_count", "is_suspect") == [
        ("invented", 3000, True),
        ("natural", 3000, False),
        ("too few", 9, False),
    ]


def test_shared_non_benford_distribution_is_not_flagged_at_any_sample_size(spark):
    rng = random.Random(0)
    sizes = {"small": 300, "medium": 5_000, "large": 30_000, "huge": 60_000}
    rows = [
        (desk, rng.uniform(100, 999))
        for desk, size in sizes.items()
        for _ in range(size)
    ]
    rows += [("planted", rng.uniform(400, 599)) for _ in range(300)]
    result_df = run_benford_test(
        create_local_df(spark, rows, "desk string, x double"), "x", ["desk"]
    )
    assert all(row.chi_square > 26.12 for row in result_df.collect())
    assert rows_of(result_df.filter("is_suspect"), "desk") == [("planted",)]


def test_duplicate_late_change_is_counted_as_late_once(spark):
    late = make_change(1, "D", 0, {"o_orderkey": 1}, delay_seconds=600.5)
    on_time = make_change(2, "I", 0, make_order(2, 1, "1"), delay_seconds=600)
    health_df = profiles.feed_health(
        create_df(spark, ORDER_CHANGES, [late, late, on_time])
    )
    assert rows_of(health_df) == [(datetime.date(1998, 8, 3), 2, 1, 1, 1, 600)]


def test_content_audit_detects_differences_when_row_counts_match(spark):
    source = [("a", None), ("b", "c"), ("b", "c")]
    targets = {
        "reordered": source[::-1],
        "shifted": [(None, "a"), *source[1:]],
        "trimmed": [source[0], ("b", ""), ("b", "")],
        "recounted": [source[0], *source[:2]],
    }
    schema = "x string, y string"
    audit_df = audit_contents(
        dict.fromkeys(targets, create_local_df(spark, source, schema)),
        {name: create_local_df(spark, rows, schema) for name, rows in targets.items()},
    )
    results = rows_of(audit_df, "table_name", "difference", "content_matches")
    assert results == [(name, 0, name == "reordered") for name in sorted(targets)]
