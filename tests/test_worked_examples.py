"""Test queries against hand-computed results on small ledgers, covering each cause and edge case."""

import datetime
from decimal import Decimal

import pytest

from tallyhouse.queries import analysis, changes, profiling, reconciliation, validation
from tests import ledgers
from tests.comparing import assert_same_rows, rows_of
from tests.ledgers import make_change, make_customer, make_line_item, make_order


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows_of(
        query(spark, ledgers.write(tmp_path, tables))
    )


def make_sales_ledger(*date_price_pairs: tuple) -> dict:
    """Build a ledger with one single-line order per (date, price) pair."""
    return {
        "orders": [
            make_order(key, 1, "1", date)
            for key, (date, _) in enumerate(date_price_pairs)
        ],
        "lineitem": [
            make_line_item(key, 1, price)
            for key, (_, price) in enumerate(date_price_pairs)
        ],
    }


def make_partsupp(part_key, supplier_key, supply_cost=None) -> dict:
    return {
        "ps_partkey": part_key,
        "ps_suppkey": supplier_key,
        "ps_supplycost": supply_cost,
    }


def test_silver_to_gold_gap_is_broken_down_by_cause(run):
    actual = run(
        validation.layer_gap_breakdown,
        customer=[make_customer(1), make_customer(2), make_customer(2)],
        orders=[
            make_order(key, customer_key, "1")
            for key, customer_key in [(1, 1), (2, 2), (2, 1), (3, 9), (None, 1)]
        ],
        lineitem=[
            make_line_item(key, 1, price)
            for key, price in [(1, 1), (1, None), (2, 10), (3, 100), (4, 5), (None, 2)]
        ],
    )
    assert actual == [
        ("counted_once", 2, 1, 1, 0),
        ("multiplied", 1, 10, 30, -20),
        ("no_customer", 1, 100, 0, 100),
        ("no_order", 2, 7, 0, 7),
    ]


def test_mismatches_are_classified_by_cause(run):
    # Each line totals 97.20, or 90 without tax, or 108 without the discount.
    lines = [
        make_line_item(key, 1, "100", "0.10", "0.08") for key in (1, 1, 2, 3, 5, 6, 7)
    ]
    # The ten lines of order 4 total 0.90, or 1.0692 without truncation.
    lines += [
        make_line_item(4, line_number, "0.11", "0.10", "0.08")
        for line_number in range(10)
    ] + [make_line_item(5, 2, None)]
    totals = ["97.20", "90.01", "108", "1.07", "50", "90.02", "97.21"]
    orders = [make_order(key, 1, total) for key, total in enumerate(totals, 1)]
    actual = run(reconciliation.mismatch_causes, orders=orders, lineitem=lines)
    assert [(key, str(difference), cause) for key, _, difference, cause in actual] == [
        (1, "97.20", "repeated_lines"),
        (2, "7.19", "tax_omitted"),
        (3, "10.80", "discount_omitted"),
        (4, "0.17", "not_truncated"),
        (5, "47.20", "unpriced_line"),
        (6, "7.18", "unexplained"),
    ]


def test_spike_must_strictly_exceed_threshold_from_prior_twelve_months(run):
    monthly_counts = {
        "1996-01": (2, 1),
        "1997-01": (9, 9),
        "1998-02": (4, 0),
        "1998-03": (4, 1),
    }
    order_specs = [
        (f"{month}-09", i < mismatch_count)
        for month, (order_count, mismatch_count) in monthly_counts.items()
        for i in range(order_count)
    ]
    orders = [
        make_order(key, 1, 1 + is_mismatch, date)
        for key, (date, is_mismatch) in enumerate([*order_specs, (None, 1)])
    ]
    lines = [make_line_item(key, 1, "1") for key in range(len(orders))]
    assert run(reconciliation.mismatch_spikes, orders=orders, lineitem=lines) == [
        ("1996-01", 2, 0.5, None, None, False),
        ("1997-01", 9, 1.0, 0.5, 1.0, False),
        ("1998-02", 4, 0.0, None, None, False),
        ("1998-03", 4, 0.25, 0.0, 0.0, True),
    ]


def test_reconciliation_coverage_reports_each_exclusion_reason(run):
    order_totals = [(2, None), (3, 5), (3, None), (4, 6), (5, 99), (None, 1)]
    line_prices = [(1, 2), (1, 2), (3, None), (4, 6), (4, None), (5, 1), (None, 1)]
    actual = run(
        reconciliation.reconciliation_coverage,
        orders=[make_order(key, 1, total) for key, total in order_totals],
        lineitem=[make_line_item(key, 1, price) for key, price in line_prices],
    )
    assert actual == [
        (1, "no_header", 0, 2, None, 4),
        (2, "no_lines", 1, 0, None, None),
        (3, "no_total", 2, 1, 5, None),
        (4, "unpriced_line", 1, 2, 6, 6),
    ]


def test_supplier_margin_uses_min_supply_cost_and_only_costed_lines(run):
    lines = [
        make_line_item(1, 1, "100", "0.20", quantity="3"),
        make_line_item(1, 2, None),
        make_line_item(1, 3, "9", part=2),
    ]
    lines += [
        make_line_item(1, 4, "5", supplier=2),
        make_line_item(1, 5, "5", supplier=None),
    ]
    partsupp_rows = [
        make_partsupp(1, 1, "30"),
        make_partsupp(1, 1, "20"),
        make_partsupp(1, 1),
        make_partsupp(1, 2),
    ]
    assert run(analysis.supplier_margin, lineitem=lines, partsupp=partsupp_rows) == [
        (1, 3, 1, 80, 60, 20, 0.25),
        (2, 1, 0, 0, 0, 0, None),
    ]


def test_geography_rollup_levels_sum_to_same_total(run):
    nations = [(1, "b", 7), (1, "B", 5), (2, "C", 5)]
    actual = run(
        analysis.revenue_by_geography,
        region=[{"r_regionkey": 5, "r_name": "North"}] * 2,
        nation=[
            dict(zip(("n_nationkey", "n_name", "n_regionkey"), row)) for row in nations
        ],
        customer=[
            make_customer(key, c_nationkey=nation_key)
            for key, nation_key in [(1, 1), (1, 2), (2, 9), (3, None)]
        ],
        orders=[make_order(key, key, "1") for key in (1, 2, 3, 4)],
        lineitem=[make_line_item(key, 1, 10**key) for key in (1, 2, 3, 4)],
    )
    assert actual == [
        ("nation", None, None, None, None, 1000, 1),
        ("nation", None, 9, None, None, 100, 1),
        ("nation", 5, 1, "North", "B", 10, 1),
        ("nation", 5, 2, "North", "C", 10, 1),
        ("region", None, None, None, None, 1100, 2),
        ("region", 5, None, "North", None, 20, 1),
        ("total", None, None, None, None, 1120, 3),
    ]


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(run):
    rates = [
        (1995, "0.01", 0),
        (1995, "0.02", 0),
        (1996, "0.01", None),
        (1996, None, 1),
        (1998, 0, 0),
    ]
    actual = run(
        profiling.profile_drift,
        orders=[
            make_order(year, 1, "1", f"{year}-01-01")
            for year in (1995, 1996, 1996, 1998)
        ],
        lineitem=[
            make_line_item(year, 1, "1", discount, tax) for year, discount, tax in rates
        ],
    )
    drift_by_column = {
        "l_discount": (0.5, 1),
        "l_quantity": (0.0, 0),
        "l_tax": (1.0, 2),
    }
    expected = [(column, 1996, 4, *drift) for column, drift in drift_by_column.items()]
    expected += [
        (column, *year_and_count, None, None)
        for column in drift_by_column
        for year_and_count in [(1995, 2), (1998, 1)]
    ]
    assert_same_rows(actual, expected)


def test_monthly_trend_fills_missing_months_and_resets_ytd_revenue(run):
    ledger = make_sales_ledger(
        ("1996-12-31", 10),
        ("1997-01-01", 1),
        ("1997-12-01", 30),
        ("1998-02-28", 5),
        (None, 7),
    )
    metrics_by_month = {
        month_start: tuple(metrics)
        for month_start, *metrics in run(analysis.monthly_revenue_trend, **ledger)
    }
    assert len(metrics_by_month) == 15
    last_four_months = [(1997, 11), (1997, 12), (1998, 1), (1998, 2)]
    assert [
        metrics_by_month[datetime.date(*month, 1)] for month in last_four_months
    ] == [
        (0, 1, 11, None),
        (30, 31, 31, 3.0),
        (0, 0, 30, 0.0),
        (5, 5, 35, None),
    ]


def test_comparable_periods_use_latest_order_date_as_cutoff(run):
    ledger = make_sales_ledger(
        ("1994-09-01", 7), ("1995-03-10", 4), ("1995-03-11", 50), ("1996-02-29", 6)
    )
    ledger["orders"] += [
        make_order(8, 1, "1", "1998-01-01"),
        make_order(9, 1, "1", "1998-03-10"),
    ]
    ledger["lineitem"].append(make_line_item(8, 1, "2"))
    assert run(analysis.comparable_period_revenue, **ledger) == [
        (1994, 7, 0, None, None),
        (1995, 54, 4, 0, None),
        (1996, 6, 6, 4, 1.5),
        (1998, 2, 2, None, None),
    ]


def test_restatement_separates_line_and_header_effects(run):
    order_changes = [
        make_change(1, "U", 1, make_order(0, 1, "1", None)),
        make_change(2, "D", 1, {"o_orderkey": 1}),
    ]
    actual = run(
        changes.revenue_restatement,
        **make_sales_ledger(("1997-01-05", 10), ("1997-02-05", 20), ("1997-03-05", 30)),
        order_changes=order_changes,
        line_changes=[
            make_change(2, "U", 1, make_line_item(0, 1, "13")),
            make_change(1, "U", 1, make_line_item(0, 1, "99")),
        ],
    )
    assert actual == [
        (None, 0, 0, 13, 13),
        ("1997-01", 10, 3, -13, 0),
        ("1997-02", 20, 0, -20, 0),
        ("1997-03", 30, 0, 0, 30),
    ]


def test_concentration_breaks_ties_by_key_and_cumulative_share_ends_at_one(run):
    order_customer_pairs = [(1, 7), (1, 7), (2, 5), (3, 6), (4, 8), (5, None)]
    actual = run(
        analysis.customer_concentration,
        orders=[
            make_order(key, customer_key, "1")
            for key, customer_key in order_customer_pairs
        ],
        lineitem=[
            make_line_item(1, 1, "3"),
            make_line_item(2, 1, "6"),
            make_line_item(3, 1, "-2"),
            make_line_item(5, 1, "50"),
        ],
    )
    expected = [
        (5, 6, 1, 6, 0.6),
        (7, 6, 2, 12, 1.2),
        (8, 0, 3, 12, 1.2),
        (6, Decimal(-2), 4, 10, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_orphan_check_matches_on_composite_part_supplier_key(run):
    part_supplier_pairs = [(1, 1), (1, 2), (1, 2), (1, 9), (None, 2), (9, None)]
    actual = run(
        validation.orphan_rows_composite,
        partsupp=[
            make_partsupp(1, 1),
            make_partsupp(1, 1),
            make_partsupp(2, 2),
            make_partsupp(None, 2),
        ],
        lineitem=[
            make_line_item(1, 1, "1", part=part_key, supplier=supplier_key)
            for part_key, supplier_key in part_supplier_pairs
        ],
    )
    assert [row[2:] for row in actual] == [
        (None, 2, False, True),
        (1, 2, True, True),
        (1, 2, True, True),
        (1, 9, True, False),
        (9, None, False, False),
    ]
