"""Test marts and business queries on a dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from tallyhouse.finance import dashboards, marts, questions
from tallyhouse.rules import DEFAULT_SETTINGS
from tests.comparing import assert_same_rows, rows_of
from tests.ledgers import make_customer, create_table_dfs, make_clean_ledger


def build_marts_from_ledger(spark, ledger):
    tables = create_table_dfs(spark, ledger)
    return marts.build_marts(
        tables, marts.order_revenue(tables["orders"], tables["lineitem"])
    )


@pytest.fixture(scope="module")
def gold(spark):
    return build_marts_from_ledger(spark, make_clean_ledger())


def test_avg_order_value_includes_orders_without_lines(gold):
    assert_same_rows(
        gold["customer_revenue"].drop("c_name", "c_mktsegment").collect(),
        [
            (1, Decimal("136.15"), 3, 136.15 / 3),
            (2, Decimal("144.0099"), 2, 72.00495),
            (3, 0, 0, 0.0),
        ],
    )


def test_yearly_revenue_is_not_floored(gold):
    assert rows_of(gold["yearly_revenue"]) == [
        (1997, Decimal("201.16"), Decimal("190.1599"), Decimal("205.280692")),
        (1998, 95, 90, 90),
    ]


def test_mean_discount_is_unweighted(gold):
    assert_same_rows(
        gold["supplier_performance"].drop("s_name").collect(),
        [(1, Decimal("189.0099"), 0.055), (2, Decimal("91.15"), 0.1 / 3), (3, 0, 0.0)],
    )


def test_revenue_bridge_reports_tax_as_negative(gold):
    bridge_df = questions.revenue_bridge(gold["yearly_revenue"])
    deltas = rows_of(bridge_df, "gross_minus_discount", "discount_minus_tax_inclusive")
    assert deltas == [(Decimal("11.0001"), Decimal("-15.120792"))]
    assert questions.revenue_bridge(gold["yearly_revenue"], 2001).isEmpty()


def test_tied_segments_share_top_rank(gold):
    mart_df = gold["segment_yearly_order_value"]
    ranked_df = questions.rank_segments(mart_df, DEFAULT_SETTINGS.market_segments)
    assert_same_rows(
        ranked_df.collect(),
        [
            (1997, "BUILDING", 91.15, 1, 2, False),
            (1997, "MACHINERY", 99.0099, 1, 1, True),
            (1998, "BUILDING", 45.0, 1, 1, True),
            (1998, "MACHINERY", 45.0, 1, 1, True),
        ],
    )


def test_revenue_share_is_relative_to_all_customers(gold):
    (top_customer,) = questions.get_top_customers(
        gold["customer_revenue"], k=1
    ).collect()
    assert (top_customer.c_custkey, top_customer.total_revenue) == (
        2,
        Decimal("280.1599"),
    )
    assert (
        top_customer.revenue_share
        == top_customer.top_1_revenue_share
        == pytest.approx(144.0099 / 280.1599)
    )


def test_customers_are_grouped_by_name_after_top_k_selection(spark):
    ledger = make_clean_ledger() | {
        "customer": [make_customer(key, name="Same") for key in (1, 2)]
    }
    mart_df = build_marts_from_ledger(spark, ledger)["customer_revenue"]
    for k, revenue in ((1, "144.0099"), (2, "280.1599")):
        view_df = dashboards.top_customers_view(mart_df, k).by("customer_name")
        assert rows_of(view_df, "customer_name", "net_revenue") == [
            ("Same", Decimal(revenue))
        ]


def test_duplicate_rows_cause_join_fan_out(spark):
    ledger = make_clean_ledger()
    ledger |= {name: ledger[name] * n for name, n in (("customer", 2), ("orders", 3))}
    mart_df = build_marts_from_ledger(spark, ledger)["customer_revenue"].filter(
        "c_custkey = 2"
    )
    metrics = rows_of(mart_df, "total_net_revenue", "total_orders", "avg_order_value")
    assert_same_rows(metrics, [(Decimal("144.0099") * 6, 12, 72.00495)])
