"""Tests that checks and triage shuffle and materialize few rows, even without broadcast joins."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.finance import triage
from tallyhouse.operators import screening
from tallyhouse.operators.checks import ForeignKey, find_duplicate_keys, run_checks
from tallyhouse.sources import scratch
from tests.comparing import executed_plan, sort_rows, max_shuffle_rows, rows_of
from tests.ledgers import create_table_dfs, make_clean_ledger

NUM_ORDERS = 1000
NUM_LINES = 4 * NUM_ORDERS


@pytest.fixture(autouse=True)
def no_broadcasts(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stored(stored_by_triage, monkeypatch) -> list[int]:
    """Extend `stored_by_triage` to record materializations that replace an earlier result."""
    monkeypatch.setattr(scratch, "materialize", triage.materialize)
    return stored_by_triage


def generate_tables(spark, **expressions: str) -> dict[str, DataFrame]:
    """Generate valid four-line orders, with optional column overrides as SQL over the row `id`."""
    tables = create_table_dfs(spark, make_clean_ledger())
    expressions = {
        "o_orderkey": "id",
        "o_totalprice": "40",
        "l_orderkey": "id div 4",
        "l_linenumber": "id % 4",
        "l_extendedprice": "10",
        "l_discount": "0",
        "l_tax": "0",
    } | expressions
    for name, count in (("orders", NUM_ORDERS), ("lineitem", NUM_LINES)):
        values = {
            column: lit(value)
            for column, value in tables[name].first().asDict().items()
        }
        values |= {column: expr(sql) for column, sql in expressions.items()}
        projection = [
            values[column].cast(dtype).alias(column)
            for column, dtype in tables[name].dtypes
        ]
        tables[name] = spark.range(count, numPartitions=2).select(projection)
    return tables


def count_line_outcomes(tables: dict[str, DataFrame]) -> dict[str, int]:
    lines = triage.triage_tables(tables, settled=tables.keys() - triage.ORDER_KEYS)[
        "lineitem"
    ]
    return dict(rows_of(lines.with_outcomes().groupBy("outcome").count()))


def test_duplicate_key_check_shuffles_one_row_per_order(spark):
    unique_df = spark.range(NUM_LINES).selectExpr(
        "id div 4 AS parent", "int(id % 4 + 1) AS number"
    )
    edge_case_keys = [
        (5, None),
        (5, 0),
        (5, -1),
        (5, 8),
        (None, 2**31 - 1),
        (None, -(2**31)),
        (None, None),
    ]
    extra_df = spark.createDataFrame(
        edge_case_keys * 2 + [(7, 2)] * 2 + [(6, None)], "parent long, number int"
    )
    duplicates_df = find_duplicate_keys(unique_df.union(extra_df), ["parent", "number"])
    assert duplicates_df.dtypes == [*extra_df.dtypes, ("copies", "bigint")]
    assert rows_of(duplicates_df) == sort_rows(
        [(7, 2, 3), *((*key, 2) for key in edge_case_keys)]
    )
    assert 0 < max_shuffle_rows(duplicates_df) < NUM_LINES / 3


def test_lines_of_mismatched_orders_are_not_materialized(spark, stored_by_triage):
    tables = generate_tables(spark, o_totalprice="40 + id % 2")
    assert count_line_outcomes(tables) == {
        "accepted": NUM_LINES / 2,
        "mismatch": NUM_LINES / 2,
    }
    assert max(stored_by_triage) == NUM_ORDERS / 2


def test_false_positive_orders_keep_lines_when_join_key_types_differ(
    spark, monkeypatch
):
    monkeypatch.setattr(screening, "FILTER_WORDS", 1)
    tables = generate_tables(spark, o_totalprice="if(id < 10, 41, 40)")
    tables["orders"] = tables["orders"].withColumn(
        "o_orderkey", expr("int(o_orderkey)")
    )
    assert count_line_outcomes(tables) == {"accepted": NUM_LINES - 40, "mismatch": 40}


def test_matched_composite_foreign_keys_are_shuffled_once(spark):
    pairs_df = spark.range(10_000, numPartitions=1).selectExpr(
        "id div 100 AS a", "id % 100 AS b"
    )
    orphans_df = spark.createDataFrame(
        [(None, 1), (1, None), (200, 1), (200, 1)], "a long, b long"
    )
    tables = {
        "child": pairs_df.union(orphans_df),
        "pair": pairs_df,
        "single": spark.range(99),
    }
    checks = [
        ForeignKey("single", "child", ("a",), "single", ("id",)),
        ForeignKey("pair", "child", ("a", "b"), "pair", ("a", "b")),
    ]
    report_df = run_checks(tables, checks)
    assert rows_of(report_df, "check_name", "failed_rows") == [
        ("pair", 4),
        ("single", 103),
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", executed_plan(report_df)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 2.5 * pairs_df.count()


def test_orphans_are_not_rematerialized_for_order_totals(spark, stored):
    tables = generate_tables(spark, l_orderkey=f"id div 4 + {NUM_ORDERS // 2}")
    assert count_line_outcomes(tables) == {
        "accepted": NUM_LINES / 2,
        "orphan": NUM_LINES / 2,
    }
    assert stored.count(NUM_LINES / 2) == 2


def test_rule_violations_are_materialized_once(spark, stored):
    tables = generate_tables(spark, l_quantity="id div 4 % 2")
    assert count_line_outcomes(tables) == {
        "accepted": NUM_LINES / 2,
        "rule": NUM_LINES / 2,
    }
    assert sum(stored) == NUM_LINES / 2
