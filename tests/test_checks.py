"""Tests that each of the 50 data quality checks passes on clean data and detects violations."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse import RuleSettings, rules
from tallyhouse.ledger import TABLES
from tallyhouse.operators.checks import (
    ChecksFailedError,
    QueryCheck,
    RowRule,
    UniqueKey,
    get_failure_counts,
    require_checks_passed,
    run_checks,
)
from tests.ledgers import (
    make_customer,
    create_table_dfs,
    make_line_item,
    make_order,
    make_clean_ledger,
)


def test_clean_ledger_passes_all_checks(spark):
    report = run_checks(
        create_table_dfs(spark, make_clean_ledger()), rules.all_checks()
    ).collect()
    assert len(report) == 50
    assert {(row.failed_rows, row.passed) for row in report} == {(0, True)}


def test_null_rows_fail_all_row_rules_and_key_checks(spark):
    ledger = {name: [*make_clean_ledger()[name], {}, {}, {}] for name in TABLES}
    failures = get_failure_counts(
        run_checks(create_table_dfs(spark, ledger), rules.all_checks())
    )
    expected_row_failures = {
        check.name: 3 for check in (*rules.row_rules(), *rules.FOREIGN_KEYS)
    }
    expected_key_failures = {key.name: 1 for key in rules.PRIMARY_KEYS}
    assert failures == expected_row_failures | expected_key_failures


def test_values_just_out_of_bounds_fail(spark):
    ledger = make_clean_ledger()
    ledger["customer"] += [
        make_customer(4, "building", c_nationkey=0),
        make_customer(5, "BUILDING ", c_nationkey=0),
    ]
    ledger["part"] += [{"p_partkey": 2, "p_retailprice": "0"}]
    ledger["orders"] += [make_order(20, 1, "0"), make_order(21, 1, "1.02")]
    ledger["lineitem"] += [
        make_line_item(20, 1, "0", "0.11", "-0.01", quantity="0"),
        make_line_item(20, 2, "0", "-0.01", "0.09"),
        make_line_item(21, 1, "1.00", supplier=3),
    ]
    assert get_failure_counts(
        run_checks(create_table_dfs(spark, ledger), rules.all_checks())
    ) == {
        "market segment allowed": 2,
        "retail price positive": 1,
        "order total positive": 1,
        "discount range": 2,
        "tax range": 2,
        "quantity positive": 1,
        "extended price positive": 2,
        "lineitem(part, supplier) -> partsupp": 1,
        "order-total reconciliation": 1,
    }


def test_rule_settings_override_default_bounds(spark):
    strict_settings = RuleSettings(
        market_segments=("BUILDING",),
        discount_range=(Decimal("0"), Decimal("0.05")),
        tax_range=(Decimal("0.01"), Decimal("0.08")),
        tolerance=Decimal("0"),
    )
    report_df = run_checks(
        create_table_dfs(spark, make_clean_ledger()), rules.all_checks(strict_settings)
    )
    with pytest.raises(
        ChecksFailedError, match=r"discount range \(2\).*tax range \(3\)"
    ) as exc_info:
        require_checks_passed(report_df, "trial")
    assert exc_info.value.failures == {
        "market segment allowed": 1,
        "discount range": 2,
        "tax range": 3,
        "order-total reconciliation": 1,
    }


def test_row_rule_supports_custom_table_and_condition(spark):
    even_rule = RowRule("even", "numbers", col("id") % 2 == 0)
    assert get_failure_counts(run_checks({"numbers": spark.range(5)}, [even_rule])) == {
        "even": 2
    }


def test_missing_table_or_duplicate_check_name_raises(spark):
    with pytest.raises(KeyError, match="customer"):
        run_checks({}, rules.domain_rules())
    with pytest.raises(ValueError, match="name of its own"):
        run_checks(
            create_table_dfs(spark, make_clean_ledger()), rules.domain_rules() * 2
        )


def test_check_retains_parallelism_when_run_with_other_checks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionNum", 8)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    tables = {
        f"table {n}": spark.range(40_000).selectExpr(f"id + {n} AS key")
        for n in range(9)
    }

    def get_first_partition_keys(tables):
        return tables["table 0"].distinct().filter(spark_partition_id() == 0)

    checks = [QueryCheck("one task", "table 0", get_first_partition_keys)]
    checks += [UniqueKey(name, name, ("key",)) for name in tables]
    assert get_failure_counts(run_checks(tables, checks))["one task"] < 15_000
