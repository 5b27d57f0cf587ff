"""Test the medallion pipeline's data quality gates and recovery from failed runs."""

import datetime
import logging
from decimal import Decimal

import pytest

from tallyhouse import Lakehouse, Source
from tallyhouse.ledger import LINEITEM, TABLES
from tallyhouse.operators.checks import ChecksFailedError
from tallyhouse.operators.conform import LINEAGE_COLUMNS
from tallyhouse.plans import bronze, gold, medallion, monitoring, profile, silver
from tallyhouse.queries.layers import bronze_lineage, bronze_spot_check
from tallyhouse.rules import all_checks
from tallyhouse.sources.lakehouse import Layer
from tests import ledgers
from tests.comparing import assert_same_rows, start_checks_concurrently, rows_of
from tests.ledgers import (
    ORDER_LANDING,
    create_df,
    create_table_dfs,
    make_line_item,
    make_order,
    make_clean_ledger,
)

CLEAN_LEDGER_REVENUE = Decimal("280.1599")


def test_bronze_preserves_values_and_adds_single_ingestion_timestamp(spark, folders):
    bronze_df = bronze_lineage(spark, folders["sample"])
    source_df = Source.folder(spark, folders["sample"])["orders"]
    assert bronze_df.dtypes == [
        *source_df.dtypes,
        *zip(LINEAGE_COLUMNS, ("timestamp", "string")),
    ]
    assert_same_rows(bronze_df.drop(*LINEAGE_COLUMNS).collect(), source_df.collect())
    ((ingested_at, source_name),) = (
        bronze_df.select(*LINEAGE_COLUMNS).distinct().collect()
    )
    assert ingested_at is not None and source_name == "src_orders"


def test_spot_check_returns_first_ten_keys(spark, folders):
    customers_df = Source.folder(spark, folders["unruly"])["customer"].dropna(
        subset="c_custkey"
    )
    sample_df = bronze_spot_check(spark, folders["unruly"])
    assert rows_of(sample_df, "c_custkey") == rows_of(customers_df, "c_custkey")[:10]


def test_bronze_reload_overwrites_existing_rows(spark, lake, folders):
    ingested_at = datetime.datetime(1998, 8, 2, 12)
    bronze.ingest_table(Source.folder(spark, folders["unruly"]), lake, "orders")
    bronze_df = bronze.ingest_table(
        Source.folder(spark, folders["tidy"]), lake, "orders", ingested_at
    )
    assert rows_of(bronze_df, "o_orderkey", "_ingested_at") == [
        (key, ingested_at) for key in range(10, 15)
    ]


def test_order_file_ingestion_is_idempotent(spark, lake):
    records = ledgers.make_dirty_ledger(seed=2)["order_landing"]
    bronze.ingest_order_files(create_df(spark, ORDER_LANDING, records[:200]), lake)
    first_load = set(lake.read(Layer.BRONZE, bronze.BRANCH_ORDERS).collect())
    for _ in range(2):
        bronze.ingest_order_files(create_df(spark, ORDER_LANDING, records[100:]), lake)
    assert rows_of(bronze.read_order_file_records(lake), "record_id") == list(
        zip(range(300))
    )
    assert first_load < set(lake.read(Layer.BRONZE, bronze.BRANCH_ORDERS).collect())
    for row in lake.read(Layer.QUARANTINE, bronze.BRANCH_ORDERS).collect():
        assert row.raw_line == records[row.record_id]["raw_line"] and row.status != "ok"


def test_failed_load_succeeds_on_rerun_with_corrected_source(spark, lake, folders):
    with pytest.raises(
        silver.SilverGateError, match="table_local.*orders PK unique"
    ) as exc_info:
        medallion.run(Source.folder(spark, folders["unruly"]), lake)
    assert exc_info.value.checks.count() == 39
    assert [len(lake.tables(layer)) for layer in medallion.LAYERS] == [8, 0, 0, 0]

    source = Source.folder(spark, folders["tidy"])
    result = medallion.run(source, lake)
    assert [step.status for step in result.silver.steps] == ["passed"] * 4
    passed_checks = {
        row.check_name for row in result.silver.checks.collect() if row.passed
    }
    assert passed_checks == {check.name for check in all_checks()} | {
        "net revenue preserved"
    }
    assert result.monitoring.summary.first().status == "OK"
    assert result.bronze.tables == result.silver.tables == sorted(TABLES)
    for table in TABLES:
        assert rows_of(lake.read(Layer.SILVER, table)) == rows_of(source[table])
    inventory = medallion.build_inventory(lake).collect()
    assert len(inventory) == 21
    assert [row.net_revenue for row in inventory if row.net_revenue] == [
        CLEAN_LEDGER_REVENUE
    ] * 5
    assert sum(row.row_count for row in inventory if row.layer == "bronze") == 21


@pytest.mark.parametrize(
    ("lines", "statuses"),
    [
        ([make_line_item(99, 1, "1.00")], ["passed", "failed", "skipped", "skipped"]),
        ([], ["passed", "passed", "failed", "skipped"]),
    ],
)
def test_failed_validation_leaves_existing_silver_unchanged(
    spark, lake, lines, statuses
):
    existing_rows = rows_of(lake.replace(Layer.SILVER, "orders", spark.range(2)))
    with pytest.raises(silver.SilverGateError) as exc_info:
        silver.publish(
            create_table_dfs(spark, make_clean_ledger() | {"lineitem": lines}), lake
        )
    assert [step.status for step in exc_info.value.steps] == statuses
    assert exc_info.value.steps[statuses.index("failed")][2:] == (1, 1)
    assert lake.tables(Layer.SILVER) == ["orders"]
    assert rows_of(lake.read(Layer.SILVER, "orders")) == existing_rows


def test_order_reconciliation_failure_logs_largest_differences(spark, lake, caplog):
    caplog.set_level(logging.INFO, "tallyhouse")
    ledger = make_clean_ledger()
    ledger["orders"][-1]["o_totalprice"] = "77.77"
    with pytest.raises(
        silver.SilverGateError, match=r"order-total reconciliation \(1\)"
    ):
        silver.publish(create_table_dfs(spark, ledger), lake)
    assert "32.77" in caplog.text.partition("Largest differences")[2]


def test_silver_rejects_unknown_table(spark, lake):
    with pytest.raises(ValueError, match="invoices"):
        silver.publish(
            create_table_dfs(spark, make_clean_ledger()) | {"invoices": spark.range(1)},
            lake,
        )


def test_union_of_silver_and_quarantine_equals_source(spark, lake, folders):
    lake.replace(Layer.QUARANTINE, "orders", spark.range(3))
    source = Source.folder(spark, folders["unruly"])
    checks_df = silver.publish_valid_rows(bronze.ingest_all(source, lake), lake)
    assert checks_df.filter("passed").count() == 50
    for table in TABLES:
        rejected_df = lake.read(Layer.QUARANTINE, table).drop("outcome")
        assert rows_of(lake.read(Layer.SILVER, table).union(rejected_df)) == rows_of(
            source[table]
        )
    outcomes = {
        row.outcome for row in lake.read(Layer.QUARANTINE, "lineitem").collect()
    }
    assert outcomes == {"copy", "rule", "duplicate_key", "orphan", "mismatch"}
    assert gold.publish(lake, after_quarantine=True).totals.first().revenue_preserved


def write_clean_layers(spark, lake, bronze_extra=(), silver_extra=()):
    ledger = make_clean_ledger()
    lines = ledger["lineitem"]
    lake.replace(
        Layer.BRONZE, "lineitem", create_df(spark, LINEITEM, [*lines, *bronze_extra])
    )
    lake.replace_all(
        Layer.SILVER,
        create_table_dfs(spark, ledger | {"lineitem": [*lines, *silver_extra]}),
    )


@pytest.mark.parametrize("reaches_silver", [False, True])
def test_gold_is_not_written_on_two_cent_revenue_mismatch(spark, lake, reaches_silver):
    orphan_lines = [make_line_item(99, 1, "0.02")]
    write_clean_layers(
        spark, lake, orphan_lines, orphan_lines if reaches_silver else ()
    )
    with pytest.raises(gold.LayerReconciliationError, match="bronze 280.1799"):
        gold.publish(lake)
    assert lake.tables(Layer.GOLD) == []


def test_gold_fails_if_write_loses_rows(spark, lake, monkeypatch):
    write_clean_layers(spark, lake, bronze_extra=[make_line_item(99, 1, "0.01")])
    original_replace = Lakehouse.replace
    monkeypatch.setattr(
        Lakehouse,
        "replace",
        lambda *args: original_replace(*args[:3], args[3].limit(3)),
    )
    with pytest.raises(
        ChecksFailedError, match=r"segment_yearly_order_value row count \(1\)"
    ):
        gold.publish(lake)
    assert lake.tables(Layer.GOLD) == []


@pytest.fixture(scope="module")
def stopped_runs(request, spark, folders, tmp_path_factory):
    updated_ledger = make_clean_ledger()
    original_replace = Lakehouse.replace
    failing_tables = {}
    updated_ledger["orders"].append(make_order(15, 3, "7.00", "1999-01-01"))
    updated_ledger["lineitem"].append(make_line_item(15, 1, "7.00"))
    updated_folder = ledgers.write(tmp_path_factory.mktemp("later"), updated_ledger)

    def replace_with_injected_failure(lake, layer, table, rows, blocks=None):
        if failing_tables.get(lake.namespace) == f"{layer}_{table}":
            rows = rows.filter("raise_error('disk full') IS NULL")
        return original_replace(lake, layer, table, rows, blocks)

    def get_changed_layers(lake, initial_inventory) -> list[str]:
        changed = {
            row.layer
            for row in set(medallion.build_inventory(lake).collect())
            ^ initial_inventory
        }
        return [layer for layer in medallion.LAYERS if layer in changed]

    def check_failure_recovery(name: str) -> None:
        lake = Lakehouse.scratch(spark, managed=name.startswith("silver"))
        medallion.run(Source.folder(spark, folders["tidy"]), lake)
        initial_inventory = set(medallion.build_inventory(lake).collect())
        failing_tables[lake.namespace] = name
        with pytest.raises(Exception, match="disk full"):
            medallion.run(Source.folder(spark, updated_folder), lake)
        failed_layer_index = medallion.LAYERS.index(name.partition("_")[0])
        assert get_changed_layers(lake, initial_inventory) == list(
            medallion.LAYERS[:failed_layer_index]
        )
        del failing_tables[lake.namespace]
        medallion.run(Source.folder(spark, updated_folder), lake)
        assert get_changed_layers(lake, initial_inventory) == list(medallion.LAYERS)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Lakehouse, "replace", replace_with_injected_failure)
        yield from start_checks_concurrently(request, check_failure_recovery)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_lineitem",
        "silver_orders",
        "gold_yearly_revenue",
        f"monitoring_{monitoring.TREND}",
    ],
)
def test_failed_write_leaves_layer_unchanged_and_rerun_succeeds(stopped_runs, name):
    stopped_runs[name].result()


def test_alert_is_logged_without_failing_job(spark, lake, caplog):
    ledger = make_clean_ledger()
    ledger["orders"].append(make_order(13, 2, "45.02", None))
    tables = create_table_dfs(spark, ledger)
    result = monitoring.publish(tables["orders"], tables["lineitem"], lake)
    assert (
        "tallyhouse",
        logging.WARNING,
        "ALERT: 1 orders are mismatched",
    ) in caplog.record_tuples
    assert rows_of(result.largest_differences, "place", "o_orderkey")[:2] == [
        (1, 13),
        (2, 12),
    ]
    trend_df = lake.read(Layer.MONITORING, monitoring.TREND)
    assert rows_of(
        trend_df, "order_year_month", "mismatched_orders_count", "max_difference"
    ) == [
        (None, 1, Decimal("0.02")),
        ("1997-01", 0, 0),
        ("1997-02", 0, Decimal("0.01")),
        ("1998-03", 0, 0),
    ]


def test_drill_detects_exactly_the_injected_mismatches(spark):
    tables = create_table_dfs(spark, make_clean_ledger())
    result = monitoring.drill(tables["orders"], tables["lineitem"], count=3)
    assert result.status == "ALERT"
    assert rows_of(result.caught, "o_orderkey") == [(10,), (12,), (13,)]
    assert rows_of(result.months, "baseline_mismatches", "detected") == [(0, 1)] * 3


def test_drill_fails_if_injected_error_is_within_tolerance(spark):
    tables = create_table_dfs(spark, make_clean_ledger())
    with pytest.raises(ChecksFailedError, match=r"raised but not detected \(4\)"):
        monitoring.drill(tables["orders"], tables["lineitem"], tolerance=Decimal("100"))


def test_profile_source_writes_all_reports(spark, lake):
    reports = profile.profile_source(create_table_dfs(spark, make_clean_ledger()), lake)
    assert lake.tables(Layer.PROFILE) == sorted(reports)
    assert {name: df.count() for name, df in reports.items()} == {
        "columns": 61,
        "ranges": 5,
        "frequencies": 7,
        "order_dates": 2,
        "duplicate_keys": 8,
        "orphans": 10,
        "order_totals": 1,
        "largest_differences": 4,
    }
