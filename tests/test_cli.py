"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from tallyhouse.cli import main
from tallyhouse.plans import closing, medallion
from tallyhouse.plans.differences import DIFFERENCES_TABLE
from tallyhouse.plans.refresh import rejected_changes_table
from tallyhouse.queries.catalog import all_queries
from tallyhouse.sources.lakehouse import Layer
from tests.comparing import rows_of


def test_layers_load_with_separate_commands(lake, folders, caplog):
    args = ["--namespace", lake.namespace, "--source", folders["tidy"]]
    assert main(["bronze", *args]) == 0
    assert main(["silver", *args, "--tax-range", "0", "0.05"]) == 1
    assert "tax range (2)" in caplog.text and lake.tables(Layer.SILVER) == []
    for command in ("silver", "gold", "report", "dashboard", "monitor"):
        assert main([command, *args]) == 0
    assert "Buyer 2" in caplog.text and "OK: 0 orders are mismatched" in caplog.text
    row_counts = {
        name: df.count() for name, df in lake.read_all(Layer.DASHBOARD).items()
    }
    assert row_counts == dict(
        revenue_methods=3, segment_trend=4, top_customers=3, top_suppliers=3
    )


def test_dirty_source_loads_with_quarantine_and_refreshes_incrementally(
    lake, folders, caplog
):
    args = ["--namespace", lake.namespace, "--source", folders["unruly"]]
    assert main(["run", "--quarantine", *args]) == 0
    assert (
        "duplicate_key" in caplog.text and "OK: 0 orders are mismatched" in caplog.text
    )
    assert [len(lake.tables(layer)) for layer in (Layer.QUARANTINE, Layer.GOLD)] == [
        8,
        4,
    ]
    for command in (
        ["refresh"],
        ["history"],
        ["follow", "orders"],
        ["close", "1998-08"],
        ["diff"],
    ):
        assert main([*command, *args]) == 0
    totals = (
        medallion.build_inventory(lake, (Layer.SILVER, Layer.GOLD)).dropna().collect()
    )
    assert len(totals) == 4 and len({row.net_revenue for row in totals}) == 1
    assert (
        "ALERT" not in caplog.text
        and not lake.read(*rejected_changes_table("lineitem")).isEmpty()
    )
    assert (
        lake.read(*DIFFERENCES_TABLE).isEmpty()
        and not lake.read(*closing.JOURNAL_TABLE).isEmpty()
    )
    assert lake.tables(Layer.CURRENT) == ["changed_orders", "order_history"]


def test_models_trained_on_one_source_score_another(lake, folders):
    assert (
        main(["learn", "--namespace", lake.namespace, "--source", folders["unruly"]])
        == 0
    )
    assert (
        main(["score", "--namespace", lake.namespace, "--source", folders["tidy"]]) == 0
    )
    output_tables = lake.read_all(
        Layer.MODEL, ("clustered_customers", "scored_orders", "scored_lines")
    )
    assert [df.count() for df in output_tables.values()] == [2, 5, 5]


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_command_writes_result(spark, folders, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            ["query", "top_suppliers", "--source", folders["tidy"], "--output", output]
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output), "s_suppkey") == [(1,), (2,), (3,)]


def test_query_command_reports_missing_source_argument(spark):
    with pytest.raises(SystemExit, match="query needs --source"):
        main(["query", "top_suppliers"])
