"""Run the jobs and queries of the finance lakehouse."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import cached_property

from pyspark.sql import SparkSession

from tallyhouse.finance.corrections import read_corrections
from tallyhouse.finance.questions import REPORT_YEAR
from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDER_CHANGES, ORDERS, TABLES
from tallyhouse.operators.checks import ChecksFailedError
from tallyhouse.plans import (
    bronze,
    closing,
    gold,
    learning,
    medallion,
    merge,
    monitoring,
    profile,
    silver,
)
from tallyhouse.plans.differences import store_differences
from tallyhouse.plans.finance_report import (
    build_finance_report,
    build_dashboard_datasets,
)
from tallyhouse.plans.refresh import refresh_layers
from tallyhouse.plans.reporting import log, log_report
from tallyhouse.queries.catalog import all_queries
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings
from tallyhouse.session import build_session
from tallyhouse.sources.extract import Source, read_feed, read_table
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.streaming import line_feed, order_views

STREAMS = (
    "ingest",
    "validation",
    "suppliers",
    "orders",
    "reconciliation",
    "alerts",
    "orphans",
)


class Commands:
    """CLI commands. Each public method is a subcommand, and its docstring is the help text."""

    def __init__(self, options: argparse.Namespace):
        self._options = options
        self._settings = RuleSettings(
            tuple(options.segments),
            tuple(options.discount_range),
            tuple(options.tax_range),
            options.tolerance,
        )

    def run(self) -> None:
        """Load bronze, silver, gold and monitoring, with data quality checks between layers."""
        if self._options.quarantine:
            outcomes = medallion.run_with_quarantine(
                self._source, self._lake, self._settings
            )
            log_report("Rows by outcome", outcomes.orderBy("table_name", "outcome"))
        else:
            medallion.run(self._source, self._lake, self._settings)

    def profile(self) -> None:
        """Profile the source and store the reports."""
        tables = self._source.open_all()
        reports = profile.profile_source(tables, self._lake, self._settings.tolerance)
        log_report("Source profile", profile.summarize_profile(reports))

    def bronze(self) -> None:
        """Ingest the source tables into bronze."""
        bronze.ingest(self._source, self._lake)

    def exports(self) -> None:
        """Load the branches' text exports into bronze, quarantining malformed lines."""
        landing = read_table(self._spark, self._given("source"), "order_landing")
        bronze.ingest_order_files(landing, self._lake)

    def silver(self) -> None:
        """Publish bronze as silver if it passes every check."""
        silver.publish(
            self._lake.read_all(Layer.BRONZE, TABLES), self._lake, self._settings
        )

    def quarantine(self) -> None:
        """Publish the valid rows of bronze as silver, and quarantine the rest."""
        tables = self._lake.read_all(Layer.BRONZE, TABLES)
        silver.publish_valid_rows(tables, self._lake, self._settings)
        outcomes = silver.count_outcomes(self._lake)
        log_report("Rows by outcome", outcomes.orderBy("table_name", "outcome"))

    def gold(self) -> None:
        """Build the marts from silver, and publish them if the layers reconcile."""
        gold.publish(
            self._lake, self._settings.tolerance, self._options.after_quarantine
        )

    def report(self) -> None:
        """Answer the four finance questions from gold."""
        build_finance_report(self._lake, self._options.year, self._settings)

    def dashboard(self) -> None:
        """Build and store the four dashboard datasets from gold."""
        self._lake.replace_all(
            Layer.DASHBOARD, build_dashboard_datasets(self._lake, self._options.year)
        )

    def monitor(self) -> None:
        """Reconcile silver's order totals, store the monthly trend and evaluate the alert."""
        medallion.monitor_silver(self._lake, self._settings)

    def drill(self) -> None:
        """Verify that incorrect totals are detected, using a copy of the silver orders."""
        tables = self._lake.read_all(Layer.SILVER, ("orders", "lineitem"))
        monitoring.drill(tables["orders"], tables["lineitem"], self._settings.tolerance)

    def snapshot(self) -> None:
        """Reinitialize the current-state order and line item tables from the source."""
        for table in (ORDERS, LINEITEM):
            merge.store_snapshot(table, self._source[table.name], self._lake)

    def merge(self) -> None:
        """Merge both change feeds into the current-state tables."""
        feed_dir = self._given("source")
        merge.merge_changes(
            ORDERS, read_table(self._spark, feed_dir, ORDER_CHANGES.name), self._lake
        )
        line_changes = read_table(self._spark, feed_dir, LINE_CHANGES.name)
        merge.merge_valid_line_changes(line_changes, self._lake, self._settings)

    def history(self) -> None:
        """Store the audit trail of every order in the header feed."""
        changes = read_table(self._spark, self._given("source"), ORDER_CHANGES.name)
        merge.store_order_history(changes, self._lake)

    def refresh(self) -> None:
        """Refresh silver, quarantine, marts and trend from the change feeds, running all checks."""
        feed_dir = self._given("source")
        feeds = (
            read_table(self._spark, feed_dir, feed.name)
            for feed in (ORDER_CHANGES, LINE_CHANGES)
        )
        refresh_layers(*feeds, self._lake, self._settings)
        medallion.monitor_silver(self._lake, self._settings)

    def close(self) -> None:
        """Run the month-end revenue close, posting late corrections as adjustments."""
        corrections = read_corrections(self._source, self._given("source"))
        if not self._lake.exists(*closing.OPENING_BALANCES_TABLE):
            closing.open_books(corrections.orders, corrections.lineitem, self._lake)
        closing.close_month(corrections, self._options.month, self._lake)

    def diff(self) -> None:
        """Diff the source orders and line items against bronze, and store the differences."""
        bronze_tables = self._lake.read_all(Layer.BRONZE, (ORDERS.name, LINEITEM.name))
        differences = store_differences(bronze_tables, self._source, self._lake)
        log_report(
            "Differences", differences.groupBy("table_name", "change_type").count()
        )

    def follow(self) -> None:
        """Run a streaming job on the change feeds."""
        order_changes = read_feed(self._spark, self._given("source"), ORDER_CHANGES)
        line_changes = read_feed(self._spark, self._given("source"), LINE_CHANGES)
        source, settings = self._source, self._settings
        stream_kwargs = {"lake": self._lake, "every": self._options.every}
        reconcile_kwargs = {**stream_kwargs, "tolerance": settings.tolerance}
        match self._options.stream:
            case "ingest":
                query = line_feed.start_ingest(line_changes, **stream_kwargs)
            case "validation":
                query = line_feed.start_validation(
                    line_changes, settings=settings, **stream_kwargs
                )
            case "suppliers":
                query = line_feed.start_supplier_revenue(
                    source["lineitem"], line_changes, **stream_kwargs
                )
            case "orders":
                query = order_views.start_order_states(order_changes, **stream_kwargs)
            case "reconciliation":
                query = order_views.start_order_reconciliation(
                    source["lineitem"], order_changes, line_changes, **reconcile_kwargs
                )
            case "alerts":
                extract = source["orders"], source["lineitem"]
                query = order_views.start_mismatch_alerts(
                    *extract, order_changes, line_changes, **reconcile_kwargs
                )
            case _:
                query = order_views.start_orphan_lines(
                    source["orders"], order_changes, line_changes, **stream_kwargs
                )
        query.awaitTermination()

    def learn(self) -> None:
        """Train the line bounds, customer cluster, mismatch risk and line anomaly models."""
        learning.learn_all(self._source.open_all(), self._lake, self._settings)

    def score(self) -> None:
        """Score the source customers, orders and line items with the stored models."""
        learning.score_all(self._source.open_all(), self._lake, self._settings)

    def tables(self) -> None:
        """List the stored tables with their sizes."""
        inventory = medallion.build_inventory(self._lake, tuple(Layer))
        log_report("Stored tables", inventory.orderBy("layer", "table_name"))

    def queries(self) -> None:
        """List the predefined queries."""
        descriptions = {
            name: inspect.getdoc(query.run) for name, query in all_queries().items()
        }
        print(
            "\n".join(
                f"{name:32} {description}" for name, description in descriptions.items()
            )
        )

    def query(self) -> None:
        """Run a predefined query on the source folder."""
        result = all_queries()[self._options.name].run(
            self._spark, self._given("source")
        )
        if self._options.output:
            result.write.parquet(self._options.output)
        else:
            result.show(self._options.rows, truncate=False)

    def _given(self, option: str) -> str:
        if value := getattr(self._options, option):
            return value
        raise SystemExit(f"{self._options.command} needs --{option}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session(self._options.master)

    @cached_property
    def _source(self) -> Source:
        if namespace := self._options.source_namespace:
            return Source.catalog(self._spark, namespace)
        return Source.folder(self._spark, self._given("source"))

    @cached_property
    def _lake(self) -> Lakehouse:
        options = self._options
        storage_kwargs = dict(
            prefix=options.prefix, file_format=options.format, managed=options.managed
        )
        return Lakehouse(
            self._spark, options.namespace, options.target, **storage_kwargs
        )


def _parse_month(text: str) -> datetime.date:
    return datetime.date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source", help="folder with src_<table>.parquet and the change feeds"
    )
    common.add_argument(
        "--source-namespace", help="read the eight tables from a catalog instead"
    )
    common.add_argument(
        "--namespace", default="finance", help="namespace of the published tables"
    )
    common.add_argument("--prefix", default="finance", help="first part of their names")
    common.add_argument(
        "--target", help="folder for their files; by default the namespace's own"
    )
    common.add_argument("--format", default="parquet", help="their file format")
    common.add_argument(
        "--managed", action="store_true", help="make them plain managed tables"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    range_kwargs = {"nargs": 2, "type": Decimal, "metavar": ("LOW", "HIGH")}
    common.add_argument(
        "--segments", nargs="+", default=DEFAULT_SETTINGS.market_segments
    )
    common.add_argument(
        "--discount-range", default=DEFAULT_SETTINGS.discount_range, **range_kwargs
    )
    common.add_argument(
        "--tax-range", default=DEFAULT_SETTINGS.tax_range, **range_kwargs
    )
    common.add_argument("--tolerance", type=Decimal, default=DEFAULT_SETTINGS.tolerance)

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands = {
        name: subparsers.add_parser(name, parents=[common], help=inspect.getdoc(method))
        for name, method in vars(Commands).items()
        if not name.startswith("_")
    }
    commands["run"].add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of stopping",
    )
    commands["gold"].add_argument(
        "--after-quarantine",
        action="store_true",
        help="allow for the quarantined lines' revenue",
    )
    for name in ("report", "dashboard"):
        commands[name].add_argument("--year", type=int, default=REPORT_YEAR)
    commands["close"].add_argument("month", type=_parse_month, help="as 1998-08")
    commands["follow"].add_argument("stream", choices=STREAMS)
    commands["follow"].add_argument(
        "--every", help="keep running at an interval, as '5 minutes'"
    )
    commands["query"].add_argument("name", choices=all_queries(), metavar="NAME")
    commands["query"].add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    commands["query"].add_argument(
        "--rows", type=int, default=50, help="rows to print otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if a data quality check failed, else 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        with scratch_scope():
            getattr(Commands(options), options.command)()
    except ChecksFailedError as exc:
        log.error("%s", exc)
        return 1
    return 0
