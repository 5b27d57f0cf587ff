"""Silver layer: conform tables to the ledger schema and publish only if every check passes."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tallyhouse import rules
from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.finance.controls import compare_bronze_and_silver
from tallyhouse.finance.reconciliation import largest_differences, reconcile_orders
from tallyhouse.finance.triage import TriageResult, triage_tables
from tallyhouse.ledger import TABLES, get_table
from tallyhouse.operators.audits import audit_row_counts, require_equal_counts
from tallyhouse.operators.checks import (
    ChecksFailedError,
    QueryCheck,
    get_failure_counts,
    require_checks_passed,
    run_checks,
)
from tallyhouse.operators.conform import select_required_columns
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.reporting import log_report
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import scratch_scope

STEP_SCHEMA = "step string, status string, failed_checks int, failed_rows bigint"
# State tables tracking the latest change a refresh applied to each order and line item key.
APPLIED_VERSIONS = {
    name: (Layer.STATE, f"silver_{name}_versions") for name in ("orders", "lineitem")
}


class StepResult(NamedTuple):
    """Result of one silver job step, with status 'passed', 'failed' or 'skipped'."""

    step: str
    status: str
    failed_checks: int | None = None
    failed_rows: int | None = None


@dataclass(frozen=True)
class SilverRun:
    """Result of a successful run: steps, check results, silver table names and row count audit."""

    steps: list[StepResult]
    checks: DataFrame
    tables: list[str]
    audit: DataFrame


class SilverGateError(ChecksFailedError):
    """A quality gate failed before any write. Includes all `steps` and the `checks` run so far."""

    def __init__(
        self,
        step: str,
        failures: Mapping[str, int],
        steps: list[StepResult],
        checks: DataFrame,
    ):
        super().__init__(f"silver step {step}", failures)
        self.steps = steps
        self.checks = checks


def conform_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select each table's required columns, keeping all rows. Raises on an unknown table."""
    return {
        name: select_required_columns(df, get_table(name).columns)
        for name, df in bronze.items()
    }


def _revenue_check(bronze_lines: DataFrame) -> QueryCheck:
    def find_revenue_mismatch(silver: Mapping[str, DataFrame]) -> DataFrame:
        totals = compare_bronze_and_silver(bronze_lines, silver["lineitem"])
        return totals.filter("NOT revenue_preserved")

    return QueryCheck("net revenue preserved", "lineitem", find_revenue_mismatch)


def publish(
    bronze: Mapping[str, DataFrame],
    lake: Lakehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> SilverRun:
    """Validate the bronze tables and overwrite silver with them, or raise SilverGateError.

    No rows are dropped or repaired. Each step runs all its checks before passing or failing, and
    the expensive cross-table step is skipped if any table-local check fails.
    """
    silver = conform_tables(bronze)
    gates = {
        "table_local": rules.table_local_checks(settings),
        "cross_table": rules.cross_table_checks(settings),
        "revenue": [_revenue_check(bronze["lineitem"])],
    }
    steps = {name: StepResult(name, "skipped") for name in (*gates, "write")}
    results = []
    gate_reports = map_concurrently(
        lake.spark, gates, lambda name: run_checks(silver, gates[name])
    )
    for name, report in gate_reports.items():
        results.append(log_report(f"Silver checks: {name}", report))
        failures = get_failure_counts(results[-1])
        status = "failed" if failures else "passed"
        steps[name] = StepResult(name, status, len(failures), sum(failures.values()))
        if rules.ORDER_TOTAL_CHECK_NAME in failures:
            reconciled = reconcile_orders(
                silver["orders"], silver["lineitem"], settings.tolerance
            )
            log_report("Largest differences", largest_differences(reconciled))
        if failures:
            raise SilverGateError(
                name, failures, list(steps.values()), union_all(results)
            )

    with lake.together() as staged:
        stored_tables = _replace_silver(staged, silver)
        audit = log_report("Silver audit", audit_row_counts(silver, stored_tables))
        require_equal_counts(audit, "silver audit")
        stale_tables = silver.keys() & lake.tables(Layer.QUARANTINE)
        map_concurrently(
            lake.spark,
            stale_tables,
            lambda table: staged.clear(Layer.QUARANTINE, table),
        )
    steps["write"] = StepResult("write", "passed")
    return SilverRun(
        list(steps.values()), union_all(results), lake.tables(Layer.SILVER), audit
    )


@scratch_scope()
def publish_valid_rows(
    bronze: Mapping[str, DataFrame],
    lake: Lakehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite silver with valid rows, and the quarantine with rejected rows and their reasons.

    Both are published only after the new silver tables pass all 50 checks. Returns the check
    report.
    """
    triage_results = triage_tables(bronze, settings)
    accepted = {table: result.accepted for table, result in triage_results.items()}
    rejected = {table: result.rejected for table, result in triage_results.items()}

    def write_and_validate(staged: Lakehouse) -> DataFrame:
        _replace_silver(staged, accepted)
        return validate_stored_tables(staged, settings)

    with lake.together() as staged:
        report, _ = run_concurrently(
            lake.spark,
            lambda: write_and_validate(staged),
            lambda: staged.replace_all(Layer.QUARANTINE, rejected),
        )
    return report


def validate_stored_tables(
    lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run all 50 checks on silver and return the report. Raises ChecksFailedError if any fail."""
    stored_tables = lake.read_all(Layer.SILVER, TABLES)
    report = log_report(
        "Silver checks", run_checks(stored_tables, rules.all_checks(settings))
    )
    require_checks_passed(report, "confirmation of the accepted rows")
    return report


def _replace_silver(
    lake: Lakehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite silver and clear the CDC version state left by refreshes of the previous load."""
    for version_table in APPLIED_VERSIONS.values():
        lake.clear(*version_table)
    return lake.replace_all(Layer.SILVER, tables)


def count_outcomes(lake: Lakehouse) -> DataFrame:
    """Count stored rows by table and outcome. Call after `publish_valid_rows`."""

    def read_table_outcomes(table: str) -> DataFrame:
        result = TriageResult(
            lake.read(Layer.SILVER, table), lake.read(Layer.QUARANTINE, table)
        )
        return result.with_outcomes().select(lit(table).alias("table_name"), "outcome")

    grouped = union_all(map(read_table_outcomes, TABLES)).groupBy(
        "table_name", "outcome"
    )
    return grouped.agg(count("*").alias("row_count"))
