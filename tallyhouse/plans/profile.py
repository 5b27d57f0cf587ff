"""Profile the source tables before ingestion."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance import profiles
from tallyhouse.finance.reconciliation import (
    COMPARISON_COLUMNS,
    largest_differences,
    reconcile_orders,
    reconciliation_stats,
)
from tallyhouse.functions.money import ONE_CENT, total
from tallyhouse.operators.checks import run_checks
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.profiling import column_profile, profile_each_table
from tallyhouse.rules import FOREIGN_KEYS, PRIMARY_KEYS
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope


@scratch_scope()
def profile_source(
    tables: Mapping[str, DataFrame], lake: Lakehouse, tolerance: Decimal = ONE_CENT
) -> dict[str, DataFrame]:
    """Store eight reports on `tables` in the profile layer, and return them by name."""

    def profile_tables() -> dict[str, DataFrame]:
        reports = {
            "orphans": run_checks(tables, FOREIGN_KEYS),
            "duplicate_keys": run_checks(tables, PRIMARY_KEYS),
            "columns": profile_each_table(tables, column_profile),
            "ranges": profiles.amount_ranges(tables),
            "frequencies": profiles.value_frequencies(tables),
            "order_dates": profiles.order_date_coverage(tables["orders"]),
        }
        return lake.replace_all(Layer.PROFILE, reports)

    def profile_order_totals() -> dict[str, DataFrame]:
        reconciled = reconcile_orders(tables["orders"], tables["lineitem"], tolerance)
        reconciled = materialize(
            reconciled.select(*COMPARISON_COLUMNS, "is_mismatched")
        )
        reports = {
            "order_totals": reconciliation_stats(reconciled),
            "largest_differences": largest_differences(reconciled),
        }
        return lake.replace_all(Layer.PROFILE, reports)

    order_total_reports, table_reports = run_concurrently(
        lake.spark, profile_order_totals, profile_tables
    )
    return table_reports | order_total_reports


def summarize_profile(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the counts that determine if a source is loadable, as `section`, `subject` and `n`.

    Primary key checks on the `nation` and `region` lookup tables, and foreign key checks on
    `partsupp`, appear only in the full reports.
    """

    def build_section(
        name: str, df: DataFrame, subject: Column | str, count: Column | str
    ) -> DataFrame:
        return df.select(lit(name), subject, count).toDF("section", "subject", "n")

    column_stats = reports["columns"]
    amount_ranges = reports["ranges"].dropna(subset="non_positive_count")
    blank_segments = reports["frequencies"].filter(
        "column_name = 'c_mktsegment' AND is_blank"
    )
    duplicate_keys = reports["duplicate_keys"].filter(
        "table_name NOT IN ('nation', 'region')"
    )
    subject_by_check = {
        fk.name: fk.columns[0] if len(fk.columns) == 1 else fk.parent
        for fk in FOREIGN_KEYS
    }
    orphans = (
        reports["orphans"].filter("table_name <> 'partsupp'").replace(subject_by_check)
    )
    return union_all(
        [
            build_section(
                "rows", column_stats.filter("ordinal = 1"), "table_name", "row_count"
            ),
            build_section("nulls", column_stats, "column_name", "null_count"),
            build_section(
                "non_positive", amount_ranges, "column_name", "non_positive_count"
            ),
            build_section(
                "blank", blank_segments, lit("c_mktsegment"), total("row_count")
            ),
            build_section(
                "duplicate_keys", duplicate_keys, "table_name", "failed_rows"
            ),
            build_section("orphans", orphans, "check_name", "failed_rows"),
            build_section(
                "mismatches",
                reports["order_totals"],
                lit("orders"),
                "mismatched_orders",
            ),
        ]
    )
