"""Build, publish and refresh the four revenue marts in the gold layer."""

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance import marts
from tallyhouse.finance.controls import compare_layers, offset_excluded_lines
from tallyhouse.finance.corrections import Corrections
from tallyhouse.functions.money import ONE_CENT
from tallyhouse.operators.audits import audit_row_counts, require_equal_counts
from tallyhouse.operators.checks import ChecksFailedError, Tables
from tallyhouse.operators.frames import sum_columns_by
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.progress import PendingChanges, reset_progress
from tallyhouse.plans.reporting import log_report
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

CUSTOMER_MART = (Layer.GOLD, "customer_revenue")
# Additive aggregates per customer. The first refresh creates them if they are missing.
ACCOUNT_SUMS = (Layer.STATE, "account_sums")


@dataclass(frozen=True)
class GoldRun:
    """Result of a gold run: revenue totals per layer, gold table names and the row count audit."""

    totals: DataFrame
    tables: list[str]
    audit: DataFrame


class LayerReconciliationError(ChecksFailedError):
    """Raised when a layer's revenue total is missing or mismatched. Nothing is published."""

    def __init__(self, totals: Row):
        layers = (Layer.BRONZE, Layer.SILVER, Layer.GOLD)
        details = ", ".join(f"{layer} {totals[f'{layer}_revenue']}" for layer in layers)
        super().__init__(
            f"gold gate on net revenue ({details})", {"layer reconciliation": 1}
        )
        self.totals = totals


def _replace_marts(
    lake: Lakehouse, tables: Tables, revenue: DataFrame | None = None
) -> tuple[Tables, Tables]:
    """Write each mart once, from a shared join of orders and line items.

    Returns the marts as built and as read back from storage.
    """
    if revenue is None:
        revenue = materialize(marts.order_revenue(tables["orders"], tables["lineitem"]))
    built_marts = marts.build_marts(tables, revenue)
    blocks = {"customer_revenue": _fit_customer_blocks(tables["customer"])}
    with lake.together() as staged:
        staged.clear(*ACCOUNT_SUMS)
        reset_progress(staged, CUSTOMER_MART[1])
        staged.replace_all(Layer.GOLD, built_marts, blocks)
    return built_marts, lake.read_all(Layer.GOLD, built_marts)


def _fit_customer_blocks(customer: DataFrame) -> KeyBlocks:
    return KeyBlocks.fit(customer.select(*marts.CUSTOMER_GRAIN), "c_custkey")


@scratch_scope()
def store_marts(tables: Tables, lake: Lakehouse) -> Tables:
    """Rebuild and overwrite the marts from `tables`, without a quality gate."""
    return _replace_marts(lake, tables)[1]


@scratch_scope()
def publish(
    lake: Lakehouse,
    tolerance: Decimal = ONE_CENT,
    after_quarantine: bool = False,
    revenue: DataFrame | None = None,
) -> GoldRun:
    """Build the marts from silver, and publish only if revenue reconciles across all three layers.

    Set `after_quarantine` if silver holds only the valid rows. The revenue of quarantined line
    items is then subtracted from bronze before the comparison. A caller that has already
    materialized silver's `order_revenue` may pass it as `revenue`.
    """
    silver = lake.read_all(Layer.SILVER, ("customer", "supplier", "orders", "lineitem"))
    bronze_lines = lake.read(Layer.BRONZE, "lineitem")
    if after_quarantine:
        bronze_lines = offset_excluded_lines(
            bronze_lines, lake.read(Layer.QUARANTINE, "lineitem")
        )
    with lake.together() as staged:
        built_marts, stored_marts = _replace_marts(staged, silver, revenue)
        comparison = compare_layers(
            bronze_lines,
            silver["lineitem"],
            stored_marts["customer_revenue"],
            tolerance,
        )
        totals, audit = run_concurrently(
            lake.spark,
            lambda: log_report("Net revenue by layer", comparison),
            lambda: log_report(
                "Gold audit", audit_row_counts(built_marts, stored_marts)
            ),
        )
        if not totals.first().passed:
            raise LayerReconciliationError(totals.first())
        require_equal_counts(audit, "gold audit")
    return GoldRun(totals, lake.tables(Layer.GOLD), audit)


def store_customer_revenue(tables: Tables, lake: Lakehouse) -> DataFrame:
    """Rebuild only the customer mart and its incremental refresh state, without a quality gate."""
    customer = tables["customer"]
    blocks = _fit_customer_blocks(tables["customer"])
    with lake.together() as staged:
        reset_progress(staged, CUSTOMER_MART[1])
        account_sums = _store_account_sums(
            tables["orders"], tables["lineitem"], staged, blocks
        )
        staged.replace(
            *CUSTOMER_MART, marts.build_customer_mart(customer, account_sums), blocks
        )
    return lake.read(*CUSTOMER_MART)


def _store_account_sums(
    orders: DataFrame,
    lineitem: DataFrame,
    lake: Lakehouse,
    mart_blocks: KeyBlocks | None,
) -> DataFrame:
    account_sums = marts.aggregate_by_account(marts.order_revenue(orders, lineitem))
    return lake.replace(
        *ACCOUNT_SUMS,
        account_sums,
        mart_blocks and replace(mart_blocks, key="o_custkey"),
    )


@scratch_scope()
def refresh_customer_revenue(
    customer: DataFrame, corrections: Corrections, lake: Lakehouse
) -> DataFrame:
    """Incrementally refresh and return a customer mart of unvalidated data, without a quality gate.

    `corrections` holds the extract that the mart was built from, and all subsequent changes. Only
    orders with pending changes are recomputed, and the deltas are added to their customers'
    aggregates. The aggregates, mart and progress are committed atomically, so a refresh never
    double-counts a change.
    """
    blocks = KeyedTable(lake, *CUSTOMER_MART, ["c_custkey"]).require().blocks
    if not lake.exists(*ACCOUNT_SUMS) or lake.read(*ACCOUNT_SUMS).isEmpty():
        _store_account_sums(corrections.orders, corrections.lineitem, lake, blocks)

    with lake.together() as staged:
        pending = PendingChanges(staged, CUSTOMER_MART[1], corrections)
        booked = pending.before().account_movements()
        reversals = booked.withColumns(
            {c: -booked[c] for c in booked.columns if c != "o_custkey"}
        )
        adjustments = pending.after().account_movements().unionByName(reversals)
        deltas = materialize(sum_columns_by(adjustments, "o_custkey"))
        sums_table = KeyedTable(staged, *ACCOUNT_SUMS, ["o_custkey"])
        updated_sums = materialize(
            sum_columns_by(sums_table.rows_of(deltas).unionByName(deltas), "o_custkey")
        )
        affected_keys = updated_sums.select(col("o_custkey").alias("c_custkey"))
        mart_updates = marts.build_customer_mart(
            lookup_join(customer, affected_keys, ["c_custkey"], "semi"), updated_sums
        )
        run_concurrently(
            lake.spark,
            lambda: KeyedTable(staged, *CUSTOMER_MART, ["c_custkey"]).replace_keys(
                affected_keys, mart_updates
            ),
            lambda: sums_table.upsert(updated_sums),
            pending.record,
        )
    return lake.read(*CUSTOMER_MART)
