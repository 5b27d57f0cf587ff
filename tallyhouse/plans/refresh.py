"""Incrementally refresh silver, the quarantine and the marts from CDC feeds, with quality gates.

Silver and the quarantine together hold all source rows. An order's validation outcome depends only
on its own header and lines and on the master data, so only orders with new changes are
revalidated. All tables are committed atomically after the gates pass. A failed refresh therefore
changes nothing, and feeds can be applied out of order, in batches, or more than once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, min_by, nullif

from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.finance import marts
from tallyhouse.finance.controls import compare_marts
from tallyhouse.finance.triage import ACCEPTED, TriageResult, triage_tables
from tallyhouse.ledger import LINEITEM, ORDERS, TABLES
from tallyhouse.operators.changes import apply_latest_changes, is_delete
from tallyhouse.operators.checks import (
    ChecksFailedError,
    Tables,
    passes_all_rules,
    find_invalid_rows,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import rows_among
from tallyhouse.plans import gold, merge, silver
from tallyhouse.plans.reporting import log_report
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings, row_rules
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

# Possible key states in priority order. A key with several outcomes takes the first one listed.
STATES = (ACCEPTED, "mismatch", "orphan", "duplicate_key", "rule")
STATE_KEY = ("table_name", "order_key", "line_number")


def rejected_changes_table(table: str) -> tuple[Layer, str]:
    """Return the layer and table name for deduplicated changes to `table` that fail a row rule."""
    return Layer.QUARANTINE, f"refused_{table}_changes"


@scratch_scope()
def refresh_silver(
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Apply valid changes and move revalidated rows into or out of the quarantine.

    Use this for a lakehouse without marts; `refresh_layers` also keeps the marts in sync.
    """
    with lake.together() as staged:
        _update_silver(order_changes, line_changes, staged, settings)
        silver.validate_stored_tables(staged, settings)


@scratch_scope()
def refresh_layers(
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Refresh silver and recompute the affected customers, suppliers and years in all four marts.

    Raises ChecksFailedError unless silver passes all 50 checks and the revenue marts reconcile
    with it. Gold is left unchanged if silver has no line items.
    """
    is_incremental = (
        lake.exists(*gold.CUSTOMER_MART)
        and not lake.read(Layer.SILVER, "lineitem").isEmpty()
    )
    with lake.together() as staged:
        affected = _update_silver(order_changes, line_changes, staged, settings)
        run_concurrently(
            lake.spark,
            lambda: silver.validate_stored_tables(staged, settings),
            lambda: _update_gold(
                affected if is_incremental else None, staged, settings
            ),
        )


def read_key_outcomes(lake: Lakehouse) -> DataFrame:
    """Return the STATE_KEY columns and `outcome` of each stored order and line item."""

    def read_table_outcomes(table: str, *key_exprs: str) -> DataFrame:
        result = TriageResult(
            lake.read(Layer.SILVER, table), lake.read(Layer.QUARANTINE, table)
        )
        outcomes = result.with_outcomes().selectExpr(
            f"'{table}'", *key_exprs, "outcome"
        )
        return outcomes.toDF(*STATE_KEY, "outcome")

    return read_table_outcomes("orders", *ORDERS.key, "NULL").union(
        read_table_outcomes("lineitem", *LINEITEM.key)
    )


def get_quarantined_keys(outcomes: DataFrame) -> DataFrame:
    """Return the quarantined keys in `read_key_outcomes` output, ignoring exact duplicate rows."""
    return (
        outcomes.filter(col("outcome").isin(*STATES[1:])).select(*STATE_KEY).distinct()
    )


def get_key_states(outcomes: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the `state` of each key in `keys` that appears in `read_key_outcomes` output."""
    priority = nullif(array_position(lit(list(STATES)), col("outcome")), lit(0))
    matched = rows_among(outcomes, keys, STATE_KEY, nulls_match=True)
    return matched.groupBy(*STATE_KEY).agg(min_by("outcome", priority).alias("state"))


@dataclass(frozen=True)
class _RefreshTarget:
    """A silver table and its quarantine table, keyed by order, with the latest changes to apply."""

    accepted: KeyedTable
    rejected: KeyedTable
    winners: DataFrame


def _prepare_refresh_target(
    name: str, feed: DataFrame, lake: Lakehouse, settings: RuleSettings
) -> _RefreshTarget:
    table = TABLES[name]
    rules = [rule for rule in row_rules(settings) if rule.table == name]
    invalid_changes = materialize(
        find_invalid_rows(feed.filter(~is_delete()), rules).distinct()
    )
    KeyedTable.sized_for(
        invalid_changes, lake, *rejected_changes_table(name), ["change_id"]
    ).insert_new(invalid_changes)

    order_key = table.key[:1]
    blocks = lake.blocks(Layer.SILVER, name) or KeyBlocks.fit(
        lake.read(Layer.SILVER, name), *order_key
    )
    versions = KeyedTable(lake, *silver.APPLIED_VERSIONS[name], table.key, blocks)
    # Partitioning into key blocks lets a refresh rewrite only part of the table, but costs a full
    # shuffle. That only pays off over repeated refreshes, so defer it until the second one.
    was_refreshed = versions.exists() and not versions.read().isEmpty()
    layout = blocks if was_refreshed else None
    return _RefreshTarget(
        KeyedTable(lake, Layer.SILVER, name, order_key, layout),
        KeyedTable(lake, Layer.QUARANTINE, name, order_key, layout),
        merge.consume_latest_changes(
            table, feed.filter(is_delete() | passes_all_rules(rules)), versions
        ),
    )


def _update_silver(
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    settings: RuleSettings,
) -> Tables:
    """Update and revalidate the changed orders, and return both their old and new silver rows."""
    spark = lake.spark
    feeds = {ORDERS.name: order_changes, LINEITEM.name: line_changes}
    targets = map_concurrently(
        spark,
        feeds,
        lambda name: _prepare_refresh_target(name, feeds[name], lake, settings),
    )
    order_key_cols = {name: TABLES[name].key[0] for name in feeds}
    key_dfs = (
        targets[name].winners.select(key).toDF("key")
        for name, key in order_key_cols.items()
    )
    changed_keys = materialize(union_all(key_dfs).distinct())
    keys_by_table = {
        name: changed_keys.toDF(key) for name, key in order_key_cols.items()
    }
    previous_rows = {
        name: targets[name].accepted.rows_of(keys_by_table[name]) for name in feeds
    }

    def build_updated_rows(name: str) -> DataFrame:
        df, target = previous_rows[name], targets[name]
        if target.rejected.exists():
            df = df.unionByName(
                target.rejected.rows_of(keys_by_table[name]).drop("outcome")
            )
        return materialize(apply_latest_changes(df, target.winners, TABLES[name].key))

    master_tables = lake.read_all(Layer.SILVER, TABLES.keys() - feeds.keys())
    triage_results = triage_tables(
        master_tables | map_concurrently(spark, feeds, build_updated_rows),
        settings,
        settled=master_tables,
    )

    def write_results(name: str) -> DataFrame:
        targets[name].accepted.replace_keys(
            keys_by_table[name], triage_results[name].accepted
        )
        targets[name].rejected.replace_keys(
            keys_by_table[name], triage_results[name].rejected
        )
        return previous_rows[name].unionByName(triage_results[name].accepted)

    return map_concurrently(spark, feeds, write_results)


def _update_gold(
    affected: Tables | None, lake: Lakehouse, settings: RuleSettings
) -> None:
    """Update the marts for `affected` rows, or rebuild them if None, then reconcile with silver."""
    tables = lake.read_all(Layer.SILVER, ("customer", "supplier", "orders", "lineitem"))
    if tables["lineitem"].isEmpty():
        return
    stored_marts = (
        _restate_marts(tables, affected, lake)
        if affected
        else gold.store_marts(tables, lake)
    )
    comparison = compare_marts(tables["lineitem"], stored_marts, settings.tolerance)
    results = log_report("Marts that agree with silver", comparison).first().asDict()
    if failures := {
        f"{mart} total": 1
        for mart, is_reconciled in results.items()
        if not is_reconciled
    }:
        raise ChecksFailedError("gold gate on net revenue", failures)


def _restate_marts(tables: Tables, affected: Tables, lake: Lakehouse) -> Tables:
    year = F.year("o_orderdate").alias("year")
    customer_years = materialize(
        affected["orders"].select("o_custkey", year).distinct()
    )
    customer_keys = customer_years.select(
        col("o_custkey").alias("c_custkey")
    ).distinct()
    years = customer_years.select("year").distinct()
    supplier_keys = materialize(
        affected["lineitem"].selectExpr("l_suppkey AS s_suppkey").distinct()
    )

    def filter_by_keys(df: DataFrame, join_key: str, keys: DataFrame) -> DataFrame:
        return lookup_join(df, keys, {join_key: keys.columns[0]}, "semi")

    revenue = materialize(marts.order_revenue(tables["orders"], tables["lineitem"]))
    revenue_for_years = filter_by_keys(revenue.select("*", year), "year", years)
    customers = filter_by_keys(tables["customer"], "c_custkey", customer_keys)
    revenue_for_customers = filter_by_keys(revenue, "o_custkey", customer_keys)
    suppliers = filter_by_keys(tables["supplier"], "s_suppkey", supplier_keys)
    supplier_lines = filter_by_keys(tables["lineitem"], "l_suppkey", supplier_keys)
    segment_order_values = marts.segment_yearly_order_value(
        tables["customer"], revenue_for_years
    )
    mart_updates = {
        "customer_revenue": (
            customer_keys,
            marts.customer_revenue(customers, revenue_for_customers),
        ),
        "supplier_performance": (
            supplier_keys,
            marts.supplier_performance(suppliers, supplier_lines),
        ),
        "yearly_revenue": (years, marts.yearly_revenue(revenue_for_years)),
        "segment_yearly_order_value": (years, segment_order_values),
    }

    def write_mart(mart: str) -> DataFrame:
        keys, df = mart_updates[mart]
        table = KeyedTable(lake, Layer.GOLD, mart, keys.columns).require()
        table.replace_keys(keys, df)
        return table.read()

    return map_concurrently(lake.spark, mart_updates, write_mart)
