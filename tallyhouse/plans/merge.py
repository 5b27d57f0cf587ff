"""Maintain current-state tables of orders and line items by merging their change feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.concurrency import run_concurrently
from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDERS, Table
from tallyhouse.operators.changes import (
    is_delete,
    change_sequence,
    build_scd2_history,
    get_latest_changes,
)
from tallyhouse.operators.checks import passes_all_rules, find_invalid_rows
from tallyhouse.operators.conform import select_required_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings, line_value_rules
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

REJECTED_LINE_CHANGES_TABLE = "held_line_changes"
AUDITED_COLUMNS = ("o_custkey", "o_totalprice", "o_orderdate")


def _versions_table_name(table: Table) -> str:
    """Return the name of the state table that tracks the latest applied change per key."""
    return f"{table.name}_versions"


def store_snapshot(table: Table, snapshot: DataFrame, lake: Lakehouse) -> DataFrame:
    """Reinitialize the current state of `table` from a snapshot, partitioned for merges."""
    blocks = KeyBlocks.fit(snapshot, table.key[0])
    with lake.together() as staged:
        staged.clear(Layer.STATE, _versions_table_name(table), blocks)
        staged.replace(
            Layer.CURRENT,
            table.name,
            select_required_columns(snapshot, table.columns),
            blocks,
        )
    return lake.read(Layer.CURRENT, table.name)


def consume_latest_changes(
    table: Table, changes: DataFrame, versions: KeyedTable
) -> DataFrame:
    """Return the latest change per key, if it is newer than the key's entry in `versions`.

    Also updates those entries, so `versions` must be committed atomically with the applied changes.
    """
    latest_changes = materialize(
        get_latest_changes(changes, table.key).dropna(subset=table.key)
    )
    if versions.exists():
        joined = lookup_join(
            latest_changes, versions.rows_of(latest_changes), table.key, "left"
        )
        is_stale = (change_sequence() <= col("applied")).eqNullSafe(True)
        latest_changes = materialize(joined.filter(~is_stale).drop("applied"))
    versions.upsert(
        latest_changes.select(*table.key, change_sequence().alias("applied"))
    )
    return latest_changes


@scratch_scope()
def merge_changes(table: Table, changes: DataFrame, lake: Lakehouse) -> DataFrame:
    """Merge a batch of changes into the current state of `table`, and return the result.

    Batches may overlap and arrive out of order: a change older than one already applied to its key,
    even a delete, is ignored. Only the blocks containing changed keys are rewritten, once each. The
    merge is atomic, so an interrupted run has no effect.
    """
    with lake.together() as staged:
        target = KeyedTable(staged, Layer.CURRENT, table.name, table.key).require()
        versions = KeyedTable(
            staged, Layer.STATE, _versions_table_name(table), table.key, target.blocks
        )
        latest_changes = consume_latest_changes(table, changes, versions)
        target.replace_keys(
            latest_changes, latest_changes.filter(~is_delete()).select(table.columns)
        )
    return target.read()


@scratch_scope()
def merge_valid_line_changes(
    changes: DataFrame, lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge valid line changes, and deduplicate and quarantine those that fail a value rule."""
    value_rules = line_value_rules(settings)

    def quarantine_invalid_changes() -> None:
        invalid = find_invalid_rows(changes.filter(~is_delete()), value_rules)
        rejected = materialize(invalid.dropDuplicates(list(LINE_CHANGES.key)))
        KeyedTable.sized_for(
            rejected,
            lake,
            Layer.QUARANTINE,
            REJECTED_LINE_CHANGES_TABLE,
            LINE_CHANGES.key,
        ).upsert(rejected)

    valid = changes.filter(is_delete() | passes_all_rules(value_rules))
    merged, _ = run_concurrently(
        lake.spark,
        lambda: merge_changes(LINEITEM, valid, lake),
        quarantine_invalid_changes,
    )
    return merged


@scratch_scope()
def store_order_history(order_changes: DataFrame, lake: Lakehouse) -> DataFrame:
    """Overwrite and return the SCD2 history of each changed order's customer, total and date."""
    history = build_scd2_history(order_changes, ORDERS.key, AUDITED_COLUMNS)
    return lake.replace(Layer.CURRENT, "order_history", history)
