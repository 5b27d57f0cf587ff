"""Streaming jobs on the line item change feed: ingestion, validation and supplier totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance.marts import aggregate_by_supplier
from tallyhouse.functions.money import zero_if_null, safe_divide
from tallyhouse.ledger import LINE_CHANGES, LINEITEM
from tallyhouse.operators.changes import apply_changes, is_delete
from tallyhouse.operators.checks import passes_all_rules, find_invalid_rows
from tallyhouse.operators.conform import with_lineage
from tallyhouse.operators.frames import union_all
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings, line_value_rules
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.streaming.microbatch import (
    BATCH,
    ChangeLog,
    add_deltas_idempotently,
    open_change_table,
    deduplicate_batch,
    follow,
    store_extract,
)

INGESTED = (Layer.BRONZE, LINE_CHANGES.name)
ACCEPTED = (Layer.SILVER, LINE_CHANGES.name)
REJECTED = (Layer.QUARANTINE, LINE_CHANGES.name)
DAILY_CHECKS = (Layer.MONITORING, "daily_line_checks")
SUPPLIER_TOTALS = (Layer.CURRENT, "supplier_totals")


def start_ingest(
    line_changes: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Append changes to INGESTED with lineage, dropping duplicates however late they arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = deduplicate_batch(batch_df, batch_id)
        open_change_table(changes_df, lake, *INGESTED).insert_new(
            with_lineage(changes_df, LINE_CHANGES.name)
        )

    return follow(line_changes, lake, "line_ingest", process_batch, every)


def start_validation(
    line_changes: DataFrame,
    lake: Lakehouse,
    settings: RuleSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Route each change exactly once to ACCEPTED or REJECTED, and update the daily check counts.

    Deletes carry no values, so they are accepted without validation.
    """
    value_rules = line_value_rules(settings)
    key = ["change_date", "check_name"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table, rejected_table = (
            open_change_table(batch_df, lake, *target)
            for target in (ACCEPTED, REJECTED)
        )
        changes_df = deduplicate_batch(
            batch_df, batch_id, accepted_table, rejected_table
        )
        upserts_df = changes_df.filter(~is_delete())
        accepted_df = changes_df.filter(is_delete() | passes_all_rules(value_rules))
        failure_counts = (
            count_if(rule.is_broken).alias(rule.name) for rule in value_rules
        )
        counts_df = (
            upserts_df.groupBy(col("changed_at").cast("date").alias("change_date"))
            .agg(count("*").alias("checked_rows"), *failure_counts)
            .unpivot(["change_date", "checked_rows"], None, "check_name", "failed_rows")
            .select(*key, "checked_rows", "failed_rows")
        )
        run_concurrently(
            lake.spark,
            lambda: accepted_table.insert_new(accepted_df),
            lambda: rejected_table.insert_new(
                find_invalid_rows(upserts_df, value_rules)
            ),
            lambda: add_deltas_idempotently(
                KeyedTable(lake, *DAILY_CHECKS, key), counts_df, key, batch_id
            ),
        )

    return follow(line_changes, lake, "line_validation", process_batch, every)


def daily_checks(lake: Lakehouse) -> DataFrame:
    """Return the running counts of checked and failed changes per day and check."""
    return (
        lake.read(*DAILY_CHECKS)
        .drop(BATCH)
        .withColumn("passed", col("failed_rows") == 0)
    )


def start_supplier_revenue(
    lineitem: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain SUPPLIER_TOTALS incrementally, starting from the `lineitem` snapshot.

    Each batch retracts the previous contribution of the affected orders' lines and adds their
    current one, so a large supplier's other lines are never rescanned.
    """
    lines_df = lineitem.select(
        *LINEITEM.key, "l_suppkey", "l_extendedprice", "l_discount"
    )
    snapshot_table = store_extract(
        lake, "supplier_revenue_lines", lines_df, "l_orderkey"
    )
    key = ["l_suppkey"]
    if not KeyedTable(lake, *SUPPLIER_TOTALS, key).exists():
        with scratch_scope():
            initial_totals_df = materialize(
                aggregate_by_supplier(lines_df).withColumn(BATCH, lit(-1))
            )
            lake.replace(
                *SUPPLIER_TOTALS,
                initial_totals_df,
                KeyBlocks.fit(initial_totals_df, "l_suppkey")
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log = ChangeLog(
            lake, "supplier_revenue", batch_df, batch_id, "l_orderkey"
        )

        def update_totals() -> None:
            snapshot_df = materialize(change_log.rows_in(snapshot_table, "l_orderkey"))
            signed_lines_df = union_all(
                apply_changes(snapshot_df, changes_df, LINEITEM.key).withColumn(
                    "sign", lit(sign)
                )
                for sign, changes_df in (
                    (-1, change_log.earlier),
                    (1, change_log.history),
                )
            )
            deltas_df = aggregate_by_supplier(signed_lines_df, col("sign"))
            add_deltas_idempotently(
                KeyedTable(lake, *SUPPLIER_TOTALS, key), deltas_df, key, batch_id
            )

        run_concurrently(lake.spark, update_totals, change_log.record)

    stream = line_changes.select("change_id", "op", "changed_at", *lines_df.columns)
    return follow(stream, lake, "supplier_revenue", process_batch, every)


def supplier_revenue(lake: Lakehouse) -> DataFrame:
    """Return the current net revenue and average discount for each supplier with line items."""
    return (
        lake.read(*SUPPLIER_TOTALS)
        .filter(col("line_count") > 0)
        .select(
            "l_suppkey",
            "line_count",
            zero_if_null("net").alias("supplier_net_revenue"),
            zero_if_null(safe_divide("discount_sum", "discount_count")).alias(
                "avg_discount"
            ),
        )
    )
