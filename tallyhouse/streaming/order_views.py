"""Order-level materialized views, maintained incrementally from the change feeds.

Each micro-batch recomputes the affected orders from their full change history and replaces their
stored rows. A late change therefore updates or retracts any result computed without it.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance import live_orders
from tallyhouse.finance.corrections import BILLED_LINE_COLUMNS
from tallyhouse.functions.money import ONE_CENT
from tallyhouse.ledger import LINEITEM
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.streaming.microbatch import ChangeLog, follow, store_extract

STATES = (Layer.CURRENT, "changed_orders")
VERDICTS = (Layer.MONITORING, "order_verdicts")
ALERTS = (Layer.MONITORING, "order_alerts")
ORPHANS = (Layer.MONITORING, "orphan_lines")

_CHANGE = ("change_id", "op", "changed_at")


def start_order_states(
    order_changes: DataFrame, lake: Lakehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain STATES: the latest header of every changed order."""
    headers_df = order_changes.select(
        *_CHANGE, "o_orderkey", *live_orders.STATE_COLUMNS
    )
    return _start_incremental_view(
        lake, STATES, "o_orderkey", [], [headers_df], live_orders.order_states, every
    )


def start_order_reconciliation(
    lineitem: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    tolerance: Decimal = ONE_CENT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain VERDICTS: whether each changed header currently reconciles with its lines."""
    compute = partial(live_orders.order_verdicts, tolerance=tolerance)
    snapshots = [lineitem.select(*BILLED_LINE_COLUMNS)]
    feeds = _select_amount_columns(order_changes, line_changes)
    return _start_incremental_view(
        lake, VERDICTS, "o_orderkey", snapshots, feeds, compute, every
    )


def start_mismatch_alerts(
    orders: DataFrame,
    lineitem: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    tolerance: Decimal = ONE_CENT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ALERTS: a log of when each order total mismatch began and when it was resolved."""
    compute = partial(live_orders.verdict_flips, tolerance=tolerance)
    snapshots = [
        orders.select("o_orderkey", "o_totalprice"),
        lineitem.select(*BILLED_LINE_COLUMNS),
    ]
    feeds = _select_amount_columns(order_changes, line_changes)
    return _start_incremental_view(
        lake, ALERTS, "o_orderkey", snapshots, feeds, compute, every
    )


def start_orphan_lines(
    orders: DataFrame,
    order_changes: DataFrame,
    line_changes: DataFrame,
    lake: Lakehouse,
    grace: datetime.timedelta = live_orders.HEADER_GRACE_PERIOD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ORPHANS: lines whose header is still missing or arrived after the grace period."""
    compute = partial(live_orders.lines_without_header, grace=grace)
    snapshots = [orders.select("o_orderkey")]
    arrival_columns = ("change_id", "op", "received_at")
    feeds = [
        order_changes.select(*arrival_columns, "o_orderkey"),
        line_changes.select(*arrival_columns, *LINEITEM.key),
    ]
    return _start_incremental_view(
        lake, ORPHANS, "l_orderkey", snapshots, feeds, compute, every
    )


def _select_amount_columns(
    order_changes: DataFrame, line_changes: DataFrame
) -> list[DataFrame]:
    return [
        order_changes.select(*_CHANGE, "o_orderkey", "o_totalprice"),
        line_changes.select(*_CHANGE, *BILLED_LINE_COLUMNS),
    ]


def _start_incremental_view(
    lake: Lakehouse,
    target: tuple[Layer, str],
    order_key: str,
    snapshots: Sequence[DataFrame],
    feeds: Sequence[DataFrame],
    compute: Callable[..., DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Consume all `feeds` in one query, so that their offsets are committed together.

    `compute` receives the affected orders' rows from each of `snapshots`, followed by their full
    change history from each feed. It returns their rows for `target`, in which the `order_key`
    column identifies the order.
    """

    def get_order_key(df: DataFrame) -> str:
        return "o_orderkey" if "o_orderkey" in df.columns else "l_orderkey"

    def tag_feed(index: int, feed: DataFrame) -> DataFrame:
        return feed.withColumns(
            {"feed": lit(index), "order_key": col(get_order_key(feed))}
        )

    snapshot_tables = [
        (
            store_extract(lake, f"{target[1]}_extract_{index}", df, get_order_key(df)),
            get_order_key(df),
        )
        for index, df in enumerate(snapshots)
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        change_log = ChangeLog(lake, target[1], batch_df, batch_id, "order_key")
        history_dfs = [
            change_log.history.filter(col("feed") == index).select(feed.columns)
            for index, feed in enumerate(feeds)
        ]
        partitioning = change_log.table.blocks and replace(
            change_log.table.blocks, key=order_key
        )

        def update_target() -> None:
            result_df = compute(
                *(
                    change_log.rows_in(*table_and_key)
                    for table_and_key in snapshot_tables
                ),
                *history_dfs,
            )
            affected_keys_df = change_log.orders.keys.toDF(order_key)
            KeyedTable(lake, *target, [order_key], partitioning).replace_keys(
                affected_keys_df, result_df
            )

        run_concurrently(lake.spark, update_target, change_log.record)

    stream = union_all(tag_feed(index, feed) for index, feed in enumerate(feeds))
    return follow(stream, lake, target[1], process_batch, every)
