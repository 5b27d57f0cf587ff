"""Run the month-end revenue close, using the changes received by the end of each month.

A balance is the net revenue of one order in the month of its order date. The journal is
append-only: each close adds an entry for every balance that has changed since the previous close,
and flags entries that belong to an earlier month as prior-period adjustments.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.finance.corrections import BILLED_LINE_COLUMNS, Corrections
from tallyhouse.finance.marts import with_line_totals
from tallyhouse.functions.money import net_revenue, zero_if_null
from tallyhouse.functions.periods import month_label, month_number, month_start
from tallyhouse.ledger import LINEITEM
from tallyhouse.operators.changes import apply_changes
from tallyhouse.operators.checks import ChecksFailedError
from tallyhouse.operators.frames import sum_columns_by, create_local_df, union_all
from tallyhouse.plans.reporting import log
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

OPENING_BALANCES_TABLE = (Layer.BOOKS, "opening_balances")
JOURNAL_TABLE = (Layer.BOOKS, "journal")
CLOSED_MONTHS_TABLE = (Layer.BOOKS, "closed_months")
BALANCE_KEY = ("o_orderkey", "order_year_month")
JOURNAL_SCHEMA = (
    "close_number int, close_month string, o_orderkey bigint, order_year_month string, "
    "amount decimal(38,4), is_prior_period boolean"
)


def open_books(orders: DataFrame, lineitem: DataFrame, lake: Lakehouse) -> None:
    """Write the opening balances from an extract, with an empty journal and no closed months."""
    tables = {
        OPENING_BALANCES_TABLE[1]: sum_columns_by(
            _compute_order_amounts(orders, lineitem), *BALANCE_KEY
        ),
        JOURNAL_TABLE[1]: create_local_df(lake.spark, [], JOURNAL_SCHEMA),
        CLOSED_MONTHS_TABLE[1]: create_local_df(lake.spark, [], "month date"),
    }
    lake.replace_all(
        Layer.BOOKS, tables, {JOURNAL_TABLE[1]: KeyBlocks("close_number", 1)}
    )


def close_all_months(corrections: Corrections, lake: Lakehouse) -> DataFrame:
    """Close every month in which a change was received, in order, and return the full journal."""
    feeds = corrections.order_changes, corrections.line_changes
    months = union_all(
        feed.select(month_start("received_at").alias("month")) for feed in feeds
    )
    for (month,) in sorted(months.dropna().distinct().collect()):
        close_month(corrections, month, lake)
    return lake.read(*JOURNAL_TABLE).drop("close_number")


@scratch_scope()
def close_month(
    corrections: Corrections, month: datetime.date, lake: Lakehouse
) -> None:
    """Close the month that begins on `month`, unless it or a later month is already closed.

    `corrections` holds the extract that the books were opened with, and all subsequent changes.
    Raises ChecksFailedError if the opening balances plus all journal entries do not reconcile with
    the corrected revenue.
    """
    closed_months = KeyedTable(lake, *CLOSED_MONTHS_TABLE, ["month"]).require().read()
    if not closed_months.filter(col("month") >= month).isEmpty():
        return
    received = corrections.received_before(
        (month + datetime.timedelta(31)).replace(day=1)
    )
    changed_keys = received.changed_orders()
    booked = _read_booked_amounts(
        changed_keys.pick(lake.read(*OPENING_BALANCES_TABLE), "o_orderkey"), lake
    )
    deltas = sum_columns_by(
        _subtract_amounts(
            _compute_corrected_amounts(received.only(changed_keys)), booked
        ),
        *BALANCE_KEY,
    ).filter("amount != 0")
    close_label = month_label(lit(month))
    entries = deltas.select(
        month_number(lit(month)).alias("close_number"),
        close_label.alias("close_month"),
        "*",
        (col("order_year_month") < close_label)
        .eqNullSafe(True)
        .alias("is_prior_period"),
    )
    with lake.together() as staged:
        KeyedTable(staged, *JOURNAL_TABLE, ["close_number"]).append(
            materialize(entries)
        )
        staged.replace(
            *CLOSED_MONTHS_TABLE,
            closed_months.union(create_local_df(lake.spark, [(month,)], "month date")),
        )
        unbooked = _subtract_amounts(
            _compute_corrected_amounts(received),
            _read_booked_amounts(staged.read(*OPENING_BALANCES_TABLE), staged),
        )
        if discrepancy := unbooked.agg(F.sum("amount")).first()[0]:
            raise ChecksFailedError(
                f"close of {month:%Y-%m}, which is off by {discrepancy}", {"books": 1}
            )
    log.info("Closed %s", f"{month:%Y-%m}")


def _compute_order_amounts(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Return the net revenue that each order row contributes to its balance."""
    order_dates = orders.select("o_orderkey", "o_orderdate")
    return with_line_totals(order_dates, lineitem, net=net_revenue()).select(
        "o_orderkey",
        month_label("o_orderdate").alias("order_year_month"),
        zero_if_null("net").alias("amount"),
    )


def _compute_corrected_amounts(corrections: Corrections) -> DataFrame:
    lines = corrections.lineitem.select(*BILLED_LINE_COLUMNS)
    lines = apply_changes(lines, corrections.line_changes, LINEITEM.key)
    return _compute_order_amounts(corrections.orders_after("o_orderdate"), lines)


def _read_booked_amounts(opening_balances: DataFrame, lake: Lakehouse) -> DataFrame:
    return opening_balances.unionByName(
        lake.read(*JOURNAL_TABLE).select(opening_balances.columns)
    )


def _subtract_amounts(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right.withColumn("amount", -col("amount")))
