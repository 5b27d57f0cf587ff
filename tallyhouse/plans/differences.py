"""Record the row-level differences between two full loads of orders and line items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import net_revenue
from tallyhouse.ledger import LINEITEM, ORDERS, Table
from tallyhouse.operators.checks import Tables
from tallyhouse.operators.conform import select_required_columns
from tallyhouse.operators.diff import diff_loads
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import scratch_scope

DIFFERENCES_TABLE = (Layer.MONITORING, "load_differences")


@scratch_scope()
def store_differences(earlier: Tables, later: Tables, lake: Lakehouse) -> DataFrame:
    """Overwrite DIFFERENCES_TABLE with the orders and line items that differ between two loads.

    Returns the stored table. `amount_change` is the change in total price for an order, and the
    change in net revenue for a line item.
    """

    def diff_table(table: Table, amount: Column) -> DataFrame:
        loads = (
            select_required_columns(load[table.name], table.columns)
            for load in (earlier, later)
        )
        diff = diff_loads(*loads, table.key, amount.cast("decimal(38,4)"))
        renamed = diff.withColumnsRenamed(
            dict(zip(table.key, ("order_key", "line_number")))
        )
        return renamed.select(lit(table.name).alias("table_name"), "*")

    diffs = run_concurrently(
        lake.spark,
        lambda: diff_table(LINEITEM, net_revenue()),
        lambda: diff_table(ORDERS, col("o_totalprice")),
    )
    return lake.replace(*DIFFERENCES_TABLE, union_all(diffs))
