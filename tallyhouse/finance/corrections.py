"""An extract of orders and line items, together with the change records captured since."""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.finance.marts import with_line_totals
from tallyhouse.functions.money import net_revenue, zero_if_null
from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDER_CHANGES, ORDERS
from tallyhouse.operators.changes import apply_changes, flag_before_and_after, is_delete
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.keyset import KeySet
from tallyhouse.sources.extract import read_table
from tallyhouse.sources.scratch import materialize_all

BILLED_LINE_COLUMNS = (*LINEITEM.key, "l_extendedprice", "l_discount", "l_tax")


@dataclass(frozen=True)
class Corrections:
    """The inputs an incremental refresh needs to find and recompute only the affected rows."""

    orders: DataFrame
    lineitem: DataFrame
    order_changes: DataFrame
    line_changes: DataFrame

    def changed_orders(self) -> KeySet:
        """Return the keys of orders with a header or line item change."""
        line_order_keys = self.line_changes.select("l_orderkey")
        return KeySet(self.order_changes.select("o_orderkey").union(line_order_keys))

    def only_changed(self) -> Self:
        """Filter the extract to the changed orders, leaving the change feeds intact."""
        return self.only(self.changed_orders())

    def only(self, order_keys: KeySet) -> Self:
        """Filter the extract to `order_keys`, leaving the change feeds intact."""
        return replace(
            self,
            orders=order_keys.pick(self.orders, "o_orderkey"),
            lineitem=order_keys.pick(self.lineitem, "l_orderkey"),
        )

    def of_orders(self, order_keys: KeySet) -> Self:
        """Filter the extract and change feeds to `order_keys`, and materialize them for reuse."""
        tables = {
            name: order_keys.pick(
                df, "o_orderkey" if "o_orderkey" in df.columns else "l_orderkey"
            )
            for name, df in vars(self).items()
        }
        return replace(self, **materialize_all(tables))

    def received_before(self, cutoff_date: datetime.date) -> Self:
        """Return a copy with only the changes received before the start of `cutoff_date`."""
        is_before_cutoff = col("received_at") < lit(cutoff_date).cast("timestamp_ntz")
        return replace(
            self,
            order_changes=self.order_changes.filter(is_before_cutoff),
            line_changes=self.line_changes.filter(is_before_cutoff),
        )

    def values_ever_held(self, column: str) -> DataFrame:
        """Return all current and historical values of the header `column` for changed orders.

        Superseded values are included: an earlier refresh may have booked the order under them.
        """
        original_orders = self.only_changed().orders
        return original_orders.select(column).union(
            self.order_changes.filter(~is_delete()).select(column)
        )

    def effects(self, *columns: str) -> DataFrame:
        """Return `columns` and the deltas for each before and after header row of a changed order.

        `line_effect` is the net revenue delta from line changes alone, and `header_effect` is the
        remainder. `orders` is -1 for a removed row, 1 for an added row, and 0 otherwise.
        """
        changed = self.only_changed()
        headers = changed.orders.select(*ORDERS.key, *columns)
        lines = changed.lineitem.select(*LINEITEM.key, "l_extendedprice", "l_discount")
        in_before = col("in_before")
        in_after = col("in_after")
        revenue = with_line_totals(
            flag_before_and_after(headers, self.order_changes, ORDERS.key),
            flag_before_and_after(lines, self.line_changes, LINEITEM.key),
            "left",
            old_lines=when(in_before, net_revenue()),
            new_lines=when(in_after, net_revenue()),
        )
        net_before = zero_if_null(when(in_before, col("old_lines")))
        net_after_line_changes = zero_if_null(when(in_before, col("new_lines")))
        net_after = zero_if_null(when(in_after, col("new_lines")))
        return revenue.select(
            *columns,
            (net_after_line_changes - net_before).alias("line_effect"),
            (net_after - net_after_line_changes).alias("header_effect"),
            (in_after.cast("int") - in_before.cast("int")).alias("orders"),
        )

    def account_movements(self) -> DataFrame:
        """Return delta rows that bring the extract's `aggregate_by_account` totals up to date.

        Only changed orders are used, which avoids reaggregating a large customer's other orders.
        A customer that an order was only temporarily assigned to also gets a row, with no delta.
        """
        deltas = self.effects("o_custkey").selectExpr(
            "o_custkey",
            "line_effect + header_effect AS net",
            "orders AS keyed_orders",
            "orders",
        )
        referenced_customers = self.order_changes.filter(~is_delete()).select(
            "o_custkey"
        )
        return union_all([deltas, referenced_customers]).filter(isnotnull("o_custkey"))

    def orders_after(self, *columns: str) -> DataFrame:
        """Return the key and `columns` of all orders after applying the changes."""
        projected_orders = self.orders.select(*ORDERS.key, *columns)
        return apply_changes(projected_orders, self.order_changes, ORDERS.key)

    def lines_after(self, orders: DataFrame) -> DataFrame:
        """Return the line item keys and amounts for `orders` after applying the changes."""
        order_keys = KeySet(orders.select("o_orderkey"))
        return apply_changes(
            order_keys.pick(self.lineitem.select(*BILLED_LINE_COLUMNS), "l_orderkey"),
            order_keys.pick(self.line_changes, "l_orderkey"),
            LINEITEM.key,
        )


def read_corrections(extract: Mapping[str, DataFrame], feed_dir: str) -> Corrections:
    """Read both change feeds from `feed_dir` and pair them with the extract's orders and lines."""
    spark = extract["orders"].sparkSession
    feeds = (
        read_table(spark, feed_dir, feed.name) for feed in (ORDER_CHANGES, LINE_CHANGES)
    )
    return Corrections(extract["orders"], extract["lineitem"], *feeds)
