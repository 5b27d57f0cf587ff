"""Queries that run the batch CDC jobs without modifying existing data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.corrections import read_corrections
from tallyhouse.finance.reconciliation import reconcile_orders
from tallyhouse.finance.trends import restate_revenue
from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDER_CHANGES, ORDERS
from tallyhouse.plans import gold, merge, monitoring
from tallyhouse.queries.sql_terms import (
    LINE_RULES,
    MERGED_LINES,
    MERGED_ORDERS,
    NET_REVENUE,
    customer_mart_sql,
    merge_changes_sql,
    mismatch_trend_sql,
)
from tallyhouse.sources.extract import Source, read_table
from tallyhouse.sources.lakehouse import Lakehouse


def orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an orders snapshot, merge the header changes into it, and return the merged table."""
    lake = Lakehouse.scratch(spark)
    merge.store_snapshot(ORDERS, Source.folder(spark, data_dir)["orders"], lake)
    return merge.merge_changes(
        ORDERS, read_table(spark, data_dir, ORDER_CHANGES.name), lake
    )


ORDERS_MERGE_SQL = f"SELECT * FROM {MERGED_ORDERS}"


def lineitem_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a line item snapshot, merge the valid changes into it, and return the merged table."""
    lake = Lakehouse.scratch(spark)
    merge.store_snapshot(LINEITEM, Source.folder(spark, data_dir)["lineitem"], lake)
    return merge.merge_valid_line_changes(
        read_table(spark, data_dir, LINE_CHANGES.name), lake
    )


_VALID_CHANGES = (
    f"(FROM line_changes WHERE op = 'D' OR ({' AND '.join(LINE_RULES.values())}))"
)
LINEITEM_MERGE_SQL = f"""
    SELECT * FROM {merge_changes_sql("src_lineitem", _VALID_CHANGES, "l_orderkey, l_linenumber")}
"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer mart, refresh the customers affected by the changes, and return it."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    gold.store_customer_revenue(source, lake)
    corrections = read_corrections(source, data_dir)
    return gold.refresh_customer_revenue(source["customer"], corrections, lake)


GOLD_INCREMENTAL_REFRESH_SQL = customer_mart_sql(MERGED_ORDERS, MERGED_LINES)


def monitoring_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mismatch trend, backfill the months affected by the changes, and return it."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    monitoring.store_trend(reconcile_orders(*source.open("orders", "lineitem")), lake)
    return monitoring.backfill(read_corrections(source, data_dir), lake)


MONITORING_BACKFILL_SQL = mismatch_trend_sql(MERGED_ORDERS, MERGED_LINES)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate monthly net revenue for the changes, split into line and header effects."""
    return restate_revenue(read_corrections(Source.folder(spark, data_dir), data_dir))


def _revenue_by_month_sql(state: str, orders: str, lines: str) -> str:
    return f"""
        SELECT '{state}' AS state, strftime(o_orderdate, '%Y-%m') AS order_year_month, {NET_REVENUE} AS net
        FROM {orders} LEFT JOIN {lines} ON l_orderkey = o_orderkey
    """


REVENUE_RESTATEMENT_SQL = f"""
    WITH months AS (
        SELECT order_year_month,
               coalesce(sum(net) FILTER (state = 'reported'), 0) AS reported_revenue,
               coalesce(sum(net) FILTER (state = 'lines changed'), 0) AS halfway,
               coalesce(sum(net) FILTER (state = 'restated'), 0) AS restated_revenue
        FROM (
            {_revenue_by_month_sql("reported", "src_orders", "src_lineitem")}
            UNION ALL {_revenue_by_month_sql("lines changed", "src_orders", MERGED_LINES)}
            UNION ALL {_revenue_by_month_sql("restated", MERGED_ORDERS, MERGED_LINES)}
        ) GROUP BY ALL
    )
    SELECT order_year_month, reported_revenue, halfway - reported_revenue AS line_effect,
           restated_revenue - halfway AS header_effect, restated_revenue
    FROM months
"""


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each changed order, with validity intervals."""
    changes = read_table(spark, data_dir, ORDER_CHANGES.name)
    return merge.store_order_history(changes, Lakehouse.scratch(spark))


ORDER_HISTORY_SQL = """
    WITH counted AS (
        SELECT *, CASE WHEN op <> 'D' THEN (o_custkey, o_totalprice, o_orderdate)::VARCHAR END
                      AS state
        FROM order_changes
        QUALIFY row_number() OVER (PARTITION BY o_orderkey, changed_at ORDER BY change_id DESC) = 1
    ), turns AS (
        FROM counted
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY o_orderkey ORDER BY changed_at)
    )
    SELECT o_orderkey, (count(state) OVER in_order)::INT AS version, o_custkey, o_totalprice,
           o_orderdate, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
    FROM turns
    WINDOW in_order AS (PARTITION BY o_orderkey ORDER BY changed_at)
    QUALIFY state IS NOT NULL
"""
