"""Run each streaming job over its full feed on a temporary lakehouse and return the output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ledger import LINE_CHANGES, LINEITEM, ORDER_CHANGES
from tallyhouse.queries.sql_terms import (
    BILLED_AMOUNT,
    LINE_RULES,
    MERGED_LINES,
    NET_REVENUE,
    union_all_sql,
    winners,
)
from tallyhouse.sources.extract import Source, read_feed
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.streaming import line_feed, order_views


def _read_change_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in (ORDER_CHANGES, LINE_CHANGES)]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line change into bronze once, with lineage columns."""
    lake = Lakehouse.scratch(spark)
    line_feed.start_ingest(
        read_feed(spark, data_dir, LINE_CHANGES), lake
    ).awaitTermination()
    change_cols = ("change_id", "op", "changed_at", *LINEITEM.key, "l_extendedprice")
    return lake.read(*line_feed.INGESTED).select(
        *change_cols, "_source_table", "_ingested_at"
    )


def stream_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed line changes per day and value rule."""
    lake = Lakehouse.scratch(spark)
    line_feed.start_validation(
        read_feed(spark, data_dir, LINE_CHANGES), lake
    ).awaitTermination()
    return line_feed.daily_checks(lake)


STREAM_LINE_VALIDATION_SQL = union_all_sql(f"""
        SELECT changed_at::DATE AS change_date, '{name}' AS check_name,
               count(DISTINCT change_id) AS checked_rows,
               count(DISTINCT change_id) FILTER (({rule}) IS NOT TRUE) AS failed_rows,
               failed_rows = 0 AS passed
        FROM line_changes WHERE op <> 'D' GROUP BY change_date
    """ for name, rule in LINE_RULES.items())


def stream_supplier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each supplier's line count, net revenue and average discount."""
    lineitem = Source.folder(spark, data_dir)["lineitem"]
    lake = Lakehouse.scratch(spark)
    changes = read_feed(spark, data_dir, LINE_CHANGES)
    line_feed.start_supplier_revenue(lineitem, changes, lake).awaitTermination()
    return line_feed.supplier_revenue(lake)


STREAM_SUPPLIER_REVENUE_SQL = f"""
    SELECT l_suppkey, count(*) AS line_count, coalesce(sum({NET_REVENUE}), 0) AS supplier_net_revenue,
           coalesce(avg(l_discount), 0) AS avg_discount
    FROM {MERGED_LINES} WHERE l_suppkey IS NOT NULL GROUP BY ALL
"""


def stream_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order in the order change feed."""
    lake = Lakehouse.scratch(spark)
    changes = read_feed(spark, data_dir, ORDER_CHANGES)
    order_views.start_order_states(changes, lake).awaitTermination()
    return lake.read(*order_views.STATES)


STREAM_ORDERS_UPSERT_SQL = f"""
    SELECT o_orderkey, change_id AS last_change_id, op = 'D' AS is_deleted,
           CASE WHEN op <> 'D' THEN o_custkey END AS o_custkey,
           CASE WHEN op <> 'D' THEN o_orderstatus END AS o_orderstatus,
           CASE WHEN op <> 'D' THEN o_totalprice END AS o_totalprice,
           CASE WHEN op <> 'D' THEN o_orderdate END AS o_orderdate, change_count
    FROM {winners("order_changes", "o_orderkey")} JOIN (
        SELECT o_orderkey, count(DISTINCT change_id) AS change_count FROM order_changes GROUP BY ALL
    ) USING (o_orderkey)
"""


def stream_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each changed order header against its lines after applying both change feeds."""
    lineitem = Source.folder(spark, data_dir)["lineitem"]
    lake = Lakehouse.scratch(spark)
    order_views.start_order_reconciliation(
        lineitem, *_read_change_feeds(spark, data_dir), lake
    ).awaitTermination()
    return lake.read(*order_views.VERDICTS)


STREAM_ORDER_RECONCILIATION_SQL = f"""
    SELECT o_orderkey, o_totalprice, count(l_orderkey) AS line_count,
           sum({BILLED_AMOUNT}) AS calculated_order_total,
           abs(o_totalprice - calculated_order_total) AS difference,
           CASE WHEN difference > 0.01 THEN 'mismatched' WHEN difference <= 0.01 THEN 'matched'
                ELSE 'pending' END AS status
    FROM {winners("order_changes", "o_orderkey")}
    LEFT JOIN {MERGED_LINES} ON l_orderkey = o_orderkey
    WHERE op <> 'D' GROUP BY o_orderkey, o_totalprice
"""


def stream_mismatch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log, with a row each time an order total mismatch appears or clears."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    order_views.start_mismatch_alerts(
        source["orders"], source["lineitem"], *_read_change_feeds(spark, data_dir), lake
    ).awaitTermination()
    return lake.read(*order_views.ALERTS)


STREAM_MISMATCH_ALERTS_SQL = f"""
    WITH amounts(o_orderkey, item, since, change_id, amount) AS (
        SELECT o_orderkey, 'header', '-infinity'::TIMESTAMP, 0::BIGINT, max(o_totalprice)
        FROM src_orders GROUP BY ALL
        UNION ALL
        SELECT l_orderkey, concat('line ', l_linenumber), '-infinity'::TIMESTAMP, 0, sum({BILLED_AMOUNT})
        FROM src_lineitem GROUP BY ALL
        UNION ALL
        SELECT o_orderkey, 'header', changed_at, change_id, if(op = 'D', NULL, o_totalprice)
        FROM order_changes
        UNION ALL
        SELECT l_orderkey, 'line ' || l_linenumber, changed_at, change_id,
               if(op = 'D', NULL, {BILLED_AMOUNT})
        FROM line_changes
    ), as_of AS (
        SELECT o_orderkey, changed_at, item, amount
        FROM (SELECT DISTINCT o_orderkey, since AS changed_at FROM amounts)
        JOIN amounts USING (o_orderkey) WHERE since <= changed_at
        QUALIFY 1 = row_number()
            OVER (PARTITION BY o_orderkey, changed_at, item ORDER BY since DESC, change_id DESC)
    ), judged AS (
        SELECT o_orderkey, changed_at,
               abs(sum(amount) FILTER (item = 'header') - sum(amount) FILTER (item <> 'header'))
                   AS difference,
               CASE WHEN difference > 0.01 THEN 'ALERT' ELSE 'OK' END AS status
        FROM as_of GROUP BY o_orderkey, changed_at
    )
    SELECT o_orderkey, changed_at, status, difference FROM judged
    QUALIFY status <> lag(status, 1, 'OK') OVER (PARTITION BY o_orderkey ORDER BY changed_at)
        AND isfinite(changed_at)
"""


def stream_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming lines whose order header did not arrive within an hour."""
    orders = Source.folder(spark, data_dir)["orders"]
    lake = Lakehouse.scratch(spark)
    order_views.start_orphan_lines(
        orders, *_read_change_feeds(spark, data_dir), lake
    ).awaitTermination()
    return lake.read(*order_views.ORPHANS)


STREAM_ORPHAN_LINES_SQL = """
    SELECT *, CASE WHEN header_received_at IS NULL THEN 'no_header' ELSE 'late_header' END AS status
    FROM (
        SELECT DISTINCT change_id, l_orderkey, l_linenumber, received_at,
               (
                   SELECT min(header.received_at) FROM order_changes header
                   WHERE o_orderkey = l_orderkey AND header.op <> 'D'
               ) AS header_received_at
        FROM line_changes
        WHERE op <> 'D' AND NOT EXISTS (FROM src_orders WHERE o_orderkey = l_orderkey)
    )
    WHERE (header_received_at <= received_at + INTERVAL 3600 SECOND) IS NOT TRUE
"""
