"""Queries that reconcile order totals against line items and monitor mismatches."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance import mismatches, reconciliation
from tallyhouse.plans import monitoring
from tallyhouse.queries.sql_terms import (
    BILLED_AMOUNT,
    NET_REVENUE,
    reconcile_orders_sql,
    mismatch_trend_sql,
)
from tallyhouse.sources.extract import Source
from tallyhouse.sources.lakehouse import Lakehouse

_COMPARED = "o_orderkey, o_totalprice, o_orderdate, calculated_order_total, difference"
_WORST_FIRST = """
    difference DESC NULLS LAST, o_orderkey, o_totalprice NULLS FIRST, o_orderdate NULLS FIRST
"""


def _load_orders_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Source.folder(spark, data_dir).open("orders", "lineitem")


def _load_reconciled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.reconcile_orders(*_load_orders_and_lines(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total from its line items, adding a mismatch flag and order month."""
    reconciled_df = _load_reconciled_orders(spark, data_dir).select(
        *reconciliation.COMPARISON_COLUMNS, "is_mismatched"
    )
    return reconciled_df.withColumns(reconciliation.order_period_columns())


ORDER_RECONCILIATION_SQL = f"""
    SELECT {_COMPARED}, difference > 0.01 AS is_mismatched, year(o_orderdate)::INT AS order_year,
           month(o_orderdate)::INT AS order_month,
           strftime(o_orderdate, '%Y-%m') AS order_year_month
    FROM {reconcile_orders_sql()}
"""


def reconciliation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciliation summary statistics and whether the order-total check passes."""
    return reconciliation.reconciliation_stats(_load_reconciled_orders(spark, data_dir))


RECONCILIATION_STATS_SQL = f"""
    SELECT count(*) AS compared_orders, count(*) FILTER (difference > 0.01) AS mismatched_orders,
           max(difference) AS max_difference, avg(difference) AS avg_difference,
           mismatched_orders = 0 AS passed
    FROM {reconcile_orders_sql()}
"""


def worst_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 orders with the largest difference between header and line item totals."""
    return reconciliation.largest_differences(_load_reconciled_orders(spark, data_dir))


WORST_DISCREPANCIES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY {_WORST_FIRST}))::INT AS place, {_COMPARED}
    FROM {reconcile_orders_sql()} QUALIFY place <= 20
"""


def mismatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all mismatched orders for review, with the largest difference ranked first."""
    return reconciliation.rank_mismatches(_load_reconciled_orders(spark, data_dir))


MISMATCHED_ORDERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY {_WORST_FIRST}) AS place, {_COMPARED}
    FROM {reconcile_orders_sql()} WHERE difference > 0.01
"""


def reconciliation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that cannot be reconciled because a header, lines or amounts are missing."""
    return reconciliation.unreconciled_orders(*_load_orders_and_lines(spark, data_dir))


RECONCILIATION_COVERAGE_SQL = f"""
    WITH parts AS (
        SELECT o_orderkey AS order_key, true AS is_header, o_totalprice AS amount FROM src_orders
        UNION ALL SELECT l_orderkey, false, {BILLED_AMOUNT} FROM src_lineitem
    )
    SELECT order_key,
           CASE WHEN NOT bool_or(is_header) THEN 'no_header'
                WHEN bool_and(is_header) THEN 'no_lines'
                WHEN bool_or(is_header AND amount IS NULL) THEN 'no_total'
                WHEN bool_or(amount IS NULL) THEN 'unpriced_line' END AS reason,
           count(*) FILTER (is_header) AS header_rows, count(*) FILTER (NOT is_header) AS line_rows,
           sum(amount) FILTER (is_header) AS header_total,
           sum(amount) FILTER (NOT is_header) AS billed_total
    FROM parts WHERE order_key IS NOT NULL GROUP BY order_key HAVING reason IS NOT NULL
"""


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each mismatched order by the billing error that would explain its total."""
    return reconciliation.explain_mismatches(*_load_orders_and_lines(spark, data_dir))


MISMATCH_CAUSES_SQL = f"""
    WITH once AS (
        SELECT l_orderkey AS o_orderkey, sum({BILLED_AMOUNT}) AS billed_once
        FROM (
            SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice, l_discount, l_tax
            FROM src_lineitem
        ) GROUP BY ALL
    ), slips AS (
        SELECT l_orderkey AS o_orderkey, sum(floor({NET_REVENUE} * 100) * 0.01) AS untaxed,
               sum(floor(l_extendedprice::DECIMAL(38, 2) * 100 * (1 + l_tax)) * 0.01)
                   AS undiscounted,
               sum({NET_REVENUE} * (1 + l_tax)) AS unfloored, bool_or({BILLED_AMOUNT} IS NULL) AS has_unpriced
        FROM src_lineitem GROUP BY ALL
    )
    SELECT o_orderkey, o_totalprice, difference,
           CASE WHEN abs(o_totalprice - billed_once) <= 0.01 THEN 'repeated_lines'
                WHEN abs(o_totalprice - untaxed) <= 0.01 THEN 'tax_omitted'
                WHEN abs(o_totalprice - undiscounted) <= 0.01 THEN 'discount_omitted'
                WHEN abs(o_totalprice - unfloored) <= 0.01 THEN 'not_truncated'
                WHEN has_unpriced THEN 'unpriced_line' ELSE 'unexplained' END AS cause
    FROM {reconcile_orders_sql()} JOIN once USING (o_orderkey) JOIN slips USING (o_orderkey)
    WHERE difference > 0.01
"""


def monthly_mismatch_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched order count and discrepancy amount per month."""
    return mismatches.monthly_trend(_load_reconciled_orders(spark, data_dir))


MONTHLY_MISMATCH_TREND_SQL = mismatch_trend_sql()


def mismatch_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the monthly trend to months with at least one mismatch."""
    return mismatches.months_with_mismatches(monthly_mismatch_trend(spark, data_dir))


MISMATCH_MONTHS_SQL = (
    f"SELECT * FROM ({mismatch_trend_sql()}) WHERE mismatched_orders_count > 0"
)


def mismatch_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's mismatch rate with a control limit from the previous twelve months."""
    return mismatches.detect_rate_spikes(monthly_mismatch_trend(spark, data_dir))


MISMATCH_SPIKES_SQL = f"""
    WITH months AS (
        SELECT *, order_year * 12 + order_month AS month_number
        FROM ({mismatch_trend_sql()}) WHERE order_year IS NOT NULL
    ), rates AS (
        SELECT order_year_month, total_orders,
               mismatched_orders_count / total_orders AS mismatch_rate,
               (
                   SELECT sum(mismatched_orders_count) / sum(total_orders) FROM months earlier
                   WHERE this.month_number - earlier.month_number BETWEEN 1 AND 12
               ) AS baseline_rate
        FROM months this
    )
    SELECT *,
           baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / total_orders)
               AS upper_limit,
           coalesce(mismatch_rate > upper_limit, false) AS is_spike
    FROM rates
"""


def desk_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing desk's mismatch rate and flag high outliers relative to other desks."""
    return mismatches.mismatch_rates_by_desk(_load_reconciled_orders(spark, data_dir))


DESK_MISMATCH_RATES_SQL = f"""
    WITH desks AS (
        SELECT o_clerk, count(*) AS total_orders,
               count(*) FILTER (difference > 0.01) AS mismatched_orders,
               coalesce(sum(difference) FILTER (difference > 0.01), 0) AS discrepancy_amount
        FROM {reconcile_orders_sql()} GROUP BY ALL
    ), rates AS (
        SELECT *, mismatched_orders / total_orders AS mismatch_rate,
               (
                   SELECT sum(mismatched_orders) / sum(total_orders) FROM desks other
                   WHERE other.o_clerk IS DISTINCT FROM this.o_clerk
               ) AS baseline_rate
        FROM desks this
    )
    SELECT *,
           baseline_rate + 3 * sqrt(baseline_rate * (1 - baseline_rate) / total_orders)
               AS upper_limit,
           coalesce(mismatch_rate > upper_limit, false) AS is_outlier
    FROM rates
"""


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the mismatch trend in a single row without writing any tables."""
    return mismatches.summarize_trend(monthly_mismatch_trend(spark, data_dir))


MONITORING_SUMMARY_SQL = f"""
    SELECT sum(total_orders)::BIGINT AS total_orders_all_months,
           sum(mismatched_orders_count)::BIGINT AS total_mismatched_orders,
           sum(total_discrepancy_amount) AS total_discrepancy_amount,
           max(max_difference) AS max_difference_overall,
           max(mismatch_rate_pct) AS max_mismatch_rate_pct,
           CASE WHEN total_mismatched_orders > 0 THEN 'ALERT' ELSE 'OK' END AS status
    FROM ({mismatch_trend_sql()})
"""


def alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert status (OK or ALERT) and the mismatched order count."""
    return mismatches.build_alert(monthly_mismatch_trend(spark, data_dir))


ALERT_STATUS_SQL = f"""
    SELECT CASE WHEN count(*) > 0 THEN 'ALERT' ELSE 'OK' END AS status,
           count(*) AS mismatched_orders
    FROM {reconcile_orders_sql()} WHERE difference > 0.01
"""


def monitoring_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring job and return a summary of the published trend."""
    return monitoring.publish(
        *_load_orders_and_lines(spark, data_dir), Lakehouse.scratch(spark)
    ).summary


MONITORING_PUBLISH_SQL = MONITORING_SUMMARY_SQL


def adjust_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order totals for the alert drill, adding 50.00 to five that reconcile."""
    orders, lineitem = _load_orders_and_lines(spark, data_dir)
    drill_keys = monitoring.select_drill_keys(orders, lineitem)
    adjusted_df = monitoring.inflate_totals(orders, drill_keys, monitoring.DRILL_OFFSET)
    return adjusted_df.select("o_orderkey", "o_totalprice", "o_orderdate")


ADJUST_BY_KEYS_SQL = f"""
    SELECT o_orderkey,
           (o_totalprice + CASE WHEN o_orderkey IN (
               SELECT o_orderkey FROM {reconcile_orders_sql()}
               GROUP BY ALL HAVING count(*) = 1 AND max(difference) <= 0.01 ORDER BY 1 LIMIT 5
           ) THEN 50 ELSE 0 END)::DECIMAL(19, 2) AS o_totalprice,
           o_orderdate
    FROM src_orders
"""


def alert_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert drill and return monthly mismatch counts before and after error injection."""
    return monitoring.drill(*_load_orders_and_lines(spark, data_dir)).months


ALERT_DRILL_SQL = f"""
    SELECT drill.order_year_month, baseline.mismatched_orders_count AS baseline_mismatches,
           drill.mismatched_orders_count AS drill_mismatches,
           drill_mismatches - baseline_mismatches AS detected,
           drill.total_discrepancy_amount AS drill_discrepancy_amount
    FROM ({mismatch_trend_sql(f"({ADJUST_BY_KEYS_SQL})")}) drill
    JOIN ({mismatch_trend_sql()}) baseline
        ON drill.order_year_month IS NOT DISTINCT FROM baseline.order_year_month
    WHERE drill.mismatched_orders_count > 0
"""
