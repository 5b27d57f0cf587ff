"""Revenue analysis by geography, supplier, period and customer, plus audit analytics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance import customers, movements, suppliers, trends
from tallyhouse.operators.digits import run_benford_test
from tallyhouse.operators.sampling import monetary_unit_sample
from tallyhouse.queries.marts import (
    ORDER_NET_REVENUE_SQL,
    load_customers_and_revenue,
    load_order_revenue,
)
from tallyhouse.queries.sql_terms import CUSTOMER_LINES, NET_REVENUE, ORDER_LINES
from tallyhouse.sources.extract import Source


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue by customer nation, rolled up to regions and a grand total."""
    source = Source.folder(spark, data_dir)
    dimensions = source.open("customer", "nation", "region")
    return customers.by_geography(*dimensions, load_order_revenue(source))


REVENUE_BY_GEOGRAPHY_SQL = f"""
    WITH placed AS (
        SELECT {NET_REVENUE} AS net, c_custkey, c_nationkey AS nation_key,
               (SELECT min(n_regionkey) FROM src_nation WHERE n_nationkey = c_nationkey)
                   AS region_key
        FROM {CUSTOMER_LINES}
    ), levels AS (
        SELECT CASE grouping(region_key, nation_key)
                   WHEN 0 THEN 'nation' WHEN 1 THEN 'region' ELSE 'total' END AS level,
               region_key, nation_key, coalesce(sum(net), 0) AS net_revenue,
               count(DISTINCT c_custkey) AS customer_count
        FROM placed GROUP BY ROLLUP (region_key, nation_key) HAVING count(*) > 0
    )
    SELECT level, region_key, nation_key,
           (SELECT min(r_name) FROM src_region WHERE r_regionkey = region_key) AS r_name,
           (SELECT min(n_name) FROM src_nation WHERE n_nationkey = nation_key) AS n_name,
           net_revenue, customer_count
    FROM levels
"""


def supplier_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, supply cost and margin for each supplier."""
    source = Source.folder(spark, data_dir)
    return suppliers.supplier_margins(*source.open("lineitem", "partsupp"))


SUPPLIER_MARGIN_SQL = f"""
    WITH lines AS (
        SELECT l_suppkey, {NET_REVENUE} AS net,
               l_quantity::DECIMAL(38, 2) * (
                   SELECT min(ps_supplycost) FROM src_partsupp
                   WHERE ps_partkey = l_partkey AND ps_suppkey = l_suppkey
               ) AS cost
        FROM src_lineitem WHERE l_suppkey IS NOT NULL
    )
    SELECT l_suppkey, count(*) AS line_count, count(net + cost) AS costed_lines,
           coalesce(sum(net) FILTER (cost IS NOT NULL), 0) AS net_revenue,
           coalesce(sum(cost) FILTER (net IS NOT NULL), 0) AS supply_cost,
           net_revenue - supply_cost AS margin, margin / nullif(net_revenue, 0) AS margin_rate
    FROM lines GROUP BY l_suppkey
"""


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly net revenue with YTD, trailing 12-month and YoY metrics."""
    return trends.monthly_revenue_trend(
        load_order_revenue(Source.folder(spark, data_dir))
    )


MONTHLY_REVENUE_TREND_SQL = f"""
    WITH earned AS (
        SELECT date_trunc('month', o_orderdate)::DATE AS month_start, sum({NET_REVENUE}) AS net
        FROM {ORDER_LINES} GROUP BY ALL
    ), calendar AS (
        SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
        FROM earned
    )
    SELECT *,
           sum(net_revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start)
               AS year_to_date,
           sum(net_revenue) OVER (ORDER BY month_start ROWS 11 PRECEDING) AS trailing_12_months,
           net_revenue / nullif(lag(net_revenue, 12) OVER (ORDER BY month_start), 0)
               AS year_over_year
    FROM (
        SELECT month_start, coalesce(net, 0) AS net_revenue
        FROM calendar LEFT JOIN earned USING (month_start)
    )
"""


def comparable_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare YTD revenue across years, using the latest order's month and day as the cutoff."""
    return trends.comparable_periods(load_order_revenue(Source.folder(spark, data_dir)))


COMPARABLE_PERIOD_REVENUE_SQL = f"""
    WITH years AS (
        SELECT year(o_orderdate)::INT AS year, coalesce(sum({NET_REVENUE}), 0) AS year_revenue,
               coalesce(sum({NET_REVENUE}) FILTER (
                   strftime(o_orderdate, '%m-%d')
                   <= (SELECT strftime(max(o_orderdate), '%m-%d') FROM src_orders)
               ), 0) AS period_revenue
        FROM {ORDER_LINES} WHERE o_orderdate IS NOT NULL GROUP BY 1
    )
    SELECT this.*, earlier.period_revenue AS previous_period_revenue,
           this.period_revenue / nullif(earlier.period_revenue, 0) AS growth_ratio
    FROM years this LEFT JOIN years earlier ON earlier.year = this.year - 1
"""


def revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split YoY net revenue variance into volume, price, discount, assortment and other effects."""
    source = Source.folder(spark, data_dir)
    return movements.revenue_variance(*source.open("orders", "lineitem"))


REVENUE_VARIANCE_SQL = f"""
    WITH sales AS (
        SELECT l_partkey, year(o_orderdate)::INT AS year, sum(l_quantity) AS quantity,
               sum(l_extendedprice) AS gross, sum({NET_REVENUE}) AS net,
               gross::DOUBLE / quantity::DOUBLE AS price, net::DOUBLE / gross::DOUBLE AS kept
        FROM {ORDER_LINES}
        WHERE l_quantity > 0 AND l_extendedprice > 0
          AND l_partkey IS NOT NULL AND l_discount IS NOT NULL AND o_orderdate IS NOT NULL
        GROUP BY 1, 2
    ), effects AS (
        SELECT coalesce(b.year, a.year + 1) AS year,
               sum((b.quantity - a.quantity) * a.price * a.kept) AS volume_effect,
               sum(b.quantity * (b.price - a.price) * a.kept) AS price_effect,
               sum(b.gross * (b.kept - a.kept)) AS discount_effect,
               sum(b.net) FILTER (a.year IS NULL) AS new_product_effect,
               sum(-a.net) FILTER (b.year IS NULL) AS lost_product_effect,
               coalesce(sum(b.net), 0) - coalesce(sum(a.net), 0) AS explained
        FROM sales a FULL JOIN sales b ON a.l_partkey = b.l_partkey AND b.year = a.year + 1
        GROUP BY 1
    ), years AS (
        SELECT year(o_orderdate)::INT AS year, coalesce(sum({NET_REVENUE}), 0) AS net
        FROM {ORDER_LINES} GROUP BY 1
    )
    SELECT this.year, earlier.net AS previous_revenue, coalesce(COLUMNS('_effect$'), 0),
           this.net - earlier.net - coalesce(explained, 0) AS other_effect, this.net AS net_revenue
    FROM years this JOIN years earlier ON earlier.year = this.year - 1
    LEFT JOIN effects ON effects.year = this.year
"""


def backlog_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked and shipped net revenue by month, with the opening and closing backlog."""
    source = Source.folder(spark, data_dir)
    return movements.backlog_rollforward(*source.open("orders", "lineitem"))


BACKLOG_ROLLFORWARD_SQL = f"""
    WITH lines AS (
        SELECT date_trunc('month', o_orderdate)::DATE AS booked_in, {NET_REVENUE} AS net,
               if(l_linestatus = 'F', date_trunc('month', l_shipdate)::DATE, NULL) AS shipped_in
        FROM {ORDER_LINES} WHERE o_orderdate IS NOT NULL
    ), movements(month_start, booked, shipped) AS (
        SELECT booked_in, net, NULL FROM lines
        UNION ALL SELECT shipped_in, NULL, net FROM lines WHERE shipped_in IS NOT NULL
    ), months AS (
        SELECT month_start, coalesce(sum(booked), 0) AS booked, coalesce(sum(shipped), 0) AS shipped
        FROM movements GROUP BY ALL
    )
    SELECT month_start, sum(booked - shipped) OVER so_far - booked + shipped AS opening_backlog,
           booked, shipped, sum(booked - shipped) OVER so_far AS closing_backlog
    FROM months WINDOW so_far AS (ORDER BY month_start)
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly customer and revenue retention for cohorts defined by first order year."""
    return customers.cohort_retention(
        load_order_revenue(Source.folder(spark, data_dir))
    )


CUSTOMER_COHORTS_SQL = f"""
    WITH years AS (
        SELECT cohort_year, year, count(DISTINCT o_custkey) AS customers,
               sum(order_net_revenue) AS net_revenue
        FROM (
            SELECT *, year(o_orderdate)::INT AS year,
                   year(min(o_orderdate) OVER (PARTITION BY o_custkey))::INT AS cohort_year
            FROM ({ORDER_NET_REVENUE_SQL}) WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
        ) GROUP BY ALL
    )
    SELECT this.*, this.customers / opening.customers AS customer_retention,
           this.net_revenue / nullif(opening.net_revenue, 0) AS revenue_retention
    FROM years this JOIN years opening
        ON opening.cohort_year = this.cohort_year AND opening.year = this.cohort_year
"""


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by net revenue, with a cumulative share to show revenue concentration."""
    return customers.revenue_concentration(
        load_order_revenue(Source.folder(spark, data_dir))
    )


CUSTOMER_CONCENTRATION_SQL = f"""
    SELECT *, row_number() OVER ranked AS revenue_rank,
           sum(net_revenue) OVER ranked AS cumulative_revenue,
           sum(net_revenue) OVER ranked / nullif(sum(net_revenue) OVER (), 0) AS cumulative_share
    FROM (
        SELECT o_custkey, sum(order_net_revenue) AS net_revenue
        FROM ({ORDER_NET_REVENUE_SQL}) WHERE o_custkey IS NOT NULL GROUP BY ALL
    )
    WINDOW ranked AS (ORDER BY net_revenue DESC, o_custkey)
"""


def top_customers_by_segment_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per market segment and year, with their revenue share."""
    source = Source.folder(spark, data_dir)
    return customers.top_customers_by_segment_and_year(
        *load_customers_and_revenue(source)
    )


TOP_CUSTOMERS_BY_SEGMENT_YEAR_SQL = f"""
    SELECT year, c_mktsegment,
           (row_number() OVER (peers ORDER BY net_revenue DESC, c_custkey))::INT AS place,
           c_custkey, net_revenue,
           net_revenue / nullif(sum(net_revenue) OVER peers, 0) AS revenue_share
    FROM (
        SELECT year(o_orderdate)::INT AS year, c_mktsegment, c_custkey,
               coalesce(sum({NET_REVENUE}), 0) AS net_revenue
        FROM {CUSTOMER_LINES} GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY year, c_mktsegment)
    QUALIFY place <= 10
"""


def linked_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts transitively linked by phone or address, and return each group's revenue."""
    source = Source.folder(spark, data_dir)
    return customers.account_group_revenue(*load_customers_and_revenue(source))


LINKED_CUSTOMER_REVENUE_SQL = f"""
    WITH RECURSIVE contacts AS (
        SELECT c_custkey, 'phone' AS kind, regexp_replace(c_phone, '[^0-9]', '', 'g') AS contact
        FROM src_customer WHERE regexp_matches(c_phone, '[1-9]')
        UNION
        SELECT c_custkey, 'address', trim(c_address, ' ')
        FROM src_customer WHERE trim(c_address, ' ') <> ''
    ), reached(c_custkey, other) AS (
        SELECT c_custkey, c_custkey FROM src_customer WHERE c_custkey IS NOT NULL
        UNION
        SELECT reached.c_custkey, b.c_custkey
        FROM reached JOIN contacts a ON a.c_custkey = other JOIN contacts b USING (kind, contact)
    ), firms AS (
        SELECT c_custkey, min(other) AS group_key, count(other) AS group_size
        FROM reached GROUP BY ALL
    ), earned AS (
        SELECT group_key, sum({NET_REVENUE}) AS net
        FROM {ORDER_LINES} JOIN firms ON o_custkey = c_custkey GROUP BY ALL
    )
    SELECT firms.*, coalesce(net, 0) AS group_net_revenue
    FROM firms LEFT JOIN earned USING (group_key)
"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary unit sample of orders, using 200 value-weighted draws."""
    orders = Source.folder(spark, data_dir)["orders"]
    return monetary_unit_sample(orders, "o_orderkey", "o_totalprice", points=200)


AUDIT_SAMPLE_SQL = """
    WITH laid_out AS (
        SELECT o_orderkey, sum(o_totalprice) AS book_value,
               sum(book_value) OVER (ORDER BY o_orderkey) AS cumulative_value
        FROM src_orders WHERE o_orderkey IS NOT NULL AND o_totalprice > 0 GROUP BY o_orderkey
    ), points AS (
        SELECT (2 * i - 1) * (SELECT sum(book_value) FROM laid_out) AS point_times_400
        FROM range(1, 201) numbers(i)
    )
    SELECT laid_out.*, count(*)::INT AS hits
    FROM laid_out JOIN points
        ON point_times_400 <= cumulative_value * 400
        AND point_times_400 > (cumulative_value - book_value) * 400
    GROUP BY ALL
"""


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clerks whose order totals' first digits deviate from both Benford's law and peers."""
    return run_benford_test(
        Source.folder(spark, data_dir)["orders"], "o_totalprice", ["o_clerk"]
    )


FIRST_DIGIT_SCREEN_SQL = """
    WITH counts AS (
        SELECT o_clerk, digit, count(*) AS value_count,
               count_if(starts_with(o_totalprice::VARCHAR, digit::VARCHAR)) AS hits
        FROM (SELECT *, unnest(range(1, 10)) AS digit FROM src_orders WHERE o_totalprice >= 1)
        GROUP BY o_clerk, digit
    ), shares AS (
        SELECT o_clerk, value_count, log10(1 + 1 / digit) AS expected,
               hits / value_count - expected AS gap,
               sum(value_count) OVER desks - value_count AS others,
               sum(hits) OVER desks / sum(value_count) OVER desks AS pooled,
               hits / value_count - (sum(hits) OVER desks - hits) / nullif(others, 0) AS peer_gap
        FROM counts WINDOW desks AS (PARTITION BY digit)
    )
    SELECT o_clerk, value_count, avg(abs(gap)) AS mean_deviation,
           value_count * sum(gap * gap / expected) AS chi_square,
           avg(abs(peer_gap)) AS peer_deviation,
           value_count * others / (value_count + others)
               * sum(peer_gap * peer_gap / nullif(pooled, 0)) AS peer_chi_square,
           least(chi_square, peer_chi_square) > 26.12
               AND least(mean_deviation, peer_deviation) > 0.015 AS is_suspect
    FROM shares GROUP BY o_clerk, value_count, others
"""
