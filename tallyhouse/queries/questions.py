"""Queries for the four finance report questions and the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance import dashboards, questions
from tallyhouse.plans.finance_report import build_finance_report
from tallyhouse.plans.gold import store_marts
from tallyhouse.queries import marts
from tallyhouse.queries.sql_terms import CUSTOMER_LINES, NET_REVENUE, SEGMENTS
from tallyhouse.rules import DEFAULT_SETTINGS
from tallyhouse.sources.extract import Source
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by net revenue, with individual and combined revenue shares."""
    mart_df = materialize(marts.gold_customer_revenue(spark, data_dir))
    return questions.get_top_customers(mart_df).drop("place")


_CUSTOMER_ORDER = """
    total_net_revenue DESC, c_custkey NULLS FIRST, c_name NULLS FIRST, c_mktsegment NULLS FIRST
"""
TOP_CUSTOMERS_SQL = f"""
    SELECT *, total_net_revenue / nullif(total_revenue, 0) AS revenue_share,
           sum(total_net_revenue) OVER () / nullif(total_revenue, 0) AS top_10_revenue_share
    FROM (
        SELECT *, sum(total_net_revenue) OVER () AS total_revenue
        FROM ({marts.GOLD_CUSTOMER_REVENUE_SQL}) ORDER BY {_CUSTOMER_ORDER} LIMIT 10
    )
"""


def top_customers_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and the combined share of the top ten customers."""
    return (
        top_customers(spark, data_dir)
        .select("total_revenue", "top_10_revenue_share")
        .distinct()
    )


TOP_CUSTOMERS_SHARE_SQL = f"""
    SELECT DISTINCT total_revenue, top_10_revenue_share FROM ({TOP_CUSTOMERS_SQL})
"""


def revenue_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, net and tax-inclusive revenue for orders placed in 1997."""
    source = Source.folder(spark, data_dir)
    return questions.get_revenue_for_year(*source.open("orders", "lineitem"))


REVENUE_FOR_YEAR_SQL = (
    f"SELECT * FROM ({marts.GOLD_YEARLY_REVENUE_SQL}) WHERE year = 1997"
)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1997 gross, net and tax-inclusive revenue with the discount and tax differences."""
    return questions.revenue_bridge(revenue_for_year(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
    SELECT *, gross_revenue - net_revenue_discount AS gross_minus_discount,
           net_revenue_discount - net_revenue_discount_tax AS discount_minus_tax_inclusive
    FROM ({REVENUE_FOR_YEAR_SQL})
"""


def segment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid market segments by average order value within each year."""
    mart_df = marts.gold_segment_yearly_order_value(spark, data_dir)
    return questions.rank_segments(mart_df, DEFAULT_SETTINGS.market_segments)


SEGMENT_RANK_SQL = f"""
    SELECT *, (dense_rank() OVER best_first)::INT AS segment_rank,
           dense_rank() OVER best_first = 1 AS is_leader
    FROM ({marts.GOLD_SEGMENT_YEARLY_ORDER_VALUE_SQL})
    WHERE year IS NOT NULL AND c_mktsegment IN {SEGMENTS}
    WINDOW best_first AS (PARTITION BY year ORDER BY avg_order_value DESC NULLS LAST)
"""


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment with the highest average order value in each year, including ties."""
    return (
        segment_rank(spark, data_dir)
        .filter("is_leader")
        .drop("segment_rank", "is_leader")
    )


SEGMENT_LEADERS_SQL = f"""
    SELECT * EXCLUDE (segment_rank, is_leader) FROM ({SEGMENT_RANK_SQL}) WHERE is_leader
"""


def top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by net revenue, with their average discount."""
    mart_df = marts.gold_supplier_performance(spark, data_dir)
    return questions.get_top_suppliers(mart_df).drop("place")


_SUPPLIER_ORDER = "supplier_net_revenue DESC, s_suppkey NULLS FIRST, s_name NULLS FIRST"
TOP_SUPPLIERS_SQL = (
    f"{marts.GOLD_SUPPLIER_PERFORMANCE_SQL} ORDER BY {_SUPPLIER_ORDER} LIMIT 5"
)


def finance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four marts and use them to answer the four finance report questions."""
    lake = Lakehouse.scratch(spark)
    store_marts(Source.folder(spark, data_dir), lake)
    return build_finance_report(lake).headlines()


FINANCE_REPORT_SQL = f"""
    WITH revenue AS ({REVENUE_FOR_YEAR_SQL})
    SELECT 1 AS question, (row_number() OVER (ORDER BY {_CUSTOMER_ORDER}))::INT AS place,
           c_name AS label, total_net_revenue::DOUBLE AS amount, revenue_share AS ratio
    FROM ({TOP_CUSTOMERS_SQL})
    UNION ALL SELECT 2, 1, 'gross_revenue', gross_revenue, NULL FROM revenue
    UNION ALL SELECT 2, 2, 'net_revenue_discount', net_revenue_discount, NULL FROM revenue
    UNION ALL SELECT 2, 3, 'net_revenue_discount_tax', net_revenue_discount_tax, NULL FROM revenue
    UNION ALL SELECT 3, year, c_mktsegment, avg_order_value, NULL FROM ({SEGMENT_LEADERS_SQL})
    UNION ALL
    SELECT 4, (row_number() OVER (ORDER BY {_SUPPLIER_ORDER}))::INT, s_name, supplier_net_revenue,
           avg_discount
    FROM ({TOP_SUPPLIERS_SQL})
"""


def dashboard_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and revenue share for the top ten customers, grouped by name."""
    mart_df = materialize(marts.gold_customer_revenue(spark, data_dir))
    return dashboards.top_customers_view(mart_df).by("customer_name")


DASHBOARD_TOP_CUSTOMERS_SQL = f"""
    SELECT c_name AS customer_name, sum(total_net_revenue) AS net_revenue,
           sum(revenue_share) AS revenue_share
    FROM ({TOP_CUSTOMERS_SQL}) GROUP BY ALL
"""


def dashboard_revenue_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three 1997 revenue metrics into one labelled row each."""
    return dashboards.revenue_methods_view(revenue_for_year(spark, data_dir)).by(
        "metric_name"
    )


DASHBOARD_REVENUE_METHODS_SQL = f"""
    WITH revenue AS ({REVENUE_FOR_YEAR_SQL})
    SELECT 'Gross Extended Price' AS metric_name, gross_revenue::DECIMAL(38, 6) AS revenue_value
    FROM revenue
    UNION ALL SELECT 'Net of Discount', net_revenue_discount::DECIMAL(38, 6) FROM revenue
    UNION ALL SELECT 'Net of Discount & Tax', net_revenue_discount_tax FROM revenue
"""


def dashboard_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment mart and read back the average order value by year and segment."""
    mart_df = marts.gold_segment_yearly_order_value(spark, data_dir)
    stored_df = Lakehouse.scratch(spark).replace(
        Layer.GOLD, "segment_yearly_order_value", mart_df
    )
    return dashboards.segment_trend_view(stored_df).by("year", "c_mktsegment")


DASHBOARD_SEGMENT_TREND_SQL = f"""
    SELECT year, c_mktsegment, avg_order_value FROM ({marts.GOLD_SEGMENT_YEARLY_ORDER_VALUE_SQL})
"""


def dashboard_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and average discount for the top five suppliers, grouped by name."""
    mart_df = marts.gold_supplier_performance(spark, data_dir)
    return dashboards.top_suppliers_view(mart_df).by("supplier_name")


DASHBOARD_TOP_SUPPLIERS_SQL = f"""
    SELECT s_name AS supplier_name, sum(supplier_net_revenue) AS total_revenue,
           avg(avg_discount) AS avg_discount
    FROM ({TOP_SUPPLIERS_SQL}) GROUP BY ALL
"""


def metric_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue measures over a cube of year and market segment."""
    source = Source.folder(spark, data_dir)
    return dashboards.revenue_view(*marts.load_customers_and_revenue(source)).at_grains(
        {
            "year_segment": ["year", "c_mktsegment"],
            "year": ["year"],
            "segment": ["c_mktsegment"],
            "all": [],
        }
    )


METRIC_VIEW_SQL = f"""
    WITH cells AS (
        SELECT ['year_segment', 'year', 'segment', 'all'][1 + grouping(year, c_mktsegment)]
                   AS grain,
               year, c_mktsegment, coalesce(sum({NET_REVENUE}), 0) AS net_revenue,
               count(DISTINCT o_orderkey) AS order_count,
               count(DISTINCT c_custkey) AS customer_count
        FROM (SELECT *, year(o_orderdate)::INT AS year FROM {CUSTOMER_LINES})
        GROUP BY CUBE (year, c_mktsegment) HAVING count(*) > 0
    )
    SELECT *, net_revenue / order_count AS avg_order_value,
           net_revenue / (SELECT nullif(net_revenue, 0) FROM cells WHERE grain = 'all')
               AS revenue_share
    FROM cells
"""
