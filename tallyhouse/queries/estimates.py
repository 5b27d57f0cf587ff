"""Sketch-based estimates and ML models. With no reference SQL, tests check their error bounds."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.finance import customers, profiles, trends
from tallyhouse.models import clusters, forecast, line_anomalies, mismatch_risk
from tallyhouse.operators import sketches
from tallyhouse.operators.profiling import profile_each_table
from tallyhouse.plans import learning
from tallyhouse.queries.marts import load_customers_and_revenue, load_order_revenue
from tallyhouse.sources.extract import Source
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import materialize

RISK_TRAINED_BEFORE = datetime.date(1997, 1, 1)
FORECAST_YEAR = 1998


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to identify keys and low-cardinality columns."""
    return profile_each_table(
        Source.folder(spark, data_dir).open_all(), sketches.distinct_profile
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed supplier, product, order and customer keys (about 1% of rows or more)."""
    return profiles.find_skewed_keys(Source.folder(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative counts of customers who placed orders."""
    orders = Source.folder(spark, data_dir)["orders"]
    return sketches.approx_distinct_by_month(orders, "o_orderdate", "o_custkey").toDF(
        "month_start",
        "order_count",
        "month_customers",
        "trailing_12_customers",
        "customers_to_date",
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, which are robust to outliers."""
    source = Source.folder(spark, data_dir)
    return customers.order_value_quantiles(*load_customers_and_revenue(source))


def clipped_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's normal range of charged price versus list price, excluding outliers."""
    source = Source.folder(spark, data_dir)
    return line_anomalies.fit_brand_price_bounds(*source.open("lineitem", "part"))


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a five-cluster RFM model, and return each customer's cluster."""
    rfm_metrics = clusters.compute_rfm_metrics(Source.folder(spark, data_dir)["orders"])
    lake = Lakehouse.scratch(spark)
    learning.learn_clusters(rfm_metrics, lake)
    return learning.assign_clusters(rfm_metrics, lake)


def mismatch_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a mismatch risk scorecard on pre-1997 orders, and score all later headers."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    labelled = materialize(
        mismatch_risk.label_headers(*source.open("orders", "lineitem"))
    )
    is_training = col("o_orderdate") < RISK_TRAINED_BEFORE
    learning.learn_mismatch_risk(labelled.filter(is_training), lake)
    scored = learning.score_headers(labelled.filter(~is_training), lake)
    return scored.select("o_orderkey", "is_mismatched", "risk")


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly net revenue for 1998 from prior years, alongside actuals to date."""
    monthly_revenue = trends.revenue_by_month(
        load_order_revenue(Source.folder(spark, data_dir))
    )
    return forecast.forecast_year(monthly_revenue, FORECAST_YEAR)


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an anomaly model, score all valid line items and rank the anomalies."""
    features = learning.materialize_line_features(Source.folder(spark, data_dir))
    lake = Lakehouse.scratch(spark)
    learning.train_line_anomaly_model(features, lake)
    return learning.rank_line_anomalies(features, lake)
