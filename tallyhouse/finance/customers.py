"""Customer revenue analysis: concentration, cohorts, segments, geography and account groups.

`revenue` is always the output of `marts.order_revenue`. It is pre-aggregated per customer before
joining the customer table, so a high-volume customer contributes only one row to the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    first,
    grouping,
    isnotnull,
    lit,
    when,
    year,
)

from tallyhouse.finance.marts import filter_orders_with_lines, with_customers
from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.text import phone_digits, trim_to_null
from tallyhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import scan_in_order
from tallyhouse.operators.ranking import top_k_with_total
from tallyhouse.operators.sketches import approx_weighted_quantiles
from tallyhouse.sources.scratch import materialize

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _revenue_per_account(revenue: DataFrame, *extra_keys: str) -> DataFrame:
    attributed_revenue = revenue.filter(col("o_custkey").isNotNull())
    return attributed_revenue.groupBy("o_custkey", *extra_keys).agg(
        total("net").alias("net_revenue")
    )


def revenue_concentration(revenue: DataFrame) -> DataFrame:
    """Rank all customers with orders by net revenue, adding cumulative revenue and share."""
    ranked = scan_in_order(
        _revenue_per_account(revenue),
        [desc("net_revenue"), "o_custkey"],
        sums={"revenue_rank": lit(1), "cumulative_revenue": col("net_revenue")},
    )
    grand_total = ranked.agg(F.sum("net_revenue")).scalar()
    return ranked.withColumn(
        "cumulative_share", safe_divide("cumulative_revenue", grand_total)
    )


def cohort_retention(revenue: DataFrame) -> DataFrame:
    """Compute yearly customer and revenue retention, with cohorts defined by first order year.

    Both retention rates are relative to the cohort's first year.
    """
    dated_orders = revenue.filter(isnotnull("o_orderdate")).withColumn(
        "year", year("o_orderdate")
    )
    # In both windows, a partition has one row per calendar year regardless of order volume.
    first_year = F.min("year").over(Window.partitionBy("o_custkey"))
    cohort_window = Window.partitionBy("cohort_year").orderBy("year")
    cohort_totals = (
        _revenue_per_account(dated_orders, "year")
        .withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "year")
        .agg(count("*").alias("customers"), F.sum("net_revenue").alias("net_revenue"))
    )
    return cohort_totals.withColumns(
        {
            "customer_retention": safe_divide(
                "customers", first("customers").over(cohort_window)
            ),
            "revenue_retention": safe_divide(
                "net_revenue", first("net_revenue").over(cohort_window)
            ),
        }
    )


def top_customers_by_segment_and_year(
    customer: DataFrame, revenue: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` customers by revenue per year and segment, with their revenue share."""
    group_keys = ["year", "c_mktsegment"]
    yearly_revenue = _revenue_per_account(
        filter_orders_with_lines(revenue).withColumn("year", year("o_orderdate")),
        "year",
    )
    customer_revenue = with_customers(yearly_revenue, customer, "c_mktsegment").select(
        *group_keys,
        col("o_custkey").alias("c_custkey"),
        (col("net_revenue") * col("copies")).alias("net_revenue"),
    )
    share = safe_divide("net_revenue", "total").alias("revenue_share")
    top_customers = top_k_with_total(
        customer_revenue, k, "net_revenue", ["c_custkey"], group_keys
    )
    return top_customers.select(*group_keys, "place", "c_custkey", "net_revenue", share)


def order_value_quantiles(customer: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute the approximate median and upper quantiles of order value per year and segment."""
    orders = with_customers(
        revenue.filter(col("net").isNotNull()), customer, "c_mktsegment"
    )
    orders_with_year = orders.withColumn("year", year("o_orderdate"))
    return approx_weighted_quantiles(
        orders_with_year,
        ["year", "c_mktsegment"],
        "net",
        "copies",
        ORDER_VALUE_QUANTILES,
    )


def by_geography(
    customer: DataFrame, nation: DataFrame, region: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Roll up net revenue and customer count by nation, region and grand total.

    Unknown nations and regions form their own groups, so every `level` sums to the same total.
    """
    nations = nation.groupBy(col("n_nationkey").alias("nation_key")).agg(
        F.min("n_regionkey").alias("region_key"), F.min("n_name").alias("n_name")
    )
    regions = region.groupBy(col("r_regionkey").alias("region_key")).agg(
        F.min("r_name").alias("r_name")
    )
    # Materialize the lookup so its size is known and it can be broadcast, avoiding a shuffle.
    geo_lookup = materialize(lookup_join(nations, regions, ["region_key"], "left"))
    accounts = with_customers(
        _revenue_per_account(filter_orders_with_lines(revenue)), customer, "c_nationkey"
    )
    accounts_with_geo = lookup_join(
        accounts.withColumnRenamed("c_nationkey", "nation_key"),
        geo_lookup,
        ["nation_key"],
        "left",
    )
    geo_columns = ["region_key", "nation_key", "r_name", "n_name"]
    level = (
        when(grouping("region_key") == 1, "total")
        .when(grouping("nation_key") == 1, "region")
        .otherwise("nation")
    )
    return (
        accounts_with_geo.groupingSets(
            [geo_columns, ["region_key", "r_name"], []], *geo_columns
        )
        .agg(
            level.alias("level"),
            F.sum(col("net_revenue") * col("copies")).alias("net_revenue"),
            count_distinct("o_custkey").alias("customer_count"),
        )
        .filter(col("customer_count") > 0)
        .select("level", *geo_columns, "net_revenue", "customer_count")
    )


def link_accounts(customer: DataFrame) -> DataFrame:
    """Link accounts by shared phone or address; `group_key` is the connected component's min key."""
    contacts = array(
        concat(lit("phone:"), phone_digits("c_phone")),
        concat(lit("address:"), trim_to_null("c_address")),
    )
    account_contacts = customer.select("c_custkey", explode(contacts).alias("contact"))
    components = connected_components(
        build_edges_by_shared_value(account_contacts, "c_custkey", "contact")
    )
    accounts = customer.select("c_custkey").dropna().distinct()
    return accounts.join(
        components.toDF("c_custkey", "root"), "c_custkey", "left"
    ).select("c_custkey", coalesce("root", "c_custkey").alias("group_key"))


def account_group_revenue(customer: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return each account with the size and net revenue of its linked account group."""
    account_revenue = _revenue_per_account(revenue).withColumnRenamed(
        "o_custkey", "c_custkey"
    )
    accounts = materialize(
        link_accounts(customer).join(account_revenue, "c_custkey", "left")
    )
    group_totals = accounts.groupBy("group_key").agg(
        count("*").alias("group_size"), total("net_revenue").alias("group_net_revenue")
    )
    return lookup_join(accounts.drop("net_revenue"), group_totals, ["group_key"])
