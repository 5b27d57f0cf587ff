"""Compare line items with supplier offers (`partsupp`) for margins and missing offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from tallyhouse.functions.money import net_revenue, safe_divide, total
from tallyhouse.operators.frames import sum_by
from tallyhouse.operators.joins import flag_matches, lookup_join

OFFER_KEY = ["l_partkey", "l_suppkey"]


def unit_costs(partsupp: DataFrame) -> DataFrame:
    """Return the minimum `unit_cost` per offer, with the join key renamed to match `lineitem`."""
    min_costs = partsupp.groupBy("ps_partkey", "ps_suppkey").agg(F.min("ps_supplycost"))
    return min_costs.toDF(*OFFER_KEY, "unit_cost")


def supplier_margins(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Compute net revenue minus supply cost per supplier, over line items where both are known."""
    is_priced = isnotnull("l_extendedprice") & isnotnull("l_discount")
    is_complete = is_priced & isnotnull("l_quantity")
    sales = sum_by(
        lineitem.filter(isnotnull("l_suppkey")),
        *OFFER_KEY,
        lines=lit(1),
        complete_lines=is_complete.cast("int"),
        quantity=when(is_complete, col("l_quantity")),
        net=when(is_complete, net_revenue()),
    )
    has_cost = col("unit_cost").isNotNull()
    return (
        sales.join(unit_costs(partsupp), OFFER_KEY, "left")
        .groupBy("l_suppkey")
        .agg(
            F.sum("lines").alias("line_count"),
            total(when(has_cost, col("complete_lines"))).alias("costed_lines"),
            total(when(has_cost, col("net"))).alias("net_revenue"),
            total(col("quantity") * col("unit_cost")).alias("supply_cost"),
        )
        .withColumn("margin", col("net_revenue") - col("supply_cost"))
        .withColumn("margin_rate", safe_divide("margin", "net_revenue"))
    )


def lines_without_offer(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Return line items with no matching offer, flagging whether each key exists in `partsupp`."""
    lines = lineitem.select("l_orderkey", "l_linenumber", *OFFER_KEY)
    orphans = lookup_join(lines, unit_costs(partsupp), OFFER_KEY, "anti")
    orphans = flag_matches(
        orphans, partsupp, {"l_partkey": "ps_partkey"}, "part_offered"
    )
    return flag_matches(
        orphans, partsupp, {"l_suppkey": "ps_suppkey"}, "supplier_offers"
    )
