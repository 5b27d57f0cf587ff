"""Deterministic value-weighted sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, isnotnull, shiftright

from tallyhouse.operators.frames import sum_by
from tallyhouse.operators.ordered import scan_in_order

# Each bucket (`_page`) covers 256 consecutive keys.
PAGE_BITS = 8


def monetary_unit_sample(
    df: DataFrame, key: str, amount_col: str, points: int
) -> DataFrame:
    """Sample integer keys systematically over their cumulative positive amounts, in key order.

    The sampling points are the midpoints of `points` equal intervals. Each sampled key is returned
    with its `book_value`, its inclusive `cumulative_value` and its number of `hits`.

    Keys are grouped into buckets, whose totals identify the ones that contain a sampling point.
    Only the keys in those buckets are sorted, which avoids sorting the full table.
    """

    def count_hits(end_col: str, value_col: str) -> Column:
        def count_points_up_to(position: Column) -> Column:
            grand_total = col("_whole")
            return call_function(
                "div", position * (2 * points) + grand_total, grand_total * 2
            )

        return (
            count_points_up_to(col(end_col))
            - count_points_up_to(col(end_col) - col(value_col))
        ).cast("int")

    entries_df = df.filter(isnotnull(key) & (col(amount_col) > 0)).select(
        key, amount_col, shiftright(key, PAGE_BITS).alias("_page")
    )
    buckets_df = scan_in_order(
        sum_by(entries_df, "_page", _value=col(amount_col)),
        ["_page"],
        sums={"_end": col("_value")},
    )
    with_total_df = buckets_df.withColumn(
        "_whole", buckets_df.agg(F.sum("_value")).scalar()
    )
    hit_buckets_df = with_total_df.filter(count_hits("_end", "_value") > 0).select(
        "_page", (col("_end") - col("_value")).alias("_start"), "_whole"
    )

    # Safe to broadcast: at most one bucket is selected per sampling point.
    candidates_df = entries_df.join(broadcast(hit_buckets_df), "_page")
    book_value = col(amount_col).cast("decimal(38,2)")
    bucket_running_sum = F.sum("book_value").over(
        Window.partitionBy("_page").orderBy(key)
    )
    return (
        sum_by(candidates_df, *hit_buckets_df.columns, key, book_value=book_value)
        .withColumn("cumulative_value", col("_start") + bucket_running_sum)
        .withColumn("hits", count_hits("cumulative_value", "book_value"))
        .filter(col("hits") > 0)
        .drop(*hit_buckets_df.columns)
    )
