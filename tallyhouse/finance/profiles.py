"""Data profiles of the ledger tables, built on the generic profiling operators."""

import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, year

from tallyhouse.concurrency import map_concurrently
from tallyhouse.finance.marts import with_order_period
from tallyhouse.ledger import CHANGE_HEADER, TABLES
from tallyhouse.operators import profiling
from tallyhouse.operators.changes import is_delete
from tallyhouse.operators.checks import Tables, find_orphan_keys
from tallyhouse.operators.frames import (
    deduplicate_with_counts,
    create_local_df,
    union_all,
)
from tallyhouse.operators.sketches import find_heavy_hitters
from tallyhouse.rules import SINGLE_COLUMN_FOREIGN_KEYS

LINE_NUMERIC_COLUMNS = ("l_discount", "l_tax", "l_quantity", "l_extendedprice")
POSITIVE_COLUMNS = ("l_quantity", "l_extendedprice", "p_retailprice")
LATE_ARRIVAL_THRESHOLD = datetime.timedelta(minutes=10)


def amount_ranges(tables: Tables) -> DataFrame:
    """Compute the range of each numeric finance column and count non-positive amounts."""
    return profiling.compute_value_ranges(
        tables["lineitem"], LINE_NUMERIC_COLUMNS, POSITIVE_COLUMNS
    ).union(
        profiling.compute_value_ranges(
            tables["part"], ["p_retailprice"], POSITIVE_COLUMNS
        )
    )


def value_frequencies(tables: Tables) -> DataFrame:
    """Count the rows for each discount, tax rate and market segment."""
    return profiling.compute_frequencies(
        tables["lineitem"], ["l_discount", "l_tax"]
    ).union(profiling.compute_frequencies(tables["customer"], ["c_mktsegment"]))


def order_date_coverage(orders: DataFrame) -> DataFrame:
    """Return the order count and date range per year, to help identify incomplete years."""
    return profiling.compute_date_coverage(orders, "o_orderdate").toDF(
        "order_year",
        "order_count",
        "first_order_date",
        "last_order_date",
        "min_order_date",
        "max_order_date",
    )


def find_duplicate_primary_keys(tables: Tables) -> DataFrame:
    """Return each table's duplicate primary keys as `key_1` and, for composite keys, `key_2`."""

    def find_table_duplicates(table_name: str) -> DataFrame:
        primary_key = TABLES[table_name].key
        second_key_col = col(primary_key[1]) if len(primary_key) > 1 else lit(None)
        return profiling.find_key_conflicts(tables[table_name], primary_key).select(
            lit(table_name).alias("table_name"),
            col(primary_key[0]).cast("bigint").alias("key_1"),
            second_key_col.cast("bigint").alias("key_2"),
            "row_count",
            "distinct_rows",
        )

    spark = next(iter(tables.values())).sparkSession
    return union_all(map_concurrently(spark, tables, find_table_duplicates).values())


def find_orphan_foreign_keys(tables: Tables) -> DataFrame:
    """Return the orphan values of each single-column foreign key, with their row counts."""
    return union_all(
        find_orphan_keys(tables, fk).select(
            lit(fk.name).alias("check_name"),
            col(fk.columns[0]).cast("bigint").alias("missing_key"),
            "orphan_count",
        )
        for fk in SINGLE_COLUMN_FOREIGN_KEYS
    )


def find_skewed_keys(tables: Tables, min_share: float = 0.01) -> DataFrame:
    """Find supplier, part, order and customer keys that occur in at least `min_share` of rows."""
    skewed_line_keys = find_heavy_hitters(
        tables["lineitem"], ["l_suppkey", "l_partkey", "l_orderkey"], min_share
    )
    return skewed_line_keys.union(
        find_heavy_hitters(tables["orders"], ["o_custkey"], min_share)
    )


def line_drift(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Measure distribution drift in discounts, tax rates and quantities between order years."""
    lines = with_order_period(lineitem, orders, year("o_orderdate").alias("order_year"))
    drift = profiling.compute_drift(
        lines, ["l_discount", "l_tax", "l_quantity"], "order_year", "copies"
    )
    return drift.withColumnRenamed("row_count", "line_count")


def fit_line_bounds(
    lineitem: DataFrame, tail: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Compute bounds for each numeric line item column at the `tail` and `1 - tail` quantiles."""
    quantiles = profiling.compute_exact_quantiles(
        lineitem, LINE_NUMERIC_COLUMNS, {"lower_bound": tail, "upper_bound": 1 - tail}
    )
    column_names_df = create_local_df(
        lineitem.sparkSession, zip(LINE_NUMERIC_COLUMNS), "column_name string"
    )
    return column_names_df.join(quantiles, "column_name", "left")


def check_line_bounds(line_changes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Validate incoming line items against `bounds`, counting checked and failed rows per column."""
    incoming = (
        line_changes.filter(~is_delete())
        .select("change_id", *LINE_NUMERIC_COLUMNS)
        .distinct()
    )
    values = incoming.unpivot([], list(LINE_NUMERIC_COLUMNS), "column_name", "value")
    is_in_bounds = col("value").between(col("lower_bound"), col("upper_bound"))
    # The bounds, and therefore the counts, are small: one row per checked column.
    counts = (
        values.join(broadcast(bounds), "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("checked_rows"),
            count_if(~is_in_bounds.eqNullSafe(True)).alias("failed_rows"),
        )
    )
    return bounds.join(counts, "column_name", "left").fillna(
        0, ["checked_rows", "failed_rows"]
    )


def feed_health(
    changes: DataFrame, late_after: datetime.timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count a change feed's daily changes, deletes, duplicate deliveries and late arrivals.

    The maximum delay indicates how long to wait before treating a day's figures as final.
    """
    delay = col("received_at") - col("changed_at")
    return (
        deduplicate_with_counts(changes, *CHANGE_HEADER)
        .groupBy(col("changed_at").cast("date").alias("change_date"))
        .agg(
            count("*").alias("changes"),
            count_if(is_delete()).alias("deletes"),
            F.sum(col("copies") - 1).alias("repeated_deliveries"),
            count_if(delay > lit(late_after)).alias("late_changes"),
            F.max(delay).cast("bigint").alias("longest_delay_seconds"),
        )
    )
