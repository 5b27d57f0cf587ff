"""Exact data profiling for any table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lit,
    when,
    year,
)

from tallyhouse.functions.money import safe_divide, total
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.frames import deduplicate_with_counts, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import scan_in_order
from tallyhouse.sources.scratch import materialize


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    measures_fn: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with its `column_name` and the aggregates from `measures_fn`."""
    rows = [{"column_name": lit(column), **measures_fn(column)} for column in columns]
    agg_exprs = [expr for row in rows for expr in row.values()]
    wide_df = df.agg(*agg_exprs).toDF(*(f"cell_{i}" for i in range(len(agg_exprs))))
    return wide_df.selectExpr(f"stack({len(rows)}, {', '.join(wide_df.columns)})").toDF(
        *rows[0]
    )


def profile_each_table(
    tables: Mapping[str, DataFrame], profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `profile_fn` to each table and union the results, labelled with `table_name`."""
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table, including empty ones."""
    return profile_each_table(tables, lambda df: df.agg(count("*").alias("row_count")))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and `null_count`, with the table's `row_count`."""
    dtypes = dict(df.dtypes)
    ordinals = {column: position for position, column in enumerate(dtypes, 1)}
    row_count = count("*")
    return summarize_columns(
        df,
        list(dtypes),
        lambda column: {
            "ordinal": lit(ordinals[column]),
            "data_type": lit(dtypes[column]),
            "row_count": row_count,
            "null_count": row_count - count(column),
        },
    )


def compute_value_ranges(
    df: DataFrame, columns: Sequence[str], positive_columns: Collection[str] = ()
) -> DataFrame:
    """Compute each column's min and max, and count non-positive values in `positive_columns`."""
    return summarize_columns(
        df,
        columns,
        lambda column: {
            "min_value": F.min(column),
            "max_value": F.max(column),
            "non_positive_count": (
                count_if(col(column) <= 0)
                if column in positive_columns
                else lit(None).cast("bigint")
            ),
        },
    )


def count_blanks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in each string column that are null, empty or only spaces."""
    return summarize_columns(
        df, columns, lambda c: {"blank_count": count_if(is_blank(c))}
    )


def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per value of each column, including null, then cast the values to strings."""
    column_name = coalesce(*(when(grouping(column) == 0, column) for column in columns))
    counts_df = df.groupingSets([[column] for column in columns], *columns).agg(
        column_name.alias("column_name"), count("*").alias("row_count")
    )
    value_text = coalesce(*(col(column).cast("string") for column in columns))
    return counts_df.select(
        "column_name",
        value_text.alias("value_text"),
        "row_count",
        is_blank(value_text).alias("is_blank"),
    )


def compute_date_coverage(df: DataFrame, date_col: str) -> DataFrame:
    """Compute the row count and date range per calendar year, plus the overall date range."""
    yearly_df = df.groupBy(year(date_col).alias("year")).agg(
        count("*").alias("row_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
    global_window = Window.partitionBy()
    return yearly_df.withColumns(
        {
            "min_date": F.min("first_date").over(global_window),
            "max_date": F.max("last_date").over(global_window),
        }
    )


def find_key_conflicts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `row_count` and `distinct_rows` (1 for exact duplicates).

    Duplicate keys are detected from the key columns alone; full rows are compared only for those.
    """
    duplicate_keys_df = materialize(find_duplicate_keys(df, key).drop("copies"))
    distinct_rows_df = deduplicate_with_counts(
        lookup_join(df, duplicate_keys_df, key, "semi", nulls_match=True), *df.columns
    )
    return distinct_rows_df.groupBy(*key).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute nearest-rank quantiles for each column that has non-null values.

    Quantile q is the value at position ceil(q * n) of the n sorted non-null values. Unlike Spark's
    exact percentile, this does not collect all distinct values in a single task.
    """

    def count_values(column: str) -> DataFrame:
        values_df = df.filter(isnotnull(column)).select(col(column).alias("value"))
        return deduplicate_with_counts(values_df, "value").withColumn(
            "column_name", lit(column)
        )

    ranked_df = scan_in_order(
        union_all(map(count_values, columns)),
        ["value"],
        group_by=["column_name"],
        sums={"last_position": col("copies")},
    )
    totals_df = ranked_df.groupBy("column_name").agg(F.sum("copies").alias("n"))

    def compute_quantile(q: Fraction) -> Column:
        is_at_or_above_rank = (
            col("last_position") * q.denominator >= col("n") * q.numerator
        )
        return F.min(when(is_at_or_above_rank, col("value")))

    # Safe to broadcast: the totals have one row per column.
    return (
        ranked_df.join(broadcast(totals_df), "column_name")
        .groupBy("column_name")
        .agg(*(compute_quantile(q).alias(name) for name, q in quantiles.items()))
    )


def compute_drift(
    df: DataFrame, columns: Sequence[str], period_col: str, weight_col: str
) -> DataFrame:
    """Measure each column's distribution drift between consecutive integer periods.

    Rows are weighted by `weight_col`. `distance` is the total variation distance from the previous
    period, and `new_values` counts the values absent from it. Both are null if it has no rows.
    """
    counts_df = materialize(
        df.unpivot([period_col, weight_col], list(columns), "column_name", "value")
        .groupBy("column_name", period_col, "value")
        .agg(F.sum(weight_col).alias("now"))
    )
    lagged_df = counts_df.withColumn(period_col, col(period_col) + 1).withColumnRenamed(
        "now", "before"
    )
    combined_df = union_all([counts_df, lagged_df])
    period_keys = ["column_name", period_col]
    totals_df = combined_df.groupBy(*period_keys).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("rows_before")
    )
    comparison_df = combined_df.groupBy(*period_keys, "value").agg(
        total("now").alias("now"), total("before").alias("before")
    )
    share_diff = F.abs(
        safe_divide("now", "row_count") - safe_divide("before", "rows_before")
    )
    is_new = when(col("rows_before").isNotNull(), (col("before") == 0).cast("bigint"))
    return (
        lookup_join(comparison_df, totals_df.dropna(subset="row_count"), period_keys)
        .groupBy(*period_keys, "row_count")
        .agg(
            (F.sum(share_diff) / 2).alias("distance"), F.sum(is_new).alias("new_values")
        )
    )
