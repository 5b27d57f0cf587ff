"""Estimates from mergeable sketches, using one scan and a shuffle size independent of row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    percentile_approx,
    when,
    xxhash64,
)

from tallyhouse.functions.periods import month_start, month_window
from tallyhouse.operators.profiling import summarize_columns

# 2^14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
HLL_LOG_REGISTERS = 14
QUANTILE_STEPS = 500


def _hash_column(column: str) -> Column:
    """Hash a column of any type to integers for use in a sketch, preserving nulls.

    Hashing in a separate projection uses codegen, which would not apply inside the aggregate.
    """
    return when(isnotnull(column), xxhash64(column)).alias(column)


def _distinct_sketch(hash_col: str) -> Column:
    return hll_sketch_agg(hash_col, HLL_LOG_REGISTERS)


def distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact `non_null_count` and approximate distinct count."""
    return summarize_columns(
        df.select(*map(_hash_column, df.columns)),
        df.columns,
        lambda column: {
            "non_null_count": count(column),
            "approx_distinct": hll_sketch_estimate(_distinct_sketch(column)),
        },
    )


def approx_distinct_by_month(df: DataFrame, date_col: str, column: str) -> DataFrame:
    """Estimate the `in_month`, `trailing_year` and `to_date` distinct counts for each month.

    Distinct counts are not additive across months, so the monthly sketches are merged instead.
    """
    monthly_df = (
        df.dropna(subset=[date_col, column])
        .select(month_start(date_col).alias("month_start"), _hash_column(column))
        .groupBy("month_start")
        .agg(count("*").alias("row_count"), _distinct_sketch(column).alias("_sketch"))
    )

    def estimate_distinct_since(month_offset: int) -> Column:
        merged_sketch = hll_union_agg("_sketch").over(
            month_window("month_start", month_offset, 0)
        )
        return hll_sketch_estimate(merged_sketch)

    return monthly_df.select(
        "month_start",
        "row_count",
        hll_sketch_estimate("_sketch").alias("in_month"),
        estimate_distinct_since(-11).alias("trailing_year"),
        estimate_distinct_since(Window.unboundedPreceding).alias("to_date"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find all values in at least `min_share` of a column's non-null rows.

    Values below half of `min_share` are never returned. A frequent-items sketch tracking m values
    has a count error of at most 3.5 n / m. It is sized to keep the error within a quarter of
    `min_share`, and the cutoff is midway between the inclusion and exclusion thresholds.
    """
    max_reported = int(2 / min_share)
    max_tracked = int(14 / min_share)
    top_items_df = summarize_columns(
        df,
        columns,
        lambda column: {
            "total_rows": count(column),
            "_top": expr(
                f"approx_top_k(`{column}`, {max_reported + 1}, {max_tracked})"
            ),
        },
    )
    candidates_df = top_items_df.select(
        "column_name", inline("_top"), "total_rows"
    ).toDF("column_name", "key_value", "approx_rows", "total_rows")
    return candidates_df.dropna().filter(
        col("approx_rows") >= col("total_rows") * min_share * 0.75
    )


def approx_weighted_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate per-group quantiles of `value_col` weighted by `weight_col`, with `value_count`.

    Spark's quantile sketch does not support weights, and replicating rows could grow the input
    quadratically. Instead, rows of equal weight share a sketch, each sketch is queried at evenly
    spaced ranks, and the resulting points are merged by weight. The rank error is below 0.2%.
    """
    ranks = [(step + 0.5) / QUANTILE_STEPS for step in range(QUANTILE_STEPS)]
    ranks_array = expr(f"array({', '.join(f'{rank}D' for rank in ranks)})")
    strata_df = (
        df.dropna(subset=value_col)
        .groupBy(*group_by, weight_col)
        .agg(
            F.sum(weight_col).alias("_mass"),
            F.min(value_col).alias("_least"),
            F.max(value_col).alias("_most"),
            percentile_approx(value_col, ranks_array, 4 * QUANTILE_STEPS).alias(
                "_points"
            ),
        )
    )
    group_window = Window.partitionBy(*group_by)
    # The sketch uses doubles, which can round a high-precision decimal past the true min or max.
    clamped_point = least(greatest("_point", "_least"), "_most")
    points_df = (
        strata_df.withColumn("_point", explode("_points"))
        .select(*group_by, "_mass", clamped_point.alias("_point"))
        .withColumn("_reached", F.sum("_mass").over(group_window.orderBy("_point")))
        .withColumn("_whole", F.sum("_mass").over(group_window))
    )
    return points_df.groupBy(*group_by).agg(
        expr(f"max(_whole) div {QUANTILE_STEPS}").alias("value_count"),
        *(
            F.min(when(col("_reached") >= col("_whole") * q, col("_point"))).alias(name)
            for name, q in quantiles.items()
        ),
    )
