"""Iterative sigma clipping to estimate bounds that are robust to outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_samp,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, release

# Relative tolerance for floating-point error, so that values exactly on a bound are retained.
EPSILON = 1e-12


def sigma_clip(
    df: DataFrame, group_column: str, value_column: str, sigmas: float = 3.0
) -> DataFrame:
    """Drop values over `sigmas` sample standard deviations from the group mean until convergence.

    Returns each group's `row_count` and `kept_count` with the final `mean`, `lower_bound` and
    `upper_bound`. The retained values always form an interval, so the input is materialized once
    and each iteration is a single aggregation over the groups that have not converged.
    """
    x = col(value_column).cast("double")
    values = materialize(df.filter(x.isNotNull()).select(group_column, x.alias("_x")))
    inliers = values.withColumn("row_count", lit(None).cast("bigint"))
    converged = []
    while True:
        bounds = materialize(_compute_next_bounds(inliers, group_column, sigmas))
        converged.append(bounds.filter("_settled"))
        active_bounds = bounds.filter("NOT _settled").select(
            group_column, "row_count", "_from", "_to"
        )
        if active_bounds.isEmpty():
            release(values)
            return union_all(converged).drop("_from", "_to", "_settled")
        active_values = lookup_join(
            values, active_bounds, [group_column], nulls_match=True
        )
        inliers = active_values.filter("_x BETWEEN _from AND _to")


def _compute_next_bounds(
    inliers: DataFrame, group_column: str, sigmas: float
) -> DataFrame:
    stats = inliers.groupBy(group_column).agg(
        coalesce(F.max("row_count"), count("*")).alias("row_count"),
        count("*").alias("kept_count"),
        F.min("_x").alias("_least"),
        F.max("_x").alias("_most"),
        avg("_x").alias("_mean"),
        (zero_if_null(stddev_samp("_x")) * sigmas).alias("_reach"),
    )
    # Clamp the mean to [min, max], or rounding error could drop a whole group of identical values.
    mean = least(greatest("_mean", "_least"), "_most")
    margin = col("_reach")
    clip_min = greatest(mean - margin * (1 + EPSILON), "_least")
    clip_max = least(mean + margin * (1 + EPSILON), "_most")
    return stats.select(
        group_column,
        "row_count",
        "kept_count",
        mean.alias("mean"),
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
        clip_min.alias("_from"),
        clip_max.alias("_to"),
        ((clip_min == col("_least")) & (clip_max == col("_most"))).alias("_settled"),
    )
