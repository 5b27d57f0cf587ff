"""Skew-tolerant many-to-one joins.

No broadcast hint is used, so Spark broadcasts a side only if its measured size is small. Otherwise,
adaptive query execution (AQE) splits hot keys across tasks, with no extra pass to detect them. AQE
skips skew handling in two cases, and `lookup_join` avoids both:

- The join shares its partitioning with an upstream or downstream operator, such as when one side
  was just grouped by the join key. Joining on copies of the key prevents this.
- The skewed rows are exact duplicates. They compress to almost nothing, and AQE measures only
  bytes. Adding a unique ID to each row before the shuffle prevents this.

This costs an extra shuffle for a side that was just grouped by the join key. When that side is
large, use `lookup_join_grouped`, which detects hot keys first and handles only those this way.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

SAMPLE_FRACTION = 0.01
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
TYPICAL_ROW_BYTES = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must already be reduced to one or a few rows per key.

    `on` maps columns of `df` to columns of `lookup_df`, or lists shared column names. The result
    uses the join key names from `df`. `how` is inner, left, semi or anti.

    Filters must be applied before this join to be pushed down to the file scan of `df`.
    """
    join_keys = normalize_join_keys(on)
    if not nulls_match:
        # Spark cannot infer null filters through the key copies. Adding them here allows pushdown.
        lookup_df = _drop_null_keys(lookup_df, join_keys.values())
        df = _drop_null_keys(df, join_keys) if how in ("inner", "semi") else df
    left_keys = {f"_our_{column}": _opaque_copy(column) for column in join_keys}
    right_keys = {
        f"_their_{column}": _opaque_copy(column) for column in join_keys.values()
    }
    left_df = df.withColumns({**left_keys, "_serial": monotonically_increasing_id()})
    right_df = lookup_df.withColumns(right_keys).drop(*join_keys.values())

    equality_op = "<=>" if nulls_match else "="
    key_conditions = [
        expr(f"`{a}` {equality_op} `{b}`") for a, b in zip(left_keys, right_keys)
    ]
    # Always true. Referencing both sides stops Spark from pruning `_serial` before the join.
    pruning_guard = expr(f"_serial >= 0 OR hash(`{next(iter(right_keys))}`) = 0")
    joined_df = left_df.join(right_df, [*key_conditions, pruning_guard], how)
    return joined_df.drop("_serial", *left_keys, *right_keys)


def lookup_join_grouped(
    df: DataFrame, lookup_df: DataFrame, key: str, lookup_key: str, how: str = "inner"
) -> DataFrame:
    """Like `lookup_join`, but reuse the shuffle of a `lookup_df` just grouped by `lookup_key`.

    Eagerly samples `df` for hot keys, unless its sources are too small to overload a task.
    """
    hot_keys = _find_hot_keys(df, key)

    def is_hot_key(column: str) -> Column:
        in_hot_keys = col(column).isin(
            [value for value in hot_keys if value is not None]
        )
        return when(isnull(column), None in hot_keys).otherwise(in_hot_keys)

    non_skewed_df = df.filter(~is_hot_key(key)) if hot_keys else df
    joined_df = non_skewed_df.join(lookup_df, col(key) == col(lookup_key), how).drop(
        lookup_key
    )
    if not hot_keys:
        return joined_df
    skew_joined_df = lookup_join(
        df.filter(is_hot_key(key)),
        lookup_df.filter(is_hot_key(lookup_key)),
        {key: lookup_key},
        how,
    )
    return joined_df.unionByName(skew_joined_df)


def normalize_join_keys(on: Mapping[str, str] | Sequence[str]) -> dict[str, str]:
    """Convert `on` to a mapping from left join columns to right join columns."""
    return dict(on) if isinstance(on, Mapping) else dict(zip(on, on))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys estimated to exceed the AQE skewed partition threshold on their own."""
    spark = df.sparkSession
    threshold_conf = spark.conf.get(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    threshold_bytes = getattr(
        spark._jvm, "org.apache.spark.util.Utils"
    ).byteStringAsBytes(threshold_conf)
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    if (
        sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
        < threshold_bytes / 10
    ):
        return []
    counts_df = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_keys_df = counts_df.filter(
        col("count") > max(SAMPLE_FRACTION * threshold_bytes / TYPICAL_ROW_BYTES, 10)
    )
    return [row[key] for row in hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)]


def _drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def _opaque_copy(column: str) -> Column:
    """Copy a column using an expression that the optimizer cannot resolve to a plain alias."""
    return greatest(column, column)


def flag_matches(
    df: DataFrame, other_df: DataFrame, on: Mapping[str, str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the join key exists in `other_df`."""
    keys_df = other_df.select(*on.values()).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )
