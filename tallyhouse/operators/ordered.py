"""Running sums and lag/lead values over groups of any size.

A window function sorts each group in a single task, or the whole table if it is unpartitioned. This
module range-partitions the rows into slices of similar size, so a large group spans many slices.
The window runs within each slice, and one summary row per slice carries values across boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.frames import (
    deduplicate_with_counts,
    alias_columns,
    union_all,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Maximum group size, in rows, that is safe to process in a single task.
SMALL_GROUP = 10_000


def has_small_groups(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether every group has at most SMALL_GROUP rows. Reads only the `key` columns."""
    (max_group_size,) = (
        deduplicate_with_counts(df, *key).agg(zero_if_null(F.max("copies"))).first()
    )
    return max_group_size <= SMALL_GROUP


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    group_by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Add running sum, lag and lead columns over each ordered group, or the whole DataFrame.

    `sums` are running sums that include the current row and treat nulls as 0; summing a literal 1
    gives row numbers. `previous` and `following` are lag and lead values, null at group boundaries.
    Rows that tie on `order_by` land in the same slice, so it should be nearly unique.

    Set `small_groups` if `has_small_groups` returns True, to use a plain window with one shuffle.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: F.sum(zero_if_null(expr)).over(running_window)
                for name, expr in sums.items()
            },
            **{name: lag(expr).over(window) for name, expr in previous.items()},
            **{name: lead(expr).over(window) for name, expr in following.items()},
        }

    if small_groups:
        return df.withColumns(
            build_window_columns(Window.partitionBy(*group_by).orderBy(*order_by))
        )

    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    slice_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    boundary_flags = {
        "_opens": lag("_slice").over(slice_window).isNull(),
        "_closes": lead("_slice").over(slice_window).isNull(),
    }
    windowed_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id()).withColumns(
            boundary_flags | build_window_columns(slice_window)
        )
    ).withColumn("_group", struct(*group_by) if group_by else lit(0))

    # Safe to broadcast: one row per slice, and at most as many slices as shuffle partitions.
    boundaries_df = broadcast(
        _get_slice_boundaries(windowed_df, list(sums), previous, following)
    )
    spans_previous = col("_before._group") == col("_group")
    spans_next = col("_after._group") == col("_group")
    return windowed_df.join(boundaries_df, "_slice", "left").select(
        *df.columns,
        *alias_columns(
            {
                n: col(n) + zero_if_null(when(spans_previous, col(f"_before.{n}")))
                for n in sums
            }
        ),
        *alias_columns(
            {
                n: _resolve_boundary_value(col("_opens") & spans_previous, "_before", n)
                for n in previous
            }
        ),
        *alias_columns(
            {
                n: _resolve_boundary_value(col("_closes") & spans_next, "_after", n)
                for n in following
            }
        ),
    )


def make_grouped_scan(
    reference_df: DataFrame, key: Sequence[str]
) -> Callable[..., DataFrame]:
    """Build a `scan_in_order` function that groups by `key` or a finer grain.

    Only keys with more than SMALL_GROUP rows in `reference_df` are range-partitioned.
    """
    if has_small_groups(reference_df, key):
        return partial(scan_in_order, group_by=key, small_groups=True)
    hot_keys_df = materialize(
        deduplicate_with_counts(reference_df, *key).filter(col("copies") > SMALL_GROUP)
    )

    def scan(
        df: DataFrame, order_by: Sequence[Column | str], group_by=key, **kwargs
    ) -> DataFrame:
        materialized_df = materialize(df)
        splits = {
            how: lookup_join(materialized_df, hot_keys_df, key, how, nulls_match=True)
            for how in ("semi", "anti")
        }
        return union_all(
            scan_in_order(
                split_df,
                order_by,
                group_by=group_by,
                small_groups=how == "anti",
                **kwargs,
            )
            for how, split_df in splits.items()
        )

    return scan


def _resolve_boundary_value(
    is_boundary: Column, boundary_col: str, name: str
) -> Column:
    return when(is_boundary, col(f"{boundary_col}.{name}")).otherwise(col(name))


def _get_slice_boundaries(
    windowed_df: DataFrame,
    sums: Sequence[str],
    previous: Mapping[str, Column],
    following: Mapping[str, Column],
) -> DataFrame:
    """Return each slice's preceding row (with its group's running sums) and following row."""
    is_first = col("_opens")
    is_last = col("_closes")
    group = col("_group")
    first_row = min_by(struct(group, *alias_columns(following)), when(is_first, group))
    last_row = max_by(
        struct(group, *sums, *alias_columns(previous)), when(is_last, group)
    )
    boundaries_df = (
        windowed_df.filter(is_first | is_last)
        .groupBy("_slice")
        .agg(first_row.alias("_first"), last_row.alias("_last"))
        .select("_slice", "_first", "_last.*")
        .coalesce(1)
    )
    group_window = Window.partitionBy(group).orderBy("_slice")
    cumulative_df = boundaries_df.withColumns(
        {name: F.sum(name).over(group_window) for name in sums}
    )
    global_window = Window.orderBy("_slice")
    return cumulative_df.select(
        "_slice",
        lag(struct(group, *sums, *previous)).over(global_window).alias("_before"),
        lead("_first").over(global_window).alias("_after"),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. Any number of rows may tie on `order_by`."""
    # Break ties by position in the materialized files, which is deterministic across retries.
    tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    indexed_df = materialize(df).withColumn("_tie", tiebreaker)
    increment = lit(1).cast("bigint")
    return scan_in_order(indexed_df, [*order_by, "_tie"], sums={name: increment}).drop(
        "_tie"
    )
