"""Top-k reports. Each task keeps only its local top rows, avoiding a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, grouping_id, row_number


def top_k(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `k` rows by `order_by`, with their 1-based rank in `place`."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), "*")


def top_k_with_total(
    df: DataFrame,
    k: int,
    amount_col: str,
    tiebreakers: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `k` rows per group by `amount_col`, with `place` and the group's `total`.

    With `group_by`, rows must be unique on the columns other than `amount_col`. Each group's total
    is ranked as an extra row that sorts first, so `df` is computed once. Without `group_by`, `df`
    is read twice and should be materialized.
    """
    if not group_by:
        total = df.agg(F.sum(amount_col)).scalar()
        return top_k(df.withColumn("total", total), k, [desc(amount_col), *tiebreakers])
    dimensions = [column for column in df.columns if column != amount_col]
    with_totals_df = df.groupingSets([dimensions, group_by], *dimensions).agg(
        F.sum(amount_col).alias(amount_col), (grouping_id() > 0).alias("_is_total")
    )
    order_by = [desc("_is_total"), desc(amount_col), *tiebreakers]
    rank_window = Window.partitionBy(*group_by).orderBy(*order_by)
    top_df = with_totals_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k + 1
    )
    return (
        top_df.withColumn("total", first(amount_col).over(rank_window))
        .filter(~col("_is_total"))
        .select((col("place") - 1).alias("place"), *df.columns, "total")
    )
