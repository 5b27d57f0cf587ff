"""Detect changes between two full loads of a table, for sources without a change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from tallyhouse.functions.hashing import row_hash
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.frames import sum_by, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import flag_candidates, split_candidates
from tallyhouse.sources.scratch import materialize


def diff_loads(
    before: DataFrame, after: DataFrame, key: Sequence[str], amount: Column
) -> DataFrame:
    """Return one row per `key` whose rows differ. Nulls compare equal, and duplicates count.

    The result has `change_type`, `rows_before`, `rows_after`, `changed_columns` (populated only
    when both counts are 1) and `amount_change`. Loads are compared by sums of row hashes, so only
    changed rows are shuffled with all their columns.
    """
    columns, sign = before.columns, col("_sign")
    signed_rows = union_all(
        [before.withColumn("_sign", lit(-1)), after.withColumn("_sign", lit(1))]
    )
    key_totals = sum_by(
        signed_rows,
        *key,
        rows_before=(sign < 0).cast("int"),
        rows_after=(sign > 0).cast("int"),
        amount_change=when(sign > 0, amount).otherwise(-amount),
        _checksum=row_hash(columns).cast("decimal(20)") * sign,
    )
    changed_keys = materialize(
        key_totals.filter("rows_before != rows_after OR _checksum != 0")
    )

    is_one_to_one = expr("rows_before = 1 AND rows_after = 1")
    update_candidates, _ = split_candidates(
        flag_candidates(signed_rows, changed_keys.filter(is_one_to_one), key)
    )
    old, new = (F.max(when(side, struct(*columns))) for side in (sign < 0, sign > 0))
    changed_names = array_compact(
        array(*(when(~old[c].eqNullSafe(new[c]), c) for c in columns))
    )
    column_diffs = update_candidates.groupBy(*key).agg(
        changed_names.alias("changed_columns")
    )
    changed_columns = when(is_one_to_one, col("changed_columns"))
    change_type = (
        when(col("rows_before") == 0, "inserted")
        .when(col("rows_after") == 0, "deleted")
        .otherwise("updated")
    )
    return lookup_join(
        changed_keys, column_diffs, key, "left", nulls_match=True
    ).select(
        *key,
        change_type.alias("change_type"),
        "rows_before",
        "rows_after",
        coalesce(changed_columns, array()).alias("changed_columns"),
        zero_if_null("amount_change").alias("amount_change"),
    )
