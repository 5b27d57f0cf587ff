"""Change data capture (CDC) operators for late, duplicate and out-of-order events.

A change log has `change_id`, `op` and `changed_at`, followed by the row's after-image. Changes are
applied in order of `changed_at`, then `change_id`. A delete removes all rows for its key; any other
change is an upsert that leaves exactly one. Arrival order and redelivery do not affect the results.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import make_grouped_scan
from tallyhouse.operators.screening import rows_outside


def is_delete() -> Column:
    return col("op") == "D"


def change_sequence() -> Column:
    """Return the sort key that defines the order in which changes are applied."""
    return struct("changed_at", "change_id")


def latest_value(value: Column) -> Column:
    """Return an aggregate expression that selects `value` from the group's latest change."""
    return max_by(value, change_sequence())


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Partial aggregation reduces hot keys before the shuffle."""
    payload = struct(*(column for column in changes.columns if column not in key))
    return (
        changes.groupBy(*key)
        .agg(latest_value(payload).alias("_winner"))
        .select(*key, "_winner.*")
    )


def _get_latest_changes_for(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    return get_latest_changes(
        changes.select("change_id", "op", "changed_at", *target.columns), key
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to `target`. Other keys keep their rows, including duplicates."""
    return apply_latest_changes(
        target, _get_latest_changes_for(target, changes, key), key
    )


def apply_latest_changes(
    target: DataFrame, latest_changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like `apply_changes`, for changes that are already deduplicated to one per key."""
    unchanged = rows_outside(target, latest_changes.select(*key), key)
    return unchanged.unionByName(
        latest_changes.filter(~is_delete()).select(target.columns)
    )


def flag_before_and_after(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return pre- and post-change rows in one scan, flagged with `in_before` and `in_after`."""
    changed_keys = changes.select(*key).distinct().withColumn("_changed", lit(True))
    existing_rows = lookup_join(target, changed_keys, key, "left").select(
        *target.columns,
        lit(True).alias("in_before"),
        isnull("_changed").alias("in_after"),
    )
    upserts = _get_latest_changes_for(target, changes, key).filter(~is_delete())
    new_rows = upserts.select(
        *target.columns, lit(False).alias("in_before"), lit(True).alias("in_after")
    )
    return existing_rows.unionByName(new_rows)


def build_scd2_history(
    changes: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged `tracked_columns`.

    `version` starts at 1 per key and keeps incrementing after a delete. `valid_to` is exclusive,
    and null for the current version. If changes share a key and timestamp, only the last applies.
    """
    scan_by_time = partial(make_grouped_scan(changes, key), order_by=["changed_at"])
    state = when(~is_delete(), struct(*tracked_columns))
    states = changes.groupBy(*key, "changed_at").agg(
        latest_value(state).alias("_state")
    )
    with_previous = scan_by_time(states, previous={"_earlier": col("_state")})
    transitions = with_previous.filter(~col("_state").eqNullSafe(col("_earlier"))).drop(
        "_earlier"
    )
    is_new_version = col("_state").isNotNull()
    periods = scan_by_time(
        transitions,
        sums={"version": is_new_version.cast("int")},
        following={"valid_to": col("changed_at")},
    )
    return periods.filter(is_new_version).select(
        *key,
        col("version").cast("int"),
        "_state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
