"""Prefilter joins with a Bloom filter to avoid shuffling rows that cannot match.

Joining to a key set too large to broadcast shuffles every full row, however few match. To avoid
this, the keys are first reduced to a Bloom filter, a bounded-size table that can always be
broadcast. It has no false negatives, and the subsequent exact join resolves false positives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tallyhouse.operators.joins import (
    is_broadcastable,
    normalize_join_keys,
    lookup_join,
)

# Maximum Bloom filter size in 64-bit words, one per row. With tens of millions of keys the filter
# saturates, and increasingly many false positives go through the exact join.
FILTER_WORDS = 1 << 20
SUSPECT = "_suspect"

type On = Mapping[str, str] | Sequence[str]


def flag_candidates(rows: DataFrame, keys: DataFrame, on: On) -> DataFrame:
    """Set SUSPECT on every row with a null-safe match in `keys`, plus a few false positives.

    Rows that are already flagged stay flagged. `rows` is not shuffled.
    """
    join_keys = normalize_join_keys(on)
    # Cast to common types, since equal values hash the same only if their types match.
    common_schema = (
        rows.select(*join_keys).union(keys.select(*join_keys.values())).schema
    )
    left_hash, right_hash = (
        xxhash64(
            *(
                col(name).cast(field.dataType)
                for name, field in zip(names, common_schema)
            )
        )
        for names in (join_keys, join_keys.values())
    )
    word_index = f"shiftright(_hash, 18) & {FILTER_WORDS - 1}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    )
    bloom_df = (
        keys.select(right_hash.alias("_hash"))
        .groupBy(expr(word_index).alias("_word"))
        .agg(expr(f"bit_or({mask})").alias("_bits"))
    )
    existing_flag = SUSPECT if SUSPECT in rows.columns else "false"
    return (
        rows.withColumn("_hash", left_hash)
        .join(broadcast(bloom_df), expr(f"({word_index}) = _word"), "left")
        .withColumn(
            SUSPECT, expr(f"{existing_flag} OR (({mask}) & ~coalesce(_bits, 0L)) = 0")
        )
        .drop("_hash", "_word", "_bits")
    )


def split_candidates(flagged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches (SUSPECT is set) and definite non-matches."""
    return flagged_df.filter(SUSPECT).drop(SUSPECT), flagged_df.filter(
        ~col(SUSPECT)
    ).drop(SUSPECT)


def rows_among(
    rows: DataFrame, keys: DataFrame, on: On, *, nulls_match: bool = False
) -> DataFrame:
    """Semi join `rows` to `keys`, optimized for a low match rate. `keys` may be read twice."""
    if not is_broadcastable(keys):
        rows, _ = split_candidates(flag_candidates(rows, keys, on))
    return lookup_join(rows, keys, on, "semi", nulls_match=nulls_match)


def rows_outside(
    rows: DataFrame, keys: DataFrame, on: On, *, nulls_match: bool = False
) -> DataFrame:
    """Anti join `rows` to `keys`, optimized for a low match rate. Both may be read twice."""
    if is_broadcastable(keys):
        return lookup_join(rows, keys, on, "anti", nulls_match=nulls_match)
    candidates_df, unmatched_df = split_candidates(flag_candidates(rows, keys, on))
    return unmatched_df.unionByName(
        lookup_join(candidates_df, keys, on, "anti", nulls_match=nulls_match)
    )
