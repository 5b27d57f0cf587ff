"""Range-partition a table into blocks of consecutive keys.

IDs are sequential and corrections mostly affect recent ones, so a batch of changes touches only a
few blocks and the rest of the table is neither read nor rewritten. Hash bucketing would spread
the same batch across every partition.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
)

# Block IDs wrap around at this value, which caps the partition count for any key range.
MAX_BLOCKS = 1 << 20
MIN_WIDTH = 1 << 10
# Minimum width for growing tables: a feed's first batch is a poor estimate of key density.
MIN_WIDTH_TO_GROW = 1 << 20
# Spark config key for the target uncompressed block size, and its default.
BLOCK_BYTES = "spark.tallyhouse.blockBytes"
DEFAULT_BLOCK_BYTES = 512 << 20


@dataclass(frozen=True)
class KeyBlocks:
    """Range partitioning into blocks of `width` consecutive values of the integer column `key`."""

    key: str
    width: int = MIN_WIDTH_TO_GROW

    @classmethod
    def fit(cls, df: DataFrame, key: str) -> Self:
        """Size blocks to about BLOCK_BYTES each, based on the key density of `df`."""
        return cls(key, _estimate_key_widths(df, key)[0])

    @classmethod
    def to_grow_from(cls, first_batch: DataFrame, key: str) -> Self:
        """Size blocks for a table that is expected to grow well beyond `first_batch`."""
        return cls(
            key, max(min(_estimate_key_widths(first_batch, key)), MIN_WIDTH_TO_GROW)
        )

    @classmethod
    def among(cls, columns: Iterable[str]) -> Self | None:
        """Infer the partitioning from column names, or return None if there is no block column."""
        for column in columns:
            if match := re.fullmatch(r"(\w+)_block_of_(\d+)", column):
                return cls(match[1], int(match[2]))
        return None

    @property
    def column(self) -> str:
        """The partition column name. It encodes the layout, so no config can conflict with it."""
        return f"{self.key}_block_of_{self.width}"

    def number(self) -> Column:
        """Return an expression for each row's block ID. Null keys map to block 0."""
        return expr(
            f"int(pmod(coalesce(`{self.key}`, 0) div {self.width}, {MAX_BLOCKS}))"
        )

    def arrange(self, df: DataFrame, *outer_partition_cols: str) -> DataFrame:
        """Add the partition column, rebalance by block and sort by key within partitions.

        Large blocks are split across tasks. Spark splits by compressed size, so each row gets a
        temporary unique ID to keep exact duplicates from compressing to almost nothing.
        `outer_partition_cols` are any other partition columns, which lead the sort order.
        """
        extra_cols = {
            self.column: self.number(),
            "_serial": monotonically_increasing_id(),
        }
        rebalanced = df.withColumns(extra_cols).hint("rebalance", self.column)
        return rebalanced.sortWithinPartitions(
            *outer_partition_cols, self.column, self.key, "_serial"
        ).drop("_serial")

    def holding(self, df: DataFrame) -> set[int]:
        """Collect the distinct block IDs in `df` (at most MAX_BLOCKS)."""
        return {row[0] for row in df.select(self.number()).distinct().collect()}


def _estimate_key_widths(df: DataFrame, key: str) -> tuple[int, int]:
    """Estimate the key width of a full block and the span of the 1st to 99th percentile keys."""
    row_bytes = sum(
        coalesce(octet_length(name), lit(0)) if data_type == "string" else lit(8)
        for name, data_type in df.dtypes
    )
    total_bytes, key_bounds = df.agg(
        F.sum(row_bytes), percentile_approx(key, [0.01, 0.99], 500)
    ).first()
    if not key_bounds:
        return MIN_WIDTH_TO_GROW, 0
    span = key_bounds[1] - key_bounds[0] + 1
    block_bytes = int(df.sparkSession.conf.get(BLOCK_BYTES, str(DEFAULT_BLOCK_BYTES)))
    return min(max(span * block_bytes // total_bytes, MIN_WIDTH), 1 << 62), min(
        span, 1 << 62
    )
