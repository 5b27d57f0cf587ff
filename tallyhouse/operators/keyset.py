"""Filter large tables by a much smaller set of keys."""

import heapq
import operator
from functools import cached_property, reduce
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, signum

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

MAX_RANGES = 8
# Gaps are detected between log-scale buckets, each spanning 1% of its keys' magnitude. Fewer than
# 9,000 buckets cover all 64-bit integers, so an outlier does not reduce resolution for other keys.
CELL_GROWTH = 0.01


class KeySet:
    """The distinct non-null values of a single-column integer DataFrame, materialized for reuse."""

    def __init__(self, keys_df: DataFrame):
        (self._column,) = keys_df.columns
        self.keys = materialize(keys_df.dropna().distinct())

    @cached_property
    def ranges(self) -> list[tuple[int, int]]:
        """Up to MAX_RANGES inclusive ranges that cover all keys and exclude the widest gaps."""
        key = col(self._column)
        bucket = floor(signum(key) * log1p(F.abs(key.cast("double"))) / CELL_GROWTH)
        buckets_df = self.keys.groupBy(bucket).agg(F.min(key), F.max(key))
        bounds = sorted((lower, upper) for _, lower, upper in buckets_df.collect())
        if not bounds:
            return []
        gaps = [(left[1], right[0]) for left, right in pairwise(bounds)]
        widest_gaps = heapq.nlargest(
            MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
        )
        return list(
            batched([bounds[0][0], *chain(*sorted(widest_gaps)), bounds[-1][1]], 2)
        )

    def pick(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` value is in the set.

        Range predicates are pushed down to the scan, so data outside `ranges` is never shuffled,
        even when the set is too large to broadcast.
        """
        predicates = (col(column).between(lower, upper) for lower, upper in self.ranges)
        in_range_df = df.filter(reduce(operator.or_, predicates, lit(False)))
        return lookup_join(in_range_df, self.keys, {column: self._column}, "semi")
