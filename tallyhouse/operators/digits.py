"""Benford's law first-digit test, used in audits to detect fabricated or duplicated amounts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
    substring,
    try_divide,
)

# Benford's law: the expected proportion of each leading digit in naturally occurring amounts.
EXPECTED_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
# Chi-square critical value for 8 degrees of freedom at a significance level of 0.001.
CHI_SQUARE_LIMIT = 26.12
# Conventional mean absolute deviation threshold for first-digit nonconformity.
DEVIATION_LIMIT = 0.015


def run_benford_test(
    df: DataFrame, amount_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Measure each group's deviation from Benford's law, using amounts of at least 1.

    A group is flagged `is_suspect` only if the deviation is both statistically significant and
    large: chi-square alone would flag every very large group, and mean deviation alone every very
    small one. Legitimate amounts may not follow the law, so both conditions must also hold against
    the digit distribution of all other groups, if there are any.
    """
    first_digit = substring(floor(amount_col).cast("string"), 1, 1).cast("int")
    counts_df = (
        df.filter(col(amount_col) >= 1)
        .select(*group_by, first_digit.alias("_digit"))
        .groupBy(*group_by)
        .agg(
            count("*").alias("value_count"),
            *(
                count_if(col("_digit") == d).alias(f"_with_{d}")
                for d in EXPECTED_SHARES
            ),
        )
    )
    sums = struct(
        *(F.sum(name).alias(name) for name in counts_df.columns[len(group_by) :])
    )
    n, totals = col("value_count"), col("_whole")
    peer_count = totals.value_count - n
    deviations = {}
    peer_deviations = {}
    pooled_shares = {}
    for d, share in EXPECTED_SHARES.items():
        digit_count = col(f"_with_{d}")
        digit_total = totals[f"_with_{d}"]
        deviations[d] = digit_count / n - share
        peer_deviations[d] = digit_count / n - try_divide(
            digit_total - digit_count, peer_count
        )
        pooled_shares[d] = greatest(digit_total, lit(1)) / totals.value_count
    stats_df = counts_df.withColumn("_whole", counts_df.agg(sums).scalar()).select(
        *group_by,
        n,
        _mean_absolute_deviation(deviations).alias("mean_deviation"),
        (n * _chi_square_distance(deviations, EXPECTED_SHARES)).alias("chi_square"),
        _mean_absolute_deviation(peer_deviations).alias("peer_deviation"),
        (
            peer_count
            / (n + peer_count)
            * n
            * _chi_square_distance(peer_deviations, pooled_shares)
        ).alias("peer_chi_square"),
    )
    is_significant = least("chi_square", "peer_chi_square") > CHI_SQUARE_LIMIT
    has_large_deviation = least("mean_deviation", "peer_deviation") > DEVIATION_LIMIT
    return stats_df.withColumn("is_suspect", is_significant & has_large_deviation)


def _mean_absolute_deviation(deviations: Mapping[int, Column]) -> Column:
    return sum(F.abs(deviation) for deviation in deviations.values()) / len(deviations)


def _chi_square_distance(
    deviations: Mapping[int, Column], shares: Mapping[int, Column | float]
) -> Column:
    return sum(
        deviation * deviation / shares[digit] for digit, deviation in deviations.items()
    )
