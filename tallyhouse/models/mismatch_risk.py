"""A scorecard that predicts the probability of an order total mismatch from the header alone.

Each feature level, such as a single billing desk, is scored by the difference in log odds between
its mismatch rate and the overall rate. Empirical Bayes shrinkage moves rates toward the overall
rate to the extent that sampling noise explains their variance, so rare levels and uninformative
features score near zero. Training is a single aggregation, and the model is an auditable table.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    when,
)

from tallyhouse.finance.marts import with_line_totals
from tallyhouse.finance.reconciliation import difference
from tallyhouse.functions.money import (
    ONE_CENT,
    billed_amount,
    zero_if_null,
    safe_divide,
    total,
)
from tallyhouse.operators.frames import alias_columns, filter_unique_key_rows, union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

BASE = "base"
HEADER_COLUMNS = (
    "o_orderkey",
    "o_orderdate",
    "o_totalprice",
    "o_clerk",
    "o_shippriority",
)


def _feature_columns() -> dict[str, Column]:
    header_total = col("o_totalprice")
    log2_bucket = floor(log2(header_total)).cast("string")
    return {
        "desk": col("o_clerk"),
        "express": col("o_shippriority").cast("string"),
        "magnitude": when(header_total <= 0, "not positive").otherwise(log2_bucket),
        "whole_amount": (header_total == floor(header_total)).cast("string"),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def label_headers(
    orders: DataFrame, lineitem: DataFrame, tolerance: Decimal = ONE_CENT
) -> DataFrame:
    """Return dated orders with a unique key, labelled with `is_mismatched` (null if unknown)."""
    dated_orders = filter_unique_key_rows(
        orders.select(*HEADER_COLUMNS), "o_orderkey"
    ).dropna(subset="o_orderdate")
    with_totals = with_line_totals(
        dated_orders, lineitem, "left", calculated_order_total=billed_amount()
    )
    return with_totals.select(
        *HEADER_COLUMNS, (difference() > tolerance).alias("is_mismatched")
    )


def fit(labelled: DataFrame) -> DataFrame:
    """Fit the scorecard, returning `points` and the `orders` count per `feature` and `level`."""
    level_counts = materialize(
        labelled.dropna(subset="is_mismatched")
        .unpivot("is_mismatched", alias_columns(_feature_columns()), "feature", "level")
        .groupBy("feature", "level")
        .agg(count("*").alias("orders"), count_if("is_mismatched").alias("mismatches"))
    )
    n = col("orders").cast("double")
    rate = safe_divide("mismatches", "orders")
    overall_rate = (total("mismatches") + 0.5) / (total(n) + 1)
    within_variance = overall_rate * (1 - overall_rate)
    sum_of_squares = F.sum(n * rate * rate) - F.pow(F.sum("mismatches"), 2) / F.sum(n)
    between_variance = safe_divide(
        sum_of_squares - (count("*") - 1) * within_variance,
        F.sum(n) - F.sum(n * n) / F.sum(n),
    )
    # Pseudo-count of orders at the overall rate added to each level; null means full shrinkage.
    pseudo_count = when(
        between_variance > 0,
        greatest(safe_divide(within_variance, between_variance), lit(1)),
    )
    priors = level_counts.groupBy("feature").agg(
        overall_rate.alias("overall"), pseudo_count.alias("prior")
    )

    prior_weight = col("prior")
    prior_rate = col("overall")
    smoothed_rate = (col("mismatches") + prior_weight * prior_rate) / (n + prior_weight)
    # The priors have one row per feature, so they are small enough to broadcast.
    level_scores = level_counts.join(broadcast(priors), "feature").select(
        "feature",
        "level",
        "orders",
        zero_if_null(_log_odds(smoothed_rate) - _log_odds(prior_rate)).alias("points"),
    )
    intercept = level_counts.filter(col("feature") == "desk").agg(
        lit(BASE).alias("feature"),
        total("orders").alias("orders"),
        _log_odds(overall_rate).alias("points"),
    )
    return union_all([level_scores, intercept])


def score_risk(headers: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add each header's mismatch probability as `risk`. Null or unseen levels add no points."""
    features = _feature_columns()
    log_odds = scorecard.filter(col("feature") == BASE).select("points").scalar()
    scored = headers.withColumns(features)
    for feature in features:
        level_scores = scorecard.filter(col("feature") == feature).select(
            "level", "points"
        )
        scored = lookup_join(
            scored, level_scores.toDF(feature, f"{feature}_points"), [feature], "left"
        )
        log_odds += zero_if_null(f"{feature}_points")
    return scored.select(*headers.columns, (1 / (1 + exp(-log_odds))).alias("risk"))
