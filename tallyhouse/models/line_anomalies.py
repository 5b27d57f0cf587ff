"""Anomaly detection for order lines that pass row-level validation."""

from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    covar_pop,
    desc,
    greatest,
    grouping_id,
    isnotnull,
    lit,
    log,
    sqrt,
    when,
)

from tallyhouse.finance.suppliers import OFFER_KEY, unit_costs
from tallyhouse.functions.money import zero_if_null, safe_divide
from tallyhouse.ledger import LINEITEM
from tallyhouse.operators.checks import passes_all_rules
from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.frames import (
    create_local_df,
    alias_columns,
    filter_unique_key_rows,
    union_all,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import add_row_numbers
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings, row_rules

FEATURES = ("log_price_to_list", "log_cost_to_list", "log_quantity", "discount")
MODEL_SCHEMA = "order_year int, means array<double>, precision array<array<double>>"
# Under a four-dimensional Gaussian, about 1 line in 20,000 exceeds this Mahalanobis distance.
ANOMALY_DISTANCE = 5.0
# Added to every variance so that a constant feature does not produce infinite distances.
VARIANCE_FLOOR = 1e-6


def fit_brand_price_bounds(
    lineitem: DataFrame, part: DataFrame, sigmas: float = 3.0
) -> DataFrame:
    """Estimate per-brand bounds on the ratio of charged price to list price by sigma clipping."""
    list_prices = part.select("p_partkey", "p_brand", "p_retailprice")
    products = filter_unique_key_rows(list_prices, "p_partkey").filter(
        "p_retailprice > 0"
    )
    sales = lineitem.filter("l_quantity > 0 AND l_extendedprice > 0")
    # Scale both operands to integers, which are exact as doubles, so equal ratios compare equal.
    price_ratio = safe_divide(
        col("l_extendedprice") * 10_000,
        col("l_quantity") * col("p_retailprice") * 10_000,
    )
    lines = lookup_join(sales, products, {"l_partkey": "p_partkey"}).withColumn(
        "to_list", price_ratio
    )
    return sigma_clip(lines, "p_brand", "to_list", sigmas).withColumnsRenamed(
        {"row_count": "line_count", "mean": "mean_ratio"}
    )


def extract_line_features(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    partsupp: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the FEATURES and `order_year` of every line that passes the row rules.

    Values derived from a missing order date, list price or supplier offer are null.
    """
    valid_lines = lineitem.filter(
        passes_all_rules(r for r in row_rules(settings) if r.table == "lineitem")
    )
    order_years = (
        orders.dropna(subset="o_orderdate")
        .groupBy("o_orderkey")
        .agg(F.year(F.min("o_orderdate")).alias("order_year"))
    )
    list_prices = (
        part.filter("p_retailprice > 0")
        .groupBy("p_partkey")
        .agg(F.min("p_retailprice").alias("list"))
    )
    with_year = lookup_join(
        valid_lines, order_years, {"l_orderkey": "o_orderkey"}, "left"
    )
    with_list_price = lookup_join(
        with_year, list_prices, {"l_partkey": "p_partkey"}, "left"
    )
    lines = lookup_join(with_list_price, unit_costs(partsupp), OFFER_KEY, "left")
    feature_exprs = (
        log(safe_divide(safe_divide("l_extendedprice", "l_quantity"), "list")),
        log(safe_divide("unit_cost", "list")),
        log("l_quantity"),
        col("l_discount").cast("double"),
    )
    features = (expr.alias(name) for name, expr in zip(FEATURES, feature_exprs))
    return lines.select(*LINEITEM.key, *OFFER_KEY, "order_year", *features)


def fit(lines: DataFrame) -> DataFrame:
    """Fit a multivariate Gaussian per order year, since prices and discounts drift over time.

    A global model, stored with a null year, is fitted on all lines and used for undated ones.
    Fitting runs twice: extreme outliers inflate the initial variance, so the refit excludes them.
    """
    initial_model = _fit_once(lines)
    return _fit_once(
        score_anomalies(lines, initial_model).filter(
            col("anomaly_score") <= ANOMALY_DISTANCE
        )
    )


def _fit_once(lines: DataFrame) -> DataFrame:
    num_features = len(FEATURES)
    feature_pairs = combinations_with_replacement(FEATURES, 2)
    rollup_stats = lines.rollup("order_year").agg(
        array(*(zero_if_null(avg(feature)) for feature in FEATURES)),
        array(*(zero_if_null(covar_pop(a, b)) for a, b in feature_pairs)),
        (grouping_id() > 0).alias("all_years"),
    )
    yearly_stats = rollup_stats.filter("all_years OR order_year IS NOT NULL").drop(
        "all_years"
    )
    rows = []
    for year, means, upper_triangle in yearly_stats.collect():
        covariance = np.zeros((num_features, num_features))
        covariance[np.triu_indices(num_features)] = upper_triangle
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        precision = (
            eigenvectors / (np.abs(eigenvalues) + VARIANCE_FLOOR) @ eigenvectors.T
        )
        rows.append((year, means, precision.tolist()))
    return create_local_df(lines.sparkSession, rows, MODEL_SCHEMA)


def score_anomalies(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add `anomaly_score` (Mahalanobis distance) and `main_factor` (top contributing feature).

    Missing features are imputed with the mean. A year absent from the model falls back to the
    latest prior year, or the earliest year if there is none. Undated lines use the global model.
    """
    # Unpacking the arrays once per year is much cheaper than indexing them for every line.
    means = {f"mean_{name}": col("means")[i] for i, name in enumerate(FEATURES)}
    weights = {
        f"weight_{a}_{b}": col("precision")[i][j]
        for (i, a), (j, b) in product(enumerate(FEATURES), repeat=2)
    }
    yearly_params = model.select(
        col("order_year").alias("model_year"), *alias_columns(means | weights)
    )

    offsets = {f"offset_{a}": zero_if_null(col(a) - col(f"mean_{a}")) for a in FEATURES}

    def contribution(a: str) -> Column:
        weighted_sum = sum(
            col(f"weight_{a}_{b}") * col(f"offset_{b}") for b in FEATURES
        )
        return col(f"offset_{a}") * weighted_sum

    contributions = {f"share_{a}": contribution(a) for a in FEATURES}
    distance = sqrt(greatest(sum(col(name) for name in contributions), lit(0.0)))
    top_features = (
        when(col(f"share_{a}") == greatest(*contributions), a) for a in FEATURES
    )
    # The model has one row per calendar year, so it is small enough to broadcast.
    return (
        lines.withColumn("nearest_year", _nearest_model_year(model))
        .join(
            broadcast(yearly_params), col("nearest_year").eqNullSafe(col("model_year"))
        )
        .withColumns(offsets)
        .withColumns(contributions)
        .select(
            *lines.columns,
            distance.alias("anomaly_score"),
            coalesce(*top_features).alias("main_factor"),
        )
    )


def _nearest_model_year(model: DataFrame) -> Column:
    model_years = sorted(
        year for (year,) in model.select("order_year").dropna().collect()
    )
    if not model_years:
        return lit(None).cast("int")
    candidate_years = (when(col("order_year") >= year, year) for year in model_years)
    return when(
        isnotnull("order_year"), greatest(lit(model_years[0]), *candidate_years)
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Add `place`, the rank of each anomalous line by descending score. Other lines get null."""
    is_anomalous = col("anomaly_score") > ANOMALY_DISTANCE
    order_by = [desc("anomaly_score"), *LINEITEM.key]
    ranked = add_row_numbers(scored.filter(is_anomalous), order_by, "place")
    return union_all([ranked, scored.filter(~is_anomalous)])
