"""Test sketch error bounds and model performance against baselines on held-out data."""

import datetime
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from tallyhouse.models import clusters, forecast, line_anomalies
from tallyhouse.operators import sketches
from tallyhouse.operators.frames import create_local_df
from tallyhouse.queries import estimates
from tallyhouse.queries.catalog import all_queries
from tallyhouse.queries.sql_terms import BILLED_AMOUNT, NET_REVENUE, ORDER_LINES
from tests import ledgers
from tests.comparing import assert_same_rows, create_duckdb_connection, rows_of

LABELS_SQL = f"""
    SELECT o_orderkey, o_clerk, o_orderdate < '1997-01-01' AS is_past,
           0.01 < abs(
               o_totalprice - (SELECT sum({BILLED_AMOUNT}) FROM src_lineitem WHERE l_orderkey = o_orderkey)
           ) AS is_mismatched
    FROM src_orders
    QUALIFY count(o_orderkey) OVER (PARTITION BY o_orderkey) = 1 AND o_orderdate IS NOT NULL
"""


@pytest.fixture(scope="module")
def large(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["large", "unruly"])
def folder(request, large, folders) -> str:
    return folders.get(request.param, large)


def is_close_count(estimate: int, truth: int) -> bool:
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def test_approx_distinct_counts_within_tolerance(spark, folder):
    db = create_duckdb_connection(folder)
    profile = estimates.approx_distinct_profile(spark, folder).collect()
    assert len(profile) == 61
    for table, column, non_null_count, estimate in profile:
        counts_sql = (
            f"SELECT count({column}), count(DISTINCT {column}) FROM src_{table}"
        )
        (exact,) = db.sql(counts_sql).fetchall()
        assert non_null_count == exact[0] and is_close_count(estimate, exact[1])
        assert (estimate == 0) == (non_null_count == 0)


def test_approx_active_customers_within_tolerance(spark, folder):
    exact = create_duckdb_connection(folder).sql("""
        WITH used AS (
            SELECT o_custkey, date_trunc('month', o_orderdate)::DATE AS ordered FROM src_orders
            WHERE o_custkey IS NOT NULL
        )
        SELECT start, count(*) FILTER (ordered = start),
               count(DISTINCT o_custkey) FILTER (ordered = start),
               count(DISTINCT o_custkey) FILTER (ordered > start - INTERVAL 12 MONTH),
               count(DISTINCT o_custkey)
        FROM (SELECT DISTINCT ordered AS start FROM used) JOIN used ON ordered <= start
        GROUP BY ALL ORDER BY 1
    """)
    estimated = rows_of(estimates.approx_active_customers(spark, folder))
    for actual, expected in zip(estimated, exact.fetchall(), strict=True):
        assert actual[:2] == expected[:2] and all(
            map(is_close_count, actual[2:], expected[2:])
        )


def test_approx_heavy_keys_within_error_bounds(spark, folder):
    db = create_duckdb_connection(folder)
    heavy_hitters = estimates.approx_heavy_keys(spark, folder).collect()
    for column in ("l_suppkey", "l_partkey", "l_orderkey", "o_custkey"):
        table = "src_orders" if column == "o_custkey" else "src_lineitem"
        counts_query = db.sql(
            f"SELECT {column}, count({column}) FROM {table} GROUP BY 1"
        )
        counts = dict(counts_query.fetchall())
        n = sum(counts.values())
        reported = {
            row.key_value: row for row in heavy_hitters if row.column_name == column
        }
        assert {key for key, count in counts.items() if count >= 0.01 * n} <= set(
            reported
        )
        for key, row in reported.items():
            assert row.total_rows == n and counts[key] >= 0.005 * n
            assert abs(row.approx_rows - counts[key]) <= 0.005 * n


def test_heavy_hitters_include_value_at_one_percent_threshold(spark):
    value = expr("CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END")
    df = spark.range(0, 400_000, numPartitions=16).select(value.alias("value"))
    with_nulls_df = df.union(spark.range(4_000_000).select(lit(None)))
    ((_, key, approx_rows, _),) = sketches.find_heavy_hitters(
        with_nulls_df, ["value"]
    ).collect()
    assert key == -1 and abs(approx_rows - 4000) <= 2000


def test_order_value_quantiles_within_rank_error(spark, folder):
    groups = create_duckdb_connection(folder).sql(f"""
        SELECT year(o_orderdate), c_mktsegment, list(net ORDER BY net)
        FROM (SELECT l_orderkey, sum({NET_REVENUE}) AS net FROM src_lineitem GROUP BY ALL)
        JOIN src_orders ON l_orderkey = o_orderkey JOIN src_customer ON o_custkey = c_custkey
        WHERE net IS NOT NULL GROUP BY ALL
    """)
    exact = {(year, segment): values for year, segment, values in groups.fetchall()}
    estimated = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert len(estimated) == len(exact)
    for year, segment, n, *quantiles in estimated:
        values = exact[year, segment]
        assert n == len(values) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n + 1)
            assert (
                values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]
            )


def test_price_bounds_match_reference_sigma_clipping(spark, folder):
    brands = create_duckdb_connection(folder).sql("""
        SELECT p_brand, list(l_extendedprice::DOUBLE / (l_quantity * p_retailprice))
        FROM src_lineitem
        JOIN (FROM src_part QUALIFY count(*) OVER (PARTITION BY p_partkey) = 1)
            ON l_partkey = p_partkey
        WHERE p_retailprice > 0 AND l_quantity > 0 AND l_extendedprice > 0 GROUP BY ALL
    """)
    expected = []
    for brand, ratios in brands.fetchall():
        inliers, found_outliers = np.array(ratios), True
        while found_outliers:
            mean = inliers.mean()
            margin = 3 * inliers.std(ddof=1) if len(inliers) > 1 else 0.0
            in_bounds = abs(inliers - mean) <= margin
            inliers = inliers[in_bounds]
            found_outliers = not in_bounds.all()
        expected.append(
            (brand, len(ratios), len(inliers), mean, mean - margin, mean + margin)
        )
    assert_same_rows(estimates.clipped_price_bounds(spark, folder).collect(), expected)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def reference_k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 5, replace=False),
        None,
    )
    while True:
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
        centroids = np.array(
            [points[labels == c].mean(axis=0) for c in np.unique(labels)]
        )


def write_many_customer_orders(folder) -> str:
    rng = random.Random(0)
    start_date = datetime.date(1995, 1, 1)
    customer_keys = [
        *range(25_000),
        *(int(25_000 * rng.random() ** 3) for _ in range(25_000)),
    ]
    order_dates = (
        start_date + datetime.timedelta(rng.randrange(1000)) for _ in customer_keys
    )
    orders = [
        ledgers.make_order(
            key, customer_key, f"{1 + rng.lognormvariate(6, 1):.2f}", order_date
        )
        for key, (customer_key, order_date) in enumerate(
            zip(customer_keys, order_dates)
        )
    ]
    return ledgers.write(folder, {"orders": orders})


@pytest.mark.parametrize("data", ["large", "unruly", "many"])
def test_cluster_inertia_is_close_to_best_reference_run(
    spark, folders, large, tmp_path, data
):
    folder = (
        write_many_customer_orders(tmp_path)
        if data == "many"
        else folders.get(data, large)
    )
    rows = estimates.customer_value_clusters(spark, folder).collect()
    expected_rfm = create_duckdb_connection(folder).sql("""
        SELECT o_custkey, count(*), sum(o_totalprice),
               max(max(o_orderdate)) OVER () - max(o_orderdate)
        FROM src_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice > 0
        GROUP BY o_custkey
    """)
    assert_same_rows([row[:4] for row in rows], expected_rfm.fetchall())
    features = np.array(
        [
            (r.recency_days, math.log(r.order_count), math.log(r.total_billed))
            for r in rows
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([r.cluster for r in rows])
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_k_means(points, seed))
        for seed in range(10)
    )
    assert (
        set(labels) <= set(range(5))
        and within_cluster_sum_of_squares(points, labels) <= 1.2 * best_inertia
    )


def test_customers_with_identical_rfm_metrics_share_cluster(spark):
    tables = ledgers.create_table_dfs(
        spark, {"orders": [ledgers.make_order(k, k, "0.10") for k in range(7)]}
    )
    rfm_df = clusters.compute_rfm_metrics(tables["orders"])
    assert (
        rows_of(
            clusters.assign_nearest_cluster(rfm_df, clusters.fit(rfm_df)), "cluster"
        )
        == [(0,)] * 7
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_risk_model_holdout_auc_meets_clerk_baseline(spark, large):
    labelled = (
        create_duckdb_connection(large)
        .sql(f"FROM ({LABELS_SQL}) WHERE is_mismatched IS NOT NULL")
        .df()
    )
    train = labelled[labelled.is_past]
    holdout = labelled[~labelled.is_past]
    clerk_rates = train.groupby("o_clerk").is_mismatched.mean()
    baseline_scores = holdout.o_clerk.map(clerk_rates).fillna(
        train.is_mismatched.mean()
    )
    risk_scores = dict(
        estimates.mismatch_risk_model(spark, large)
        .select("o_orderkey", "risk")
        .collect()
    )
    model_auc = roc_auc(holdout.o_orderkey.map(risk_scores), holdout.is_mismatched)
    assert model_auc >= roc_auc(baseline_scores, holdout.is_mismatched)


def test_risk_model_has_no_leakage_from_holdout_line_items(spark, folders, tmp_path):
    holdout = create_duckdb_connection(folders["unruly"]).sql(
        f"SELECT o_orderkey, is_mismatched FROM ({LABELS_SQL}) WHERE NOT is_past"
    )
    labels = dict(holdout.fetchall())
    scored_df = estimates.mismatch_risk_model(spark, folders["unruly"])
    assert_same_rows(rows_of(scored_df, "o_orderkey", "is_mismatched"), labels.items())
    assert all(0 < row.risk < 1 for row in scored_df.collect())

    ledger = ledgers.make_dirty_ledger(seed=1)
    ledger["lineitem"] = [
        row for row in ledger["lineitem"] if row["l_orderkey"] not in labels
    ]
    rescored_df = estimates.mismatch_risk_model(spark, ledgers.write(tmp_path, ledger))
    assert_same_rows(
        rows_of(rescored_df, "o_orderkey", "risk"),
        rows_of(scored_df, "o_orderkey", "risk"),
    )


def test_risk_defaults_to_half_without_training_data(spark, tmp_path):
    scored_df = estimates.mismatch_risk_model(
        spark, ledgers.write(tmp_path, ledgers.make_clean_ledger())
    )
    assert rows_of(scored_df, "risk") == [(0.5,)] * 5


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    monthly_sql = f"SELECT date_trunc('month', o_orderdate)::DATE, sum({NET_REVENUE}) FROM {ORDER_LINES}"
    actuals = dict(
        create_duckdb_connection(large).sql(f"{monthly_sql} GROUP BY 1").fetchall()
    )
    forecast_rows = rows_of(estimates.revenue_forecast(spark, large))
    assert [row[:2] for row in forecast_rows] == [
        (start := datetime.date(1998, month, 1), actuals.get(start, 0))
        for month in range(1, 13)
    ]
    model_error = sum(
        abs(float(actual) - predicted) for _, actual, predicted in forecast_rows[:7]
    )
    baseline_error = sum(
        abs(actual - actuals[start.replace(year=1997)])
        for start, actual, _ in forecast_rows[:7]
    )
    assert model_error <= 0.9 * float(baseline_error)


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    history = {
        (y, m): m * 2 ** (y - 1995) for y in (1995, 1996, 1997) for m in range(1, 12)
    }
    history |= {(1996, 12): -5, (1998, 1): 10**9, (1999, 1): 10**9, (1900, 1): 10**9}
    rows = [
        (datetime.date(*month, 1), Decimal(revenue))
        for month, revenue in history.items()
    ]
    monthly_df = create_local_df(
        spark, rows, "month_start date, net_revenue decimal(38,4)"
    )
    predicted = [row[2] for row in rows_of(forecast.forecast_year(monthly_df, 1998))]
    assert predicted == pytest.approx([*range(8, 96, 8), 48])


def test_forecast_uses_old_history_when_recent_years_are_missing(spark):
    months = [datetime.date(y, m, 1) for y in range(1985, 1992) for m in range(1, 13)]
    rows = [(month, Decimal(1000)) for month in months]
    monthly_df = create_local_df(
        spark, rows, "month_start date, net_revenue decimal(38,4)"
    )
    predicted = [row[2] for row in rows_of(forecast.forecast_year(monthly_df, 1998))]
    assert predicted == pytest.approx([1000] * 12)


def test_forecast_is_robust_to_single_outlier_month(spark):
    rng = random.Random(0)
    history = {
        (y, m): rng.randint(990, 1010) for y in range(1992, 1998) for m in range(1, 13)
    }
    history[1997, 3] *= 30
    rows = [
        (datetime.date(*month, 1), Decimal(revenue))
        for month, revenue in history.items()
    ]
    monthly_df = create_local_df(
        spark, rows, "month_start date, net_revenue decimal(38,4)"
    )
    predicted = [row[2] for row in rows_of(forecast.forecast_year(monthly_df, 1998))]
    assert predicted == pytest.approx([1000] * 12, rel=0.02)


def test_injected_anomalies_rank_highest_and_report_main_factor(spark, tmp_path):
    rng = random.Random(0)

    def make_random_line(number, markup=1.0, discount=None, supplier=1):
        quantity = rng.randint(5, 20)
        price = f"{quantity * 50 * markup * rng.gauss(1, 0.02):.2f}"
        discount = discount or rng.choice(["0.01", "0.02"])
        return ledgers.make_line_item(
            10, number, price, discount, supplier=supplier, quantity=quantity
        )

    ledger = ledgers.make_clean_ledger()
    ledger["partsupp"][1]["ps_supplycost"] = "21"
    anomalies = [
        make_random_line(-1, markup=100),
        make_random_line(-2, markup=1.3),
        make_random_line(-3, discount="0.10"),
    ]
    anomalies += [
        make_random_line(-4, supplier=2),
        make_random_line(-5, discount="0.50"),
    ]
    ledger["lineitem"] = [make_random_line(number) for number in range(500)] + anomalies
    scored_rows = estimates.line_anomaly_scores(
        spark, ledgers.write(tmp_path, ledger)
    ).collect()
    ranked = {row.l_linenumber: row for row in scored_rows if row.place}
    assert len(scored_rows) == 504 and ranked[-1].place == 1
    assert {number: row.main_factor for number, row in ranked.items()} == {
        -1: "log_price_to_list",
        -2: "log_price_to_list",
        -3: "discount",
        -4: "log_cost_to_list",
    }
    assert all(
        row.anomaly_score > line_anomalies.ANOMALY_DISTANCE for row in ranked.values()
    )


def test_scores_lines_without_order_date_or_list_price(spark, tmp_path):
    ledger = ledgers.make_clean_ledger()
    ledger["orders"].append(ledgers.make_order(20, 1, "1", date=None))
    ledger["part"].append({"p_partkey": 2, "p_retailprice": "0"})
    # Only the discounts differ. Their mean is 0.02, and their variance is 0.0001 in 1997 and
    # 0.00005 across all years.
    ledger["lineitem"] = [
        ledgers.make_line_item(10, 1, "50", "0.01"),
        ledgers.make_line_item(10, 2, "50", "0.03", part=2),
        ledgers.make_line_item(20, 3, "50", "0.02"),
        ledgers.make_line_item(20, 4, "50", "0.02", part=2),
    ]
    scored_df = estimates.line_anomaly_scores(spark, ledgers.write(tmp_path, ledger))
    scores = [score for _, score in rows_of(scored_df, "l_linenumber", "anomaly_score")]
    assert scores == pytest.approx([1, 1, 0, 0], abs=0.01)


def test_unseen_years_are_scored_with_nearest_year_model(spark):
    def make_features_df(values_by_year: dict[int, float]):
        rows = [
            (year, *[value] * len(line_anomalies.FEATURES))
            for year, value in values_by_year.items()
        ]
        feature_schema = ", ".join(
            f"{feature} double" for feature in line_anomalies.FEATURES
        )
        return create_local_df(spark, rows, f"order_year int, {feature_schema}")

    model = line_anomalies.fit(make_features_df({1995: 1.0, 1997: 2.0}))
    scored_df = line_anomalies.score_anomalies(
        make_features_df({1990: 1.0, 1996: 1.0, 2001: 2.0}), model
    )
    assert rows_of(scored_df, "order_year", "anomaly_score") == [
        (1990, 0),
        (1996, 0),
        (2001, 0),
    ]


@pytest.mark.parametrize("name", [n for n in all_queries() if hasattr(estimates, n)])
def test_empty_input_returns_only_fixed_rows(spark, folders, name):
    fixed_row_counts = {"approx_distinct_profile": 61, "revenue_forecast": 12}
    rows = getattr(estimates, name)(spark, folders["empty"]).collect()
    assert len(rows) == fixed_row_counts.get(name, 0) and all(
        row[-2:] == (0, 0) for row in rows
    )
