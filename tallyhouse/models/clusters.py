"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    struct,
)

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.frames import deduplicate_with_counts, create_local_df
from tallyhouse.sources.scratch import materialize

MODEL_SCHEMA = (
    "cluster int, centre array<double>, means array<double>, deviations array<double>"
)
RESTARTS = 8
# A run converges once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.05


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute `order_count`, `total_billed` and `recency_days` for each customer.

    Only orders with a customer key, a date and a positive total are included.
    """
    customers = materialize(
        orders.dropna(subset=["o_custkey", "o_orderdate"])
        .filter(col("o_totalprice") > 0)
        .groupBy("o_custkey")
        .agg(
            count("*").alias("order_count"),
            F.sum("o_totalprice").cast("decimal(38,2)").alias("total_billed"),
            F.max("o_orderdate").alias("last_order"),
        )
    )
    as_of_date = customers.agg(F.max("last_order")).scalar()
    return customers.withColumn(
        "recency_days", datediff(as_of_date, "last_order")
    ).drop("last_order")


def _feature_columns() -> list[Column]:
    return [col("recency_days").cast("double"), log("order_count"), log("total_billed")]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_feature_columns(), means, stddevs)
    ]


def fit(rfm_metrics: DataFrame, k: int = 5) -> DataFrame:
    """Fit k-means and return one row per cluster with its `centre` and scaling parameters."""
    means, stddevs = rfm_metrics.agg(
        array(*(zero_if_null(avg(feature)) for feature in _feature_columns())),
        array(*(zero_if_null(stddev_pop(feature)) for feature in _feature_columns())),
    ).first()
    points = materialize(
        deduplicate_with_counts(
            rfm_metrics, array(*_standardize_features(means, stddevs)).alias("point")
        )
    )

    centroids = [row.point for row in points.take(k + 1)] or [means]
    if len(centroids) > k:
        centroids = _fit_best_centroids(points, k)
    ranked_by_spend = enumerate(sorted(centroids, key=lambda centroid: centroid[::-1]))
    rows = [
        (cluster, centroid, means, stddevs) for cluster, centroid in ranked_by_spend
    ]
    return create_local_df(rfm_metrics.sparkSession, rows, MODEL_SCHEMA)


def _fit_best_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return the lowest-cost centroids of several k-means runs, to avoid poor local optima."""
    weighted_points = points.select(
        array_to_vector("point").alias("features"), "copies"
    )
    estimators = (
        KMeans(
            k=k, seed=seed, weightCol="copies", maxIter=50, tol=CONVERGENCE_TOLERANCE
        )
        for seed in range(RESTARTS)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(kmeans.fit, weighted_points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def assign_nearest_cluster(rfm_metrics: DataFrame, model: DataFrame) -> DataFrame:
    """Add each customer's nearest `cluster`. Cluster IDs are ordered by increasing spend."""
    clusters = model.collect()
    point = _standardize_features(clusters[0].means, clusters[0].deviations)
    candidates = (
        struct(
            sum((x - c) * (x - c) for x, c in zip(point, row.centre)).alias("distance"),
            lit(row.cluster).alias("cluster"),
        )
        for row in clusters
    )
    return rfm_metrics.withColumn("cluster", array_min(array(*candidates))["cluster"])
