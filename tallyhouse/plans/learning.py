"""Train models on the ledger, store them as tables, and use them to score new data.

Each training job overwrites one stored model. The matching scoring function reads only that table
and its input rows, so it can run in another session and on unseen data.
"""

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.finance import profiles
from tallyhouse.models import clusters, line_anomalies, mismatch_risk
from tallyhouse.operators.checks import Tables
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

LINE_BOUNDS_TABLE = (Layer.MODEL, "line_bounds")
CLUSTERS_TABLE = (Layer.MODEL, "customer_clusters")
SCORECARD_TABLE = (Layer.MODEL, "mismatch_risk")
ANOMALY_MODEL_TABLE = (Layer.MODEL, "normal_lines")


@scratch_scope()
def learn_line_bounds(lineitem: DataFrame, lake: Lakehouse) -> DataFrame:
    """Fit and store the valid bounds for each line item rate and amount."""
    return lake.replace(*LINE_BOUNDS_TABLE, profiles.fit_line_bounds(lineitem))


def check_line_bounds(line_changes: DataFrame, lake: Lakehouse) -> DataFrame:
    """Return the stored bounds with the count of incoming line items outside each range."""
    return profiles.check_line_bounds(line_changes, lake.read(*LINE_BOUNDS_TABLE))


@scratch_scope()
def learn_clusters(behaviour: DataFrame, lake: Lakehouse) -> DataFrame:
    """Fit and store feature scaling and centroids from `clusters.compute_rfm_metrics` output."""
    return lake.replace(*CLUSTERS_TABLE, clusters.fit(behaviour))


def assign_clusters(behaviour: DataFrame, lake: Lakehouse) -> DataFrame:
    """Assign each customer to the `cluster` with the nearest stored centroid."""
    return clusters.assign_nearest_cluster(behaviour, lake.read(*CLUSTERS_TABLE))


@scratch_scope()
def learn_mismatch_risk(labelled: DataFrame, lake: Lakehouse) -> DataFrame:
    """Fit and store the scorecard from `mismatch_risk.label_headers` output."""
    return lake.replace(*SCORECARD_TABLE, mismatch_risk.fit(labelled))


def score_headers(headers: DataFrame, lake: Lakehouse) -> DataFrame:
    """Score each order header's `risk` of a mismatched total, using the stored scorecard."""
    return mismatch_risk.score_risk(headers, lake.read(*SCORECARD_TABLE))


def train_line_anomaly_model(features: DataFrame, lake: Lakehouse) -> DataFrame:
    """Fit and store the anomaly model from `materialize_line_features` output."""
    return lake.replace(*ANOMALY_MODEL_TABLE, line_anomalies.fit(features))


def rank_line_anomalies(features: DataFrame, lake: Lakehouse) -> DataFrame:
    """Score line items by distance from the stored baseline, and rank the outliers in `place`."""
    return line_anomalies.rank_anomalies(
        line_anomalies.score_anomalies(features, lake.read(*ANOMALY_MODEL_TABLE))
    )


def materialize_line_features(
    tables: Tables, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize `extract_line_features` output, since fitting and ranking each read it twice."""
    inputs = (tables[name] for name in ("lineitem", "orders", "part", "partsupp"))
    return materialize(line_anomalies.extract_line_features(*inputs, settings))


@scratch_scope()
def learn_all(
    tables: Tables, lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> None:
    """Train all four models on `tables` and overwrite the stored versions."""
    orders = tables["orders"]
    lineitem = tables["lineitem"]
    labelled = mismatch_risk.label_headers(orders, lineitem, settings.tolerance)
    run_concurrently(
        lake.spark,
        lambda: learn_line_bounds(lineitem, lake),
        lambda: learn_clusters(clusters.compute_rfm_metrics(orders), lake),
        lambda: learn_mismatch_risk(labelled, lake),
        lambda: train_line_anomaly_model(
            materialize_line_features(tables, settings), lake
        ),
    )


@scratch_scope()
def score_all(
    tables: Tables, lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> dict[str, DataFrame]:
    """Score `tables` with the stored models, and write the results to the model layer."""
    orders = tables["orders"]
    scores = {
        "clustered_customers": assign_clusters(
            clusters.compute_rfm_metrics(orders), lake
        ),
        "scored_orders": score_headers(
            orders.select(*mismatch_risk.HEADER_COLUMNS), lake
        ),
        "scored_lines": rank_line_anomalies(
            materialize_line_features(tables, settings), lake
        ),
    }
    return lake.replace_all(Layer.MODEL, scores)
