"""Run the pipeline from source to bronze, silver, gold and monitoring.

A quality gate precedes each layer.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tallyhouse.finance.marts import (
    NET_REVENUE_COLUMNS,
    filter_orders_with_lines,
    order_metrics,
)
from tallyhouse.finance.reconciliation import flag_mismatches
from tallyhouse.functions.money import net_revenue
from tallyhouse.ledger import TABLES
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.plans import bronze, gold, monitoring, silver
from tallyhouse.rules import DEFAULT_SETTINGS, RuleSettings
from tallyhouse.sources.extract import Source
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

LAYERS = (Layer.BRONZE, Layer.SILVER, Layer.GOLD, Layer.MONITORING)
INVENTORY_SCHEMA = "layer string, table_name string, column_count int, row_count bigint, net_revenue decimal(38,4)"


@dataclass(frozen=True)
class MedallionRun:
    """The result of each layer's job."""

    bronze: bronze.BronzeLoad
    silver: silver.SilverRun
    gold: gold.GoldRun
    monitoring: monitoring.MonitoringRun


def run(
    source: Source, lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> MedallionRun:
    """Load each layer from the stored upstream layer.

    Raises ChecksFailedError if a quality gate fails. Each layer is replaced atomically, so it is
    safe to rerun after an interruption at any point.
    """
    bronze_load = bronze.ingest(source, lake)
    silver_run = silver.publish(lake.read_all(Layer.BRONZE, TABLES), lake, settings)
    return MedallionRun(
        bronze_load, silver_run, *_run_gold_and_monitoring(lake, settings)
    )


def run_with_quarantine(
    source: Source, lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `run`, but quarantine invalid rows instead of failing. Return row counts per outcome."""
    bronze.ingest(source, lake)
    silver.publish_valid_rows(lake.read_all(Layer.BRONZE, TABLES), lake, settings)
    _run_gold_and_monitoring(lake, settings, after_quarantine=True)
    return silver.count_outcomes(lake)


@scratch_scope()
def _run_gold_and_monitoring(
    lake: Lakehouse, settings: RuleSettings, after_quarantine: bool = False
) -> tuple[gold.GoldRun, monitoring.MonitoringRun]:
    """Run the gold and monitoring jobs on one shared table of per-order aggregates."""
    orders = lake.read(Layer.SILVER, "orders")
    lineitem = lake.read(Layer.SILVER, "lineitem")
    metrics = materialize(order_metrics(orders, lineitem))
    gold_run = gold.publish(lake, settings.tolerance, after_quarantine, metrics)
    reconciled = flag_mismatches(filter_orders_with_lines(metrics), settings.tolerance)
    return gold_run, monitoring.publish_reconciled(reconciled, lake)


def monitor_silver(
    lake: Lakehouse, settings: RuleSettings = DEFAULT_SETTINGS
) -> monitoring.MonitoringRun:
    """Run the monitoring job on the stored silver tables."""
    orders = lake.read(Layer.SILVER, "orders")
    lineitem = lake.read(Layer.SILVER, "lineitem")
    return monitoring.publish(orders, lineitem, lake, settings.tolerance)


def build_inventory(lake: Lakehouse, layers: tuple[Layer, ...] = LAYERS) -> DataFrame:
    """Return each stored table's `column_count`, `row_count` and, if applicable, `net_revenue`."""
    table_stats = [
        df.agg(
            lit(layer.value).alias("layer"),
            lit(table).alias("table_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            _revenue_column(table).alias("net_revenue"),
        )
        for layer in layers
        for table, df in lake.read_all(layer).items()
    ]
    return (
        union_all(table_stats)
        if table_stats
        else create_local_df(lake.spark, [], INVENTORY_SCHEMA)
    )


def _revenue_column(table: str) -> Column:
    if table == "lineitem":
        return F.sum(net_revenue())
    if table in NET_REVENUE_COLUMNS:
        return F.sum(NET_REVENUE_COLUMNS[table])
    return lit(None).cast("decimal(38,4)")
