"""Bronze layer ingestion: unmodified source data with lineage columns."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.ledger import ORDERS
from tallyhouse.operators.audits import (
    audit_row_counts,
    audit_schemas,
    require_equal_counts,
)
from tallyhouse.operators.conform import LINEAGE_COLUMNS, parse_delimited, with_lineage
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.reporting import log_report
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.extract import Source
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

BRANCH_ORDERS = "branch_orders"


@dataclass(frozen=True)
class BronzeLoad:
    """Result of a bronze load: the layer's tables, an audit against the source and sample rows."""

    tables: list[str]
    audit: DataFrame
    spot_check: DataFrame


def ingest_table(
    source: Source,
    lake: Lakehouse,
    table: str,
    ingested_at: datetime.datetime | None = None,
) -> DataFrame:
    """Overwrite a bronze table with the source rows plus lineage, and return the written table."""
    return lake.replace(
        Layer.BRONZE,
        table,
        with_lineage(source[table], source.origin(table), ingested_at),
    )


def ingest_all(
    source: Source, lake: Lakehouse, ingested_at: datetime.datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite all eight bronze tables concurrently and atomically, and read them back."""
    with lake.together() as staged_lake:
        map_concurrently(
            lake.spark,
            source,
            lambda table: ingest_table(source, staged_lake, table, ingested_at),
        )
    return lake.read_all(Layer.BRONZE, source)


def spot_check(bronze_df: DataFrame, key: str, rows: int = 10) -> DataFrame:
    """Return the key and lineage columns of the first few rows of a bronze table, in key order."""
    return (
        bronze_df.select(key, *LINEAGE_COLUMNS).orderBy(asc_nulls_last(key)).limit(rows)
    )


def ingest(
    source: Source, lake: Lakehouse, ingested_at: datetime.datetime | None = None
) -> BronzeLoad:
    """Load all eight tables, and audit their row counts and column names against the source.

    The previous load is replaced only if all row counts match. Otherwise, ChecksFailed is
    raised.
    """
    with lake.together() as staged_lake:
        audit_df, sample_df = _audit_ingestion(
            source, ingest_all(source, staged_lake, ingested_at)
        )
        require_equal_counts(audit_df, "bronze audit")
    return BronzeLoad(lake.tables(Layer.BRONZE), audit_df, sample_df)


def _audit_ingestion(
    source: Source, bronze_tables: dict[str, DataFrame]
) -> list[DataFrame]:
    counts_df = audit_row_counts(source, bronze_tables).withColumnsRenamed(
        {"expected_count": "source_count", "written_count": "bronze_count"}
    )
    expected_columns = {
        table: [*df.columns, *LINEAGE_COLUMNS] for table, df in source.items()
    }
    audit_df = counts_df.join(
        audit_schemas(bronze_tables, expected_columns), "table_name"
    )
    return run_concurrently(
        source.spark,
        lambda: log_report("Bronze audit", audit_df),
        lambda: log_report(
            "Bronze lineage", spot_check(bronze_tables["customer"], "c_custkey")
        ),
    )


@scratch_scope()
def ingest_order_files(
    landing: DataFrame, lake: Lakehouse, origin: str = "order_landing"
) -> None:
    """Parse branch export lines, writing valid orders to bronze and the rest to quarantine.

    `landing` has a unique `record_id`, the `file_name` and the `raw_line`. Existing records are
    skipped, so reloading the same files is idempotent.
    """
    parsed_df = materialize(
        with_lineage(parse_delimited(landing, "raw_line", ORDERS.types), origin)
    )
    blocks = KeyBlocks.to_grow_from(parsed_df, "record_id")
    is_valid = col("status") == "ok"
    outputs = {
        Layer.BRONZE: parsed_df.filter(is_valid).drop("raw_line", "status"),
        Layer.QUARANTINE: parsed_df.filter(~is_valid).drop(*ORDERS.columns),
    }

    def write_layer(layer: Layer) -> None:
        table = KeyedTable(
            lake, layer, BRANCH_ORDERS, ["record_id", "file_name"], blocks
        )
        table.insert_new(outputs[layer])

    map_concurrently(lake.spark, outputs, write_layer)


def read_order_file_records(lake: Lakehouse) -> DataFrame:
    """Return all ingested records with their `status`. Order columns are null unless it is 'ok'."""
    valid_df = lake.read(Layer.BRONZE, BRANCH_ORDERS).withColumn("status", lit("ok"))
    records_df = union_all([valid_df, lake.read(Layer.QUARANTINE, BRANCH_ORDERS)])
    return records_df.select("record_id", "status", *ORDERS.columns)
