"""Shared micro-batch utilities for the streaming jobs.

Late changes must never be dropped, which rules out a watermark, so Spark's state store would grow
without bound. The jobs therefore keep their state in tables and read only the part that a
micro-batch affects. Spark replays an uncommitted batch with the same id and the same rows, and
every write here is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.keyset import KeySet
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize, scratch_scope

BATCH = "batch_id"
COMPACT_EVERY = 50


def follow(
    stream: DataFrame,
    lake: Lakehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` per micro-batch, resuming from the job's checkpoint.

    If `every` is a trigger interval such as '5 minutes', the query keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(scratch_scope()(process_batch)).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", lake.stream_checkpoint(job_name)).start()


def store_extract(
    lake: Lakehouse, name: str, rows: DataFrame, order_key: str
) -> KeyedTable:
    """Return a job's own copy of the snapshot columns it needs, writing it on the first run.

    The table is range-partitioned and sorted by `order_key`, so a batch reads only the partitions
    for its orders.
    """
    if not lake.exists(Layer.STATE, name):
        snapshot_df = rows.filter(isnotnull(order_key))
        lake.replace(
            Layer.STATE, name, snapshot_df, KeyBlocks.fit(snapshot_df, order_key)
        )
    return KeyedTable(lake, Layer.STATE, name, [order_key])


def open_change_table(
    batch_df: DataFrame, lake: Lakehouse, layer: Layer, table: str
) -> KeyedTable:
    """Open a table partitioned by `change_id` range, so a duplicate lookup reads one partition."""
    return KeyedTable.sized_for(batch_df, lake, layer, table, ["change_id"])


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, *targets: KeyedTable
) -> DataFrame:
    """Drop duplicates and changes that earlier batches wrote to any of `targets`, and add BATCH."""
    changes_df = batch_df.distinct().withColumn(BATCH, lit(batch_id))
    if existing_dfs := [target.near(batch_df) for target in targets if target.exists()]:
        seen_ids_df = union_all(
            df.filter(col(BATCH) < batch_id).select("change_id") for df in existing_dfs
        )
        changes_df = lookup_join(changes_df, seen_ids_df, ["change_id"], "anti")
    return materialize(changes_df)


def add_deltas_idempotently(
    totals: KeyedTable, deltas_df: DataFrame, key: Sequence[str], batch_id: int
) -> None:
    """Add a batch's `deltas_df`, one row per key, to the stored running totals.

    Each total records the id of the last batch applied to it, so a replay is not double-counted.
    """
    measure_columns = [column for column in deltas_df.columns if column not in key]
    deltas_df = deltas_df.withColumn(BATCH, lit(batch_id))
    if not totals.exists():
        totals.upsert(deltas_df)
        return
    deltas_df = materialize(deltas_df)
    existing_df = totals.rows_of(deltas_df)
    applied_keys_df = existing_df.filter(col(BATCH) >= batch_id).select(*key)
    pending_df = lookup_join(deltas_df, applied_keys_df, key, "anti", nulls_match=True)
    updated_totals_df = (
        union_all([existing_df, pending_df])
        .groupBy(*key)
        .agg(
            *(F.sum(column).alias(column) for column in measure_columns),
            F.max(BATCH).alias(BATCH),
        )
    )
    totals.replace_keys(deltas_df, updated_totals_df)


class ChangeLog:
    """All changes that a job has received, keyed by order, as of one micro-batch.

    `orders` holds the keys of the orders affected by the batch. `earlier` holds their changes from
    previous batches, and `history` also includes the current batch. Like the feeds, both may
    contain duplicates, so recording a batch twice is harmless.
    """

    def __init__(
        self,
        lake: Lakehouse,
        job_name: str,
        batch_df: DataFrame,
        batch_id: int,
        order_key: str,
    ):
        self._batch_id = batch_id
        self._batch = materialize(batch_df.withColumn(BATCH, lit(batch_id)))
        self.orders = KeySet(self._batch.select(order_key))
        self.table = KeyedTable.sized_for(
            self._batch, lake, Layer.STATE, f"{job_name}_journal", [order_key]
        )
        if self.table.exists():
            logged_df = self.table.rows_of(self.orders.keys)
            self.earlier = materialize(logged_df.filter(col(BATCH) < batch_id))
        else:
            self.earlier = self._batch.limit(0)
        self.history = self.earlier.unionByName(self._batch)

    def rows_in(self, snapshot_table: KeyedTable, order_key: str) -> DataFrame:
        """Return the affected orders' rows from a table created by `store_extract`."""
        return self.orders.pick(
            snapshot_table.near(self.orders.keys.toDF(order_key)), order_key
        )

    def record(self) -> None:
        """Append the batch, periodically rewriting its partitions to compact small files."""
        if (self._batch_id + 1) % COMPACT_EVERY:
            self.table.append(self._batch)
        else:
            self.table.replace_keys(self.orders.keys, self.history.distinct())
