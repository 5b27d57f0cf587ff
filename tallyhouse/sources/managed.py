"""Managed table storage: the catalog controls file locations, and only its API is used.

New data is written to a staging table, which is then swapped in by renaming it. A marker view lists
the tables being swapped, so the next session can complete an interrupted swap. An interrupted swap
is indistinguishable from one in progress, so run only one job at a time per namespace.
"""

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.blocks import KeyBlocks

# Prevents a thread from treating another thread's in-progress swap as interrupted.
_swap_lock = threading.Lock()


class ManagedTables:
    """The managed tables in `namespace` whose names start with `prefix`. All are unpartitioned."""

    def __init__(
        self, spark: SparkSession, namespace: str, prefix: str, file_format: str
    ):
        self._spark = spark
        self._namespace = namespace
        self._prefix = prefix
        self._format = file_format
        self.recover()

    def recover(self) -> None:
        """Complete any interrupted table swaps."""
        markers_query = (
            f"SHOW TABLES IN {self._namespace} LIKE 'switching_{self._prefix}_*'"
        )
        with _swap_lock:
            for marker_view in self._spark.sql(markers_query).collect():
                self._switch(f"{self._namespace}.{marker_view.tableName}")

    def stage(self, table: str, df: DataFrame, blocks: KeyBlocks | None) -> str:
        """Write the table's full new contents to a staging table and return its name."""
        staging_table = self._staged_name(table)
        # Create the table first. Otherwise a failed write leaves an orphaned directory that
        # prevents the table name from being reused.
        df.limit(0).write.saveAsTable(staging_table, self._format, "overwrite")
        df.write.insertInto(staging_table)
        return staging_table

    def read(self, table: str, staging_table: str) -> DataFrame:
        return self._spark.table(staging_table)

    def publish(self, staged: Mapping[str, str]) -> None:
        marker_view = f"{self._namespace}.switching_{min(staged)}"
        values_sql = ", ".join(f"('{table}')" for table in staged)
        with _swap_lock:
            self._spark.sql(
                f"CREATE VIEW {marker_view} AS VALUES {values_sql} AS switching(name)"
            )
            self._switch(marker_view)

    def discard(self, staged: Mapping[str, str]) -> None:
        for staging_table in staged.values():
            self._spark.sql(f"DROP TABLE {staging_table}")

    def _staged_name(self, table: str) -> str:
        return f"{self._namespace}.staged_{table}"

    def _switch(self, marker_view: str) -> None:
        for (table,) in self._spark.table(marker_view).collect():
            target_table = f"{self._namespace}.{table}"
            staging_table = self._staged_name(table)
            if self._spark.catalog.tableExists(staging_table):
                self._spark.sql(f"DROP TABLE IF EXISTS {target_table}")
                self._spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
        self._spark.sql(f"DROP VIEW {marker_view}")
