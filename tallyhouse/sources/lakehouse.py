"""The catalog tables that jobs publish, grouped into layers."""

import copy
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import map_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.external import ExternalTables, quote_sql_string
from tallyhouse.sources.managed import ManagedTables
from tallyhouse.sources.scratch import scratch_root


class Layer(StrEnum):
    """The layers that lakehouse tables are grouped into."""

    PROFILE = "profile"
    BRONZE = "bronze"
    SILVER = "silver"
    QUARANTINE = "quarantine"
    GOLD = "gold"
    BOOKS = "books"
    DASHBOARD = "dashboard"
    MONITORING = "monitoring"
    CURRENT = "current"
    MODEL = "model"
    STATE = "state"


class Lakehouse:
    """Tables named `<namespace>.<prefix>_<layer>_<table>`, stored under `location`.

    The namespace is created if it is missing, and `location` defaults to its directory. Tables
    written there by an earlier session are re-registered, so no persistent metastore is required.
    With `managed`, Spark managed tables are used instead, and every update is a full rewrite.

    A failed write leaves the published table unchanged. Each table supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        *,
        prefix: str = "finance",
        file_format: str = "parquet",
        managed: bool = False,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", namespace) or not re.fullmatch(
            r"[a-z0-9_]+", prefix
        ):
            raise ValueError(f"cannot name tables {namespace}.{prefix}_<layer>_<table>")
        self.spark = spark
        self.namespace = namespace
        self.prefix = prefix
        self.location = self._create_namespace(location)
        self._staged: dict[str, object] | None = None
        self._opened: dict[str, DataFrame] = {}
        if managed:
            self._store = ManagedTables(spark, namespace, prefix, file_format)
        else:
            self._store = ExternalTables(
                spark, namespace, self.location, prefix, file_format
            )

    @classmethod
    def scratch(cls, spark: SparkSession, managed: bool = False) -> Self:
        """Create an empty lakehouse in the shared scratch directory, for trial runs."""
        namespace = f"tallyhouse_{uuid.uuid4().hex}"
        return cls(
            spark, namespace, f"{scratch_root(spark)}/{namespace}", managed=managed
        )

    def name(self, layer: Layer, table: str) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespace}.{self._own_name(layer, table)}"

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, alongside the tables it writes."""
        return f"{self.location}/checkpoints/{self.prefix}_{job_name}"

    @contextmanager
    def together(self) -> Iterator[Self]:
        """Yield a transaction whose staged writes are published on exit, all or nothing.

        The transaction reads its own writes, so run audits and quality gates inside the block. An
        error there leaves every table unchanged. Each table can be written only once.
        """
        if self.is_staging:
            yield self
            return
        self._store.recover()
        txn = copy.copy(self)
        txn._staged, txn._opened = {}, {}
        try:
            yield txn
        except BaseException:
            self._store.discard(txn._staged)
            raise
        finally:
            staged, txn._staged = txn._staged, None
        if staged:
            self._store.publish(staged)

    @property
    def is_staging(self) -> bool:
        """Whether this instance is an open transaction created by `together`."""
        return self._staged is not None

    def tables(self, layer: Layer) -> list[str]:
        """List the published tables in `layer`."""
        layer_prefix = f"{self.prefix}_{layer}_"
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {self.namespace} LIKE '{layer_prefix}*'"
        ).collect()
        return sorted(
            row.tableName.removeprefix(layer_prefix)
            for row in table_rows
            if not row.isTemporary
        )

    def exists(self, layer: Layer, table: str) -> bool:
        is_staged = self._own_name(layer, table) in (self._staged or ())
        return is_staged or self.spark.catalog.tableExists(self.name(layer, table))

    def blocks(self, layer: Layer, table: str) -> KeyBlocks | None:
        """Return the key-range partitioning of a published table, if any."""
        return KeyBlocks.among(self.spark.table(self.name(layer, table)).columns)

    def read(self, layer: Layer, table: str) -> DataFrame:
        """Read a table without its key-range partition column."""
        if (name := self._own_name(layer, table)) in (self._staged or ()):
            if name not in self._opened:
                self._opened[name] = self._store.read(name, self._staged[name])
            return self._opened[name]
        df = self.spark.table(self.name(layer, table))
        partitioning = KeyBlocks.among(df.columns)
        return df.drop(partitioning.column) if partitioning else df

    def read_partitions(
        self, layer: Layer, table: str, partition_ids: Collection[int]
    ) -> DataFrame:
        """Read the given published partitions without listing files in any others."""
        name = self._own_name(layer, table)
        return self._store.read(name, self._store.published(name), partition_ids)

    def read_all(
        self, layer: Layer, tables: Iterable[str] | None = None
    ) -> dict[str, DataFrame]:
        """Read the given tables in a layer, or all of its tables by default."""
        names = self.tables(layer) if tables is None else tables
        return {table: self.read(layer, table) for table in names}

    def replace(
        self, layer: Layer, table: str, rows: DataFrame, blocks: KeyBlocks | None = None
    ) -> DataFrame:
        """Overwrite a table with `rows` and return the stored result."""
        with self._writing(layer, table) as (staged, name):
            staged[name] = self._store.stage(name, rows, blocks)
        return self.read(layer, table)

    def replace_all(
        self,
        layer: Layer,
        dfs: Mapping[str, DataFrame],
        blocks: Mapping[str, KeyBlocks] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite tables concurrently in one transaction and return the stored results."""
        partitioning_by_table = blocks or {}
        with self.together() as txn:
            map_concurrently(
                self.spark,
                dfs,
                lambda t: txn.replace(layer, t, dfs[t], partitioning_by_table.get(t)),
            )
        return self.read_all(layer, dfs)

    def clear(self, layer: Layer, table: str, blocks: KeyBlocks | None = None) -> None:
        """Truncate a table if it exists, keeping its partitioning unless `blocks` is given."""
        if self.exists(layer, table):
            empty_df = self.spark.createDataFrame(
                [], self.read(layer, table).schema
            ).limit(0)
            self.replace(layer, table, empty_df, blocks or self.blocks(layer, table))

    def write_partitions(
        self,
        layer: Layer,
        table: str,
        rows: DataFrame,
        partition_ids: Collection[int],
        append: bool,
    ) -> None:
        """Overwrite the given partitions with `rows`, or append to them if `append` is set.

        Appends write directly to the published partitions, so they cannot be staged in `together`.
        """
        if append and self.is_staging:
            raise ValueError("an append cannot be staged")
        with self._writing(layer, table) as (staged, name):
            staged[name] = self._store.stage_blocks(name, rows, partition_ids, append)

    def _own_name(self, layer: Layer, table: str) -> str:
        return f"{self.prefix}_{layer}_{table}"

    @contextmanager
    def _writing(
        self, layer: Layer, table: str
    ) -> Iterator[tuple[dict[str, object], str]]:
        with self.together() as txn:
            if (name := self._own_name(layer, table)) in txn._staged:
                raise ValueError(f"{name} is already staged")
            yield txn._staged, name

    def _create_namespace(self, location: str | None) -> str:
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
        if location is None:
            self.spark.sql(statement)
            return self.spark.catalog.getDatabase(self.namespace).locationUri
        location = files.qualify_path(self.spark, str(location))
        self.spark.sql(f"{statement} LOCATION {quote_sql_string(location)}")
        return location
