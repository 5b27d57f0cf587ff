"""Update a stored table by key, touching only the affected key-range partitions."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import rows_among, rows_outside
from tallyhouse.sources.blocks import KeyBlocks
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize

# Appends add files. Once partitions average this many, the next append compacts them.
MAX_FILES_PER_BLOCK = 32


class KeyedTable:
    """A lakehouse table that supports updates by `key`, which need not be unique.

    An unpartitioned table is rewritten in full, which is fine for small tables. Both that rewrite
    and the initial write of a new table partition it by `new_blocks`, if given.
    """

    def __init__(
        self,
        lake: Lakehouse,
        layer: Layer,
        table: str,
        key: Sequence[str],
        new_blocks: KeyBlocks | None = None,
    ):
        self._lake = lake
        self._address = (layer, table)
        self._key = list(key)
        self._new_blocks = new_blocks

    @classmethod
    def sized_for(
        cls,
        keys_df: DataFrame,
        lake: Lakehouse,
        layer: Layer,
        table: str,
        key: Sequence[str],
    ) -> Self:
        """Open a table. A new one is partitioned on its first key column, sized from `keys_df`."""
        new_blocks = (
            None
            if lake.exists(layer, table)
            else KeyBlocks.to_grow_from(keys_df, key[0])
        )
        return cls(lake, layer, table, key, new_blocks)

    @property
    def blocks(self) -> KeyBlocks | None:
        """The table's current partitioning, or the one it will get on its next write."""
        return self._stored_blocks() or self._new_blocks

    def exists(self) -> bool:
        return self._lake.exists(*self._address)

    def require(self) -> Self:
        """Raise if the table is missing, to avoid creating a partial one from the updated keys."""
        if not self.exists():
            name = self._lake.name(*self._address)
            raise LookupError(f"{name} must be stored before it is updated")
        return self

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._lake.read(*self._address)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that cover the keys in `keys_df`."""
        return self._around(keys_df)[0]

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching the distinct keys in `keys_df`, using partition pruning."""
        return rows_among(
            self.near(keys_df), keys_df.select(self._key), self._key, nulls_match=True
        )

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. This is not idempotent, and an interruption may leave a partial write."""
        if not self.exists():
            self._write(rows, None)
            return
        existing_df, partition_ids = self._around(rows)
        below_file_limit = partition_ids and len(
            existing_df.inputFiles()
        ) < MAX_FILES_PER_BLOCK * len(partition_ids)
        if below_file_limit and not self._lake.is_staging:
            self._lake.write_partitions(*self._address, rows, partition_ids, True)
        else:
            self._write(existing_df.unionByName(rows), partition_ids)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet. `rows` must have distinct keys."""
        if self.exists():
            existing_keys_df = self.near(rows).select(self._key)
            rows = materialize(
                lookup_join(rows, existing_keys_df, self._key, "anti", nulls_match=True)
            )
        self.append(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing any rows with the same key. `rows` must have distinct keys."""
        self.replace_keys(rows, rows)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete all rows matching the distinct keys in `keys_df` and insert `rows`.

        Each affected partition is written once, and all are committed atomically. An interrupted
        write leaves the table unchanged.
        """
        if not self.exists():
            self._write(rows, None)
            return
        existing_df, partition_ids = self._around(keys_df)
        unchanged_df = rows_outside(
            existing_df, keys_df.select(self._key), self._key, nulls_match=True
        )
        self._write(unchanged_df.unionByName(rows), partition_ids)

    def _stored_blocks(self) -> KeyBlocks | None:
        return self._lake.blocks(*self._address) if self.exists() else None

    def _around(self, keys_df: DataFrame) -> tuple[DataFrame, set[int] | None]:
        if not (partitioning := self._stored_blocks()):
            return self.read(), None
        partition_ids = partitioning.holding(keys_df)
        return self._lake.read_partitions(*self._address, partition_ids), partition_ids

    def _write(self, content: DataFrame, partition_ids: set[int] | None) -> None:
        if partition_ids is None:
            self._lake.replace(*self._address, content, self._new_blocks)
        elif partition_ids:
            self._lake.write_partitions(*self._address, content, partition_ids, False)
