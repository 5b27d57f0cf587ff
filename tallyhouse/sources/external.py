"""Double-buffered external tables: stage new data, then publish it with a pointer swap.

Each table has two directories, `copy_0` and `copy_1`, and a full load overwrites the inactive one.
Each key block likewise has two copies, called sides, so an update writes only the affected blocks,
once. A small pointer file records which are active. Published data is untouched before the swap,
and the previous version stays readable until the next write.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.concurrency import map_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.blocks import KeyBlocks

SIDE = "block_side"
VERSION_PROPERTY = "tallyhouse.version"


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class VersionPointer:
    """The location of one table version. `sides` maps each non-empty block to its active side."""

    version: int
    copy: int
    schema: StructType
    blocks: KeyBlocks | None = None
    sides: Mapping[int, int] = field(default_factory=dict)


class ExternalTables:
    """Manage the tables in `namespace` whose directories under `location` start with `prefix`."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        prefix: str,
        file_format: str,
    ):
        self._spark = spark
        self._namespace = namespace
        self._location = location
        self._format = file_format
        map_concurrently(
            spark, files.list_names(spark, location, f"{prefix}_*"), self.published
        )

    def recover(self) -> None:
        """No-op: each table is recovered lazily on its next access."""

    def published(self, table: str) -> VersionPointer | None:
        """Return the table's current pointer, updating the catalog entry if it is stale."""
        pointers = filter(None, (self._read_pointer(table, slot) for slot in (0, 1)))
        pointer = max(pointers, key=lambda p: p.version, default=None)
        if pointer and self._registered_version(table) != str(pointer.version):
            self._register(table, None, pointer)
        return pointer

    def stage(
        self, table: str, df: DataFrame, blocks: KeyBlocks | None
    ) -> VersionPointer:
        """Write `df` to the inactive copy as a full replacement for the table."""
        current = self.published(table)
        version, copy = (current.version + 1, 1 - current.copy) if current else (0, 0)
        staged = VersionPointer(version, copy, df.schema.toNullable(), blocks)
        path = self._folder(table, staged)
        if not blocks:
            df.write.save(
                path, self._format, "overwrite", partitionOverwriteMode="static"
            )
            return staged
        self._write_blocks(df, path, blocks, (), "overwrite", "static")
        partition_dirs = files.list_names(
            self._spark, f"{path}/{SIDE}=0", f"{blocks.column}=*"
        )
        return replace(
            staged, sides={int(name.rpartition("=")[2]): 0 for name in partition_dirs}
        )

    def stage_blocks(
        self, table: str, df: DataFrame, block_ids: Collection[int], append: bool
    ) -> VersionPointer:
        """Stage `df` as a replacement for `block_ids`, or append it in place if `append` is set."""
        current = self.published(table)
        df = df.select(
            [col(column.name).cast(column.dataType) for column in current.schema]
        )
        sides = {
            n: current.sides[n] ^ (not append) if n in current.sides else 0
            for n in block_ids
        }
        target = replace(current, version=current.version + 1, sides=sides)

        def list_block_files() -> dict[int, set[str]]:
            return {
                n: files.list_names(self._spark, self._folder(table, target, n))
                for n in block_ids
            }

        files_before = list_block_files()
        for block_id in block_ids if append else ():
            if files_before[block_id] and block_id not in current.sides:
                # Clear stale files left by a previously emptied block or a failed write.
                df.limit(0).write.save(
                    self._folder(table, target, block_id), self._format, "overwrite"
                )
        side_one_block_ids = [block_id for block_id, side in sides.items() if side]
        path = self._folder(table, current)
        mode = "append" if append else "overwrite"
        self._write_blocks(
            df, path, current.blocks, side_one_block_ids, mode, "dynamic"
        )
        written_sides = {
            n: sides[n]
            for n, names in list_block_files().items()
            if names - files_before[n]
        }
        retained_sides = {
            n: side for n, side in current.sides.items() if append or n not in sides
        }
        return replace(target, sides=retained_sides | written_sides)

    def read(
        self,
        table: str,
        pointer: VersionPointer,
        block_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table version at `pointer`, optionally pruned to `block_ids`."""
        selected_ids = (
            pointer.sides.keys()
            if block_ids is None
            else pointer.sides.keys() & block_ids
        )
        paths = [
            self._folder(table, pointer, n)
            for n in (selected_ids if pointer.blocks else [None])
        ]
        reader = self._spark.read.schema(pointer.schema)
        return reader.load([files.glob_escape(path) for path in paths], self._format)

    def publish(self, staged: Mapping[str, VersionPointer]) -> None:
        """Publish atomically: pointers with a load ID apply only once its commit marker exists."""
        load_id = uuid.uuid4().hex if len(staged) > 1 else None

        def swap_pointer(table: str) -> VersionPointer | None:
            previous = self.published(table)
            self._write_pointer(table, staged[table], load_id)
            return previous

        previous_pointers = map_concurrently(self._spark, staged, swap_pointer)
        if load_id:
            files.write_text(self._spark, f"{self._location}/loads/{load_id}", "")
        map_concurrently(
            self._spark,
            staged,
            lambda table: self._register(
                table, previous_pointers[table], staged[table]
            ),
        )

    def discard(self, staged: Mapping[str, VersionPointer]) -> None:
        """No-op: unpublished files are unreferenced, and the next write overwrites them."""

    def _folder(
        self, table: str, pointer: VersionPointer, block_id: int | None = None
    ) -> str:
        path = f"{self._location}/{table}/copy_{pointer.copy}"
        if block_id is None:
            return path
        return f"{path}/{SIDE}={pointer.sides[block_id]}/{pointer.blocks.column}={block_id}"

    def _write_blocks(
        self,
        df: DataFrame,
        path: str,
        blocks: KeyBlocks,
        side_one_block_ids: Collection[int],
        mode: str,
        overwrite_mode: str,
    ) -> None:
        with_side = df.withColumn(
            SIDE, blocks.number().isin(-1, *side_one_block_ids).cast("int")
        )
        writer = blocks.arrange(with_side, SIDE).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.save(path, self._format, mode, [SIDE, blocks.column])

    def _write_pointer(
        self, table: str, pointer: VersionPointer, load_id: str | None
    ) -> None:
        metadata = {
            **vars(pointer),
            "schema": pointer.schema.jsonValue(),
            "blocks": pointer.blocks and vars(pointer.blocks),
            "load": load_id,
        }
        path = f"{self._location}/{table}/pointer_{pointer.version % 2}.json"
        files.write_text(self._spark, path, json.dumps(metadata))

    def _read_pointer(self, table: str, slot: int) -> VersionPointer | None:
        """Read a pointer file, returning None if it is missing, truncated or uncommitted."""
        text = files.read_text(
            self._spark, f"{self._location}/{table}/pointer_{slot}.json"
        )
        with suppress(json.JSONDecodeError):
            metadata = json.loads(text or "")
            load_id = metadata["load"]
            blocks = metadata["blocks"]
            if not load_id or files.list_names(
                self._spark, f"{self._location}/loads", load_id
            ):
                return VersionPointer(
                    metadata["version"],
                    metadata["copy"],
                    StructType.fromJson(metadata["schema"]),
                    blocks and KeyBlocks(**blocks),
                    {
                        int(block_id): side
                        for block_id, side in metadata["sides"].items()
                    },
                )
        return None

    def _registered_version(self, table: str) -> str | None:
        name = f"{self._namespace}.{table}"
        if not self._spark.catalog.tableExists(name):
            return None
        return dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            VERSION_PROPERTY
        )

    def _partitions(self, table: str, pointer: VersionPointer) -> dict[str, str]:
        """Map each block's SQL partition spec to its quoted location."""
        return {
            f"PARTITION ({pointer.blocks.column} = {n})": quote_sql_string(
                self._folder(table, pointer, n)
            )
            for n in pointer.sides
        }

    def _register(
        self, table: str, previous: VersionPointer | None, target: VersionPointer
    ) -> None:
        """Update the catalog from `previous` (if known) to `target`, setting the version last."""
        name = f"{self._namespace}.{table}"
        sql = self._spark.sql
        blocks = target.blocks
        location = quote_sql_string(self._folder(table, target))
        version_clause = f"TBLPROPERTIES ('{VERSION_PROPERTY}' = '{target.version}')"
        if not previous or (previous.schema, previous.blocks) != (
            target.schema,
            blocks,
        ):
            if self._spark.catalog.tableExists(name):
                sql(f"DROP TABLE {name}")
            create_sql = (
                f"CREATE TABLE {name} ({target.schema.toDDL()}) USING {self._format}"
            )
            if not blocks:
                sql(f"{create_sql} LOCATION {location} {version_clause}")
                return
            sql(
                f"{create_sql} PARTITIONED BY ({blocks.column} INT) LOCATION {location}"
            )
            previous = replace(target, sides={})
        elif previous.copy != target.copy:
            sql(f"ALTER TABLE {name} SET LOCATION {location}")

        old = self._partitions(table, previous)
        new = self._partitions(table, target)
        for partition in old.keys() & new.keys():
            if old[partition] != new[partition]:
                sql(f"ALTER TABLE {name} {partition} SET LOCATION {new[partition]}")
        if added := [
            f"{spec} LOCATION {new[spec]}" for spec in new.keys() - old.keys()
        ]:
            sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        if removed := old.keys() - new.keys():
            sql(f"ALTER TABLE {name} DROP {', '.join(removed)}")
        sql(f"ALTER TABLE {name} SET {version_clause}")
        self._spark.catalog.refreshTable(name)
