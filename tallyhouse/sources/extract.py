"""Read the ledger tables from a directory of files or from a catalog."""

from collections.abc import Callable, Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import map_concurrently
from tallyhouse.ledger import TABLES, Table
from tallyhouse.sources.files import glob_escape


def read_table(
    spark: SparkSession, directory: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the file or directory `<directory>/<name>.<file_format>` with its source schema."""
    return spark.read.format(file_format).load(f"{directory}/{name}.{file_format}")


def read_feed(
    spark: SparkSession,
    directory: str,
    feed: Table,
    file_format: str = "parquet",
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream `<directory>/<feed>.<file_format>` with the feed's declared schema.

    A backlog is processed in micro-batches of about `max_bytes_per_trigger`.
    """
    # A streaming source path must be a directory, but a glob can also match a single file.
    pattern = f"{glob_escape(str(directory))}/{{{feed.name}.{file_format}}}"
    reader = spark.readStream.format(file_format).schema(feed.schema)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).load(pattern)


class Source(Mapping[str, DataFrame]):
    """The eight ledger tables keyed by name, each loaded lazily with its source schema."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame], prefix: str
    ):
        self.spark = spark
        self._open_table = open_table
        self._prefix = prefix
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def folder(
        cls,
        spark: SparkSession,
        directory: str,
        prefix: str = "src_",
        file_format: str = "parquet",
    ) -> Self:
        """Create a source for tables stored as `<directory>/<prefix><table>.<file_format>`."""
        return cls(
            spark, lambda name: read_table(spark, directory, name, file_format), prefix
        )

    @classmethod
    def catalog(cls, spark: SparkSession, namespace: str, prefix: str = "") -> Self:
        """Create a source for catalog tables named `<namespace>.<prefix><table>`."""
        return cls(spark, spark.table, f"{namespace}.{prefix}")

    def origin(self, table: str) -> str:
        """Return the source name of `table`, as recorded in lineage."""
        return self._prefix + table

    def open(self, *tables: str) -> list[DataFrame]:
        """Load the given tables, listing their files and reading their schemas concurrently."""
        return list(map_concurrently(self.spark, tables, self.__getitem__).values())

    def open_all(self) -> dict[str, DataFrame]:
        """Load all tables concurrently and return them keyed by name."""
        return dict(zip(self, self.open(*self)))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise KeyError(table)
        if table not in self._opened:
            self._opened[table] = self._open_table(self.origin(table))
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
