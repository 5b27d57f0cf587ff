"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

COPIES_PER_TASK = 100_000
NARROW_ROWS_PER_TASK = 200_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no frames to combine")
    if len(dfs) == 1:
        return dfs[0]
    # Spark reanalyzes the plan on each union, so chaining them would take quadratic time.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def estimate_partition_count(narrow_df: DataFrame) -> int:
    """Estimate the partition count for a materialized table with a few numeric columns.

    Session defaults tuned for the full input would split such a table into many small files.
    """
    return 1 + narrow_df.count() // NARROW_ROWS_PER_TASK


def sum_by(df: DataFrame, *keys: str, **values: Column) -> DataFrame:
    """Group by `keys` and sum each expression in `values`, aliased to its keyword.

    The expressions are projected first because a decimal sum evaluates its argument more than once.
    """
    sums = (F.sum(name).alias(name) for name in values)
    return df.select(*keys, *alias_columns(values)).groupBy(*keys).agg(*sums)


def sum_columns_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all remaining columns."""
    return sum_by(
        df, *keys, **{name: col(name) for name in df.columns if name not in keys}
    )


def deduplicate_with_counts(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per distinct value of `columns`, with its row count in `copies`.

    Joining the result and weighting by `copies` accounts for duplicates without join fan-out.
    """
    return df.groupBy(*columns).agg(count("*").alias("copies"))


def filter_unique_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is non-null and occurs exactly once."""
    value_aggs = (
        any_value(column).alias(column) for column in df.columns if column != key
    )
    grouped_df = (
        df.where(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("copies"), *value_aggs)
    )
    return grouped_df.where(col("copies") == 1).select(df.columns)


def expand_duplicates(df: DataFrame) -> DataFrame:
    """Invert `deduplicate_with_counts`, distributing heavily duplicated rows across tasks."""
    copies = col("copies")
    chunk_starts = sequence(lit(1).cast("bigint"), copies, lit(COPIES_PER_TASK))
    chunks_df = df.where(copies > 0).withColumn("_first", explode(chunk_starts))
    copy_indices = sequence(
        "_first", least(col("_first") + COPIES_PER_TASK - 1, copies)
    )
    # An explicit count stops Spark from coalescing the partitions, which are tiny until exploded.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = chunks_df.repartition(num_partitions, *chunks_df.columns)
    return repartitioned_df.withColumn("_first", explode(copy_indices)).drop(
        "_first", "copies"
    )
