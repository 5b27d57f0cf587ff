"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import map_concurrently
from tallyhouse.sources.files import OwnedFolder

_scope_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "written", default=None
)
_folder_by_df: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()


@cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory. A checkpoint directory is required except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/tallyhouse"
    if spark.sparkContext.master.startswith("local"):
        return _local_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Return a new scratch subdirectory. An enclosing `scratch_scope` deletes it on exit."""
    folder = OwnedFolder(spark, scratch_root(spark))
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to the scratch directory once and return a DataFrame that reads it back.

    Unlike a cache, the result survives executor loss, and the planner sees its actual size when
    deciding whether a join side is small enough to broadcast. Setting `partition_by` enables
    partition pruning on that column.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(folder.path, partitionBy=partition_by)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must no longer be in use."""
    for df in dfs:
        _folder_by_df.pop(df).remove()


def checkpoint_iteration(previous_df: DataFrame, following: DataFrame) -> DataFrame:
    """Materialize the next loop state, `following`, then release its input, `previous_df`."""
    materialized_df = materialize(following)
    release(previous_df)
    return materialized_df


def materialize_with_cleanup(
    compute: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize `compute(*args)` and delete the intermediate results it wrote."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, compute(*args))


def materialize_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return map_concurrently(spark, dfs, lambda name: materialize(dfs[name]))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything `materialize` wrote inside the block or decorated function.

    DataFrames that read those results must not be used afterwards.
    """
    tracked_folders: list[OwnedFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()
