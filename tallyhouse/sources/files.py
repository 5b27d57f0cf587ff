"""File helpers that work on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including the scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> set[str]:
    """Return the names directly under `folder` matching glob `pattern`; empty if it is missing."""
    file_system, glob_path = _resolve_hadoop_path(
        spark, f"{glob_escape(folder)}/{pattern}"
    )
    return {
        status.getPath().getName() for status in file_system.globStatus(glob_path) or ()
    }


class OwnedFolder:
    """A new, uniquely named directory. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = f"{parent}/{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)
