"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import (
    analysis,
    changes,
    estimates,
    layers,
    marts,
    profiling,
    questions,
    reconciliation,
    refreshes,
    streams,
    validation,
)

MODULES = (
    profiling,
    validation,
    layers,
    marts,
    questions,
    analysis,
    reconciliation,
    changes,
    refreshes,
    streams,
    estimates,
)


class Query(NamedTuple):
    """A query function and its optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every public `(spark, data_dir)` query in this package, keyed by name."""
    return {
        name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    }
