"""Row hashes, used where shuffling full rows would be too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of `columns`. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*columns, *(isnull(column) for column in columns))
