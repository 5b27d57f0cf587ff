"""Shared fixtures, including one local Spark session that writes to pytest's temp directory."""

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import Lakehouse
from tallyhouse.finance import triage
from tallyhouse.session import build_session
from tests import ledgers

# Tests are dominated by query planning, so they run fastest with only the C1 JIT compiler.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directory of each complete ledger dataset, keyed by name."""
    datasets = {
        "tidy": ledgers.make_clean_ledger(),
        "unruly": ledgers.make_dirty_ledger(seed=1),
        "empty": {},
    }
    paths = {
        name: ledgers.write(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }
    return {"sample": str(sample_data / "sf0.01"), **paths}


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "lake"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE coalescing so small data spans all shuffle partitions, as large data would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stored_by_triage(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the row count of each intermediate result that `triage` materializes."""
    row_counts = []
    original_materialize = triage.materialize

    def materialize_and_count(df: DataFrame) -> DataFrame:
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(triage, "materialize", materialize_and_count)
    return row_counts
