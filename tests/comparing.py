"""Compare Spark results with each other and with DuckDB."""

import contextlib
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "varchar[]": "array<string>",
    "timestamp": "timestamp_ntz",
}


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        parquet_glob = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_glob}')")
    return conn


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using floating-point values only as tiebreakers."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or only the given columns, as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert the rows are equal as multisets. Only floats are compared with a tolerance."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    relation = create_duckdb_connection(data_dir).sql(sql)
    duckdb_types = (str(data_type).lower() for data_type in relation.types)
    expected_dtypes = [
        (name, SPARK_TYPES.get(t, t)) for name, t in zip(relation.columns, duckdb_types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), relation.fetchall())


def start_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` for the `name` of each selected test that uses the requesting fixture.

    On small data, single-threaded query planning dominates runtime, so checks run concurrently.
    """
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final plan chosen by adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute `df` and return the row count of its largest shuffle, to three significant digits."""
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", executed_plan(df)
    )
    return max(map(float, row_counts), default=0)
