"""Audit written tables against their expected row counts, contents and schemas."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, count, lit, size, sort_array

from tallyhouse.functions.hashing import row_hash
from tallyhouse.operators.checks import ChecksFailedError, Tables
from tallyhouse.operators.frames import create_local_df, union_all


def audit_row_counts(expected: Tables, written: Tables) -> DataFrame:
    """Return `expected_count`, `written_count` and `difference` (expected - written) per table."""
    return _compare_tables(expected, written, lambda _: lit(0)).drop("content_matches")


def audit_contents(expected: Tables, written: Tables) -> DataFrame:
    """Return row counts and `content_matches`, a checksum comparison of the expected columns.

    Scans both tables in full but shuffles only aggregates. Row order is ignored; duplicates count.
    """
    return _compare_tables(
        expected, written, lambda columns: F.sum(row_hash(columns).cast("decimal(20)"))
    )


def _compare_tables(
    expected: Tables, written: Tables, checksum_fn: Callable[[list[str]], Column]
) -> DataFrame:
    def summarize(table: str, side: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias(f"{side}_count"),
            checksum_fn(expected[table].columns).alias(f"{side}_sum"),
        )

    sides = {"expected": expected, "written": written}
    summaries = (
        summarize(t, side, tables[t])
        for t in expected
        for side, tables in sides.items()
    )
    expected_count = F.max("expected_count")
    written_count = F.max("written_count")
    return (
        union_all(summaries)
        .groupBy("table_name")
        .agg(
            expected_count.alias("expected_count"),
            written_count.alias("written_count"),
            (expected_count - written_count).alias("difference"),
            F.max("expected_sum")
            .eqNullSafe(F.max("written_sum"))
            .alias("content_matches"),
        )
    )


def require_equal_counts(report: DataFrame, gate: str) -> None:
    """Raise `ChecksFailedError` if an `audit_row_counts` report shows missing or extra rows."""
    if mismatches := {
        row.table_name: abs(row.difference)
        for row in report.collect()
        if row.difference
    }:
        raise ChecksFailedError(
            gate, {f"{table} row count": diff for table, diff in mismatches.items()}
        )


def audit_schemas(tables: Tables, expected: Mapping[str, Iterable[str]]) -> DataFrame:
    """Report missing and unexpected columns per table, ignoring data types and column order."""
    column_names = create_local_df(
        next(iter(tables.values())).sparkSession,
        [(table, df.columns, list(expected[table])) for table, df in tables.items()],
        "table_name string, actual array<string>, expected array<string>",
    )
    missing = sort_array(array_except("expected", "actual"))
    unexpected = sort_array(array_except("actual", "expected"))
    return column_names.select(
        "table_name",
        (size(missing) + size(unexpected) == 0).alias("schema_matches"),
        missing.alias("missing_columns"),
        unexpected.alias("unexpected_columns"),
        size("actual").alias("column_count"),
    )
