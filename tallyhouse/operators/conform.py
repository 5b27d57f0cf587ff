"""Conform source data to a declared schema without dropping rows."""

import datetime
import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, get, lit, size, split, when

from tallyhouse.functions.text import parse_strictly, trim_to_null
from tallyhouse.operators.frames import alias_columns

LINEAGE_COLUMNS = ("_ingested_at", "_source_table")


def with_lineage(
    df: DataFrame, source_table: str, ingested_at: datetime.datetime | None = None
) -> DataFrame:
    """Add the source table and ingestion timestamp, which defaults to the start of the write."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, (timestamp, lit(source_table)))))


def select_required_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select `columns` in the given order, raising `ValueError` if any are missing."""
    columns = list(columns)
    if missing := [column for column in columns if column not in df.columns]:
        raise ValueError(f"the table lacks the columns {missing}")
    return df.select(columns)


def conform_types(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in `schema`, setting `altered` if a cast changed a number.

    The flag exposes bad data that rounding would hide, such as a discount of 0.104 becoming a
    valid 0.10. A number that does not fit its target type becomes null and is also flagged.
    """
    selected = select_required_columns(df, schema)
    cast_columns = {
        column: col(column).try_cast(dtype) for column, dtype in schema.items()
    }
    round_trip_checks = (
        cast_columns[column].try_cast(source_type).eqNullSafe(col(column))
        for column, source_type in selected.dtypes
        if source_type.startswith(("double", "float", "decimal", "bigint", "int"))
    )
    return selected.select(
        *alias_columns(cast_columns), (~_all(round_trip_checks)).alias("altered")
    )


def parse_delimited(
    lines: DataFrame, text_column: str, schema: Mapping[str, str], delimiter: str = "|"
) -> DataFrame:
    """Parse the unquoted, delimited lines in `text_column` into typed columns and add a `status`.

    The status is the first match among 'header', 'field_count', 'bad_value' and 'ok'. The typed
    columns are null unless it is 'ok'. Fields are trimmed, and empty fields are valid nulls.
    """
    split_lines = lines.withColumn(
        "_fields", split(text_column, re.escape(delimiter), -1)
    )
    raw_fields = {column: col(f"_text_{column}") for column in schema}
    parsed = split_lines.withColumns(
        {
            f"_text_{column}": trim_to_null(get("_fields", i))
            for i, column in enumerate(schema)
        }
    ).withColumns(
        {
            column: parse_strictly(raw_fields[column], dtype)
            for column, dtype in schema.items()
        }
    )
    first_column = next(iter(schema))
    status = (
        when(raw_fields[first_column] == first_column, "header")
        .when(~size("_fields").eqNullSafe(len(schema)), "field_count")
        .when(_all(raw_fields[c].isNull() | col(c).isNotNull() for c in schema), "ok")
        .otherwise("bad_value")
    )
    output_columns = {
        column: when(col("status") == "ok", col(column)) for column in schema
    }
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *alias_columns(output_columns)
    )


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
