"""Declarative data quality checks, evaluated together in a single query plan."""

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import starmap
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
)
from pyspark.sql.types import IntegerType

from tallyhouse.operators.frames import (
    sum_columns_by,
    deduplicate_with_counts,
    sum_by,
    union_all,
)

NUMBERS_PER_RUN = 8

type Tables = Mapping[str, DataFrame]


@dataclass(frozen=True, eq=False)
class RowRule:
    """A condition that every row must satisfy. A null result counts as a failure."""

    name: str
    table: str
    condition: Column
    details: str = ""

    @property
    def is_broken(self) -> Column:
        return ~self.condition.eqNullSafe(True)

    @classmethod
    def not_null(cls, table: str, column: str) -> Self:
        return cls(f"{column} non-null", table, col(column).isNotNull())

    @classmethod
    def one_of(cls, name: str, table: str, column: str, allowed: Iterable) -> Self:
        values = sorted(allowed)
        return cls(name, table, col(column).isin(values), f"allowed={values}")

    @classmethod
    def between(
        cls, name: str, table: str, column: str, low: Decimal, high: Decimal
    ) -> Self:
        return cls(name, table, col(column).between(low, high), f"[{low}, {high}]")

    @classmethod
    def positive(cls, name: str, table: str, column: str) -> Self:
        return cls(name, table, col(column) > 0)


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness check on `columns`. Nulls compare equal; each duplicated key is one failure."""

    name: str
    table: str
    columns: tuple[str, ...]

    @property
    def details(self) -> str:
        return f"keys={self.columns}"


@dataclass(frozen=True)
class ForeignKey:
    """A referential integrity check. Each row with a null key or no parent row is a failure."""

    name: str
    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    details: str = ""


@dataclass(frozen=True)
class QueryCheck:
    """A custom check whose `offenders` query returns one row per failure."""

    name: str
    table: str
    offenders: Callable[[Tables], DataFrame]
    details: str = ""


type Check = RowRule | UniqueKey | ForeignKey | QueryCheck


class ChecksFailedError(ValueError):
    """Raised when a quality gate fails. `failures` maps each failed check to its failure count."""

    def __init__(self, gate: str, failures: Mapping[str, int]):
        summary = "; ".join(
            f"{name} ({count})" for name, count in sorted(failures.items())
        )
        super().__init__(f"{gate} did not pass: {summary}")
        self.gate = gate
        self.failures = dict(failures)


def passes_all_rules(rules: Iterable[RowRule]) -> Column:
    """Return a non-null boolean column indicating whether a row passes every rule."""
    return reduce(
        operator.and_, (rule.condition for rule in rules), lit(True)
    ).eqNullSafe(True)


def find_invalid_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return rows that fail any rule, with the names of all failed rules in `failed_checks`."""
    failed_names = (when(rule.is_broken, rule.name) for rule in rules)
    return df.filter(~passes_all_rules(rules)).withColumn(
        "failed_checks", array_compact(array(*failed_names))
    )


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated values of `columns`, with their row count in `copies`.

    Partial aggregation cannot reduce unique keys before a shuffle. When a composite key ends in an
    integer, such as a line number, consecutive values are therefore bucketed into a single row.
    """
    if len(columns) < 2 or df.select(columns[-1]).schema[0].dataType != IntegerType():
        return deduplicate_with_counts(df, *columns).filter(col("copies") > 1)
    *key_prefix, sequence_column = columns
    offset = coalesce(pmod(sequence_column, lit(NUMBERS_PER_RUN)), lit(0))
    counts = array(*(count_if(col("_offset") == i) for i in range(NUMBERS_PER_RUN)))
    return (
        df.select(
            *key_prefix,
            (col(sequence_column) - offset).alias("_first"),
            offset.alias("_offset"),
        )
        .groupBy(*key_prefix, "_first")
        .agg(counts.alias("_counts"))
        .filter(array_max("_counts") > 1)
        .select(*key_prefix, "_first", posexplode("_counts").alias("_offset", "copies"))
        .filter(col("copies") > 1)
        .select(
            *key_prefix,
            (col("_first") + col("_offset")).alias(sequence_column),
            "copies",
        )
    )


def find_orphan_keys(tables: Tables, key: ForeignKey) -> DataFrame:
    """Return foreign key values missing from the parent table, each with its `orphan_count`."""
    return _find_orphan_keys(tables, {0: key}).drop("check")


def _find_orphan_keys(tables: Tables, keys: Mapping[int, ForeignKey]) -> DataFrame:
    """Find orphans for several foreign keys of one table, shuffling its rows only once.

    The `check` column holds each key's index. Child and parent rows are matched by aggregation
    rather than a join, so hot or duplicate keys on either side are reduced before the shuffle.
    The widest key must contain the columns of all the others. It is matched first, so its matched
    values are not shuffled again.
    """
    (table,) = {key.table for key in keys.values()}
    columns = list(
        dict.fromkeys(column for key in keys.values() for column in key.columns)
    )
    widest_index = max(keys, key=lambda index: len(keys[index].columns))
    subkeys = {index: key for index, key in keys.items() if index != widest_index}
    child_rows = tables[table].select(
        *columns, lit(widest_index).alias("check"), lit(1).alias("copies")
    )

    def null_unless_in_key(column: str) -> Column:
        indices = [index for index, key in keys.items() if column in key.columns]
        return when(col("check").isin(indices), col(column))

    def select_parent_keys(index: int, key: ForeignKey) -> DataFrame:
        parent_keys = (
            tables[key.parent].select(*key.parent_columns).toDF(*key.columns).dropna()
        )
        return parent_keys.withColumns({"check": lit(index), "_is_parent": lit(True)})

    def match_keys(*dfs: DataFrame) -> DataFrame:
        grouped = union_all(dfs).groupBy("check", *columns)
        return grouped.agg(
            F.sum("copies").alias("copies"), bool_or("_is_parent").alias("_found")
        )

    match_results = match_keys(
        child_rows, select_parent_keys(widest_index, keys[widest_index])
    )
    if subkeys:
        child_keys = (
            match_results.filter(isnotnull("copies"))
            .withColumn("check", explode(lit(list(keys))))
            .filter((col("check") != widest_index) | isnull("_found"))
            .withColumns({column: null_unless_in_key(column) for column in columns})
        )
        match_results = match_keys(
            child_keys, *starmap(select_parent_keys, subkeys.items())
        )
    return (
        match_results.filter(isnull("_found"))
        .drop("_found")
        .withColumnRenamed("copies", "orphan_count")
    )


def run_checks(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: `check_name`, `table_name`, `failed_rows`, `passed` and `details`.

    The report is evaluated lazily, and all row rules for a table share one scan. A check on a
    table missing from `tables` raises an error rather than passing.
    """
    if len({check.name for check in checks}) != len(checks) or not checks:
        raise ValueError("give at least one check, and each a name of its own")
    failure_dfs = list(_build_failure_frames(tables, checks))
    # Add a zero-weight row per check so that checks without failures still appear in the report.
    zero_counts = (
        failure_dfs[0]
        .sparkSession.range(len(checks), numPartitions=1)
        .select(
            col("id").cast("int").alias("check"), lit(0).cast("bigint").alias("weight")
        )
    )
    counts = sum_by(
        union_all([*failure_dfs, zero_counts]), "check", failed_rows=col("weight")
    )

    def get_check_attribute(attribute: str) -> Column:
        return lit([getattr(check, attribute) for check in checks])[col("check")]

    sorted_counts = counts.coalesce(1).sortWithinPartitions("check")
    return sorted_counts.select(
        get_check_attribute("name").alias("check_name"),
        get_check_attribute("table").alias("table_name"),
        "failed_rows",
        (col("failed_rows") == 0).alias("passed"),
        get_check_attribute("details").alias("details"),
    )


def _build_failure_frames(
    tables: Tables, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames whose `weight` sums to the failure count for each `check` index."""
    unit_weight = lit(1).cast("bigint")

    def to_failures(
        df: DataFrame, check: Column | str, weight: Column | str = unit_weight
    ) -> DataFrame:
        return df.select(check, weight).toDF("check", "weight")

    def pre_aggregate(failures: DataFrame) -> DataFrame:
        # Union branches share the tasks that AQE allocates to a stage, leaving each task with
        # millions of keys. Aggregating before the union gives each check its own stage.
        return sum_columns_by(failures, "check")

    rules_by_table: dict[str, dict[int, RowRule]] = defaultdict(dict)
    keys_by_widest: dict[ForeignKey, dict[int, ForeignKey]] = defaultdict(dict)
    for index, check in enumerate(checks):
        match check:
            case RowRule():
                rules_by_table[check.table][index] = check
            case ForeignKey():
                keys_by_widest[_find_widest_covering_key(check, checks)][index] = check
            case UniqueKey():
                duplicates = find_duplicate_keys(tables[check.table], check.columns)
                yield pre_aggregate(to_failures(duplicates, lit(index)))
            case QueryCheck():
                yield pre_aggregate(to_failures(check.offenders(tables), lit(index)))
            case _:
                raise TypeError(f"{check!r} is not a check")
    for table, rules in rules_by_table.items():
        failed_indices = (when(rule.is_broken, index) for index, rule in rules.items())
        invalid_rows = tables[table].filter(~passes_all_rules(rules.values()))
        yield to_failures(invalid_rows, explode(array(*failed_indices))).dropna(
            subset="check"
        )
    for keys in keys_by_widest.values():
        yield pre_aggregate(
            to_failures(_find_orphan_keys(tables, keys), "check", "orphan_count")
        )


def _find_widest_covering_key(key: ForeignKey, checks: Sequence[Check]) -> ForeignKey:
    """Return the widest foreign key on the same table that contains all columns of `key`."""
    table_keys = (
        c for c in checks if isinstance(c, ForeignKey) and c.table == key.table
    )
    covering_keys = (
        other for other in table_keys if set(key.columns) <= set(other.columns)
    )
    return max(covering_keys, key=lambda other: len(other.columns))


def get_failure_counts(report: DataFrame) -> dict[str, int]:
    """Return the failure count of each failed check in a `run_checks` report."""
    return {
        row.check_name: row.failed_rows for row in report.collect() if not row.passed
    }


def require_checks_passed(report: DataFrame, gate: str) -> None:
    """Raise a single `ChecksFailedError` listing the report's failed checks, if any."""
    if failures := get_failure_counts(report):
        raise ChecksFailedError(gate, failures)
