"""Validate the raw ledger tables and split them into accepted and rejected rows.

Each row gets the first applicable outcome. Each stage sees only rows that passed the earlier ones:

    copy           exact duplicates, except for one row per group
    rule           a required column is null or a value is invalid
    duplicate_key  distinct rows share a primary key
    orphan         a parent row is missing or was rejected
    mismatch       an order whose total does not match its accepted line items, and those items
    accepted       all remaining rows

Duplicate keys, orphans and mismatched totals are detected from key and amount columns only. Full
rows are shuffled and validated only if they may be affected. All other rows skip the shuffle, as
do rows already known to belong to a mismatched order.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.concurrency import map_concurrently, run_concurrently
from tallyhouse.finance.reconciliation import reconcile_orders
from tallyhouse.ledger import TABLES
from tallyhouse.operators.checks import (
    ForeignKey,
    Tables,
    passes_all_rules,
    find_orphan_keys,
    find_duplicate_keys,
)
from tallyhouse.operators.conform import select_required_columns
from tallyhouse.operators.frames import (
    deduplicate_with_counts,
    expand_duplicates,
    union_all,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.screening import SUSPECT, flag_candidates, split_candidates
from tallyhouse.rules import DEFAULT_SETTINGS, FOREIGN_KEYS, RuleSettings, row_rules
from tallyhouse.sources.scratch import materialize

ACCEPTED = "accepted"
ORDER_KEYS = {"orders": "o_orderkey", "lineitem": "l_orderkey"}
# An accepted `partsupp` row implies an accepted part and supplier, so these keys need no join.
IMPLIED_KEYS = ("lineitem -> part", "lineitem -> supplier")


@dataclass(frozen=True)
class TriageResult:
    """A table's `accepted` rows, unchanged, and its `rejected` rows with their `outcome`."""

    accepted: DataFrame
    rejected: DataFrame

    def with_outcomes(self) -> DataFrame:
        """Return all accepted and rejected rows with their `outcome`."""
        return self.accepted.withColumn("outcome", lit(ACCEPTED)).unionByName(
            self.rejected
        )


@dataclass(frozen=True)
class _ValidatedRows:
    """Intermediate validation state for one table.

    `clear` holds the rows that no check flagged. `variants` holds the remaining rows, deduplicated,
    each with its row count (`copies`) and `outcome`.
    """

    clear: DataFrame
    variants: DataFrame

    def kept(self) -> DataFrame:
        accepted = self.variants.filter(col("outcome") == ACCEPTED)
        return self.clear.union(accepted.select(self.clear.columns))

    def sorted(self) -> TriageResult:
        rejected = self.variants.filter(col("outcome") != ACCEPTED).drop("copies")
        duplicates = self.variants.withColumns(
            {"outcome": lit("copy"), "copies": col("copies") - 1}
        )
        return TriageResult(
            self.kept(), union_all([rejected, expand_duplicates(duplicates)])
        )


def triage_tables(
    tables: Mapping[str, DataFrame],
    settings: RuleSettings = DEFAULT_SETTINGS,
    settled: Collection[str] = (),
) -> dict[str, TriageResult]:
    """Validate the eight tables, skipping those in `settled`, which already hold accepted rows.

    Every row ends up in exactly one of `accepted` and `rejected`.
    """
    inputs = {
        name: select_required_columns(tables[name], table.columns)
        for name, table in TABLES.items()
        if name not in settled
    }
    spark = inputs["lineitem"].sparkSession
    rules = row_rules(settings)
    rule_predicates = {
        name: passes_all_rules(rule for rule in rules if rule.table == name)
        for name in inputs
    }
    foreign_keys = {
        name: [
            fk
            for fk in FOREIGN_KEYS
            if fk.table == name and fk.name not in IMPLIED_KEYS
        ]
        for name in inputs
    }
    accepted = {name: tables[name] for name in settled}
    validated: dict[str, _ValidatedRows] = {}

    def validate_table(name: str) -> _ValidatedRows:
        return _validate_rows(
            name, inputs[name], rule_predicates[name], foreign_keys[name], accepted
        )

    sorter = TopologicalSorter(
        {name: {fk.parent for fk in foreign_keys[name]} for name in inputs}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        level_results = map_concurrently(spark, inputs.keys() & ready, validate_table)
        validated |= level_results
        accepted |= {name: table.kept() for name, table in level_results.items()}
        sorter.done(*ready)

    mismatched_keys, false_positives = _find_mismatched_order_keys(
        accepted["orders"], accepted["lineitem"], settings
    )

    def validate_totals(name: str) -> _ValidatedRows:
        key = ORDER_KEYS[name]
        return _reject_mismatched_orders(
            validated[name], mismatched_keys.toDF(key), false_positives.toDF(key)
        )

    validated |= map_concurrently(spark, ORDER_KEYS, validate_totals)
    return map_concurrently(spark, inputs, lambda name: validated[name].sorted())


def _validate_rows(
    name: str,
    rows: DataFrame,
    is_valid: Column,
    parents: Sequence[ForeignKey],
    accepted: Tables,
) -> _ValidatedRows:
    """Check a table's row rules, its primary key, and its foreign keys against `accepted` rows."""
    primary_key = TABLES[name].key
    valid_rows = rows.filter(is_valid)
    key_queries = [
        find_duplicate_keys(valid_rows, primary_key).select(*primary_key)
    ] + [
        find_orphan_keys({**accepted, name: valid_rows}, fk).select(*fk.columns)
        for fk in parents
    ]
    duplicate_keys, *orphan_key_dfs = run_concurrently(
        rows.sparkSession, *(partial(materialize, query) for query in key_queries)
    )
    flagged = rows.withColumn(SUSPECT, ~is_valid)
    for keys in (duplicate_keys, *orphan_key_dfs):
        flagged = flag_candidates(flagged, keys, keys.columns)
    candidates, unflagged = split_candidates(flagged)

    deduplicated = materialize(deduplicate_with_counts(candidates, *rows.columns))
    invalid_rows = deduplicated.filter(~is_valid).withColumn("outcome", lit("rule"))
    variants = deduplicated.filter(is_valid).withColumn("outcome", lit(ACCEPTED))
    conflicting_keys = find_duplicate_keys(variants, primary_key).select(*primary_key)
    variants = _reject_by_keys(variants, conflicting_keys, "duplicate_key")
    for keys in orphan_key_dfs:
        variants = _reject_by_keys(variants, keys, "orphan")
    return _ValidatedRows(unflagged, materialize(variants).unionByName(invalid_rows))


def _find_mismatched_order_keys(
    orders: DataFrame, lineitem: DataFrame, settings: RuleSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the mismatched order keys and the false positives of a filter built from them."""
    # Cast keys to a common type so the filter has the same false positives for orders and lines.
    (common_field,) = (
        orders.select("o_orderkey").union(lineitem.select("l_orderkey")).schema
    )
    key = col("o_orderkey").cast(common_field.dataType).alias("o_orderkey")
    reconciled = reconcile_orders(orders, lineitem, settings.tolerance)
    mismatched_keys = materialize(reconciled.filter("is_mismatched").select(key))
    candidates, _ = split_candidates(
        flag_candidates(orders.select(key), mismatched_keys, mismatched_keys.columns)
    )
    return mismatched_keys, materialize(
        lookup_join(candidates, mismatched_keys, mismatched_keys.columns, "anti")
    )


def _reject_mismatched_orders(
    table: _ValidatedRows, mismatched_keys: DataFrame, false_positives: DataFrame
) -> _ValidatedRows:
    """Reject rows whose order key is in `mismatched_keys`.

    Each candidate's key is either mismatched or in `false_positives`. Only candidates that may be
    false positives need the exact join.
    """
    candidates, unflagged = split_candidates(
        flag_candidates(table.clear, mismatched_keys, mismatched_keys.columns)
    )
    ambiguous, confirmed = split_candidates(
        flag_candidates(candidates, false_positives, false_positives.columns)
    )
    ambiguous = ambiguous.withColumns({"copies": lit(1), "outcome": lit(ACCEPTED)})
    confirmed = confirmed.withColumns({"copies": lit(1), "outcome": lit("mismatch")})
    is_accepted = col("outcome") == ACCEPTED
    rechecked = _reject_by_keys(
        table.variants.filter(is_accepted).unionByName(ambiguous),
        mismatched_keys,
        "mismatch",
    )
    rejected = table.variants.filter(~is_accepted)
    return _ValidatedRows(
        unflagged, union_all([materialize(rechecked), rejected, confirmed])
    )


def _reject_by_keys(variants: DataFrame, keys: DataFrame, outcome: str) -> DataFrame:
    """Set `outcome` on rows that are still accepted and match one of the `keys`."""
    flagged_keys = keys.withColumn("_listed", lit(True))
    joined = lookup_join(variants, flagged_keys, keys.columns, "left")
    should_reject = col("_listed") & (col("outcome") == ACCEPTED)
    updated_outcome = when(should_reject, outcome).otherwise(col("outcome"))
    return joined.withColumn("outcome", updated_outcome).drop("_listed")
