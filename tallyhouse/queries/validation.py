"""Queries for data quality checks, failing rows and control totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import rules
from tallyhouse.finance import controls, profiles, suppliers
from tallyhouse.ledger import LINEITEM, TABLES
from tallyhouse.operators.checks import find_invalid_rows, run_checks
from tallyhouse.operators.conform import with_lineage
from tallyhouse.plans import silver
from tallyhouse.queries.marts import gold_customer_revenue
from tallyhouse.queries.sql_terms import (
    LINE_RULES,
    NET_REVENUE,
    SEGMENTS,
    reconcile_orders_sql,
    customer_mart_sql,
    union_all_sql,
)
from tallyhouse.sources.extract import Source


def _check_sql(name: str, table: str, violations_sql: str, details: str = "") -> str:
    return f"""
        SELECT '{name}' AS check_name, '{table}' AS table_name, count(*) AS failed_rows,
               count(*) = 0 AS passed, $${details}$$ AS details
        FROM {violations_sql}
    """


def _rules_sql(table: str, conditions: Mapping[str, str], details: str = "") -> str:
    return union_all_sql(
        _check_sql(name, table, f"src_{table} WHERE ({condition}) IS NOT TRUE", details)
        for name, condition in conditions.items()
    )


def _orphans_sql(key: rules.ForeignKey) -> str:
    join_condition = " AND ".join(
        f"{child} = {parent}" for child, parent in zip(key.columns, key.parent_columns)
    )
    return f"src_{key.table} WHERE NOT EXISTS (FROM src_{key.parent} WHERE {join_condition})"


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated primary key values per table."""
    return run_checks(Source.folder(spark, data_dir).open_all(), rules.PRIMARY_KEYS)


CHECK_UNIQUE_SQL = union_all_sql(
    _check_sql(
        key.name,
        key.table,
        f"(SELECT {', '.join(key.columns)} FROM src_{key.table} GROUP BY ALL HAVING count(*) > 1)",
        key.details,
    )
    for key in rules.PRIMARY_KEYS
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return run_checks(Source.folder(spark, data_dir).open_all(), rules.not_null_rules())


CHECK_NOT_NULL_SQL = union_all_sql(
    _rules_sql(
        name,
        {f"{column} non-null": f"{column} IS NOT NULL" for column in table.required},
    )
    for name, table in TABLES.items()
)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose market segment is not exactly one of the five allowed values."""
    return run_checks(Source.folder(spark, data_dir), rules.domain_rules())


CHECK_DOMAIN_SQL = _rules_sql(
    "customer",
    {"market segment allowed": f"c_mktsegment IN {SEGMENTS}"},
    f"allowed=[{SEGMENTS[1:-1]}]",
)


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discounts and tax rates that are null or out of range."""
    return run_checks(Source.folder(spark, data_dir), rules.range_rules())


CHECK_RANGE_SQL = union_all_sql(
    _rules_sql("lineitem", {name: LINE_RULES[name]}, details)
    for name, details in {
        "discount range": "[0.00, 0.10]",
        "tax range": "[0.00, 0.08]",
    }.items()
)


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count totals, quantities and prices that are null or non-positive."""
    return run_checks(Source.folder(spark, data_dir), rules.positive_rules())


CHECK_POSITIVE_SQL = union_all_sql(
    [
        _rules_sql("part", {"retail price positive": "p_retailprice > 0"}),
        _rules_sql("orders", {"order total positive": "o_totalprice > 0"}),
        _rules_sql(
            "lineitem", {n: rule for n, rule in LINE_RULES.items() if "positive" in n}
        ),
    ]
)


def check_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 31 row-level rules as a cheap first pass: one scan per table and no row shuffle."""
    return run_checks(Source.folder(spark, data_dir).open_all(), rules.row_rules())


CHECK_PREDICATE_SQL = union_all_sql(
    [CHECK_NOT_NULL_SQL, CHECK_DOMAIN_SQL, CHECK_RANGE_SQL, CHECK_POSITIVE_SQL]
)


def validate_table_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 39 single-table checks: uniqueness, not-null, domain, range and positive values."""
    return run_checks(
        Source.folder(spark, data_dir).open_all(), rules.table_local_checks()
    )


VALIDATE_TABLE_LOCAL_SQL = union_all_sql([CHECK_UNIQUE_SQL, CHECK_PREDICATE_SQL])


def validate_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten foreign key checks."""
    return run_checks(Source.folder(spark, data_dir).open_all(), rules.FOREIGN_KEYS)


VALIDATE_REFERENTIAL_SQL = union_all_sql(
    _check_sql(key.name, key.table, _orphans_sql(key)) for key in rules.FOREIGN_KEYS
)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all 50 silver quality gate checks, without stopping at a failed phase."""
    return run_checks(Source.folder(spark, data_dir).open_all(), rules.all_checks())


CROSS_TABLE_CHECKS_SQL = union_all_sql(
    [
        VALIDATE_REFERENTIAL_SQL,
        _check_sql(
            "order-total reconciliation",
            "orders + lineitem",
            f"{reconcile_orders_sql()} WHERE difference > 0.01",
            "tolerance=0.01",
        ),
    ]
)
VALIDATION_GATE_SQL = union_all_sql([VALIDATE_TABLE_LOCAL_SQL, CROSS_TABLE_CHECKS_SQL])


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that violate a value rule, each with its list of failed checks."""
    lines = Source.folder(spark, data_dir)["lineitem"].select(
        *LINEITEM.key, "l_quantity", "l_extendedprice", "l_discount", "l_tax"
    )
    return find_invalid_rows(lines, rules.line_value_rules())


_BROKEN_RULES = ", ".join(
    f"CASE WHEN ({rule}) IS NOT TRUE THEN '{name}' END"
    for name, rule in LINE_RULES.items()
)
INVALID_LINES_SQL = f"""
    SELECT l_orderkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
           list_filter([{_BROKEN_RULES}], lambda name: name IS NOT NULL) AS failed_checks
    FROM src_lineitem WHERE len(failed_checks) > 0
"""


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per missing parent key for each single-column foreign key."""
    return profiles.find_orphan_foreign_keys(Source.folder(spark, data_dir).open_all())


ORPHAN_ROWS_SQL = union_all_sql(f"""
        SELECT '{key.name}' AS check_name, {key.columns[0]} AS missing_key, count(*) AS orphan_count
        FROM {_orphans_sql(key)} GROUP BY ALL
    """ for key in rules.SINGLE_COLUMN_FOREIGN_KEYS)


def orphan_rows_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose (part, supplier) key has no match in partsupp."""
    source = Source.folder(spark, data_dir)
    return suppliers.lines_without_offer(*source.open("lineitem", "partsupp"))


ORPHAN_ROWS_COMPOSITE_SQL = f"""
    SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
           EXISTS (FROM src_partsupp WHERE ps_partkey = l_partkey) AS part_offered,
           EXISTS (FROM src_partsupp WHERE ps_suppkey = l_suppkey) AS supplier_offers
    FROM {_orphans_sql(rules.LINEITEM_PARTSUPP_FK)}
"""


def net_revenue_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net revenue control total over all lines."""
    return controls.compute_control_total(Source.folder(spark, data_dir)["lineitem"])


NET_REVENUE_TOTAL_SQL = f"SELECT sum({NET_REVENUE}) AS net_revenue FROM src_lineitem"


def _load_bronze_and_silver_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Source.folder(spark, data_dir)
    bronze_lines = with_lineage(source["lineitem"], source.origin("lineitem"))
    return bronze_lines, silver.conform_tables({"lineitem": bronze_lines})["lineitem"]


def revenue_preserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that conforming bronze lines to silver preserves net revenue exactly."""
    return controls.compare_bronze_and_silver(
        *_load_bronze_and_silver_lines(spark, data_dir)
    )


REVENUE_PRESERVED_SQL = f"""
    SELECT net_revenue AS bronze_revenue, net_revenue AS silver_revenue,
           net_revenue - net_revenue AS bronze_silver_difference,
           net_revenue IS NOT NULL AS revenue_preserved
    FROM ({NET_REVENUE_TOTAL_SQL})
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net revenue across bronze, silver and the customer mart."""
    lines = _load_bronze_and_silver_lines(spark, data_dir)
    return controls.compare_layers(*lines, gold_customer_revenue(spark, data_dir))


LAYER_RECONCILIATION_SQL = f"""
    SELECT bronze_revenue, silver_revenue, gold_revenue, bronze_silver_difference,
           abs(silver_revenue - gold_revenue) AS silver_gold_difference, revenue_preserved,
           coalesce(silver_gold_difference <= 0.01, false) AS passed
    FROM (
        SELECT *, (SELECT sum(total_net_revenue) FROM ({customer_mart_sql()})) AS gold_revenue
        FROM ({REVENUE_PRESERVED_SQL})
    )
"""


def layer_gap_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the silver-gold gap into revenue that the customer mart drops or duplicates."""
    source = Source.folder(spark, data_dir)
    return controls.explain_gold_difference(
        *source.open("customer", "orders", "lineitem")
    )


LAYER_GAP_BREAKDOWN_SQL = f"""
    WITH lines AS (
        SELECT {NET_REVENUE} AS net, EXISTS (FROM src_orders WHERE o_orderkey = l_orderkey) AS has_order,
               (
                   SELECT count(*) FROM src_orders JOIN src_customer ON o_custkey = c_custkey
                   WHERE o_orderkey = l_orderkey
               ) AS weight
        FROM src_lineitem
    )
    SELECT CASE WHEN NOT has_order THEN 'no_order' WHEN weight = 0 THEN 'no_customer'
                WHEN weight = 1 THEN 'counted_once' ELSE 'multiplied' END AS cause,
           count(*) AS line_count, coalesce(sum(net), 0) AS silver_revenue,
           coalesce(sum(net * weight), 0) AS gold_revenue, silver_revenue - gold_revenue AS gap
    FROM lines GROUP BY cause
"""
