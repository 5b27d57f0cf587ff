"""Queries that run the bronze and silver jobs in a scratch lakehouse and inspect the output."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.finance.controls import revenue_by_outcome
from tallyhouse.finance.triage import triage_tables
from tallyhouse.ledger import AMOUNT_TYPE, ORDERS, TABLES
from tallyhouse.operators.audits import audit_contents
from tallyhouse.operators.conform import conform_types
from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans import bronze, medallion, merge, silver
from tallyhouse.plans.reporting import log
from tallyhouse.queries.sql_terms import (
    BILLED_AMOUNT,
    LINE_RULES,
    NET_REVENUE,
    SEGMENTS,
    union_all_sql,
)
from tallyhouse.queries.validation import (
    CROSS_TABLE_CHECKS_SQL,
    VALIDATE_TABLE_LOCAL_SQL,
)
from tallyhouse.rules import FOREIGN_KEYS
from tallyhouse.sources.extract import Source, read_table
from tallyhouse.sources.lakehouse import Lakehouse, Layer


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source line items unchanged."""
    return Source.folder(spark, data_dir)["lineitem"]


SOURCE_SCAN_SQL = "SELECT * FROM src_lineitem"


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the orders snapshot with the extract and return the stored rows."""
    orders = Source.folder(spark, data_dir)["orders"]
    return merge.store_snapshot(ORDERS, orders, Lakehouse.scratch(spark))


TABLE_OVERWRITE_SQL = "SELECT * FROM src_orders"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all eight tables into bronze and return the ingestion audit."""
    result = bronze.ingest(Source.folder(spark, data_dir), Lakehouse.scratch(spark))
    return result.audit.drop("missing_columns", "unexpected_columns")


BRONZE_INGEST_SQL = union_all_sql(f"""
        SELECT '{name}' AS table_name, count(*) AS source_count, count(*) AS bronze_count,
               0::BIGINT AS difference, true AS schema_matches,
               {len(table.columns) + 2} AS column_count
        FROM src_{name}
    """ for name, table in TABLES.items())


def bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders into bronze and return the stored rows with their lineage columns."""
    return bronze.ingest_table(
        Source.folder(spark, data_dir), Lakehouse.scratch(spark), "orders"
    )


def bronze_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customers into bronze and return the key and lineage columns of the first ten."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    return bronze.spot_check(bronze.ingest_table(source, lake, "customer"), "c_custkey")


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all tables into bronze and compare their row counts and contents with the source."""
    source = Source.folder(spark, data_dir)
    return audit_contents(source, bronze.ingest_all(source, Lakehouse.scratch(spark)))


ROW_COUNT_AUDIT_SQL = f"""
    SELECT table_name, source_count AS expected_count, bronze_count AS written_count, difference,
           true AS content_matches
    FROM ({BRONZE_INGEST_SQL})
"""


def layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze ingestion and list each catalog table with its size and net revenue."""
    lake = Lakehouse.scratch(spark)
    bronze.ingest_all(Source.folder(spark, data_dir), lake)
    return medallion.build_inventory(lake)


LAYER_TABLES_SQL = union_all_sql(f"""
        SELECT '{Layer.BRONZE}' AS layer, '{name}' AS table_name,
               {len(table.columns) + 2} AS column_count, count(*) AS row_count,
               {f"sum({NET_REVENUE})" if name == "lineitem" else "NULL::DECIMAL(38, 4)"} AS net_revenue
        FROM src_{name}
    """ for name, table in TABLES.items())


def order_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the branch exports and return each record with its parse status and typed values."""
    lake = Lakehouse.scratch(spark)
    bronze.ingest_order_files(read_table(spark, data_dir, "order_landing"), lake)
    return bronze.read_order_file_records(lake)


_SPELLINGS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    AMOUNT_TYPE: "-?[0-9]+([.][0-9][0-9]?)?",
    "date": "([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}",
    "string": "(?s).*",
}
_FIELDS = [
    (f"fields[{i}]", *column) for i, column in enumerate(ORDERS.types.items(), 1)
]
_ALL_WELL_FORMED = " AND ".join(
    f"""({field} IS NULL OR regexp_full_match({field}, '{_SPELLINGS[data_type]}')
         AND try_cast({field} AS {data_type}) IS NOT NULL)"""
    for field, _, data_type in _FIELDS
)
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN status = 'ok' THEN try_cast({field} AS {data_type}) END AS {column}"
    for field, column, data_type in _FIELDS
)
ORDER_FILE_INGEST_SQL = f"""
    SELECT record_id, status, {_TYPED_FIELDS}
    FROM (
        SELECT *, CASE WHEN fields[1] = 'o_orderkey' THEN 'header'
                       WHEN len(fields) <> 9 THEN 'field_count'
                       WHEN {_ALL_WELL_FORMED} THEN 'ok' ELSE 'bad_value' END AS status
        FROM (
            SELECT record_id,
                   list_transform(string_split(raw_line, '|'), lambda f: nullif(trim(f, ' '), ''))
                       AS fields
            FROM order_landing
        )
    )
"""

# Target types for line items whose monetary columns arrive as floating-point values.
DELIVERED_LINE_TYPES = {
    "l_orderkey": "bigint",
    "l_partkey": "bigint",
    "l_suppkey": "bigint",
    "l_linenumber": "int",
    "l_quantity": AMOUNT_TYPE,
    "l_extendedprice": AMOUNT_TYPE,
    "l_discount": "decimal(6,2)",
    "l_tax": "decimal(6,2)",
    "l_shipdate": "date",
}


def silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast line items with floating-point amounts to exact types, flagging lossy casts."""
    return conform_types(read_table(spark, data_dir, "lineitem"), DELIVERED_LINE_TYPES)


_EXACT = {
    column: f"try_cast({column}::VARCHAR AS {data_type})"
    for column, data_type in DELIVERED_LINE_TYPES.items()
    if data_type.startswith("decimal")
}
SILVER_CONFORM_SQL = f"""
    SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber,
           {", ".join(f"{cast_expr} AS {column}" for column, cast_expr in _EXACT.items())},
           l_shipdate::DATE AS l_shipdate,
           {" OR ".join(f"({e}::VARCHAR::DOUBLE IS DISTINCT FROM {c})" for c, e in _EXACT.items())}
               AS altered
    FROM lineitem
"""


def silver_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the unmodified source tables and return the status of each step."""
    try:
        tables = Source.folder(spark, data_dir).open_all()
        steps = silver.publish(tables, Lakehouse.scratch(spark)).steps
    except silver.SilverGateError as exc:
        log.warning("%s", exc)
        steps = exc.steps
    return create_local_df(spark, steps, silver.STEP_SCHEMA)


SILVER_GATE_SQL = f"""
    WITH steps(position, step, failed_checks, failed_rows) AS (
        SELECT 1, 'table_local', count(*) FILTER (NOT passed), sum(failed_rows)
        FROM ({VALIDATE_TABLE_LOCAL_SQL})
        UNION ALL
        SELECT 2, 'cross_table', count(*) FILTER (NOT passed), sum(failed_rows)
        FROM ({CROSS_TABLE_CHECKS_SQL})
        UNION ALL
        SELECT 3, 'revenue', (count({NET_REVENUE}) = 0)::INT, (count({NET_REVENUE}) = 0)::INT FROM src_lineitem
        UNION ALL SELECT 4, 'write', NULL, NULL
    )
    SELECT step,
           CASE WHEN stopped THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END
               AS status,
           CASE WHEN NOT stopped THEN failed_checks::INT END AS failed_checks,
           CASE WHEN NOT stopped THEN failed_rows::BIGINT END AS failed_rows
    FROM (
        SELECT *, EXISTS (
            FROM steps earlier WHERE earlier.position < steps.position AND earlier.failed_checks > 0
        ) AS stopped
        FROM steps
    )
"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid rows, quarantine the rest, and return row counts by table and outcome."""
    lake = Lakehouse.scratch(spark)
    silver.publish_valid_rows(Source.folder(spark, data_dir).open_all(), lake)
    return silver.count_outcomes(lake)


def valid_row_sql(name: str) -> str:
    """Build a SQL predicate that combines all row-level validation rules for a table."""
    value_rules = {
        "customer": [f"c_mktsegment IN {SEGMENTS}"],
        "part": ["p_retailprice > 0"],
        "orders": ["o_totalprice > 0"],
        "lineitem": LINE_RULES.values(),
    }
    not_null_rules = [f"{column} IS NOT NULL" for column in TABLES[name].required]
    return " AND ".join([*not_null_rules, *value_rules.get(name, ())])


def _outcomes_sql(name: str) -> str:
    """Build a CTE that assigns each row a validation outcome, before order reconciliation."""
    table = TABLES[name]
    valid_predicate = valid_row_sql(name)
    foreign_key_checks = [f"""EXISTS (
            FROM early_{key.parent} parent WHERE parent.outcome = 'accepted'
            AND ({", ".join(key.columns)}) = ({", ".join(key.parent_columns)})
        )""" for key in FOREIGN_KEYS if key.table == name]
    return f"""
        early_{name} AS (
            SELECT * EXCLUDE (is_first),
                   CASE WHEN NOT is_first THEN 'copy' WHEN NOT ({valid_predicate}) THEN 'rule'
                        WHEN count(*) FILTER (is_first AND {valid_predicate})
                             OVER (PARTITION BY {", ".join(table.key)}) > 1 THEN 'duplicate_key'
                        WHEN NOT ({" AND ".join(foreign_key_checks or ["true"])}) THEN 'orphan'
                        ELSE 'accepted' END AS outcome
            FROM (
                SELECT *, row_number() OVER (PARTITION BY whole_row) = 1 AS is_first
                FROM src_{name} whole_row
            )
        )
    """


def _final_outcomes_sql(name: str) -> str:
    order_key = {"orders": "o_orderkey", "lineitem": "l_orderkey"}.get(name, "NULL")
    return f"""
        judged_{name} AS (
            SELECT * REPLACE (
                CASE WHEN outcome = 'accepted' AND {order_key} IN (FROM mismatched)
                     THEN 'mismatch' ELSE outcome END AS outcome
            ) FROM early_{name}
        )
    """


# CTEs that assign every source row its final validation outcome, exposed as judged_<table>.
ROW_OUTCOMES = f"""
    {", ".join(_outcomes_sql(name) for name in TABLES)},
    mismatched AS (
        SELECT o_orderkey FROM early_orders o JOIN early_lineitem l ON l_orderkey = o_orderkey
        WHERE o.outcome = 'accepted' AND l.outcome = 'accepted'
        GROUP BY o_orderkey, o_totalprice HAVING abs(o_totalprice - sum({BILLED_AMOUNT})) > 0.01
    ),
    {", ".join(_final_outcomes_sql(name) for name in TABLES)}
"""
SILVER_QUARANTINE_SQL = f"WITH {ROW_OUTCOMES}" + union_all_sql(
    f"SELECT '{name}' AS table_name, outcome, count(*) AS row_count FROM judged_{name} GROUP BY ALL"
    for name in TABLES
)


def quarantined_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the quarantine's impact on net revenue by outcome, without publishing any tables."""
    triaged_lines = triage_tables(Source.folder(spark, data_dir).open_all())["lineitem"]
    return revenue_by_outcome(triaged_lines.with_outcomes())


QUARANTINED_REVENUE_SQL = f"""
    WITH {ROW_OUTCOMES}
    SELECT outcome, count(*) AS line_count, coalesce(sum({NET_REVENUE}), 0) AS net_revenue,
           net_revenue / nullif(sum(net_revenue) OVER (), 0) AS revenue_share
    FROM judged_lineitem GROUP BY outcome
"""
