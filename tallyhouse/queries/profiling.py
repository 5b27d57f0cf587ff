"""Profiling queries that compute exact statistics for the source data."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import map_concurrently
from tallyhouse.finance import profiles
from tallyhouse.ledger import LINE_CHANGES, ORDER_CHANGES, TABLES
from tallyhouse.operators import profiling
from tallyhouse.operators.audits import audit_schemas
from tallyhouse.operators.conform import LINEAGE_COLUMNS, with_lineage
from tallyhouse.plans import learning
from tallyhouse.plans.profile import profile_source, summarize_profile
from tallyhouse.queries.sql_terms import (
    ORDER_LINES,
    reconcile_orders_sql,
    union_all_sql,
)
from tallyhouse.queries.validation import CHECK_UNIQUE_SQL, VALIDATE_REFERENTIAL_SQL
from tallyhouse.sources.extract import Source, read_table
from tallyhouse.sources.lakehouse import Lakehouse

_FEEDS = (ORDER_CHANGES.name, LINE_CHANGES.name)


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table."""
    return profiling.count_table_rows(Source.folder(spark, data_dir).open_all())


PROFILE_ROW_COUNTS_SQL = union_all_sql(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM src_{table}"
    for table in TABLES
)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordinal position, data type and null count of every column."""
    return profiling.profile_each_table(
        Source.folder(spark, data_dir).open_all(), profiling.column_profile
    )


PROFILE_COLUMNS_SQL = union_all_sql(
    f"""
        SELECT '{name}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
               '{data_type}' AS data_type, count(*) AS row_count,
               count(*) FILTER ({column} IS NULL) AS null_count
        FROM src_{name}
    """
    for name, table in TABLES.items()
    for ordinal, (column, data_type) in enumerate(table.types.items(), 1)
)


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric finance column's min and max, plus counts of non-positive amounts."""
    return profiles.amount_ranges(Source.folder(spark, data_dir))


PROFILE_RANGES_SQL = union_all_sql(
    f"""
        SELECT '{column}' AS column_name, min({column}) AS min_value, max({column}) AS max_value,
               CASE WHEN column_name NOT IN ('l_discount', 'l_tax')
                    THEN count(*) FILTER ({column} <= 0) END AS non_positive_count
        FROM {"src_part" if column.startswith("p_") else "src_lineitem"}
    """
    for column in (
        "l_discount",
        "l_tax",
        "l_quantity",
        "l_extendedprice",
        "p_retailprice",
    )
)


def profile_non_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-positive quantities and prices. Unlike validation checks, this ignores nulls."""
    return (
        profile_ranges(spark, data_dir)
        .select("column_name", "non_positive_count")
        .dropna()
    )


PROFILE_NON_POSITIVE_SQL = f"""
    SELECT column_name, non_positive_count
    FROM ({PROFILE_RANGES_SQL}) WHERE non_positive_count IS NOT NULL
"""


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for discount, tax rate and market segment, flagging nulls and blanks."""
    return profiles.value_frequencies(Source.folder(spark, data_dir))


PROFILE_FREQUENCIES_SQL = union_all_sql(f"""
        SELECT '{column}' AS column_name, {column}::VARCHAR AS value_text, count(*) AS row_count,
               coalesce(trim({column}::VARCHAR, ' ') = '', true) AS is_blank
        FROM {"src_customer" if column.startswith("c_") else "src_lineitem"} GROUP BY ALL
    """ for column in ("l_discount", "l_tax", "c_mktsegment"))


def profile_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers whose market segment is null, empty or only spaces."""
    return profiling.count_blanks(
        Source.folder(spark, data_dir)["customer"], ["c_mktsegment"]
    )


PROFILE_BLANK_SQL = """
    SELECT 'c_mktsegment' AS column_name, count(*) AS blank_count
    FROM src_customer WHERE c_mktsegment IS NULL OR trim(c_mktsegment, ' ') = ''
"""


def profile_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order date coverage by year to help identify incomplete years."""
    return profiles.order_date_coverage(Source.folder(spark, data_dir)["orders"])


PROFILE_DATE_COVERAGE_SQL = """
    SELECT year(o_orderdate)::INT AS order_year, count(*) AS order_count,
           min(o_orderdate) AS first_order_date, max(o_orderdate) AS last_order_date,
           (SELECT min(o_orderdate) FROM src_orders) AS min_order_date,
           (SELECT max(o_orderdate) FROM src_orders) AS max_order_date
    FROM src_orders GROUP BY order_year
"""


def profile_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    range_df = profiling.compute_value_ranges(
        Source.folder(spark, data_dir)["orders"], ["o_orderdate"]
    )
    return range_df.selectExpr(
        "min_value AS min_order_date", "max_value AS max_order_date"
    )


PROFILE_DATE_RANGE_SQL = """
    SELECT min(o_orderdate) AS min_order_date, max(o_orderdate) AS max_order_date FROM src_orders
"""


def profile_rows_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per year."""
    return profile_date_coverage(spark, data_dir).select("order_year", "order_count")


PROFILE_ROWS_PER_YEAR_SQL = """
    SELECT year(o_orderdate)::INT AS order_year, count(*) AS order_count
    FROM src_orders GROUP BY ALL
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    return profiles.find_duplicate_primary_keys(Source.folder(spark, data_dir))


DUPLICATE_KEYS_SQL = union_all_sql(f"""
        SELECT '{name}' AS table_name, {table.key[0]} AS key_1,
               {table.key[1] if len(table.key) > 1 else "NULL"}::BIGINT AS key_2,
               count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
        FROM src_{name} whole_row GROUP BY ALL HAVING count(*) > 1
    """ for name, table in TABLES.items())


def profile_rule_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store value bounds from the source, then check incoming line items against them."""
    lake = Lakehouse.scratch(spark)
    learning.learn_line_bounds(Source.folder(spark, data_dir)["lineitem"], lake)
    return learning.check_line_bounds(
        read_table(spark, data_dir, LINE_CHANGES.name), lake
    )


PROFILE_RULE_BOUNDS_SQL = union_all_sql(f"""
        SELECT *,
               (SELECT count(DISTINCT change_id) FROM line_changes WHERE op <> 'D') AS checked_rows,
               (
                   SELECT count(DISTINCT change_id) FROM line_changes
                   WHERE op <> 'D' AND ({column} BETWEEN lower_bound AND upper_bound) IS NOT TRUE
               ) AS failed_rows
        FROM (
            SELECT '{column}' AS column_name,
                   min(value) FILTER (position = (n + 199) // 200) AS lower_bound,
                   min(value) FILTER (position = (199 * n + 199) // 200) AS upper_bound
            FROM (
                SELECT {column} AS value, row_number() OVER (ORDER BY {column}) AS position,
                       count(*) OVER () AS n
                FROM src_lineitem WHERE {column} IS NOT NULL
            )
        )
    """ for column in profiles.LINE_NUMERIC_COLUMNS)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift in discounts, tax rates and quantities."""
    source = Source.folder(spark, data_dir)
    return profiles.line_drift(*source.open("orders", "lineitem"))


_VALUES_BY_YEAR = union_all_sql(f"""
        SELECT '{column}' AS column_name, year(o_orderdate)::INT AS order_year, {column} AS value,
               count(*) AS n
        FROM {ORDER_LINES} WHERE o_orderdate IS NOT NULL GROUP BY ALL
    """ for column in ("l_discount", "l_tax", "l_quantity"))
PROFILE_DRIFT_SQL = f"""
    WITH shares AS (
        SELECT *, n / sum(n) OVER (PARTITION BY column_name, order_year) AS share
        FROM ({_VALUES_BY_YEAR})
    ), years AS (
        SELECT this.column_name, this.order_year, sum(this.n)::BIGINT AS line_count,
               sum(greatest(this.share - coalesce(earlier.share, 0), 0)) AS gained_share,
               count(*) FILTER (earlier.n IS NULL) AS unseen,
               this.order_year - 1 IN (SELECT order_year FROM shares) AS comparable
        FROM shares this LEFT JOIN shares earlier
            ON earlier.column_name = this.column_name AND earlier.order_year = this.order_year - 1
            AND earlier.value IS NOT DISTINCT FROM this.value
        GROUP BY this.column_name, this.order_year
    )
    SELECT column_name, order_year, line_count,
           CASE WHEN comparable THEN gained_share END AS distance,
           CASE WHEN comparable THEN unseen END AS new_values
    FROM years
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, duplicate deliveries and late-arriving changes per feed and day."""
    feeds = {name: read_table(spark, data_dir, name) for name in _FEEDS}
    return profiling.profile_each_table(feeds, profiles.feed_health)


FEED_HEALTH_SQL = union_all_sql(f"""
        SELECT '{name}' AS table_name, changed_at::DATE AS change_date,
               count(DISTINCT change_id) AS changes,
               count(DISTINCT change_id) FILTER (op = 'D') AS deletes,
               count(*) - changes AS repeated_deliveries,
               count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 10 MINUTE)
                   AS late_changes,
               max(date_sub('second', changed_at, received_at)) AS longest_delay_seconds
        FROM {name} GROUP BY change_date
    """ for name in _FEEDS)

# Maps each input table to the ledger table that defines its expected columns.
DELIVERIES = {
    **{table: table for table in TABLES if table != "partsupp"},
    "src_partsupp": "partsupp",
    ORDER_CHANGES.name: "orders",
    LINE_CHANGES.name: "lineitem",
}


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns for each input table, as bronze would store it."""
    source_tables = Source.folder(spark, data_dir).open_all()
    input_tables = map_concurrently(
        spark,
        DELIVERIES,
        lambda table: with_lineage(read_table(spark, data_dir, table), table),
    )
    expected_columns = {
        t: [*source_tables[ref_table].columns, *LINEAGE_COLUMNS]
        for t, ref_table in DELIVERIES.items()
    }
    return audit_schemas(input_tables, expected_columns).drop("column_count")


def _column_difference_sql(table: str, other_table: str) -> str:
    return f"""(
        SELECT coalesce(list(column_name ORDER BY column_name), []) FROM (DESCRIBE {table})
        WHERE column_name NOT IN (SELECT column_name FROM (DESCRIBE {other_table}))
    )"""


SCHEMA_AUDIT_SQL = union_all_sql(f"""
        SELECT '{table}' AS table_name, len(missing_columns || unexpected_columns) = 0
                   AS schema_matches, *
        FROM (
            SELECT {_column_difference_sql(f"src_{ref_table}", table)} AS missing_columns,
                   {_column_difference_sql(table, f"src_{ref_table}")} AS unexpected_columns
        )
    """ for table, ref_table in DELIVERIES.items())


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return data quality counts for assessing the source before load."""
    tables = Source.folder(spark, data_dir).open_all()
    return summarize_profile(profile_source(tables, Lakehouse.scratch(spark)))


SOURCE_PROFILE_SQL = f"""
    SELECT 'rows' AS section, table_name AS subject, row_count AS n FROM ({PROFILE_ROW_COUNTS_SQL})
    UNION ALL SELECT 'nulls', column_name, null_count FROM ({PROFILE_COLUMNS_SQL})
    UNION ALL SELECT 'non_positive', * FROM ({PROFILE_NON_POSITIVE_SQL})
    UNION ALL SELECT 'blank', * FROM ({PROFILE_BLANK_SQL})
    UNION ALL SELECT 'mismatches', 'orders', count(*) FROM {reconcile_orders_sql()} WHERE difference > 0.01
    UNION ALL
    SELECT 'duplicate_keys', table_name, failed_rows FROM ({CHECK_UNIQUE_SQL})
    WHERE table_name NOT IN ('nation', 'region')
    UNION ALL
    SELECT 'orphans', subject, failed_rows FROM ({VALIDATE_REFERENTIAL_SQL}) JOIN (
        VALUES ('nation -> region', 'n_regionkey'), ('customer -> nation', 'c_nationkey'),
               ('supplier -> nation', 's_nationkey'), ('orders -> customer', 'o_custkey'),
               ('lineitem -> orders', 'l_orderkey'), ('lineitem -> part', 'l_partkey'),
               ('lineitem -> supplier', 'l_suppkey'),
               ('lineitem(part, supplier) -> partsupp', 'partsupp')
    ) subjects(check_name, subject) USING (check_name)
"""
