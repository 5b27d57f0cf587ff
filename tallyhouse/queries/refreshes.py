"""Run the quality-gated silver/gold refresh and period close jobs on a temporary lakehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.finance.corrections import read_corrections
from tallyhouse.finance.triage import ACCEPTED
from tallyhouse.ledger import LINE_CHANGES, ORDER_CHANGES, TABLES
from tallyhouse.operators.frames import create_local_df, union_all
from tallyhouse.plans import closing, gold, refresh, silver
from tallyhouse.queries import marts
from tallyhouse.queries.layers import ROW_OUTCOMES, valid_row_sql
from tallyhouse.queries.sql_terms import NET_REVENUE, merge_changes_sql, union_all_sql
from tallyhouse.sources.extract import Source, read_table
from tallyhouse.sources.lakehouse import Lakehouse, Layer
from tallyhouse.sources.scratch import materialize

MART_ROW_SCHEMA = (
    "mart string, c_custkey bigint, c_name string, c_mktsegment string, s_suppkey bigint, "
    "s_name string, year int, total_net_revenue decimal(38,4), total_orders bigint, "
    "avg_order_value double, gross_revenue decimal(38,2), net_revenue_discount decimal(38,4), "
    "net_revenue_discount_tax decimal(38,6), supplier_net_revenue decimal(38,4), "
    "avg_discount double, order_count bigint"
)


def _load_with_quarantine(
    spark: SparkSession, data_dir: str
) -> tuple[Lakehouse, list[DataFrame]]:
    """Load silver and quarantine into a new lakehouse and return it with both change feeds."""
    lake = Lakehouse.scratch(spark)
    silver.publish_valid_rows(Source.folder(spark, data_dir).open_all(), lake)
    return lake, [
        read_table(spark, data_dir, feed.name) for feed in (ORDER_CHANGES, LINE_CHANGES)
    ]


def _with_valid_changes_sql(query: str) -> str:
    for name, feed in (("orders", ORDER_CHANGES), ("lineitem", LINE_CHANGES)):
        valid_changes = f"(FROM {feed.name} WHERE op = 'D' OR ({valid_row_sql(name)}))"
        merged = merge_changes_sql(
            f"src_{name}", valid_changes, ", ".join(TABLES[name].key)
        )
        query = query.replace(f"src_{name}", merged)
    return query


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and lines quarantined before or after the refresh, flagging released ones."""
    lake, feeds = _load_with_quarantine(spark, data_dir)
    old_outcomes = materialize(refresh.read_key_outcomes(lake))
    refresh.refresh_silver(*feeds, lake)
    new_outcomes = refresh.read_key_outcomes(lake)
    keys = materialize(refresh.get_quarantined_keys(old_outcomes.union(new_outcomes)))
    before = refresh.get_key_states(old_outcomes, keys).withColumnRenamed(
        "state", "state_before"
    )
    after = refresh.get_key_states(new_outcomes, keys).withColumnRenamed(
        "state", "state_after"
    )
    state_aggs = (
        coalesce(F.max(c), lit("absent")).alias(c)
        for c in ("state_before", "state_after")
    )
    not_quarantined = [
        col(c).isin(ACCEPTED, "absent") for c in ("state_before", "state_after")
    ]
    return (
        union_all([before, after])
        .groupBy(before.columns[:-1])
        .agg(*state_aggs)
        .filter(~(not_quarantined[0] & not_quarantined[1]))
        .withColumn("released", col("state_after") == ACCEPTED)
    )


_KEY_STATES = f"""
    WITH {ROW_OUTCOMES}
    SELECT table_name, order_key, line_number,
           arg_min(outcome, list_position({list(refresh.STATES)}, outcome)) AS state
    FROM (
        SELECT 'orders', o_orderkey, NULL::INT, outcome FROM judged_orders
        UNION ALL SELECT 'lineitem', l_orderkey, l_linenumber, outcome FROM judged_lineitem
    ) outcomes(table_name, order_key, line_number, outcome) GROUP BY ALL
"""
QUARANTINE_RELEASE_SQL = f"""
    SELECT table_name, order_key, line_number,
           coalesce(max(state) FILTER (NOT later), 'absent') AS state_before,
           coalesce(max(state) FILTER (later), 'absent') AS state_after,
           state_after = 'accepted' AS released
    FROM (
        SELECT false AS later, * FROM ({_KEY_STATES})
        UNION ALL SELECT true, * FROM ({_with_valid_changes_sql(_KEY_STATES)})
    ) GROUP BY table_name, order_key, line_number HAVING bool_or(state <> 'accepted')
"""


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, apply both change feeds with quality gates, and return the marts."""
    lake, feeds = _load_with_quarantine(spark, data_dir)
    if not lake.read(Layer.SILVER, "lineitem").isEmpty():
        gold.store_marts(lake.read_all(Layer.SILVER), lake)
    refresh.refresh_layers(*feeds, lake)
    mart_dfs = (
        df.withColumn("mart", lit(mart))
        for mart, df in lake.read_all(Layer.GOLD).items()
    )
    return union_all([create_local_df(spark, [], MART_ROW_SCHEMA), *mart_dfs])


def _mart_rows_sql() -> str:
    """Build SQL for all marts over accepted source rows; yields no rows if no line is accepted."""
    accepted_ctes = ", ".join(
        f"kept_{t} AS (FROM judged_{t} WHERE outcome = 'accepted')" for t in TABLES
    )
    columns = (column.split() for column in MART_ROW_SCHEMA.split(", "))
    selects = [
        f"SELECT {', '.join(f'NULL::{dtype} AS {name}' for name, dtype in columns)} WHERE false"
    ]
    mart_queries = {
        "customer_revenue": marts.GOLD_CUSTOMER_REVENUE_SQL,
        "yearly_revenue": marts.GOLD_YEARLY_REVENUE_SQL,
        "supplier_performance": marts.GOLD_SUPPLIER_PERFORMANCE_SQL,
        "segment_yearly_order_value": marts.GOLD_SEGMENT_YEARLY_ORDER_VALUE_SQL,
    }
    selects += (
        f"SELECT '{mart}' AS mart, * FROM ({sql})" for mart, sql in mart_queries.items()
    )
    union_sql = " UNION ALL BY NAME ".join(selects).replace("src_", "kept_")
    return f"WITH {ROW_OUTCOMES}, {accepted_ctes} FROM ({union_sql}) WHERE EXISTS (FROM kept_lineitem)"


MEDALLION_REFRESH_SQL = f"""
    WITH refreshed AS MATERIALIZED ({_with_valid_changes_sql(_mart_rows_sql())})
    FROM refreshed UNION ALL FROM ({_mart_rows_sql()}) WHERE NOT EXISTS (FROM refreshed)
"""


def period_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the period close for each month that received changes and return the journal entries."""
    source = Source.folder(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    closing.open_books(*source.open("orders", "lineitem"), lake)
    return closing.close_all_months(read_corrections(source, data_dir), lake)


def _balances_sql(operator: str, sign: str) -> str:
    """Build SQL for balances per close, with changes where `received month <operator> close month`."""
    predicate = f"strftime(received_at, '%Y-%m') {operator} close_month"
    orders = merge_changes_sql(
        "src_orders", f"(FROM order_changes WHERE {predicate})", "o_orderkey"
    )
    lines = merge_changes_sql(
        "src_lineitem",
        f"(FROM line_changes WHERE {predicate})",
        "l_orderkey, l_linenumber",
    )
    return f"""
        FROM closes, LATERAL (
            SELECT o_orderkey, strftime(o_orderdate, '%Y-%m') AS order_year_month,
                   {sign}{NET_REVENUE} AS net
            FROM {orders} JOIN {lines} ON l_orderkey = o_orderkey
        )
    """


PERIOD_CLOSE_SQL = f"""
    WITH closes AS (
        SELECT strftime(received_at, '%Y-%m') AS close_month FROM order_changes
        UNION SELECT strftime(received_at, '%Y-%m') FROM line_changes
    )
    SELECT close_month, o_orderkey, order_year_month, sum(net) AS amount,
           (order_year_month < close_month) IS TRUE AS is_prior_period
    FROM ({union_all_sql([_balances_sql("<=", "+"), _balances_sql("<", "-")])})
    GROUP BY close_month, o_orderkey, order_year_month HAVING amount <> 0
"""
