"""SQL fragments shared across queries."""

from collections.abc import Iterable

NET_REVENUE = "(l_extendedprice::DECIMAL(38, 2) * (1 - l_discount))"
BILLED_AMOUNT = f"(floor(floor({NET_REVENUE} * 100) * (1 + l_tax)) * 0.01)"
SEGMENTS = "('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY')"
ORDER_LINES = "src_lineitem JOIN src_orders ON l_orderkey = o_orderkey"
CUSTOMER_LINES = f"{ORDER_LINES} JOIN src_customer ON o_custkey = c_custkey"
LINE_RULES = {
    "discount range": "l_discount BETWEEN 0 AND 0.10",
    "tax range": "l_tax BETWEEN 0 AND 0.08",
    "quantity positive": "l_quantity > 0",
    "extended price positive": "l_extendedprice > 0",
}


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def winners(changes: str, key: str) -> str:
    """Build a subquery that selects the latest change for each key."""
    return f"""(
        SELECT * FROM {changes}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_at DESC, change_id DESC) = 1
    )"""


def merge_changes_sql(table: str, changes: str, key: str) -> str:
    """Build a subquery that applies the upserts and deletes in `changes` to `table`."""
    return f"""(
        SELECT kept.* FROM {table} kept ANTI JOIN {changes} changed USING ({key})
        UNION ALL
        SELECT * EXCLUDE (change_id, op, changed_at, received_at)
        FROM {winners(changes, key)} WHERE op <> 'D'
    )"""


MERGED_ORDERS = merge_changes_sql("src_orders", "order_changes", "o_orderkey")
MERGED_LINES = merge_changes_sql(
    "src_lineitem", "line_changes", "l_orderkey, l_linenumber"
)


def reconcile_orders_sql(
    orders: str = "src_orders", lines: str = "src_lineitem"
) -> str:
    """Build a subquery for orders that have lines, adding the calculated total and difference."""
    return f"""(
        SELECT *, abs(o_totalprice - calculated_order_total) AS difference
        FROM {orders} JOIN (
            SELECT l_orderkey, sum({BILLED_AMOUNT}) AS calculated_order_total FROM {lines} GROUP BY ALL
        ) ON l_orderkey = o_orderkey
    )"""


def mismatch_trend_sql(orders: str = "src_orders", lines: str = "src_lineitem") -> str:
    """Build the monthly mismatch trend query."""
    return f"""
        SELECT strftime(o_orderdate, '%Y-%m') AS order_year_month,
               year(o_orderdate)::INT AS order_year,
               month(o_orderdate)::INT AS order_month,
               count(*) AS total_orders,
               count(*) FILTER (difference > 0.01) AS mismatched_orders_count,
               coalesce(sum(difference) FILTER (difference > 0.01), 0) AS total_discrepancy_amount,
               max(difference) AS max_difference,
               100 * count(*) FILTER (difference > 0.01) / count(*) AS mismatch_rate_pct
        FROM {reconcile_orders_sql(orders, lines)} GROUP BY ALL
    """


def customer_mart_sql(orders: str = "src_orders", lines: str = "src_lineitem") -> str:
    """Build the customer mart query."""
    return f"""
        SELECT c_custkey, c_name, c_mktsegment,
               coalesce(sum(net), 0) AS total_net_revenue,
               count(o_orderkey) AS total_orders,
               coalesce(avg(net), 0) AS avg_order_value
        FROM src_customer LEFT JOIN (
            SELECT o_orderkey, o_custkey, coalesce(net, 0) AS net
            FROM {orders}
            LEFT JOIN (SELECT l_orderkey, sum({NET_REVENUE}) AS net FROM {lines} GROUP BY ALL)
                ON l_orderkey = o_orderkey
        ) ON o_custkey = c_custkey
        GROUP BY ALL
    """
