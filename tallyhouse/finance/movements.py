"""Period-over-period bridges: revenue variance and backlog roll-forward."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when, year

from tallyhouse.finance.marts import with_order_period
from tallyhouse.functions.money import net_revenue, zero_if_null, safe_divide, total
from tallyhouse.functions.periods import month_start, month_window
from tallyhouse.operators.frames import sum_by


def revenue_variance(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in net revenue into six additive effects.

    For products sold in both years, effects are applied in order: volume, unit price, then
    discount. Credits, and line items without a product or a positive quantity, have no comparable
    unit price and are reported as `other_effect`.
    """
    is_sale = F.expr(
        "l_quantity > 0 AND l_extendedprice > 0 AND l_discount IS NOT NULL"
    )
    lines = lineitem.withColumn("product", when(is_sale, col("l_partkey")))
    copies = col("copies")
    sales = sum_by(
        with_order_period(lines, orders, year("o_orderdate").alias("year")),
        "product",
        "year",
        quantity=col("l_quantity") * copies,
        gross=col("l_extendedprice") * copies,
        net=net_revenue() * copies,
    ).withColumn("sales", struct("quantity", "gross", "net"))
    stack_expr = (
        "stack(2, year, sales, NULL, year + 1, NULL, sales) AS (year, now, before)"
    )
    products = (
        sales.selectExpr("product", stack_expr)
        .groupBy("product", "year")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )

    current, prior = col("now"), col("before")
    current_price, prior_price = (
        safe_divide(period.gross, period.quantity) for period in (current, prior)
    )
    current_net_ratio, prior_net_ratio = (
        safe_divide(period.net, period.gross) for period in (current, prior)
    )
    effects = {
        "volume_effect": (current.quantity - prior.quantity)
        * prior_price
        * prior_net_ratio,
        "price_effect": current.quantity
        * (current_price - prior_price)
        * prior_net_ratio,
        "discount_effect": current.gross * (current_net_ratio - prior_net_ratio),
        "new_product_effect": when(prior.isNull(), current.net),
        "lost_product_effect": when(current.isNull(), -prior.net),
    }
    bridge = {
        "previous_revenue": prior.net,
        **{
            name: when(isnotnull("product"), effect) for name, effect in effects.items()
        },
        "other_effect": when(
            isnull("product"), zero_if_null(current.net) - zero_if_null(prior.net)
        ),
        "net_revenue": current.net,
    }
    has_both_years = (count(current) > 0) & (count(prior) > 0)
    return (
        products.groupBy("year")
        .agg(
            has_both_years.alias("comparable"),
            *(total(expr).alias(name) for name, expr in bridge.items()),
        )
        .filter("comparable")
        .drop("comparable")
    )


def backlog_rollforward(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Compute `booked` and `shipped` net revenue and backlog balances for each month with activity.

    Line items with status F leave the backlog on their ship date. All others remain in it.
    """
    ship_month = when(col("l_linestatus") == "F", month_start("l_shipdate"))
    shipments = sum_by(
        lineitem.withColumn("shipped_in", ship_month),
        "l_orderkey",
        "shipped_in",
        net=net_revenue(),
    )
    movements = sum_by(
        with_order_period(
            shipments, orders, month_start("o_orderdate").alias("booked_in")
        ),
        "booked_in",
        "shipped_in",
        net=col("net") * col("copies"),
    )
    stack_expr = "stack(2, booked_in, net, NULL, shipped_in, NULL, net)"
    monthly_totals = (
        movements.selectExpr(f"{stack_expr} AS (month_start, booked, shipped)")
        .dropna(subset="month_start")
        .groupBy("month_start")
        .agg(total("booked").alias("booked"), total("shipped").alias("shipped"))
    )
    net_change = col("booked") - col("shipped")
    closing_backlog = F.sum(net_change).over(
        month_window("month_start", Window.unboundedPreceding, 0)
    )
    return monthly_totals.select(
        "month_start",
        (closing_backlog - net_change).alias("opening_backlog"),
        "booked",
        "shipped",
        closing_backlog.alias("closing_backlog"),
    )
