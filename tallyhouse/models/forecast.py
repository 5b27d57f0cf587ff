"""Monthly revenue forecasting with a log-linear trend and monthly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    make_date,
    median,
    month,
    when,
)

from tallyhouse.functions.money import zero_if_null, safe_divide, total
from tallyhouse.functions.periods import month_window
from tallyhouse.operators.frames import union_all

# Weight of each year relative to the next, so the fit adapts to a drifting growth rate.
YEARLY_DECAY = 0.7
# Cap residuals at this many median absolute deviations, about three standard deviations.
MAX_DEVIATIONS = 4.5


def _winsorize_history(monthly: DataFrame, year: int) -> DataFrame:
    """Add `y`, the winsorized log revenue of each training month.

    The baseline uses medians because a single bulk order can multiply a month's revenue.
    """
    x = F.year("month_start") - year
    revenue = col("net_revenue")
    y = col("y")
    global_window = Window.partitionBy()
    detrended = y - x * col("growth")
    residual, limit = col("off"), col("limit")
    is_training = (x < 0) & (revenue > 0)
    return (
        monthly.withColumn("y", when(is_training, log(revenue)))
        .withColumn("growth", y - F.max(y).over(month_window("month_start", -12, -12)))
        .withColumn("growth", zero_if_null(median("growth").over(global_window)))
        .withColumn(
            "usual", median(detrended).over(Window.partitionBy(month("month_start")))
        )
        .withColumn("off", detrended - col("usual"))
        .withColumn(
            "limit", MAX_DEVIATIONS * median(F.abs(residual)).over(global_window)
        )
        .select(
            *monthly.columns,
            (y - residual + least(greatest(residual, -limit), limit)).alias("y")
        )
    )


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Return `actual_revenue` to date and `forecast_revenue` for each month of `year`.

    `monthly` must have `month_start` and `net_revenue`. The forecast is a weighted least-squares
    fit to the log revenue of prior years, with an intercept per calendar month and a shared slope.
    A calendar month with no revenue history falls back to the mean forecast of the other months.
    """
    months = monthly.sparkSession.range(1, 13, numPartitions=1).select(
        make_date(lit(year), "id", lit(1)).alias("month_start")
    )
    x = F.year("month_start") - year
    y = col("y")
    revenue = col("net_revenue")
    weight = when(y.isNotNull(), F.pow(lit(YEARLY_DECAY), -x))

    def weighted_mean(value: Column) -> Column:
        return safe_divide(F.sum(weight * value), F.sum(weight))

    def comoment(a: Column, b: Column) -> Column:
        return when(
            count(weight) > 1,
            F.sum(weight)
            * (weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)),
        )

    month_stats = (
        union_all([_winsorize_history(monthly, year), months])
        .groupBy(
            make_date(lit(year), month("month_start"), lit(1)).alias("month_start")
        )
        .agg(
            total(when(x == 0, revenue)).alias("actual_revenue"),
            weighted_mean(x).alias("mean_x"),
            weighted_mean(y).alias("mean_y"),
            comoment(x, x).alias("xx"),
            comoment(x, y).alias("xy"),
        )
    )
    global_window = Window.partitionBy()
    slope = zero_if_null(
        safe_divide(F.sum("xy").over(global_window), F.sum("xx").over(global_window))
    )
    fitted = month_stats.withColumn("fit", exp(col("mean_y") - slope * col("mean_x")))
    forecast = coalesce("fit", avg("fit").over(global_window), lit(0.0))
    return fitted.select(
        "month_start", "actual_revenue", forecast.alias("forecast_revenue")
    )
