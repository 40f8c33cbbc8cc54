"""Forecast daily revenue as an exponentially smoothed level times a weekday seasonality factor."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from orderloom.functions import measures
from orderloom.functions.dates import day_of, date_range
from orderloom.operators.joins import stack
from orderloom.periods import DAY, add_months
from orderloom.shop import Shop, needs_report_day
from orderloom.sources.storage import checkpoint

# Decay half-lives in days: short for the level, which drifts, and long for the weekly seasonality.
LEVEL_HALF_LIFE = 28
SEASONALITY_HALF_LIFE = 365

# Pseudo-count of average days added to each weekday, so that a short history cannot produce an extreme factor.
PRIOR_DAYS = 1


def _build_daily_history(daily: DataFrame, cutoff: date) -> DataFrame:
    """Return zero-filled revenue and `age` for every day from the first sale to the day before `cutoff`."""
    observed = daily.filter(daily.order_day < cutoff)
    calendar = observed.agg(F.min("order_day").alias("first")).select(
        explode(date_range(col("first"), lit(cutoff - DAY))).alias("order_day")
    )
    return calendar.join(observed, "order_day", "left").select(
        "order_day",
        zeroifnull("rev").alias("rev"),
        datediff(lit(cutoff), "order_day").alias("age"),
    )


def fit_weekday_model(daily: DataFrame, cutoff: date) -> DataFrame:
    """Fit on the days before `cutoff` and return one row with `by_weekday`, the expected revenue for Monday to Sunday.

    Each weekday factor is based on the ratio of daily revenue to the mean of the same week. The level is the
    recency-weighted, deseasonalised revenue.
    """
    week_mean = avg("rev").over(Window.partitionBy(expr("(age - 1) DIV 7")))
    days = _build_daily_history(daily, cutoff).withColumn(
        "relative", when(week_mean > 0, col("rev") / week_mean)
    )
    seasonal_weight, level_weight = (
        F.pow(0.5, days.age / half_life)
        for half_life in (SEASONALITY_HALF_LIFE, LEVEL_HALF_LIFE)
    )
    total_weight = zeroifnull(F.sum(when(days.relative.isNotNull(), seasonal_weight)))
    factor = (zeroifnull(F.sum(seasonal_weight * days.relative)) + PRIOR_DAYS) / (
        total_weight + PRIOR_DAYS
    )
    weekdays = days.groupBy(weekday("order_day").alias("weekday")).agg(
        factor.alias("factor"),
        F.sum(level_weight * days.rev).alias("earned"),
        (F.sum(level_weight) * factor).alias("exposure"),
    )
    level = zeroifnull(try_divide(F.sum("earned"), F.sum("exposure")))
    factors = (
        coalesce(F.max(when(weekdays.weekday == day, weekdays.factor)), lit(1))
        for day in range(7)
    )
    expected = [F.round(greatest(level * factor, lit(0)), 2) for factor in factors]
    return weekdays.agg(array(*expected).alias("by_weekday"))


def forecast_days(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Return `forecast_rev` for each day from `start` to `end` inclusive, using only data before `start`."""
    days = fit_weekday_model(daily, start).withColumn(
        "order_day", explode(date_range(lit(start), lit(end)))
    )
    return days.select(
        "order_day", days.by_weekday[weekday("order_day")].alias("forecast_rev")
    )


@needs_report_day
def revenue_forecast(shop: Shop, horizon: int = 30) -> DataFrame:
    """Backtest last month against actual revenue and forecast the `horizon` days after the report day."""
    clock = shop.clock
    daily = checkpoint(
        shop.orders.groupBy(day_of().alias("order_day")).agg(measures.rev())
    )
    holdout = forecast_days(daily, add_months(clock.month, -1), clock.month - DAY).join(
        daily, "order_day", "left"
    )
    future = forecast_days(daily, clock.day + DAY, clock.day + horizon * DAY)
    holdout = holdout.selectExpr(
        "order_day",
        "'holdout' AS phase",
        "coalesce(rev, 0) AS actual_rev",
        "forecast_rev",
    )
    return stack([holdout, future.withColumn("phase", lit("future"))])
