"""Daily visitor forecasts per store for the coming weeks.

A forecast is the chain's expected weekly visitors, times the store's share of the chain, times
the weekday's share of the store's week. Each factor is pooled as widely as possible, because daily
counts for a single store are too noisy to model.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    lit,
    median,
    nullifzero,
    weekday,
    when,
)

from brewtally.functions.aggregates import total
from brewtally.functions.numbers import zero_if_null, safe_divide
from brewtally.functions.times import explode_date_range
from brewtally.operators.calendar import fill_missing_dates
from brewtally.plans.reports.store_traffic import daily_visitors
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import DAY_KEY
from brewtally.session import materialize
from brewtally.sources import Source

FORECAST_START_DATE = date(2025, 11, 1)
FORECAST_WEEKS = 4
BASELINE_WEEKS = 4
SHARE_WEEKS = 6
GROWTH_WEEKS = 26
YEAR_WEEKS = 52

# Weight, in visitors, of the prior that shrinks a store's weekday pattern towards the chain's.
PRIOR_VISITORS = 500


def _estimate_weekly_chain_visitors(history: DataFrame, weeks: int) -> Column:
    """Estimate chain-wide visitors per week.

    Traffic follows the academic calendar, so the estimate is last year's mean for the same weeks
    times the median year-over-year growth; the median is robust to campaign spikes. Without
    prior-year data, it falls back to the median of recent weeks.
    """
    weekly = history.groupBy("weeks_ago").agg(F.sum("visit_du").alias("visitors"))
    weeks_ago = col("weeks_ago")
    visitors = col("visitors")
    prior_year_window = (
        Window.partitionBy(weeks_ago % YEAR_WEEKS)
        .orderBy(weeks_ago)
        .rangeBetween(YEAR_WEEKS, YEAR_WEEKS)
    )
    weekly_growth = weekly.withColumn(
        "growth", safe_divide(visitors, F.max(visitors).over(prior_year_window))
    )
    prior_year_mean = avg(
        when(weeks_ago.between(YEAR_WEEKS - weeks + 1, YEAR_WEEKS), visitors)
    )
    median_growth = median(when(weeks_ago <= GROWTH_WEEKS, col("growth")))
    recent_median = median(when(weeks_ago <= BASELINE_WEEKS, visitors))
    return weekly_growth.agg(
        coalesce(nullifzero(prior_year_mean * median_growth), recent_median)
    ).scalar()


def _build_store_profiles(history: DataFrame) -> DataFrame:
    """Compute the `share` of weekly chain visitors and the `baseline_du` per store and weekday."""
    weeks_ago = col("weeks_ago")
    totals = history.groupBy("store_code", weekday("date").alias("weekday")).agg(
        total("visit_du", where=weeks_ago <= YEAR_WEEKS).alias("year"),
        total("visit_du", where=weeks_ago <= SHARE_WEEKS).alias("recent"),
        total("visit_du", where=weeks_ago <= BASELINE_WEEKS).alias("baseline"),
    )
    store_window = Window.partitionBy("store_code")
    weekday_window = Window.partitionBy("weekday")
    chain_totals = totals.selectExpr(
        "struct(sum(year) AS year, sum(recent) AS recent)"
    ).scalar()
    prior = PRIOR_VISITORS * safe_divide(
        F.sum("year").over(weekday_window), "chain.year"
    )
    weekday_share = (col("year") + prior) / (
        F.sum("year").over(store_window) + PRIOR_VISITORS
    )
    return totals.withColumn("chain", chain_totals).select(
        "store_code",
        "weekday",
        (
            safe_divide(F.sum("recent").over(store_window), "chain.recent")
            * weekday_share
        ).alias("share"),
        (F.sum("baseline").over(store_window) / (7 * BASELINE_WEEKS)).alias(
            "baseline_du"
        ),
    )


def forecast_visitors(
    orders: DataFrame, start: date, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Return the forecast, a flat four-week baseline and actual visitors per store and day."""
    daily = materialize(daily_visitors(orders))
    last_week_bounds = [lit(start - timedelta(days)) for days in (7, 1)]
    history = fill_missing_dates(
        daily.filter(col("date") < start),
        ["store_code"],
        ["visit_du"],
        *last_week_bounds,
    )
    history = materialize(
        history.withColumn("weeks_ago", ceil(datediff(lit(start), "date") / 7))
    )
    return (
        _build_store_profiles(history)
        .withColumn(
            "forecast_du",
            zero_if_null(
                _estimate_weekly_chain_visitors(history, weeks) * col("share")
            ),
        )
        .withColumn(
            "date",
            explode_date_range(lit(start), lit(start + timedelta(7 * weeks - 1))),
        )
        .filter("weekday(date) = weekday")
        .join(daily, list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            zero_if_null("visit_du").alias("visit_du"),
            "baseline_du",
            "forecast_du",
        )
    )


def store_visit_forecast(
    spark: SparkSession, source: Source, start: date = FORECAST_START_DATE
) -> DataFrame:
    """Forecast each store's daily visitors for four weeks, as a basis for setting daily goals."""
    return forecast_visitors(CleanTables(spark, source).kpi_orders, start)
