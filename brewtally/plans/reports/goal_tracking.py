"""Goal attainment reports for stores and clubs, and year-over-year KPI comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    last_day,
    lit,
    struct,
    when,
)

from brewtally.functions.aggregates import total, totals
from brewtally.functions.flags import points
from brewtally.functions.numbers import attainment, safe_divide
from brewtally.functions.times import as_date, fiscal_quarter, fiscal_year, month_of
from brewtally.operators.calendar import fill_missing_dates
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures, stack
from brewtally.operators.sequences import rows_through_current
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.goals import (
    get_latest_daily_goals,
    get_latest_monthly_goals,
)
from brewtally.plans.tables.kpis import (
    DAY_KEY,
    MONTH_KEY,
    build_monthly_kpis,
    visits_per_day,
)
from brewtally.policy import AWARD_FIRST_MONTH, AWARD_LAST_MONTH, KPI_STORES, Period
from brewtally.sources import Source

# Award metric -> (actual column, goal column) in the monthly KPIs.
AWARD_METRICS = {
    "du": ("du", "kpi_du"),
    "meetup": ("attendance_point", "kpi_meetup"),
    "brochure": ("brochure_distribution", "kpi_brochure"),
    "viewing": ("viewing", "kpi_viewing"),
}
RANKING_DECIMALS = 6

FISCAL_KEY = ("fiscal_year", "fiscal_quarter", "store_code")
FISCAL_LEVELS = (
    FISCAL_KEY,
    ("fiscal_year", "store_code"),
    ("fiscal_year", "fiscal_quarter"),
    ("fiscal_year",),
)


def rank_stores(monthly_kpis: DataFrame) -> DataFrame:
    """Rank stores by attainment per metric, given one KPI row per store and month of the period."""
    metrics = array(
        *(
            struct(
                lit(name).alias("metric"),
                F.sum(actual_col).alias("actual"),
                F.sum(goal_col).alias("goal"),
            )
            for name, (actual_col, goal_col) in AWARD_METRICS.items()
        )
    )
    rank_window = Window.partitionBy("metric").orderBy(
        F.round("attainment", RANKING_DECIMALS).desc()
    )
    rank = when(isnotnull("attainment"), F.rank().over(rank_window)).cast("long")
    return (
        monthly_kpis.groupBy("store_code", "store")
        .agg(metrics.alias("metrics"))
        .select("store_code", "store", inline("metrics"))
        .select("metric", "store_code", "store", "actual", "goal")
        .withColumn("attainment", attainment("actual", "goal"))
        .withColumn("store_rank", rank)
    )


def store_award_ranking(
    spark: SparkSession,
    source: Source,
    first_month: str = AWARD_FIRST_MONTH,
    last_month: str = AWARD_LAST_MONTH,
) -> DataFrame:
    """Rank stores by attainment of their visit, session, brochure and viewing goals."""
    period = Period.of_months(first_month, last_month)
    tables = CleanTables(spark, source)
    goals = get_latest_monthly_goals(tables.monthly_goals).filter(
        period.contains("month")
    )
    monthly_kpis = build_monthly_kpis(
        tables.orders.filter(period.contains("ordered_at")),
        tables.reservations.filter(period.contains("event_date")),
        tables.stores,
        views=tables.views.filter(period.contains("date")),
        brochures=tables.brochures.filter(period.contains("requested_at")),
        goals=goals.withColumnRenamed("month", "target_month"),
    )
    return rank_stores(monthly_kpis)


def pace_against_goals(orders: DataFrame, daily_goals: DataFrame) -> DataFrame:
    """Compute month-to-date pacing for every day of each store-month with an order or a goal."""
    visitors = visits_per_day(orders).drop("visit_total")
    goals = get_latest_daily_goals(daily_goals).select(*DAY_KEY, "du_goal")
    sparse_days = align_measures([visitors, goals], DAY_KEY).withColumn(
        "month", month_of("date")
    )
    all_days = fill_missing_dates(
        sparse_days, MONTH_KEY, ["visit_du", "du_goal"], "month", last_day("month")
    )
    month_window = Window.partitionBy(*MONTH_KEY)
    month_to_date_window = rows_through_current(month_window.orderBy("date"))
    return (
        all_days.withColumns(
            {
                "du_to_date": F.sum("visit_du").over(month_to_date_window),
                "goal_to_date": F.sum("du_goal").over(month_to_date_window),
                "month_goal": F.sum("du_goal").over(month_window),
            }
        )
        .withColumn("pace", attainment("du_to_date", "goal_to_date"))
        .withColumn("projected_du", col("pace") * col("month_goal"))
        .drop("month")
    )


def goal_pacing(spark: SparkSession, source: Source) -> DataFrame:
    """Track each store's visitors against its daily goals, and project the month-end total."""
    tables = CleanTables(spark, source)
    return pace_against_goals(
        tables.kpi_orders, tables.daily_goals.filter(KPI_STORES.covers())
    )


def _with_fiscal_periods(df: DataFrame, time_col: str) -> DataFrame:
    return where_present(df, time_col).withColumns(
        {
            "fiscal_year": fiscal_year(time_col),
            "fiscal_quarter": fiscal_quarter(time_col),
        }
    )


def roll_up_fiscal(orders: DataFrame, reservations: DataFrame) -> DataFrame:
    """Aggregate KPIs at each of `FISCAL_LEVELS`. A null quarter or store marks a subtotal.

    Distinct customer counts are not additive across levels. Orders are pre-aggregated to one row
    per customer, store and quarter, so the grouping sets expand only those rows.
    """
    visit_day = when(isnotnull("connected_id"), as_date("ordered_at"))
    customer_totals = (
        _with_fiscal_periods(orders, "ordered_at")
        .groupBy(*FISCAL_KEY, "connected_id")
        .agg(
            count("connected_id").alias("visit_total"),
            count_distinct(visit_day).alias("du"),
        )
    )
    attendance_totals = (
        _with_fiscal_periods(reservations, "start_at")
        .groupBy(*FISCAL_KEY)
        .agg(
            *totals("attendance"), total(points("attendance")).alias("attendance_point")
        )
    )
    grouping_sets = [[*level, "connected_id"] for level in FISCAL_LEVELS]
    yoy_window = Window.partitionBy("fiscal_quarter", "store_code").orderBy(
        "fiscal_year"
    )
    return (
        stack([customer_totals, attendance_totals])
        .groupingSets(grouping_sets, *FISCAL_KEY, "connected_id")
        .agg(*totals("visit_total", "du", "attendance", "attendance_point"))
        .groupBy(*FISCAL_KEY)
        .agg(
            *totals("visit_total", "du"),
            count("connected_id").alias("customers"),
            *totals("attendance", "attendance_point"),
        )
        .withColumn("prior_du", F.max("du").over(yoy_window.rangeBetween(-1, -1)))
        .withColumn("du_ratio", safe_divide("du", "prior_du"))
    )


def fiscal_kpi_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll visits, customers and points up to fiscal quarters and years, beside the year before."""
    tables = CleanTables(spark, source)
    return roll_up_fiscal(
        tables.kpi_orders, tables.reservations.filter(KPI_STORES.covers())
    )


def compute_club_attainment(clubs: DataFrame, bookings: DataFrame) -> DataFrame:
    attendee_id = when(col("attendance") == 1, col("member_id"))
    club_metrics = (
        where_present(bookings, "club_id")
        .groupBy("club_id")
        .agg(
            *totals("attendance", "planned_attendance", "no_show"),
            count_distinct(attendee_id).alias("attendees"),
        )
    )
    return (
        clubs.join(club_metrics, "club_id", "left")
        .fillna(0, club_metrics.columns)
        .withColumn("attainment", attainment("attendance", "goal_attendance"))
        .withColumn("goal_met", col("attendance") >= col("goal_attendance"))
    )


def club_goal_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each student club's session attendance with its goal."""
    tables = CleanTables(spark, source, store_codes=False)
    return compute_club_attainment(tables.clubs, tables.bookings)
