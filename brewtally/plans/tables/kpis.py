"""Daily and monthly store KPIs, joined with their goals.

A DU ("daily unique") is one customer at one store on one day. Each feed is aggregated to one row
per period and store before the feeds are combined, so only feed cleaning needs a large shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from brewtally.functions.aggregates import row_count, total, totals
from brewtally.functions.flags import points
from brewtally.functions.times import as_date, month_of
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures
from brewtally.operators.stores import with_store_name
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.goals import DAILY_GOALS
from brewtally.policy import KPI_STORES, StoreScope
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source

DAILY_KPI_TABLE = "daily_store_kpis"
MONTHLY_KPI_TABLE = "monthly_store_kpis"

DAY_KEY = ("date", "store_code")
MONTH_KEY = ("month", "store_code")
MONTHLY_GOALS = ("kpi_du", "kpi_meetup", "kpi_brochure", "kpi_viewing")
DAILY_KPI_COLUMNS = """
    date store_code store visit_total visit_du attendance planned_attendance cancell
    reservation_rows viewing total_goal du_goal meetup_goal brochure_goal viewing_goal
""".split()
MONTHLY_KPI_COLUMNS = """
    month store_code store du attendance_count planned_attendance_count attendance_point
    planned_attendance_point kpi_du kpi_meetup kpi_brochure kpi_viewing viewing
    brochure_distribution
""".split()


def group_by_day_and_store(df: DataFrame, time_col: str) -> GroupedData:
    non_null_df = where_present(df, time_col, "store_code")
    return non_null_df.groupBy(as_date(time_col).alias("date"), "store_code")


def group_by_month_and_store(df: DataFrame, time_col: str) -> GroupedData:
    non_null_df = where_present(df, time_col, "store_code")
    return non_null_df.groupBy(month_of(time_col).alias("month"), "store_code")


def visits_per_day(orders: DataFrame) -> DataFrame:
    """Count orders with a customer ID, and distinct customers, per day and store."""
    return group_by_day_and_store(orders, "ordered_at").agg(
        count("connected_id").alias("visit_total"),
        count_distinct("connected_id").alias("visit_du"),
    )


def attendance_per_day(reservations: DataFrame) -> DataFrame:
    """Count attended, planned, cancelled and total reservations per day and store."""
    return group_by_day_and_store(reservations, "start_at").agg(
        *totals("attendance", "planned_attendance", "cancell"),
        row_count("reservation_rows"),
    )


def views_per_day(views: DataFrame) -> DataFrame:
    return group_by_day_and_store(views, "date").agg(*totals("viewing"))


def visits_per_month(orders: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """Sum DUs per month and store; a customer who visits on three days counts three times.

    Pass a precomputed `visits_per_day(orders)` as `visits` to avoid recomputing it.
    """
    visits = visits_per_day(orders) if visits is None else visits
    return group_by_month_and_store(visits, "date").agg(total("visit_du").alias("du"))


def attendance_per_month(reservations: DataFrame) -> DataFrame:
    """Sum attended and planned reservations per month and store, as counts and award points."""
    flag_cols = ("attendance", "planned_attendance")
    return group_by_month_and_store(reservations, "start_at").agg(
        *(F.sum(name).alias(f"{name}_count") for name in flag_cols),
        *(F.sum(points(name)).alias(f"{name}_point") for name in flag_cols),
    )


def views_per_month(views: DataFrame) -> DataFrame:
    return group_by_month_and_store(views, "date").agg(*totals("viewing"))


def brochures_per_month(brochures: DataFrame) -> DataFrame:
    return group_by_month_and_store(brochures, "requested_at").agg(
        row_count("brochure_distribution")
    )


def _select_goal_metrics(
    goals: DataFrame, date_col: str, period_col: str, metric_cols: Sequence[str]
) -> DataFrame:
    return where_present(goals, date_col).select(
        col(date_col).alias(period_col),
        "store_code",
        *(col(name).cast("double") for name in metric_cols),
    )


def _join_goals(
    actuals: Sequence[DataFrame],
    goals: DataFrame | None,
    stores: DataFrame,
    scope: StoreScope,
    output_cols: Sequence[str],
) -> DataFrame:
    """Join actuals to goals. Duplicate goals are not summed, so they surface as extra rows."""
    join_keys = list(output_cols[:2])
    in_scope = scope.covers()
    metrics_df = align_measures((df.filter(in_scope) for df in actuals), join_keys)
    if goals is not None:
        metrics_df = metrics_df.join(goals.filter(in_scope), join_keys, "full").fillna(
            0
        )
    enriched_df = with_store_name(metrics_df, stores)
    return enriched_df.select(
        *(name for name in output_cols if name in enriched_df.columns)
    )


def build_daily_kpis(
    orders: DataFrame,
    reservations: DataFrame,
    stores: DataFrame,
    views: DataFrame | None = None,
    goals: DataFrame | None = None,
    scope: StoreScope = KPI_STORES,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return one row per day and store found in any input, omitting columns of missing inputs.

    Pass a precomputed `visits_per_day(orders)` as `visits` to avoid recomputing it.
    """
    visits = visits_per_day(orders) if visits is None else visits
    actuals = [visits, attendance_per_day(reservations)]
    if views is not None:
        actuals.append(views_per_day(views))
    if goals is not None:
        goals = _select_goal_metrics(goals, "target_day", "date", DAILY_GOALS)
    return _join_goals(actuals, goals, stores, scope, DAILY_KPI_COLUMNS)


def build_monthly_kpis(
    orders: DataFrame,
    reservations: DataFrame,
    stores: DataFrame,
    views: DataFrame | None = None,
    brochures: DataFrame | None = None,
    goals: DataFrame | None = None,
    scope: StoreScope = KPI_STORES,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return one row per month and store found in any input, omitting columns of missing inputs.

    Pass a precomputed `visits_per_day(orders)` as `visits` to avoid recomputing it.
    """
    actuals = [visits_per_month(orders, visits), attendance_per_month(reservations)]
    if views is not None:
        actuals.append(views_per_month(views))
    if brochures is not None:
        actuals.append(brochures_per_month(brochures))
    if goals is not None:
        goals = _select_goal_metrics(goals, "target_month", "month", MONTHLY_GOALS)
    return _join_goals(actuals, goals, stores, scope, MONTHLY_KPI_COLUMNS)


def daily_store_kpis(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish each store's daily orders, visitors, attendance and views with its goals.

    If the source has no views or no goals, the table is published without their columns.
    """
    tables = CleanTables(spark, source)
    kpis = build_daily_kpis(
        tables.orders,
        tables.reservations,
        tables.stores,
        views=tables.views if tables.feeds.has("video_views") else None,
        goals=tables.daily_goals if tables.feeds.has("store_goals") else None,
    )
    return Warehouse(spark, destination).overwrite(DAILY_KPI_TABLE, kpis)


def monthly_store_kpis(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish each store's monthly visits, points, views and brochures with its goals.

    If the source has no views, brochures or goals, the table is published without their columns.
    """
    tables = CleanTables(spark, source)
    kpis = build_monthly_kpis(
        tables.orders,
        tables.reservations,
        tables.stores,
        views=tables.views if tables.feeds.has("video_views") else None,
        brochures=tables.brochures if tables.feeds.has("brochure_actions") else None,
        goals=tables.monthly_goals if tables.feeds.has("store_goals") else None,
    )
    return Warehouse(spark, destination).overwrite(MONTHLY_KPI_TABLE, kpis)
