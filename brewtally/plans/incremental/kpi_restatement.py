"""Restate the stored daily KPIs for the dates affected by new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewtally.functions.times import as_date
from brewtally.operators.joins import align_measures, skew_safe_join
from brewtally.plans.incremental.arrivals import ArchiveOnlyFeeds, IncrementalFeeds
from brewtally.plans.incremental.history import ActivityHistory, ActivityBatch
from brewtally.plans.tables.kpis import DAY_KEY, attendance_per_day, visits_per_day
from brewtally.policy import KPI_STORES
from brewtally.session import keeps_only_result, materialize, run_concurrently
from brewtally.sinks.sliced import SlicedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds

DAILY_ACTUALS = "daily_actuals"
ACTUALS = ("visit_total", "visit_du", "attendance", "planned_attendance", "cancell")


def daily_actuals(orders: DataFrame, reservations: DataFrame) -> DataFrame:
    metrics = align_measures(
        [visits_per_day(orders), attendance_per_day(reservations)], DAY_KEY
    )
    return metrics.filter(KPI_STORES.covers()).select(*DAY_KEY, *ACTUALS)


def filter_by_dates(df: DataFrame, time_col: str, dates: DataFrame) -> DataFrame:
    """Return the rows whose `time_col` falls on one of the `date` values in `dates`."""
    return skew_safe_join(
        df.withColumn("date", as_date(time_col)), dates, ["date"], "left_semi"
    )


def diff_metrics(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the new metrics and their deltas for changed rows. Missing rows count as zeros."""
    delta_cols = {name: f"{name}_change" for name in ACTUALS}
    retractions = old_df.select(
        *DAY_KEY, *((-col(name)).alias(delta_cols[name]) for name in ACTUALS)
    )
    additions = new_df.withColumns({delta_cols[name]: col(name) for name in ACTUALS})
    has_changed = " OR ".join(f"{delta_col} != 0" for delta_col in delta_cols.values())
    return align_measures([additions, retractions], DAY_KEY).filter(has_changed)


def restate(
    table: SlicedTable, history: ActivityHistory, batch: ActivityBatch
) -> DataFrame:
    """Merge a batch into the history, recompute the affected dates, and return the changes."""
    tasks = [lambda: materialize(batch.days()), lambda: history.absorb(batch)]
    affected_dates, _ = run_concurrently(table.warehouse.spark, tasks)
    partitions = table.labels(affected_dates)
    old_metrics = table.read(partitions)
    new_metrics = daily_actuals(
        filter_by_dates(history.orders.read(partitions), "ordered_at", affected_dates),
        filter_by_dates(
            history.reservations.read(partitions), "start_at", affected_dates
        ),
    )
    table.restate(affected_dates, new_metrics, partitions)
    return diff_metrics(old_metrics, table.read(partitions))


@keeps_only_result
def daily_kpi_restatement(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Update the stored daily KPIs with new rows and return the days that changed.

    The first run at a destination bootstraps the KPIs from the archive. Every run ingests the live
    tabs and any newly archived rows.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    history = ActivityHistory(warehouse)
    table = SlicedTable(warehouse, DAILY_ACTUALS, time_slice_expr(spark, "date"))
    incremental_feeds = IncrementalFeeds(feeds, warehouse, DAILY_ACTUALS)
    if not table.exists():
        history.load(ActivityBatch.of(ArchiveOnlyFeeds(feeds)))
        table.replace(daily_actuals(history.orders.read(), history.reservations.read()))
        incremental_feeds.mark_absorbed()
    elif incremental_feeds.is_renumbered():
        history.load(ActivityBatch.of(feeds))
    changes = restate(table, history, ActivityBatch.of(incremental_feeds).read_once())
    incremental_feeds.mark_absorbed()
    return changes
