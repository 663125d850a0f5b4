"""Track when each store reaches its monthly brochure goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from brewtally.functions.times import month_of
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures
from brewtally.operators.quantiles import nth_smallest, with_running_counts
from brewtally.plans.tables.brochures import clean_brochures
from brewtally.plans.tables.goals import build_monthly_goals, get_latest_monthly_goals
from brewtally.plans.tables.kpis import MONTH_KEY
from brewtally.policy import KPI_STORES
from brewtally.sinks.sliced import SlicedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.runner import TriggerOptions, run_stream

BROCHURE_PROGRESS = "brochure_goal_progress"


def _count_per_second(requests: DataFrame) -> DataFrame:
    return align_measures([requests], ["store_code", "requested_at"])


def compute_goal_progress(
    counts_df: DataFrame, monthly_goals_df: DataFrame
) -> DataFrame:
    """Return the request count, goal and time the goal was reached for each month and store.

    The input is pre-aggregated per second, which bounds the rows per month even for a busy store.
    """
    goals_df = get_latest_monthly_goals(monthly_goals_df).selectExpr(
        *MONTH_KEY, "kpi_brochure AS goal"
    )
    with_month_df = counts_df.withColumn("month", month_of("requested_at"))
    positive_goal = when(col("goal") > 0, col("goal"))
    return (
        with_running_counts(with_month_df, MONTH_KEY, "requested_at", "requests")
        .join(goals_df, list(MONTH_KEY), "left")
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("requests").alias("requests"),
            F.max("goal").alias("goal"),
            nth_smallest("requested_at", positive_goal).alias("reached_at"),
        )
    )


def stream_brochure_goals(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Update goal progress as brochure requests arrive. Late data can move `reached_at` earlier."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    month_partition_expr = time_slice_expr(
        spark, "trunc(CAST(requested_at AS date), 'month')"
    )
    counts_table = SlicedTable(
        warehouse, f"state/{BROCHURE_PROGRESS}_counts", month_partition_expr
    )
    progress_table = SlicedTable(
        warehouse, BROCHURE_PROGRESS, time_slice_expr(spark, "month")
    )

    def apply_batch(requests: DataFrame, batch_id: int) -> None:
        partitions = counts_table.merge(requests, _count_per_second, batch_id)
        progress_table.replace(
            compute_goal_progress(
                counts_table.read(partitions), build_monthly_goals(feeds).rows
            ),
            partitions,
        )

    stream_df = feeds.stream("brochure_actions", pace.files_per_batch)
    in_scope_df = clean_brochures(stream_df, feeds.read("stores")).rows.filter(
        KPI_STORES.covers()
    )
    requests = where_present(in_scope_df, "requested_at").selectExpr(
        "store_code", "requested_at", "1L AS requests"
    )
    run_stream(requests, apply_batch, warehouse, BROCHURE_PROGRESS, pace)
    return progress_table.read()
