"""Sessionize orders into stays: a customer's consecutive orders at one store, under two hours apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lag, sequence

from brewtally.functions.aggregates import row_count
from brewtally.functions.times import (
    HOUR,
    as_date,
    seconds_interval,
    seconds_between,
    time_bucket,
)
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.sequences import rows_through_current
from brewtally.plans.tables.orders import ORDER_KEY, validate_orders
from brewtally.session import materialize
from brewtally.sinks.sliced import KeyedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.orders import OrderState
from brewtally.streaming.runner import TriggerOptions, run_stream

CUSTOMER_STAYS = "customer_stays"

STAY_GAP_SECONDS = 2 * HOUR
_CUSTOMER_STORE_KEY = ("connected_id", "store_code")
_CUSTOMER_DAY_KEY = ("connected_id", "day")


def sessionize_orders(orders: DataFrame) -> DataFrame:
    """Sessionize orders without sorting all of one customer's orders in one task.

    Orders in the same gap-sized time bucket always share a stay, so buckets are pre-aggregated.
    Each window partition then has at most twelve rows a day, even for the guest card (a hot key).
    """
    bound_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    buckets = (
        where_present(orders, "store_code")
        .withColumns({"started_at": col("ordered_at"), "ended_at": col("ordered_at")})
        .groupBy(
            *_CUSTOMER_STORE_KEY,
            time_bucket("ordered_at", STAY_GAP_SECONDS).alias("cell"),
        )
        .agg(*bound_aggs, row_count("orders"))
    )
    window = Window.partitionBy(*_CUSTOMER_STORE_KEY).orderBy("cell")
    gap_seconds = seconds_between(lag("ended_at").over(window), "started_at")
    return (
        buckets.withColumn("is_return", gap_seconds >= STAY_GAP_SECONDS)
        .withColumn("stay_no", count_if("is_return").over(rows_through_current(window)))
        .groupBy(*_CUSTOMER_STORE_KEY, "stay_no")
        .agg(*bound_aggs, F.sum("orders").alias("order_count"))
        .drop("stay_no")
    )


def _explode_days(start: Column, end: Column) -> Column:
    return explode(sequence(as_date(start), as_date(end))).alias("day")


def recompute_affected_stays(
    new_orders: DataFrame, orders: KeyedTable, stays: KeyedTable
) -> None:
    """Re-sessionize the orders close in time to the new orders and replace the affected stays.

    A late order can extend a stay or merge two, and an earlier duplicate can move an order to
    another store. These changes are limited to days within one session gap of a new order and to
    stays overlapping those days, so the rest of the history between new orders is skipped.
    """
    order_time = col("ordered_at")
    gap = seconds_interval(STAY_GAP_SECONDS)
    nearby_days = new_orders.select(
        "connected_id", _explode_days(order_time - gap, order_time + gap)
    )
    affected_days = materialize(nearby_days.distinct())
    if not (months := stays.labels(affected_days.selectExpr("day AS ended_at"))):
        return
    candidate_stays = stays.read(
        [label for label in stays.stored_labels() if label >= months[0]]
    )
    customers = affected_days.select("connected_id").distinct()
    customer_stays = skew_safe_join(
        candidate_stays, customers, ["connected_id"], "left_semi"
    )
    stay_day = _explode_days(col("started_at"), col("ended_at"))
    overlapping = skew_safe_join(
        customer_stays.select("*", stay_day),
        affected_days,
        _CUSTOMER_DAY_KEY,
        "left_semi",
    )
    stale_stays = materialize(overlapping.drop("day").distinct())

    stale_stay_days = stale_stays.select(
        *_CUSTOMER_STORE_KEY, "started_at", "ended_at", stay_day
    )
    days_to_read = stale_stay_days.select(*_CUSTOMER_DAY_KEY).union(affected_days)
    stored_orders = orders.read(
        orders.labels(days_to_read.selectExpr("day AS ordered_at"))
    )
    dated_orders = stored_orders.withColumn("day", as_date(order_time))
    extra_days = skew_safe_join(
        stale_stay_days, affected_days, _CUSTOMER_DAY_KEY, "left_anti"
    )
    extra_orders = skew_safe_join(
        dated_orders, extra_days, [*_CUSTOMER_STORE_KEY, "day"], "inner"
    ).filter("ordered_at BETWEEN started_at AND ended_at")
    affected_orders = skew_safe_join(
        dated_orders, affected_days, _CUSTOMER_DAY_KEY, "left_semi"
    ).union(extra_orders.select(*dated_orders.columns))
    stays.exchange(stale_stays, sessionize_orders(affected_orders))


def stream_customer_stays(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    trigger: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update the stays table from the order stream, replacing stale stays."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    orders = OrderState(
        warehouse, f"state/{CUSTOMER_STAYS}_orders", feeds.read("stores")
    )
    stay_key = [*_CUSTOMER_STORE_KEY, "ended_at"]
    stays = KeyedTable(
        warehouse, CUSTOMER_STAYS, time_slice_expr(spark, "ended_at"), stay_key
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders.absorb(batch_df, batch_id)
        if stays.exists():
            recompute_affected_stays(batch_df, orders.table, stays)
        else:
            stays.replace(sessionize_orders(orders.table.read()))

    valid_orders = validate_orders(
        feeds.stream("drink_orders", trigger.files_per_batch)
    ).accepted
    order_stream = where_present(valid_orders, "connected_id", "ordered_at").select(
        *ORDER_KEY, "seq", "store"
    )
    run_stream(order_stream, apply_batch, warehouse, CUSTOMER_STAYS, trigger)
    return stays.read()
