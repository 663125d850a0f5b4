"""Join attendance records to orders to confirm that attending students were in the store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from brewtally.functions.times import HOUR, seconds_interval, time_bucket
from brewtally.operators.columns import where_present
from brewtally.plans.tables.orders import validate_orders
from brewtally.plans.tables.reservations import (
    enrich_reservations,
    drop_excluded,
    validate_reservations,
)
from brewtally.plans.tables.sessions import IN_STORE
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.sources.feeds import empty_feed
from brewtally.streaming.runner import TriggerOptions, append_batch, run_stream

ATTENDEE_ORDERS = "attendee_orders"

SECONDS_BEFORE_START = HOUR
SECONDS_AFTER_START = 2 * HOUR

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def match_attendees(reservations_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Join each in-store attendance to the customer's orders at that store around the start time.

    Orders are deduplicated only after the join, so unmatched ones are held in the join state alone.
    The hour in the join key reduces skew from the guest card and avoids comparing other hours.
    """
    attendance_key = ["event_id", "connected_id", "store", "start_at"]
    order_key = ["order_id", "connected_id", "store", "ordered_at"]
    in_store_df = reservations_df.filter(
        (col("attendance") == 1) & (col("meetup_type") == IN_STORE)
    )
    attendance_df = (
        where_present(in_store_df, *attendance_key).select(*attendance_key).distinct()
    )
    order_keys_df = where_present(orders_df, *order_key).select(*order_key)
    window_start = col("start_at") - seconds_interval(SECONDS_BEFORE_START)
    window_end = col("start_at") + seconds_interval(SECONDS_AFTER_START)
    hour_buckets = explode(sequence(time_bucket(window_start), time_bucket(window_end)))
    return (
        attendance_df.withColumn("hour", hour_buckets)
        .join(
            order_keys_df.withColumn("hour", time_bucket("ordered_at")),
            ["connected_id", "store", "hour"],
        )
        .filter(col("ordered_at").between(window_start, window_end))
        .select(*attendance_key, "order_id", "ordered_at")
        .distinct()
    )


def stream_attendee_orders(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
    state_partitions: int = 0,
) -> DataFrame:
    """Join the reservation stream with the order stream, and append each match once.

    Matches are never retracted, so this uses a native stream-stream join whose per-batch cost
    scales with batch size. Either side can be arbitrarily late, so state is never evicted.
    `state_partitions` cannot change after the first run, so size it for long-term growth.
    If 0, it uses the session's shuffle partition count when set, or else the default parallelism.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    stream_df = feeds.stream("reservations", pace.files_per_batch)
    valid_df = validate_reservations(
        drop_excluded(stream_df, feeds.read("excluded_sessions"))
    ).accepted
    matches_df = match_attendees(
        enrich_reservations(valid_df, empty_feed(spark, "stores")),
        validate_orders(feeds.stream("drink_orders", pace.files_per_batch)).accepted,
    )
    append_matches = partial(append_batch, warehouse, ATTENDEE_ORDERS)
    defaults = {
        **ROCKSDB_STATE_SETTINGS,
        _SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
    }
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    if state_partitions:
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(state_partitions)
    run_stream(matches_df, append_matches, warehouse, ATTENDEE_ORDERS, pace, settings)
    return warehouse.read(ATTENDEE_ORDERS)
