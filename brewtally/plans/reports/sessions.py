"""Company session reports: fill rates, booking outcomes, double bookings and traffic uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    grouping_id,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from brewtally.functions.aggregates import row_count, total, totals
from brewtally.functions.flags import STATUS_FLAGS
from brewtally.functions.numbers import attainment, safe_divide
from brewtally.functions.times import DAY, month_of, seconds_between, time_bucket
from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join
from brewtally.operators.quantiles import median, with_running_counts
from brewtally.operators.sequences import rows_through_current
from brewtally.operators.stores import with_store_code
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.sessions import IN_STORE, DEFAULT_SESSION_SECONDS
from brewtally.sources import Source

OUTCOME_DIMENSIONS = ("meetup_type", "grade", "reservation_way")

# Most sessions start and end on the half hour, so few orders in a bucket fall outside its sessions.
TRAFFIC_BUCKET_SECONDS = 1800


def compute_fill_rates(sessions: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute seat fill rates per month, store and format, using a histogram for the median."""
    keys = ["month", "store_code", "meetup_type"]
    not_cancelled = isnull("canceled_at")
    enriched_sessions = with_store_code(
        where_present(sessions, "start_at"), stores
    ).withColumns(
        {
            "month": month_of("start_at"),
            "fill": when(
                not_cancelled,
                attainment("student_attendance", "student_attendance_max"),
            ),
        }
    )
    histogram = enriched_sessions.groupBy(*keys, "fill").agg(
        count("fill").alias("weight"),
        row_count("sessions"),
        count("canceled_at").alias("cancelled_sessions"),
        total("student_attendance_max", where=not_cancelled).alias("seats"),
        total("student_reserved", where=not_cancelled).alias("reserved"),
        total("student_attendance", where=not_cancelled).alias("attended"),
        count_if(
            not_cancelled & expr("student_reserved > student_attendance_max")
        ).alias("overbooked"),
    )
    return (
        with_running_counts(histogram, keys, "fill", "weight")
        .groupBy(*keys)
        .agg(
            *totals(
                "sessions",
                "cancelled_sessions",
                "seats",
                "reserved",
                "attended",
                "overbooked",
            ),
            safe_divide(F.sum("attended"), F.sum("seats")).alias("fill_rate"),
            median("fill").alias("median_fill"),
        )
    )


def session_fill_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Report session fill rates by month, store and format."""
    tables = CleanTables(spark, source)
    return compute_fill_rates(tables.current_sessions, tables.stores)


def build_outcome_cube(bookings: DataFrame) -> DataFrame:
    """Cube booking outcomes, pre-aggregating at the finest grain before the 8x row expansion."""
    base_counts = bookings.groupBy(*OUTCOME_DIMENSIONS).agg(
        row_count("bookings"), *totals(*STATUS_FLAGS)
    )
    cube = base_counts.cube(*OUTCOME_DIMENSIONS).agg(
        grouping_id().cast("long").alias("rolled_up"),
        *totals("bookings", *STATUS_FLAGS),
    )
    return cube.select(
        "rolled_up",
        *base_counts.columns,
        safe_divide("cancell", "bookings").alias("cancel_rate"),
        safe_divide("no_show", col("attendance") + col("no_show")).alias(
            "no_show_rate"
        ),
    )


def reservation_outcome_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Break booking outcomes down by every combination of format, grade and booking channel."""
    return build_outcome_cube(CleanTables(spark, source, store_codes=False).bookings)


def find_overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Return each pair of a member's attended or planned bookings that overlap in time.

    All bookings have the same duration, so overlapping ones start in the same or adjacent time
    buckets. The self-join compares only those buckets rather than a member's full history.
    """
    duration = DEFAULT_SESSION_SECONDS
    active = where_present(bookings, "start_at").filter(
        "attendance = 1 OR planned_attendance = 1"
    )
    active = active.select(
        "member_id",
        time_bucket("start_at", duration).alias("cell"),
        struct("event_id", "start_at", "attendance").alias("booking"),
    )
    earlier = active.selectExpr(
        "member_id", "explode(array(cell, cell + 1)) AS cell", "booking AS earlier"
    )
    later = active.withColumnRenamed("booking", "later")
    return (
        earlier.join(later, ["member_id", "cell"])
        .filter(
            "(earlier.start_at, earlier.event_id) < (later.start_at, later.event_id)"
        )
        .withColumn(
            "overlap_seconds",
            duration - seconds_between("earlier.start_at", "later.start_at"),
        )
        .filter("overlap_seconds > 0")
        .withColumns(
            {"a": least("earlier", "later"), "b": greatest("earlier", "later")}
        )
        .selectExpr(
            "member_id",
            "a.event_id AS event_id_a",
            "b.event_id AS event_id_b",
            "a.start_at AS start_at_a",
            "b.start_at AS start_at_b",
            "overlap_seconds",
            "a.attendance = 1 AND b.attendance = 1 AS both_attended",
        )
    )


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find students booked into overlapping sessions, which blocks seats and inflates points."""
    return find_overlapping_bookings(
        CleanTables(spark, source, store_codes=False).bookings
    )


def _traffic_bucket(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / TRAFFIC_BUCKET_SECONDS)


def _collect_bucket_boundaries(slot_buckets: DataFrame) -> DataFrame:
    """Collect slot boundaries (`edges`) and the `earliest` slot start per store and time bucket.

    Consecutive buckets share a `chain` ID when a slot spans the boundary between them.
    """
    bucket_start = col("cell") * TRAFFIC_BUCKET_SECONDS
    boundaries = array(
        greatest("opens", bucket_start),
        least("closes", bucket_start + TRAFFIC_BUCKET_SECONDS),
    )
    running_window = rows_through_current(
        Window.partitionBy("store_code").orderBy("cell")
    )
    return (
        slot_buckets.withColumn("edge", explode(boundaries))
        .groupBy("store_code", "cell")
        .agg(collect_set("edge").alias("edges"), F.min("opens").alias("earliest"))
        .withColumn(
            "chain",
            F.max(when(col("earliest") >= bucket_start, col("cell"))).over(
                running_window
            ),
        )
    )


def _count_orders_per_interval(
    orders: DataFrame, bucket_boundaries: DataFrame
) -> DataFrame:
    """Count all `orders` and those with a customer ID (`known`) between consecutive boundaries.

    Each interval (`piece`) is keyed by its start second. Counts are also grouped by the interval
    of the customer's `previous` order when a single slot could cover both.
    """
    order_time = col("second")
    order_events = orders.select(
        "store_code", "connected_id", time_bucket("ordered_at", 1).alias("second")
    )
    customer_window = Window.partitionBy("connected_id", "store_code", "chain").orderBy(
        "piece"
    )
    previous_in_range = when(col("previous") >= col("earliest"), col("previous"))
    return (
        order_events.withColumn("cell", _traffic_bucket(order_time))
        .join(bucket_boundaries, ["store_code", "cell"])
        .filter((array_min("edges") <= order_time) & (order_time < array_max("edges")))
        .withColumn(
            "piece", array_max(F.filter("edges", lambda bound: bound <= order_time))
        )
        .withColumn("previous", lag("piece").over(customer_window))
        .groupBy("store_code", "piece", previous_in_range.alias("previous"))
        .agg(row_count("orders"), count("connected_id").alias("known"))
    )


def compute_session_traffic(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Count store orders and distinct customers during each session, and orders a week earlier.

    Sessions with the same store and time range are deduplicated into one slot. Slot boundaries
    split time into disjoint intervals; orders are counted once by interval, then summed per slot.
    A customer is counted only at their first order in the slot. All times are whole seconds.
    """
    slot_key = ["store_code", "opens", "closes"]
    offset_seconds = col("weeks_back") * (7 * DAY)
    session_slots = (
        sessions.select("event_id", "store_code", "start_at", "end_at")
        .withColumn("weeks_back", explode(lit([0, 1])))
        .withColumn("opens", time_bucket("start_at", 1) - offset_seconds)
        .withColumn("closes", time_bucket("end_at", 1) - offset_seconds)
    )
    first_bucket = _traffic_bucket(col("opens"))
    last_bucket = _traffic_bucket(col("closes") - 1)
    slots = session_slots.select(*slot_key).distinct()
    slot_buckets = slots.withColumn(
        "cell", explode(sequence(first_bucket, last_bucket))
    )
    is_first_in_slot = expr("previous IS NULL OR previous < opens")
    slot_counts = (
        _count_orders_per_interval(orders, _collect_bucket_boundaries(slot_buckets))
        .withColumn("cell", _traffic_bucket(col("piece")))
        .join(slot_buckets, ["store_code", "cell"])
        .filter("opens <= piece AND piece < closes")
        .groupBy(*slot_key)
        .agg(
            *totals("orders"), total("known", where=is_first_in_slot).alias("customers")
        )
    )
    is_session_week = col("weeks_back") == 0
    return (
        skew_safe_join(session_slots, slot_counts, slot_key)
        .groupBy("event_id", "store_code", "start_at", "end_at")
        .agg(
            total("orders", where=is_session_week).alias("order_count"),
            total("customers", where=is_session_week).alias("customers"),
            total("orders", where=~is_session_week).alias("orders_week_before"),
        )
        .withColumn("uplift", col("order_count") - col("orders_week_before"))
    )


def session_store_traffic(spark: SparkSession, source: Source) -> DataFrame:
    """Compare a store's orders during each in-store session with the same hours a week earlier."""
    tables = CleanTables(spark, source)
    in_store_sessions = tables.current_sessions.filter(col("meetup_type") == IN_STORE)
    valid_sessions = with_store_code(in_store_sessions, tables.stores).filter(
        "canceled_at IS NULL AND end_at > start_at AND store_code IS NOT NULL"
    )
    return compute_session_traffic(valid_sessions, tables.orders)
