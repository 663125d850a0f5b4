"""Customer reports: store overlap, retention, conversion, attribution, churn and reach."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from brewtally.functions.aggregates import row_count, total, totals
from brewtally.functions.numbers import safe_divide
from brewtally.functions.times import (
    DAY,
    as_date,
    month_of,
    calendar_months_between,
    seconds_between,
    time_bucket,
)
from brewtally.operators.columns import where_present
from brewtally.operators.joins import align_measures, skew_safe_join, stack
from brewtally.operators.quantiles import median, with_running_counts
from brewtally.operators.sequences import BlockSpec, with_previous_value
from brewtally.plans.reports.store_traffic import customer_days
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.profiles import build_profiles_as_of
from brewtally.plans.tables.reservations import with_booking_time
from brewtally.policy import RUN_DATE
from brewtally.session import materialize
from brewtally.sources import Source

COHORT_KEY = ("cohort_month", "store_code")
ATTRIBUTION_DAYS = 7
REGULAR_VISIT_DAYS = 5
LAPSED_AFTER_DAYS = 60


def shared_customers(orders: DataFrame) -> DataFrame:
    """Compute the shared customer count and Jaccard similarity for each pair of stores.

    Customers are aggregated by their set of visited stores before the sets are exploded into
    pairs. The size of each set is bounded by the number of stores.
    """
    store_sets = (
        where_present(orders, "connected_id", "store_code")
        .groupBy("connected_id")
        .agg(sort_array(collect_set("store_code")).alias("stores"))
        .groupBy("stores")
        .agg(row_count("customers"))
    )
    pair_counts = (
        store_sets.select("*", posexplode("stores").alias("place", "store_code_a"))
        .withColumn(
            "store_code_b", expr("explode(slice(stores, place + 1, size(stores)))")
        )
        .groupBy("store_code_a", "store_code_b")
        .agg(F.sum("customers").alias("shared_customers"))
    )
    # A store's self-pair holds its total customer count, which is the maximum over its pairs.
    store_totals = {
        "customers_a": F.max("shared_customers").over(
            Window.partitionBy("store_code_a")
        ),
        "customers_b": F.max("shared_customers").over(
            Window.partitionBy("store_code_b")
        ),
    }
    union_size = expr("customers_a + customers_b - shared_customers")
    return (
        pair_counts.withColumns(store_totals)
        .filter("store_code_a < store_code_b")
        .select("store_code_a", "store_code_b", *store_totals, "shared_customers")
        .withColumn("jaccard", safe_divide("shared_customers", union_size))
    )


def store_customer_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers that each pair of stores shares."""
    return shared_customers(CleanTables(spark, source).orders)


def get_first_orders(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each customer's first order time (`first_at`), cohort and any extra aggregates."""
    first_order = F.min(struct("ordered_at", "seq", "store_code")).alias("first")
    by_customer = where_present(orders, "connected_id", "ordered_at").groupBy(
        "connected_id"
    )
    return by_customer.agg(first_order, *extra_aggs).withColumns(
        {
            "first_at": col("first.ordered_at"),
            "cohort_month": month_of("first.ordered_at"),
            "store_code": col("first.store_code"),
        }
    )


def retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort. Collected sets hold at most one entry per month."""
    customers = get_first_orders(
        orders, collect_set(month_of("ordered_at")).alias("months")
    )
    active_counts = materialize(
        customers.select(*COHORT_KEY, explode("months").alias("month"))
        .groupBy(*COHORT_KEY, "month")
        .agg(row_count("active_customers"))
    )
    cohort_sizes = (
        active_counts.filter("month = cohort_month")
        .withColumn("last_month", active_counts.agg(F.max("month")).scalar())
        .withColumn(
            "month", expr("explode(sequence(month, last_month, INTERVAL 1 MONTH))")
        )
        .select(*COHORT_KEY, "month", col("active_customers").alias("cohort_size"))
    )
    return align_measures([cohort_sizes, active_counts], [*COHORT_KEY, "month"]).select(
        *COHORT_KEY,
        calendar_months_between("cohort_month", "month").alias("months_since"),
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly retention for cohorts defined by the month and store of the first order."""
    return retention(CleanTables(spark, source).published_orders)


def build_cohort_funnel(orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Count each cohort's visitors who later booked a session, attended one and attended again."""
    visitors = materialize(get_first_orders(orders).drop("first"))
    is_attended = col("attendance") == 1
    attended_event = when(is_attended, col("event_id"))
    days_since_first_order = datediff(as_date("start_at"), as_date("first_at"))
    conversions = (
        skew_safe_join(
            bookings,
            visitors.select("connected_id", "first_at"),
            ["connected_id"],
            "inner",
        )
        .filter("start_at > first_at")
        .groupBy("connected_id")
        .agg(
            row_count("later_bookings"),
            F.min(when(is_attended, days_since_first_order)).alias("days_to_attend"),
            (F.min(attended_event) < F.max(attended_event)).alias("came_again"),
        )
    )
    histogram = (
        visitors.join(conversions, "connected_id", "left")
        .groupBy(*COHORT_KEY, "days_to_attend")
        .agg(
            row_count("visitors"),
            count("later_bookings").alias("booked"),
            count("days_to_attend").alias("attended"),
            count_if("came_again").alias("attended_again"),
        )
    )
    return (
        with_running_counts(histogram, COHORT_KEY, "days_to_attend", "attended")
        .groupBy(*COHORT_KEY)
        .agg(
            *totals("visitors", "booked", "attended", "attended_again"),
            median("days_to_attend").alias("median_days_to_attend"),
        )
    )


def visit_to_attendance_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Measure conversion from first visit to session booking, attendance and repeat attendance."""
    tables = CleanTables(spark, source)
    return build_cohort_funnel(tables.published_orders, tables.bookings)


def attribute_to_last_visit(
    orders: DataFrame,
    bookings: DataFrame,
    is_hot_key: Column,
    lookback_days: int = ATTRIBUTION_DAYS,
) -> DataFrame:
    """As-of join each booking to the customer's last visit within `lookback_days`.

    Visits and bookings are unioned into one timeline per customer to avoid a many-to-many join.
    Bookings with a null customer or booking time cannot match a visit and bypass the timeline.
    """
    booking_columns = [
        "event_id",
        "member_id",
        "connected_id",
        "booked_at",
        "session_store_code",
    ]
    booking_rows = with_booking_time(bookings).withColumnRenamed(
        "store_code", "session_store_code"
    )
    has_join_keys = expr("connected_id IS NOT NULL AND booked_at IS NOT NULL")
    events = [
        booking_rows.filter(has_join_keys).selectExpr(
            *booking_columns, "booked_at AS at", "true AS is_booking", "seq"
        ),
        where_present(orders, "connected_id", "store_code", "ordered_at").selectExpr(
            "connected_id",
            "ordered_at AS at",
            "false AS is_booking",
            "seq",
            "struct(ordered_at, store_code) AS visit",
        ),
    ]
    timeline = with_previous_value(
        stack(events),
        keys=["connected_id"],
        order=["at", "is_booking", "seq"],
        blocks=BlockSpec(time_bucket("at"), is_hot_key),
        value="visit",
        name="last_visit",
    )
    seconds_since_visit = seconds_between("last_visit.ordered_at", "booked_at")
    is_recent = seconds_since_visit <= lookback_days * DAY
    return stack(
        [timeline.filter("is_booking"), booking_rows.filter(~has_join_keys)]
    ).select(
        *booking_columns,
        when(is_recent, col("last_visit.ordered_at")).alias("visit_at"),
        when(is_recent, col("last_visit.store_code")).alias("visit_store_code"),
        when(is_recent, seconds_since_visit).alias("seconds_since_visit"),
    )


def booking_visit_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each booking to the customer's last store visit in the week before it was made."""
    tables = CleanTables(spark, source)
    is_hot_key = tables.crowded_customers() | tables.crowded_customers("reservations")
    return attribute_to_last_visit(tables.orders, tables.bookings, is_hot_key)


def find_lapsed_customers(
    orders: DataFrame, bookings: DataFrame, run_date: date
) -> DataFrame:
    """Find regulars inactive for at least `LAPSED_AFTER_DAYS` who have no upcoming booking.

    Grouping sets count visit days per store and overall in a single pass.
    """
    visit_days = customer_days(orders).filter(col("date") <= run_date)
    grouping_sets = [["connected_id", "store_code"], ["connected_id", "date"]]
    store_sort_key = when(isnull("date"), struct(-col("days"), "store_code"))
    regulars = (
        visit_days.groupingSets(grouping_sets, "connected_id", "store_code", "date")
        .agg(row_count("days"))
        .groupBy("connected_id")
        .agg(
            F.min(store_sort_key)["store_code"].alias("store_code"),
            count("date").alias("visit_days"),
            F.min("date").alias("first_visit"),
            F.max("date").alias("last_visit"),
        )
        .withColumn("days_away", datediff(lit(run_date), "last_visit").cast("long"))
        .filter(col("visit_days") >= REGULAR_VISIT_DAYS)
    )
    upcoming = bookings.filter(
        (col("planned_attendance") == 1) & (col("start_at") >= run_date)
    )
    avg_gap_days = safe_divide(
        datediff("last_visit", "first_visit"), col("visit_days") - 1
    )
    return (
        regulars.filter(col("days_away") >= LAPSED_AFTER_DAYS)
        .join(upcoming.select("connected_id").distinct(), "connected_id", "left_anti")
        .withColumn("usual_gap_days", avg_gap_days)
        .drop("first_visit")
    )


def lapsed_regulars(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """List lapsed regular customers with no upcoming session, for win-back campaigns."""
    tables = CleanTables(spark, source)
    return find_lapsed_customers(tables.published_orders, tables.bookings, run_date)


def reach_by_university(profiles: DataFrame) -> DataFrame:
    is_active = expr("visit_since_april > 0 OR attendance_since_april > 0")
    reach = profiles.groupBy("university", "grade").agg(
        row_count("customers"),
        expr("count_if(visit > 0) AS visitors"),
        expr("count_if(attendance > 0) AS attendees"),
        expr("count_if(visit > 0 AND attendance > 0) AS visiting_attendees"),
        count_if(is_active).alias("active_since_april"),
        total("visit").alias("visits"),
        total("attendance").alias("attendances"),
    )
    return reach.withColumn("attendee_share", safe_divide("attendees", "customers"))


def university_reach(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count store visitors and session attendees by university and grade."""
    return reach_by_university(
        build_profiles_as_of(CleanTables(spark, source), run_date)
    )
