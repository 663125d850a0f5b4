"""Incremental upsert of profiles for customers with new activity."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from brewtally.operators.columns import where_present
from brewtally.operators.joins import skew_safe_join, stack
from brewtally.plans.incremental.arrivals import (
    ACTIVITY_FEEDS,
    ArchiveOnlyFeeds,
    IncrementalFeeds,
)
from brewtally.plans.tables.orders import clean_orders
from brewtally.plans.tables.profiles import PROFILE_COLUMNS, build_profiles
from brewtally.plans.tables.reservations import (
    clean_reservations,
    read_countable_reservations,
)
from brewtally.policy import RUN_DATE, fiscal_year_start
from brewtally.session import discarding_steps, materialize
from brewtally.sinks.sliced import KeyedTable, key_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Feeds, Source, open_feeds


def _build_profiles_for_subset(
    feeds: Feeds, filter_rows: Callable[[DataFrame], DataFrame], since: date
) -> DataFrame:
    """Build profiles from the raw orders and reservations selected by `filter_rows`."""
    stores = feeds.read("stores")
    orders = clean_orders(filter_rows(feeds.read("drink_orders")), stores).rows
    reservations = clean_reservations(
        filter_rows(read_countable_reservations(feeds)), stores
    ).rows
    return build_profiles(orders, reservations, stores, since)


def get_distinct_customers(feeds: Feeds) -> DataFrame:
    customer_ids = stack(
        feeds.read(feed).select("connected_id") for feed in ACTIVITY_FEEDS
    )
    return where_present(customer_ids, "connected_id").distinct()


def update_profiles(
    table: KeyedTable, feeds: Feeds, customers: DataFrame, since: date
) -> None:
    """Rebuild the given customers' profiles, inserting, updating or deleting rows as needed.

    Duplicate rows share a customer key, so it is safe to filter by customer before cleaning.
    """
    rebuilt_profiles = _build_profiles_for_subset(
        feeds,
        lambda raw: skew_safe_join(raw, customers, ["connected_id"], "left_semi"),
        since,
    )
    table.restate(customers, rebuilt_profiles, table.labels(customers))


def diff_profiles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each profile in either table with its `change` type; deleted rows keep old values."""
    profile = struct(*PROFILE_COLUMNS)
    old = before.select("connected_id", profile.alias("old"))
    new = after.select("connected_id", profile.alias("new"))
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") != col("new"), "updated")
        .otherwise("unchanged")
    )
    joined = old.join(new, "connected_id", "full").withColumn(
        "shown", coalesce("new", "old")
    )
    return joined.select("shown.*", change_type.alias("change"))


@discarding_steps()
def user_profile_upsert(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert profiles from live and newly archived rows, and return each with its change type.

    Profiles include counts since the start of the fiscal year, so each year has its own table.
    The first run of a fiscal year initializes that table from the archive.
    """
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    since = fiscal_year_start(run_date)
    table_name = f"current_profiles_{since.year}"
    table = KeyedTable(
        warehouse, table_name, key_slice_expr(spark, "connected_id"), ["connected_id"]
    )
    incremental_feeds = IncrementalFeeds(feeds, warehouse, table_name)
    if not table.exists():
        table.replace(
            _build_profiles_for_subset(ArchiveOnlyFeeds(feeds), lambda raw: raw, since)
        )
        incremental_feeds.mark_absorbed()
    before = table.read()
    update_profiles(
        table, feeds, materialize(get_distinct_customers(incremental_feeds)), since
    )
    incremental_feeds.mark_absorbed()
    return diff_profiles(before, table.read())
