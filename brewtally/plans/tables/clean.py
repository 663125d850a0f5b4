"""Cleaned feeds exposed as lazy DataFrames for downstream jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from brewtally.operators.dedup import keep_last
from brewtally.operators.sequences import is_hot_key
from brewtally.plans.tables.brochures import clean_brochures
from brewtally.plans.tables.goals import build_daily_goals, build_monthly_goals
from brewtally.plans.tables.orders import ALL_STORE_ORDERS, clean_orders
from brewtally.plans.tables.reservations import (
    clean_reservations,
    read_countable_reservations,
    current_bookings,
    get_latest_clubs,
)
from brewtally.plans.tables.sessions import build_sessions
from brewtally.plans.tables.shift_reports import clean_shift_reports, read_common_fields
from brewtally.plans.tables.views import clean_views
from brewtally.policy import KPI_STORES, PUBLISHED_STORES
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import Feeds, Source, open_feeds
from brewtally.sources.feeds import DelegatingFeeds, empty_feed


class RefreshedFeeds(DelegatingFeeds):
    """A source that reuses the cleaned orders written to `warehouse` by a refresh.

    Cleaning the orders dominates the cost of most reports; this source lets them skip that step.
    """

    def __init__(self, feeds: Feeds, warehouse: Warehouse):
        super().__init__(feeds)
        self.clean_orders = warehouse.read(ALL_STORE_ORDERS)


class CleanTables:
    """Lazy access to the cleaned feeds.

    Nothing is materialized, so a job reads and shuffles only the columns it uses. Jobs that do
    not need store codes can pass `store_codes=False` to run without the store lookup table.
    """

    def __init__(self, spark: SparkSession, source: Source, store_codes: bool = True):
        self.feeds = open_feeds(spark, source)
        self._store_codes = store_codes

    def crowded_customers(self, feed: str = "drink_orders") -> Column:
        """Return a predicate for hot keys: customers with too many rows to sort in one task."""
        return is_hot_key(self.feeds.read(feed), "connected_id")

    @cached_property
    def stores(self) -> DataFrame:
        if self._store_codes:
            return self.feeds.read("stores")
        return empty_feed(self.feeds.spark, "stores")

    @cached_property
    def orders(self) -> DataFrame:
        """The orders of all stores, without `visit_count`."""
        if isinstance(self.feeds, RefreshedFeeds):
            return self.feeds.clean_orders.drop("visit_count")
        return clean_orders(self.feeds.read("drink_orders"), self.stores).rows

    @cached_property
    def published_orders(self) -> DataFrame:
        return self.orders.filter(PUBLISHED_STORES.covers())

    @cached_property
    def kpi_orders(self) -> DataFrame:
        return self.orders.filter(KPI_STORES.covers())

    @cached_property
    def reservations(self) -> DataFrame:
        """All distinct versions of each booking, without club names and goals."""
        return clean_reservations(
            read_countable_reservations(self.feeds), self.stores
        ).rows

    @cached_property
    def bookings(self) -> DataFrame:
        """The latest version of each booking, without club names and goals."""
        return current_bookings(read_countable_reservations(self.feeds), self.stores)

    @cached_property
    def clubs(self) -> DataFrame:
        return get_latest_clubs(self.feeds.read("clubs"))

    @cached_property
    def current_sessions(self) -> DataFrame:
        """The latest version of each session."""
        return keep_last(build_sessions(self.feeds).rows, ["event_id"])

    @cached_property
    def shift_reports(self) -> DataFrame:
        return clean_shift_reports(read_common_fields(self.feeds), self.stores).rows

    @cached_property
    def views(self) -> DataFrame:
        return clean_views(self.feeds.read("video_views")).rows

    @cached_property
    def brochures(self) -> DataFrame:
        return clean_brochures(self.feeds.read("brochure_actions"), self.stores).rows

    @cached_property
    def daily_goals(self) -> DataFrame:
        return build_daily_goals(self.feeds).rows

    @cached_property
    def monthly_goals(self) -> DataFrame:
        return build_monthly_goals(self.feeds).rows
