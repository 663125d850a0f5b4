"""Persisted order and reservation state needed to recompute the metrics for any day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex

from brewtally.functions.times import as_date
from brewtally.operators.columns import where_present
from brewtally.operators.dedup import keep_first
from brewtally.operators.stores import with_store_code
from brewtally.plans.tables.orders import ORDER_KEY, validate_orders
from brewtally.plans.tables.reservations import (
    read_countable_reservations,
    enrich_reservations,
    validate_reservations,
)
from brewtally.session import materialize, run_concurrently
from brewtally.sinks.sliced import KeyedTable, time_slice_expr
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import Feeds
from brewtally.sources.schemas import RESERVATION_HEADERS


@dataclass(frozen=True)
class ActivityBatch:
    """A batch of valid, timestamped order and reservation rows, including duplicates.

    Most reservation columns are only needed for deduplication, so a SHA-256 digest replaces them.
    """

    orders: DataFrame
    reservations: DataFrame

    @classmethod
    def of(cls, feeds: Feeds) -> ActivityBatch:
        stores = feeds.read("stores")
        orders = validate_orders(feeds.read("drink_orders")).accepted
        digest = unhex(sha2(to_json(struct(*RESERVATION_HEADERS)), 256))
        versions = validate_reservations(read_countable_reservations(feeds)).accepted
        reservations = enrich_reservations(
            versions.withColumn("digest", digest), stores
        )
        return cls(
            with_store_code(where_present(orders, "ordered_at"), stores).select(
                "seq", *ORDER_KEY, "store_code"
            ),
            where_present(reservations, "start_at").select(
                *"seq digest start_at store_code attendance planned_attendance cancell".split()
            ),
        )

    def read_once(self) -> ActivityBatch:
        tasks = [
            lambda: materialize(self.orders),
            lambda: materialize(self.reservations),
        ]
        return ActivityBatch(*run_concurrently(self.orders.sparkSession, tasks))

    def days(self) -> DataFrame:
        timestamps = self.orders.select("ordered_at").union(
            self.reservations.select("start_at")
        )
        return timestamps.select(as_date("ordered_at").alias("date")).distinct()


class ActivityHistory:
    """Deduplicated orders and reservations, partitioned by time.

    Duplicates have the same date, so they always fall in the same partition.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = spark = warehouse.spark
        self.orders = KeyedTable(
            warehouse, "state/orders", time_slice_expr(spark, "ordered_at"), ORDER_KEY
        )
        self.reservations = KeyedTable(
            warehouse,
            "state/reservations",
            time_slice_expr(spark, "start_at"),
            ["digest"],
        )

    def load(self, batch: ActivityBatch) -> None:
        """Overwrite the history with the deduplicated batch."""
        writes = [
            lambda: self.orders.replace(keep_first(batch.orders, ORDER_KEY)),
            lambda: self.reservations.replace(
                keep_first(batch.reservations, ["digest"])
            ),
        ]
        run_concurrently(self._spark, writes)

    def absorb(self, batch: ActivityBatch) -> None:
        merges = [
            lambda: self.orders.merge(
                batch.orders, lambda df: keep_first(df, ORDER_KEY)
            ),
            lambda: self.reservations.merge(
                batch.reservations, lambda df: keep_first(df, ["digest"])
            ),
        ]
        run_concurrently(self._spark, merges)
