"""Maintain a deduplicated orders table from the order stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from brewtally.operators.stores import with_store_code
from brewtally.plans.tables.orders import ORDER_KEY, validate_orders
from brewtally.session import run_concurrently
from brewtally.sinks.sliced import KeyedTable, time_slice_expr
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source, open_feeds
from brewtally.streaming.runner import TriggerOptions, quarantine_batch, run_stream

STREAMED_ORDERS = "streamed_orders"


def first_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate by order key, keeping the row with the lowest `seq` and summing `copies`."""
    value_columns = [
        name for name in rows.columns if name not in (*ORDER_KEY, "copies")
    ]
    return rows.groupBy(*ORDER_KEY).agg(
        *(min_by(name, "seq").alias(name) for name in value_columns),
        F.sum("copies").alias("copies"),
    )


class OrderState:
    """Deduplication state: each order's `seq`, `store_code`, `copies` and the columns in `cells`.

    Duplicates share an order timestamp, so they land in the same partition however late they are.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        stores: DataFrame,
        cells: Sequence[str] = (),
    ):
        self.table = KeyedTable(
            warehouse, name, time_slice_expr(warehouse.spark, "ordered_at"), ORDER_KEY
        )
        self._stores = stores
        self._cells = cells

    def absorb(self, valid_df: DataFrame, batch_id: int) -> list[str]:
        """Upsert a batch of valid rows exactly once, and return the affected partitions."""
        initial_count = lit(1).cast("long").alias("copies")
        enriched_df = with_store_code(valid_df, self._stores)
        updates_df = enriched_df.select(
            *ORDER_KEY, "seq", "store_code", *self._cells, initial_count
        )
        return self.table.merge(updates_df, first_copies, batch_id)


def stream_order_dedup(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Deduplicate archived and live orders as they arrive, counting each order's occurrences."""
    feeds = open_feeds(spark, source)
    warehouse = Warehouse(spark, destination)
    state = OrderState(
        warehouse, STREAMED_ORDERS, feeds.read("stores"), cells=["store", "drink"]
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation = validate_orders(batch_df)
        valid_df = validation.accepted
        rejected_df = validation.rejected
        run_concurrently(
            spark,
            [
                lambda: state.absorb(valid_df, batch_id),
                lambda: quarantine_batch(
                    warehouse, STREAMED_ORDERS, rejected_df, batch_id
                ),
            ],
        )

    stream_df = feeds.stream("drink_orders", pace.files_per_batch)
    run_stream(stream_df, apply_batch, warehouse, STREAMED_ORDERS, pace)
    return state.table.read().select(
        *"connected_id order_id ordered_at seq store store_code drink copies".split()
    )
