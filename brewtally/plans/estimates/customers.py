"""Estimate distinct customers, return gaps and heavy hitters from sketches and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    xxhash64,
)

from brewtally.functions.aggregates import row_count
from brewtally.operators.columns import where_present
from brewtally.operators.quantiles import percentile, with_running_counts
from brewtally.plans.reports.store_traffic import customer_days, with_return_gaps
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.kpis import MONTH_KEY, group_by_month_and_store
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source

CUSTOMER_SKETCHES = "customer_sketches"

# 2**14 HyperLogLog registers take at most 16 kB and have a standard error below 1%.
SKETCH_BITS = 14

GAP_PERCENTILES = (50, 90, 99)

# Tracking this many keys keeps the count error below 0.1% of a store's orders. A 0.75% threshold
# therefore finds every key with at least 1% of the orders and none with less than 0.5%.
TRACKED_KEYS = 4000
FREQUENT_SHARE_THRESHOLD = 0.0075


def sketch_customers(orders: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch per month and store.

    Keys are hashed first because the sketch ignores empty strings.
    """
    return group_by_month_and_store(
        where_present(orders, "connected_id"), "ordered_at"
    ).agg(
        row_count("order_count"),
        hll_sketch_agg(xxhash64("connected_id"), SKETCH_BITS).alias("customers"),
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and store. Null keys mark rollup totals."""
    return sketches.cube(*MONTH_KEY).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
    )


def approx_unique_customers(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Write a sketch per month and store, then merge them to estimate customers for each rollup."""
    sketches = sketch_customers(CleanTables(spark, source).published_orders)
    return estimate_customers(
        Warehouse(spark, destination).overwrite(CUSTOMER_SKETCHES, sketches)
    )


def compute_gap_percentiles(orders: DataFrame) -> DataFrame:
    """Compute percentiles of the days between customer visits, per store and overall.

    Gaps are whole days, so their histogram is exact and as compact as a quantile sketch.
    """
    gaps = where_present(with_return_gaps(customer_days(orders)), "days_to_next")
    grouping_sets = [["store_code", "days_to_next"], ["days_to_next"]]
    histogram = gaps.groupingSets(grouping_sets, "store_code", "days_to_next").agg(
        row_count("gaps")
    )
    return (
        with_running_counts(histogram, ["store_code"], "days_to_next", "gaps")
        .groupBy("store_code")
        .agg(
            F.sum("gaps").alias("gap_count"),
            *(
                percentile("days_to_next", pct).alias(f"p{pct}_days")
                for pct in GAP_PERCENTILES
            ),
            F.max("days_to_next").alias("max_days"),
        )
    )


def approx_return_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median and tail percentiles of days between visits, per store and overall."""
    return compute_gap_percentiles(CleanTables(spark, source).published_orders)


def find_frequent_keys(
    orders: DataFrame, min_share: float = FREQUENT_SHARE_THRESHOLD
) -> DataFrame:
    """Return the customer keys whose estimated share of a store's orders is at least `min_share`.

    Each task shuffles one frequent-items sketch per store instead of a count per customer.
    """
    top_k = expr(f"approx_top_k(connected_id, {int(2 / min_share)}, {TRACKED_KEYS})")
    return (
        where_present(orders, "connected_id")
        .groupBy("store_code")
        .agg(top_k.alias("top"), row_count("store_orders"))
        .select(
            "store_code",
            inline("top").alias("connected_id", "orders_estimate"),
            "store_orders",
        )
        .filter(col("orders_estimate") >= min_share * col("store_orders"))
    )


def approx_frequent_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer keys with a suspicious share of a store's orders, such as shared cards."""
    return find_frequent_keys(CleanTables(spark, source).published_orders)
