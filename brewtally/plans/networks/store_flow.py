"""PageRank of stores, based on customer transitions between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from brewtally.functions.aggregates import row_count
from brewtally.functions.times import time_bucket
from brewtally.operators.columns import where_present
from brewtally.operators.graphs import page_rank
from brewtally.operators.joins import align_measures
from brewtally.operators.sequences import BlockSpec, with_previous_value
from brewtally.plans.tables.clean import CleanTables
from brewtally.policy import GUEST_CARD
from brewtally.session import materialize
from brewtally.sources import Source


def count_store_transitions(orders: DataFrame, is_hot_key: Column) -> DataFrame:
    """(source, target, weight): how often a customer's next order was at another store."""
    customer_orders = where_present(orders, "ordered_at", "store_code").filter(
        col("connected_id") != GUEST_CARD
    )
    transitions = with_previous_value(
        customer_orders.select(
            "connected_id", "ordered_at", "seq", col("store_code").alias("target")
        ),
        keys=["connected_id"],
        order=["ordered_at", "seq"],
        blocks=BlockSpec(time_bucket("ordered_at"), is_hot_key),
        value="target",
        name="source",
    )
    return (
        transitions.filter("source != target")
        .groupBy("source", "target")
        .agg(row_count("weight"))
    )


def rank_hubs(transitions: DataFrame) -> DataFrame:
    measures = [
        transitions.selectExpr("target AS store_code", "weight AS moves_in"),
        transitions.selectExpr("source AS store_code", "weight AS moves_out"),
        page_rank(transitions).toDF("store_code", "flow_rank"),
    ]
    return align_measures(measures, ["store_code"])


def store_flow_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank stores by PageRank: the long-run share of customers arriving from other stores."""
    tables = CleanTables(spark, source)
    return rank_hubs(
        materialize(count_store_transitions(tables.orders, tables.crowded_customers()))
    )
