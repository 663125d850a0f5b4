"""SCD Type 2 history of each customer's university, faculty and grade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from brewtally.functions.times import time_bucket
from brewtally.operators.columns import where_present
from brewtally.operators.sequences import BlockSpec, collapse_runs
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.profiles import STUDENT_ATTRIBUTES
from brewtally.sinks.warehouse import Destination, Warehouse
from brewtally.sources import Source

ATTRIBUTE_HISTORY = "customer_attribute_history"


def build_attribute_versions(orders: DataFrame, is_hot_customer: Column) -> DataFrame:
    """Build one version per run of consecutive equal values in time order, ignoring nulls."""
    attribute_values = where_present(orders, "connected_id", "ordered_at").unpivot(
        ["connected_id", "ordered_at", "seq"],
        list(STUDENT_ATTRIBUTES),
        "attribute",
        "value",
    )
    runs = collapse_runs(
        where_present(attribute_values, "value"),
        keys=["connected_id", "attribute"],
        order=["ordered_at", "seq"],
        blocks=BlockSpec(time_bucket("ordered_at"), is_hot_customer),
        value="value",
    )
    return runs.selectExpr(
        "connected_id",
        "attribute",
        "run_no AS version_no",
        "value AS attribute_value",
        "run_start AS valid_from",
        "next_start AS valid_to",
        "run_length AS order_count",
        "next_start IS NULL AS is_current",
    )


def customer_attribute_history(
    spark: SparkSession, source: Source, destination: Destination = None
) -> DataFrame:
    """Publish every version of each customer's attributes; profiles keep only the latest."""
    tables = CleanTables(spark, source, store_codes=False)
    versions = build_attribute_versions(tables.orders, tables.crowded_customers())
    return Warehouse(spark, destination).overwrite(ATTRIBUTE_HISTORY, versions)
