"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from brewtally.operators import sequences
from brewtally.operators.joins import skew_safe_join
from brewtally.plans.refresh import period_close
from brewtally.plans.reports import customers, goal_tracking, sessions, store_traffic
from brewtally.plans.tables import kpis
from brewtally.plans.tables.clean import CleanTables
from brewtally.plans.tables.orders import (
    build_orders,
    deduplicate_and_number_orders,
    validate_orders,
)
from brewtally.plans.tables.profiles import build_profiles_as_of
from brewtally.plans.tables.reservations import read_countable_reservations
from brewtally.policy import RUN_DATE, Period
from tests.building import settings

PLANS = {
    "daily": lambda clean: kpis.build_daily_kpis(
        clean.orders, clean.reservations, clean.stores, clean.views, clean.daily_goals
    ),
    "profiles": lambda clean: build_profiles_as_of(clean, RUN_DATE),
    "shift reports": lambda clean: clean.shift_reports,
    "fiscal": lambda clean: goal_tracking.roll_up_fiscal(
        clean.orders, clean.reservations
    ),
    "rolling": lambda clean: store_traffic.active_customers(clean.orders),
    "as-of": lambda clean: customers.attribute_to_last_visit(
        clean.orders, clean.bookings, lit(True)
    ),
    "overlaps": lambda clean: sessions.find_overlapping_bookings(clean.bookings),
}


@pytest.fixture
def tables(spark, messy):
    return CleanTables(spark, messy)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", PLANS)
def test_no_python_udf_cross_join_single_partition_or_forced_broadcast(
    spark, tables, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(PLANS[name](tables))
    assert "FileScan" in plan
    assert not re.search("Python|Arrow|Cartesian|SinglePartition|Broadcast", plan)


def test_kpis_prune_order_columns_and_parse_timestamps_once(tables, plan_of):
    plan = plan_of(kpis.visits_per_day(tables.orders))
    (scan,) = (line for line in plan.splitlines() if "drink_orders" in line)
    assert "IsNotNull(order_id)" in scan
    assert (
        re.findall(r"(\w+):", scan.partition("struct<")[2])
        == "seq connected_id order_id store ordered_at".split()
    )
    assert plan.count("RLIKE(ordered_at") == 1


def test_orders_are_partially_deduplicated_before_shuffle(tables, plan_of):
    assert re.search("WindowGroupLimit .* Partial", plan_of(tables.orders))


def test_orders_without_hot_keys_are_deduplicated_and_numbered_in_one_shuffle(
    tables, plan_of
):
    valid_df = validate_orders(tables.feeds.read("drink_orders")).accepted
    assert (
        plan_of(deduplicate_and_number_orders(valid_df, lit(False))).count("Exchange")
        == 1
    )


def test_order_timestamps_are_parsed_once_with_hot_key(tables, plan_of, monkeypatch):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 64)
    feed = build_orders(tables.feeds)
    plans = plan_of(feed.rows) + plan_of(feed.screening.rejected)
    assert "_block" in plans and not re.search(r"RLIKE\(ordered_at|drink_orders", plans)


def test_archived_reservations_bypass_the_exclusion_join(spark, tables, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(read_countable_reservations(tables.feeds))
    archive_plan, _, join_plan = plan.partition("LeftAnti")
    assert (
        "Not(EqualNullSafe(origin,live))" in archive_plan
        and "Exchange" not in archive_plan
    )
    assert "[EqualNullSafe(origin,live)" in join_plan


def test_period_close_pushes_down_start_month_filter(spark, messy, plan_of):
    warehouse = period_close.ensure_published(
        spark, messy, None, *period_close.CLOSE_TABLES
    )
    for df in period_close.read_close_inputs(
        warehouse, Period.of_months("202509", "202511")
    ):
        assert "GreaterThanOrEqual(table_month,2025-09-01)" in plan_of(df)


def test_skew_join_splits_hot_key_between_two_aggregations(spark, plan_of):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("first"))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_conf):
        spans_df = (
            skew_safe_join(df, min_ids_df, ["key"])
            .groupBy("key")
            .agg(F.max(expr("id - first")).alias("span"))
        )
        max_span_df = spans_df.agg(F.max("span"))
        assert max_span_df.collect() == [(199_998,)]
        assert "skew=true" in plan_of(max_span_df)
