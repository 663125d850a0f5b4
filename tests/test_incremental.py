"""Test that incremental updates match a full rebuild, survive interruption and are idempotent."""

import pytest

from brewtally.operators import sequences
from brewtally.plans.incremental.booking_upsert import reservation_status_upsert
from brewtally.plans.incremental.kpi_restatement import daily_kpi_restatement
from brewtally.plans.incremental.order_merge import order_file_merge
from brewtally.plans.incremental.order_withdrawal import order_file_withdrawal
from brewtally.plans.incremental.profile_upsert import user_profile_upsert
from brewtally.plans.tables.reservations import RESERVATION_COLUMNS
from brewtally.sinks.sliced import KeyedTable
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources.exports import CLUB_TAB, EXCLUSION_TAB
from brewtally.sources.schemas import ORDER_HEADERS, RESERVATION_HEADERS, STORE_HEADERS
from tests.building import STORES, csv_bytes, inbox, order, reservation, write_files
from tests.comparing import (
    assert_rows,
    assert_same_rows,
    run_reference_sql,
    to_sorted_tuples,
)
from tests.stopping import stopped_before_publishing

ACTIVITY_FEEDS = ("drink_orders", "reservations")


def archive_only(feed_rows):
    return {
        **feed_rows,
        **{
            feed: [row for row in feed_rows[feed] if row["origin"] != "live"]
            for feed in ACTIVITY_FEEDS
        },
    }


def test_interrupted_booking_upsert_leaves_table_unchanged(
    spark, messy, messy_rows, feeds, destination
):
    warehouse = Warehouse(spark, destination)
    reservation_status_upsert(spark, feeds(**archive_only(messy_rows)), destination)
    before = warehouse.contents("current_bookings")
    with stopped_before_publishing("current_bookings"):
        reservation_status_upsert(spark, messy, destination)
    assert warehouse.contents("current_bookings") == before
    merged_df = reservation_status_upsert(spark, messy, destination)
    assert_same_rows(merged_df, run_reference_sql("reservation_status_upsert", messy))


def test_restatement_updates_only_days_with_live_rows_and_is_idempotent(
    spark, feeds, destination
):
    archived = [order(1, "2025-01-01"), order(2, "2025-02-01"), order(3, "2025-02-02")]
    live = [
        order(2, "2025/2/1", origin="live", store="南店"),
        order(4, "2025-02-01", origin="live"),
    ]
    warehouse = Warehouse(spark, destination)
    daily_kpi_restatement(spark, feeds(drink_orders=archived), destination)
    january_partition = warehouse.contents("daily_actuals").slices["2025-01"]

    source = feeds(drink_orders=archived + live)
    changes_df = daily_kpi_restatement(spark, source, destination)
    assert_rows(
        changes_df,
        "store_code visit_total visit_total_change visit_du_change",
        [(101, 2, 1, 0)],
    )
    assert warehouse.contents("daily_actuals").slices["2025-01"] == january_partition
    assert daily_kpi_restatement(spark, source, destination).isEmpty()
    assert_rows(warehouse.read("daily_actuals"), "visit_total", [(1,), (1,), (2,)])


def test_profile_upsert_matches_full_rebuild(spark, messy_rows, feeds, destination):
    relocated_customer_rows = order(1, "2025-01-01", "U777", seq=2**30), reservation(
        9, 777, store="OVERSEAS", origin="live", seq=2**30
    )
    other_orders = [
        order(1, "2025-01-01", "new", origin="live", seq=2**31),
        order(1, None, "idle", seq=2**32),
    ]
    feed_rows = {
        **messy_rows,
        "drink_orders": [
            *messy_rows["drink_orders"],
            relocated_customer_rows[0],
            *other_orders,
        ],
        "reservations": [*messy_rows["reservations"], relocated_customer_rows[1]],
    }
    source = feeds(**feed_rows)
    before, after = (
        {
            row[0]: row
            for row in to_sorted_tuples(run_reference_sql("user_profiles", folder))
        }
        for folder in (feeds(**archive_only(feed_rows)), source)
    )

    def get_change_type(customer):
        if customer in before and customer in after:
            return "unchanged" if before[customer] == after[customer] else "updated"
        return "deleted" if customer in before else "inserted"

    expected = [
        (*row, get_change_type(customer))
        for customer, row in {**before, **after}.items()
    ]
    assert {row[-1] for row in expected} == {
        "inserted",
        "updated",
        "unchanged",
        "deleted",
    }
    assert_rows(user_profile_upsert(spark, source, destination), "", expected)
    rerun_df = user_profile_upsert(spark, source, destination)
    assert_rows(rerun_df, "", [(*row, "unchanged") for row in after.values()])


def test_merge_continues_visit_counts_in_file_order_for_skewed_customer(
    spark, feeds, monkeypatch
):
    monkeypatch.setattr(sequences, "CROWDED_ROWS", 64)
    orders = [order(i, "2025-01-01") for i in range(1, 151)]
    files = {
        "orders/b.csv": csv_bytes(ORDER_HEADERS, orders[70:]),
        "orders/a.csv": csv_bytes(ORDER_HEADERS, orders[5:80]),
    }
    merged_df = order_file_merge(
        spark, feeds(drink_orders=orders[:10], inbox_files=inbox(files))
    )
    assert_rows(merged_df, "order_id visit_count", [(i, i) for i in range(1, 151)])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (daily_kpi_restatement, "daily_actuals"),
        (user_profile_upsert, "current_profiles_2025"),
        (reservation_status_upsert, "current_bookings"),
    ],
)
def test_late_arriving_archive_rows_are_ingested_once(
    spark, feeds, tmp_path, job, table
):
    orders = [
        order(1, "2025-01-01"),
        order(2, "2025-02-02", "U3", file_name="late.csv"),
    ]
    bookings = [reservation(1, 1, "参加予定"), reservation(1, 1), reservation(1, 2)]
    updated, rebuilt = (
        Warehouse(spark, str(tmp_path / name)) for name in ("updated", "rebuilt")
    )
    job(
        spark,
        feeds(drink_orders=orders[:1], reservations=bookings[:1]),
        updated.root.uri,
    )
    source = feeds(drink_orders=orders, reservations=bookings)
    job(spark, source, rebuilt.root.uri)
    assert to_sorted_tuples(updated.read(table)) != to_sorted_tuples(
        rebuilt.read(table)
    )
    for _ in range(2):
        before = updated.contents(table)
        job(spark, source, updated.root.uri)
        assert_same_rows(updated.read(table), rebuilt.read(table))
    assert updated.contents(table) == before


def test_late_export_that_sorts_first_does_not_duplicate_versions(
    spark, tmp_path, destination
):
    def build_archive_csv(status):
        return csv_bytes(RESERVATION_HEADERS, [reservation(1, 1, status)], "cp932")

    tabs = ["0_live", f"1_{EXCLUSION_TAB}", f"2_{CLUB_TAB}"]
    files = {f"sheets/reservations/{tab}/a.csv": b"" for tab in tabs}
    files["stores.csv"] = csv_bytes(STORE_HEADERS, STORES)
    for name, status in [("b", "参加"), ("a", "参加予定")]:
        files[f"reservations/{name}.csv"] = build_archive_csv(status)
        merged_df = reservation_status_upsert(
            spark, write_files(tmp_path / "in", files), destination
        )
    assert_rows(merged_df, "attendance versions status_changed", [(1, 2, True)])


def test_booking_upsert_overwrites_edited_live_row_and_keeps_all_columns(
    spark, feeds, destination
):
    for status in ("参加予定", "参加"):
        source = feeds(
            reservations=[reservation(1, 1, status, origin="live")], clubs=None
        )
        merged_df = reservation_status_upsert(spark, source, destination)
    assert_rows(merged_df, "attendance versions", [(1, 1)])
    stored_df = Warehouse(spark, destination).read("current_bookings")
    assert set(RESERVATION_COLUMNS) <= set(stored_df.columns)


def test_withdrawals_are_retryable_idempotent_and_cumulative(spark, feeds, destination):
    records = [
        (1, "a", "茶"),
        (2, "a", None),
        (3, "c", None),
        (1, "b", "水"),
        (4, "c", None),
    ]
    source = feeds(
        drink_orders=[
            order(order_id, None, file_name=name, drink=drink)
            for order_id, name, drink in records
        ]
    )

    def withdraw(*prefixes):
        changes_df = order_file_withdrawal(spark, source, destination, prefixes)
        return to_sorted_tuples(
            changes_df, "order_id", "change", "old_visit_count", "visit_count", "drink"
        )

    assert withdraw() == []
    with stopped_before_publishing("standing_orders"):
        withdraw("a")
    assert withdraw("a") == [
        (1, "replaced", 1, 2, "水"),
        (2, "deleted", 2, None, None),
        (3, "renumbered", 3, 1, None),
        (4, "renumbered", 4, 3, None),
    ]
    assert withdraw("a") == []
    assert withdraw("b") == [
        (1, "deleted", 2, None, None),
        (4, "renumbered", 3, 2, None),
    ]
    stored_df = Warehouse(spark, destination).read("standing_orders")
    assert_rows(stored_df, "order_id visit_count", [(3, 1), (4, 2)])


def test_withdrawal_continues_visit_counts_without_replacing_earlier_orders(
    spark, feeds, destination, monkeypatch
):
    replaced_ids = []
    original_exchange = KeyedTable.exchange

    def spy_on_exchange(table, old_df, new_df):
        replaced_ids.extend(to_sorted_tuples(old_df, "order_id"))
        original_exchange(table, old_df, new_df)

    monkeypatch.setattr(KeyedTable, "exchange", spy_on_exchange)
    files = {
        "a": [(1, "U1"), (2, "U1"), (3, "U2"), (4, None)],
        "b": [(5, "U1"), (6, "U2"), (7, None), (8, None)],
        "c": [(9, "U1"), (5, "U1"), (7, None), (10, "U3"), (11, "U2")],
    }
    orders = [
        order(order_id, None, customer, file_name=name)
        for name, rows in files.items()
        for order_id, customer in rows
    ]
    order_file_withdrawal(spark, feeds(drink_orders=orders), destination, ["b"])
    expected_visit_counts = {
        1: 1,
        2: 2,
        3: 1,
        4: None,
        5: 4,
        7: None,
        9: 3,
        10: 1,
        11: 2,
    }
    stored_df = Warehouse(spark, destination).read("standing_orders")
    assert_rows(stored_df, "order_id visit_count", list(expected_visit_counts.items()))
    assert sorted(replaced_ids) == [(5,), (6,), (7,), (8,), (9,), (11,)]
