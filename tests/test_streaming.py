"""Test that streams converge to the batch result across micro-batch splits and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from time import sleep

import pyarrow.parquet as pq
import pytest

from brewtally.jobs import all_jobs
from brewtally.sinks.sliced import TIME_SLICE_SETTING
from brewtally.sinks.warehouse import Warehouse
from brewtally.streaming.attendee_orders import stream_attendee_orders
from brewtally.streaming.orders import stream_order_dedup
from brewtally.streaming.runner import TriggerOptions
from brewtally.streaming.stays import stream_customer_stays
from tests.building import (
    STORES,
    at,
    order,
    reservation,
    settings,
    write_feeds,
    write_rows,
)
from tests.comparing import assert_rows, assert_same_rows, run_reference_sql
from tests.stopping import stopped_before_publishing

# Job name -> (last table published in each micro-batch, streaming source feeds).
STREAMS = {
    "stream_order_dedup": ("quarantine/streamed_orders", ["drink_orders"]),
    "stream_daily_kpis": ("streamed_daily_kpis", ["drink_orders", "video_views"]),
    "stream_pending_backlog": ("streamed_backlog", ["reservations"]),
    "stream_shift_reports": ("quarantine/streamed_shift_reports", ["form_responses"]),
    "stream_customer_stays": ("customer_stays", ["drink_orders"]),
    "stream_attendee_orders": ("attendee_orders", ["drink_orders", "reservations"]),
    "stream_brochure_goals": ("brochure_goal_progress", ["brochure_actions"]),
}
QUARANTINES = {
    "stream_order_dedup": "order_table",
    "stream_shift_reports": "shift_report_table",
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_interrupted_micro_batch(
    spark, name, messy, messy_rows, tmp_path, destination
):
    last_table, stream_feeds = STREAMS[name]
    shuffled = {
        feed: random.Random(2).sample(messy_rows[feed], len(messy_rows[feed]))
        for feed in stream_feeds
    }
    source = write_feeds(
        tmp_path / "feeds", **{**messy_rows, **dict.fromkeys(stream_feeds, [])}
    )

    def write_batch_and_run(batch):
        for feed, rows in shuffled.items():
            write_rows(
                Path(source, f"{feed}.parquet", f"part{batch}.parquet"),
                feed,
                rows[batch::3],
            )
        return all_jobs()[name](spark, source, destination)

    write_batch_and_run(0)
    with stopped_before_publishing(last_table):
        write_batch_and_run(1)
    assert_same_rows(write_batch_and_run(2), run_reference_sql(name, messy))
    if name in QUARANTINES:
        rejected = run_reference_sql("rejected_rows", messy)["table_name"].to_pylist()
        assert Warehouse(spark, destination).read(last_table).count() == rejected.count(
            QUARANTINES[name]
        )


@pytest.mark.parametrize("time_slice", ["month", "day"])
def test_late_order_merges_stays_and_lower_seq_duplicate_splits_them(
    spark, feeds, destination, time_slice
):
    times = [
        "2025-01-31 20:00",
        "2025-01-31 21:30",
        "2025-01-31 23:00",
        "2025-02-01 02:00",
        "2025-02-01 04:00",
    ]
    source = feeds(drink_orders=[order(1, time) for time in times])

    def write_batch_and_run(filename, **overrides):
        late_order = order(2, "2025-02-01 00:30", **overrides)
        write_rows(
            Path(source, "drink_orders.parquet", filename),
            "drink_orders",
            [late_order] if overrides else [],
        )
        return stream_customer_stays(spark, source, destination).select(
            "store_code", "started_at", "order_count"
        )

    split_stays = [
        (101, at(times[0]), 3),
        (101, at(times[3]), 1),
        (101, at(times[4]), 1),
    ]
    with settings(spark, {TIME_SLICE_SETTING: time_slice}):
        assert_rows(write_batch_and_run("1.parquet"), "", split_stays)
        assert_rows(
            write_batch_and_run("2.parquet", seq=20),
            "",
            [(101, at(times[0]), 5), split_stays[2]],
        )
        assert_rows(
            write_batch_and_run("3.parquet", seq=10, store="南店"),
            "",
            [*split_stays, (102, at("2025-02-01 00:30"), 1)],
        )


@pytest.mark.parametrize(
    "name",
    [
        "stream_order_dedup",
        "stream_daily_kpis",
        "stream_customer_stays",
        "stream_pending_backlog",
    ],
)
def test_late_row_does_not_rewrite_existing_rows(spark, feeds, destination, name):
    def make_feed_rows(ids):
        orders = [order(i, "2025-01-01", f"U{i}", seq=i) for i in ids]
        return {
            "drink_orders": orders,
            "reservations": [reservation(1, i, seq=i) for i in ids],
        }

    source = feeds(**make_feed_rows(range(3000)))
    all_jobs()[name](spark, source, destination)
    files_before = set(Path(destination).rglob("*.parquet"))
    for feed, late_rows in make_feed_rows([3000]).items():
        write_rows(Path(source, f"{feed}.parquet", "late.parquet"), feed, late_rows)
    assert_same_rows(
        all_jobs()[name](spark, source, destination), run_reference_sql(name, source)
    )
    new_files = set(Path(destination).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 3


def test_join_state_store_uses_requested_partition_count(spark, feeds, destination):
    stream_attendee_orders(spark, feeds(stores=None), destination, state_partitions=3)
    state_dir = Path(destination, "_progress/attendee_orders/state/0")
    assert sorted(path.name for path in state_dir.glob("[0-9]*")) == ["0", "1", "2"]


def test_stream_starts_with_empty_source_directory(spark, tmp_path, destination):
    source = tmp_path / "feeds"
    write_rows(source / "stores.parquet", "stores", STORES)
    (source / "drink_orders.parquet").mkdir()
    assert stream_customer_stays(spark, str(source), destination).isEmpty()
    write_rows(
        source / "drink_orders.parquet/1.parquet",
        "drink_orders",
        [order(1, "2025-01-01")],
    )
    assert_rows(
        stream_customer_stays(spark, str(source), destination), "order_count", [(1,)]
    )


def test_stream_rejects_existing_table_without_checkpoint(spark, feeds, destination):
    Warehouse(spark, destination).overwrite("customer_stays", spark.range(1))
    with pytest.raises(FileNotFoundError, match="saved progress"):
        stream_customer_stays(spark, feeds(), destination)


def test_polling_stream_ingests_new_files_while_running(spark, feeds, destination):
    source = feeds(drink_orders=[order(1, "2025-01-01")])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_order_dedup,
            spark,
            source,
            destination,
            TriggerOptions(poll_every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staged_file = Path(source, "arriving.parquet")
            write_rows(staged_file, "drink_orders", [order(1, "2025/1/1", seq=9)])
            staged_file.rename(Path(source, "drink_orders.parquet", "1.parquet"))
            # The first call may return after a file listing that began before this file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows(future.result(), "seq copies", [(1, 2)])
