"""Test table publishing, file writes and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from brewtally.filesystem import Folder
from brewtally.session import (
    collect_bounded,
    discarding_steps,
    materialize_and_clean_up,
    materialize,
    run_concurrently,
    get_checkpoint_dir,
)
from brewtally.sinks.sliced import (
    TIME_SLICE_SETTING,
    KeyedTable,
    SlicedTable,
    key_slice_expr,
    time_slice_expr,
)
from brewtally.sinks.warehouse import TableManifest, MissingTableError, Warehouse
from tests.building import at, make_dataframe, settings
from tests.comparing import assert_rows


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, destination):
    warehouse = Warehouse(spark, destination)
    warehouse.overwrite("numbers", spark.range(2))
    files_before = sorted(Path(destination).rglob("*.parquet"))
    failing_df = spark.range(9, numPartitions=1).select(
        when(col("id") < 8, 1).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.overwrite("numbers", failing_df)
    assert_rows(warehouse.read("numbers"), "", [(0,), (1,)])
    assert sorted(Path(destination).rglob("*.parquet")) == files_before


def test_table_can_be_overwritten_from_itself_or_with_empty_dataframe(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] 置場"))
    original_df = warehouse.overwrite("numbers", spark.range(2))
    warehouse.overwrite("numbers", original_df.selectExpr("id + 10 AS other"))
    assert_rows(warehouse.read("numbers"), "other", [(10,), (11,)])
    assert_rows(
        pq.read_table(tmp_path / "odd [name] 置場/numbers"), "other", [(10,), (11,)]
    )
    warehouse.overwrite("numbers", spark.range(9).filter("id < 0"))
    assert (
        warehouse.read("numbers").columns == ["id"]
        and warehouse.read("numbers").isEmpty()
    )


def test_reader_keeps_snapshot_during_table_update(spark, destination):
    table = SlicedTable(Warehouse(spark, destination), "numbers", "'one'")
    table.replace(spark.range(2))
    snapshot = table.read()
    table.replace(snapshot.selectExpr("id + 10 AS other"))
    assert_rows(snapshot, "id", [(0,), (1,)])
    assert_rows(table.read(), "other", [(10,), (11,)])
    for _ in range(5):
        table.replace(spark.range(2))
    assert len(list(Path(destination).rglob("*.parquet"))) == 3


def test_resolves_latest_manifest_version(spark, destination):
    warehouse = Warehouse(spark, destination)
    for batch in range(20):
        warehouse.publish(
            "numbers", TableManifest(spark.range(1).schema, last_batch=batch)
        )
        assert warehouse.contents("numbers").last_batch == batch


def test_catalog_view_reads_registered_version(spark, destination):
    table = SlicedTable(
        Warehouse(spark, destination), "counts", time_slice_expr(spark, "time")
    )
    for times in (["2025-01-01", "2025-02-01"], []):
        table.replace(counts(spark, *times))
        table.warehouse.register("counts", "default")
        assert_rows(
            spark.table("default.counts"), "time n", [(at(time), 1) for time in times]
        )


def test_staged_rows_are_not_published(spark, destination):
    warehouse = Warehouse(spark, destination)
    warehouse.stage("numbers", spark.range(2))
    with pytest.raises(MissingTableError):
        warehouse.read("numbers")


def test_append_with_same_label_is_idempotent(spark, destination):
    warehouse = Warehouse(spark, destination)
    for label, start in [("a", 0), ("b", 1), ("b", 1)]:
        warehouse.append("numbers", spark.range(start, start + 1), label)
    assert_rows(warehouse.read("numbers"), "", [(0,), (1,)])


def counts(spark, *times):
    return make_dataframe(
        spark, "time timestamp_ntz, n long", [(time and at(time), 1) for time in times]
    )


def add_up(rows):
    return rows.groupBy("time").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, destination):
    table = SlicedTable(
        Warehouse(spark, destination), "counts", time_slice_expr(spark, "time")
    )
    table.merge(counts(spark, "2025-01-01", "2025-02-01", None), add_up, batch=0)
    january_files = table.read(["2025-01"]).inputFiles()
    for _ in range(2):
        assert table.merge(counts(spark, "2025-02-01", None), add_up, batch=1) == [
            "2025-02",
            "undated",
        ]
    assert_rows(
        table.read(), "", [(at("2025-01-01"), 1), (at("2025-02-01"), 2), (None, 2)]
    )
    assert table.read(["2025-01"]).inputFiles() == january_files


def add_up_by_id(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("stored", [100, 50_000])
def test_single_row_merge_writes_one_row_regardless_of_table_size(
    spark, destination, stored
):
    table = KeyedTable(
        Warehouse(spark, destination), "counts", key_slice_expr(spark, "id"), ["id"]
    )
    table.merge(spark.range(stored).selectExpr("id", "1L AS n"), add_up_by_id, batch=0)
    files_before = set(Path(destination).rglob("*.parquet"))
    for _ in range(2):
        table.merge(spark.range(1).selectExpr("id", "1L AS n"), add_up_by_id, batch=1)
    new_files = set(Path(destination).rglob("*.parquet")) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1
    assert_rows(table.read().agg(count("n"), F.sum("n")), "", [(stored, stored + 1)])


def test_deltas_are_bounded_and_eventually_compacted(spark, destination):
    warehouse, expected, delta_counts = (
        Warehouse(spark, destination),
        dict.fromkeys(range(80), 0),
        [],
    )
    table = KeyedTable(
        warehouse, "counts", "cast(coalesce(id, 0) % 2 AS string)", ["id"]
    )
    table.replace(make_dataframe(spark, "id long, n long", expected.items()))
    for batch, ids in enumerate([range(6), [None], [0], [7, 90, 91]], 1):
        keys = make_dataframe(spark, "id long", [(id_,) for id_ in ids])
        updates = keys.withColumn("n", lit(batch).cast("long")).filter(lit(batch != 3))
        table.restate(keys, updates, table.labels(keys))
        expected = {
            k: n for k, n in (expected | dict.fromkeys(ids, batch)).items() if n != 3
        }
        assert_rows(warehouse.read("counts"), "", list(expected.items()))
        delta_counts.append(len(warehouse.contents("counts").deltas))
    assert delta_counts == [1, 2, 2, 0]


def test_merge_rejects_mismatched_partitioning(spark, destination):
    warehouse = Warehouse(spark, destination)
    SlicedTable(warehouse, "counts", time_slice_expr(spark, "time")).replace(
        counts(spark, "2025-01-01")
    )
    with settings(spark, {TIME_SLICE_SETTING: "day"}), pytest.raises(
        ValueError, match="sliced by"
    ):
        SlicedTable(warehouse, "counts", time_slice_expr(spark, "time")).merge(
            counts(spark, "2025-01-01"), add_up
        )


def read_sheets(folder):
    return {
        path.name: path.read_bytes().decode() for path in Path(folder).glob("[!.]*")
    }


def test_files_are_replaced_only_on_request(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for name in "ab":
        folder.write_note(name, {"from": name})
    with pytest.raises(FileExistsError):
        folder.write_note("a", {})
    folder.move("b", "a", replace=True)
    assert folder.names() == ["a"] and folder.read_note("a") == {"from": "b"}


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_dir(spark).removeprefix("file:") in file


def test_cleanup_deletes_only_checkpoints_created_in_scope(spark):
    def create_checkpoint():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(file).path)

    unscoped_path = create_checkpoint()
    with discarding_steps():
        scoped_paths = run_concurrently(spark, [create_checkpoint, create_checkpoint])
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_result_is_readable_after_intermediate_checkpoints_are_deleted(spark):
    intermediates = []

    def build():
        intermediates.append(materialize(spark.range(1, numPartitions=1)))
        return intermediates[0]

    assert_rows(materialize_and_clean_up(build), "", [(0,)])
    assert not Path(urlparse(intermediates[0].inputFiles()[0]).path).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")
