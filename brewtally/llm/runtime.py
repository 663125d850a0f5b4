"""Runtime helpers for corpus operators: shipping code to workers and materializing results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from brewtally.filesystem import Folder
from brewtally.session import materialize, new_scratch_dir

Batches = Iterator[pa.RecordBatch]

STEP_BATCH_BYTES = 8 << 20
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(STEP_BATCH_BYTES),
}
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(package, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, even where it is not installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("brewtally"), "brewtally"
        ):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_dir(spark, "code").uri)
    folder.write_bytes("brewtally-workers.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folder / "brewtally-workers.zip")
    _shipped_contexts.add(spark.sparkContext)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Ship this library to the workers, then apply `func` with `mapInArrow`."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def settle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up the shuffle files used to compute it.

    Spark would otherwise keep those files until garbage collection triggers a cleanup, so a
    multi-step job would need disk space for all of its shuffles at once. Arrow batches are kept
    small because the Python workers and the JVM each hold several copies of a batch.
    """
    conf = df.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
    for key, value in _STEP_SETTINGS.items():
        conf.set(key, value)
    try:
        return materialize(df)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
