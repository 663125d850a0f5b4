"""Spark session setup, checkpointing and execution helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from brewtally.filesystem import Folder, RunScopedFolder, escape_glob

T = TypeVar("T")

_scoped_checkpoints: ContextVar[list[RunScopedFolder]] = ContextVar("steps_in_scope")

# These settings only affect performance. Results are the same in any session or time zone.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("brewtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="brewtally-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> RunScopedFolder:
    """Return a unique scratch directory under the checkpoint directory."""
    return Folder(spark, get_checkpoint_dir(spark)).new_subfolder(
        f"brewtally/{purpose}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics when it decides whether to broadcast.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "step")
    _scoped_checkpoints.get([]).append(scratch_dir)
    rows.write.parquet(scratch_dir.uri)
    return spark.read.schema(rows.schema).parquet(escape_glob(scratch_dir.uri))


@contextmanager
def discarding_steps() -> Iterator[None]:
    """On exit, delete the checkpoints that `materialize` created within this context.

    Use it as a decorator on jobs whose result is read from a published table.
    """
    checkpoints: list[RunScopedFolder] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpoint in checkpoints:
            checkpoint.discard()


def materialize_and_clean_up(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_fn` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with discarding_steps():
        return outer_context.run(materialize, build_fn())


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorator form of `materialize_and_clean_up`."""
    return wraps(job)(
        lambda *args, **kwargs: materialize_and_clean_up(lambda: job(*args, **kwargs))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all, and return results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list:
    """Collect metadata rows to the driver; raise rather than truncate if over `max_rows`."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected
