"""Starting a stream on its saved progress, and waiting for it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brewtally.plans.tables.publishing import quarantine_table_name
from brewtally.session import discarding_steps, empty_dataframe
from brewtally.sinks.warehouse import Warehouse

ApplyBatch = Callable[[DataFrame, int], None]

# ID of the empty batch that initializes a stream's tables when no files have arrived yet.
_INITIAL_BATCH_ID = -1
_CALLBACK_INTERVAL_SECONDS = 60


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger settings. A stream processes available data and stops unless `poll_every` is set."""

    files_per_batch: int | None = None
    poll_every: str | None = None


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings. A query started in this context keeps its own copy."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_stream(
    rows: DataFrame,
    apply_batch: ApplyBatch,
    warehouse: Warehouse,
    table: str,
    pace: TriggerOptions,
    settings: Mapping[str, str] | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Pass each micro-batch to `apply_batch`, which updates `table` and must handle replays.

    `meanwhile` is called periodically while the stream runs, and once more after it finishes.
    """
    checkpoint_dir = f"_progress/{table}"
    if warehouse.exists(table) and not warehouse.root.exists(checkpoint_dir):
        # Batch IDs would restart at 0, so new batches would be treated as already applied.
        raise FileNotFoundError(
            f"{table} has lost its saved progress; use a new destination"
        )

    def apply_batch_with_cleanup(batch_df: DataFrame, batch: int) -> None:
        with discarding_steps():
            apply_batch(batch_df, batch)

    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    writer = rows.writeStream.foreachBatch(apply_batch_with_cleanup).trigger(**trigger)
    with _temporary_settings(warehouse.spark, settings or {}):
        query = writer.start(checkpointLocation=warehouse.root / checkpoint_dir)
    try:
        while not query.awaitTermination(_CALLBACK_INTERVAL_SECONDS):
            meanwhile()
    finally:
        query.stop()
    if not warehouse.exists(table):
        apply_batch_with_cleanup(
            empty_dataframe(warehouse.spark, rows.schema), _INITIAL_BATCH_ID
        )
    meanwhile()


def append_batch(warehouse: Warehouse, table: str, rows: DataFrame, batch: int) -> None:
    """Append a batch to a table idempotently: a replayed batch overwrites its earlier rows."""
    warehouse.append(table, rows, label=f"batch-{batch}")


def quarantine_batch(
    warehouse: Warehouse, table: str, rejected_df: DataFrame, batch: int
) -> None:
    append_batch(warehouse, quarantine_table_name(table), rejected_df, batch)
