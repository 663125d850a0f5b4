"""Incrementally updated tables: small ones are rewritten by slice, large ones upserted by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, struct

from brewtally.operators.joins import null_safe_filter_join
from brewtally.session import collect_bounded, discarding_steps, materialize
from brewtally.sinks.warehouse import (
    DELETED,
    TableManifest,
    Warehouse,
    get_latest_changes,
    apply_changes,
)

# Session configs for slice granularity. With finer slices, late data rewrites less of a huge table.
TIME_SLICE_SETTING = "spark.brewtally.timeSlice"
KEY_SLICES_SETTING = "spark.brewtally.keySlices"

# Parseable timestamps span 300 years, so even daily slices stay below this limit.
MAX_SLICES = 120_000

# Deltas are compacted into the slices once they reach this fraction of the table's row count.
MAX_DELTA_RATIO = 1 / 8

Combine = Callable[[DataFrame], DataFrame]


def time_slice_expr(spark: SparkSession, column: str) -> str:
    """Return SQL for slice labels such as `2025-04`, or `2025-04-30` at `day` granularity."""
    width = {"month": 7, "day": 10}[spark.conf.get(TIME_SLICE_SETTING, "month")]
    return f"coalesce(left(cast({column} AS string), {width}), 'undated')"


def key_slice_expr(spark: SparkSession, key: str) -> str:
    """Return SQL for slice labels that hash the expression `key` into a fixed number of buckets."""
    num_buckets = int(spark.conf.get(KEY_SLICES_SETTING, "16"))
    return f"cast(pmod(xxhash64({key}), {num_buckets}) AS string)"


@dataclass(frozen=True)
class SlicedTable:
    """A warehouse table partitioned into slices by the SQL expression `slice_by`."""

    warehouse: Warehouse
    name: str
    slice_by: str

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def _contents(self) -> TableManifest | None:
        if not self.exists():
            return None
        manifest = self.warehouse.contents(self.name)
        if manifest.sliced_by != self.slice_by:
            raise ValueError(
                f"{self.name} is sliced by {manifest.sliced_by}, not {self.slice_by}"
            )
        return manifest

    def labels(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct slice labels of `rows`."""
        labels_df = rows.selectExpr(self.slice_by).distinct()
        return sorted(
            label for (label,) in collect_bounded(labels_df, MAX_SLICES, "slices")
        )

    def stored_labels(self) -> list[str]:
        manifest = self._contents()
        return sorted(manifest.slices) if manifest else []

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        manifest = self.warehouse.contents(self.name)
        return self.warehouse.load(
            manifest if labels is None else manifest.only(labels)
        )

    def replace(
        self,
        rows: DataFrame,
        labels: Sequence[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Overwrite the given slices with `rows`, or the whole table if `labels` is None."""
        staged = self._staged(rows, labels)
        self.warehouse.publish(self.name, replace(staged, last_batch=batch))

    def _staged(self, rows: DataFrame, labels: Sequence[str] | None) -> TableManifest:
        manifest = None if labels is None else self._contents()
        # Rebalancing gives few files per slice, yet still spreads a huge slice over many tasks.
        rebalanced = rows.withColumn("_label", expr(self.slice_by)).hint(
            "rebalance", "_label"
        )
        staged = self.warehouse.stage(
            self.name, rebalanced.drop("_label"), self.slice_by
        )
        retained = (
            manifest.only(manifest.slices.keys() - set(labels)).slices
            if manifest
            else {}
        )
        return replace(staged, slices={**retained, **staged.slices})

    def merge(
        self, changes: DataFrame, combine: Combine, batch: int | None = None
    ) -> list[str]:
        """Merge changes into the affected slices and return the labels of those slices.

        `combine` reduces the union of existing and new rows to one row per key. If it accumulates
        values rather than deduplicating, pass an increasing `batch` ID for idempotency: the ID is
        committed with the rows, and a replayed batch is skipped.
        """
        manifest = self._contents()
        if manifest is None:
            self.replace(combine(changes), batch=batch)
            return self.stored_labels()
        labels = self.labels(changes)
        already_applied = (
            None not in (batch, manifest.last_batch) and batch <= manifest.last_batch
        )
        if labels and not already_applied:
            self._fold(changes, combine, labels, batch)
        return labels

    def _fold(
        self,
        changes: DataFrame,
        combine: Combine,
        labels: Sequence[str],
        batch: int | None,
    ) -> None:
        self.replace(combine(self.read(labels).unionByName(changes)), labels, batch)

    def restate(
        self, keys: DataFrame, new_rows: DataFrame, labels: Sequence[str]
    ) -> None:
        """Replace the rows matching `keys` with `new_rows`; all must be in the given slices."""
        if self.exists():
            unchanged_rows = self.read(labels).join(keys, keys.columns, "left_anti")
            new_rows = new_rows.unionByName(unchanged_rows)
        self.replace(new_rows, labels)


@dataclass(frozen=True)
class KeyedTable(SlicedTable):
    """A merge-on-read sliced table, unique on `keys`, whose updates write only changed rows.

    The keys must determine a row's slice. Changed rows are appended as a delta, which is merged
    with existing deltas of similar size. This keeps the number of deltas small, and a row is
    written a logarithmic number of times before it is compacted into its slice.
    """

    keys: Sequence[str]

    def stored_labels(self) -> list[str]:
        manifest = self._contents()
        deltas = self.warehouse.load_deltas(manifest) if manifest else []
        return sorted(
            {
                *super().stored_labels(),
                *(label for df in deltas for label in self.labels(df)),
            }
        )

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        rows = super().read(labels)
        return (
            rows
            if labels is None
            else rows.filter(expr(self.slice_by).isin(list(labels)))
        )

    def _staged(self, rows: DataFrame, labels: Sequence[str] | None) -> TableManifest:
        staged = super()._staged(rows, labels)
        return replace(
            staged, keys=self.keys, slice_rows=self.warehouse.load(staged).count()
        )

    def _fold(
        self,
        changes: DataFrame,
        combine: Combine,
        labels: Sequence[str],
        batch: int | None,
    ) -> None:
        with discarding_steps():
            old_rows = materialize(
                null_safe_filter_join(
                    self.read(labels), changes, self.keys, "left_semi"
                )
            )
            self.exchange(old_rows, combine(old_rows.unionByName(changes)), batch)

    def restate(
        self, keys: DataFrame, new_rows: DataFrame, labels: Sequence[str]
    ) -> None:
        self.exchange(
            null_safe_filter_join(self.read(labels), keys, keys.columns, "left_semi"),
            new_rows,
        )

    def _differences(
        self, old_rows: DataFrame, new_rows: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        def to_structs(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                struct(*self.keys).alias("key"), struct(*columns).alias(name)
            )

        joined = to_structs(old_rows, "old").join(
            to_structs(new_rows, "new"), "key", "full"
        )
        changed = joined.filter("NOT old <=> new").withColumn(
            "row", coalesce("new", "old")
        )
        return changed.select("row.*", isnull("new").alias(DELETED))

    @discarding_steps()
    def exchange(
        self, old_rows: DataFrame, new_rows: DataFrame, batch: int | None = None
    ) -> None:
        """Atomically replace the stored `old_rows` with `new_rows`."""
        manifest = self._contents()
        changes = materialize(
            self._differences(old_rows, new_rows, manifest.schema.names)
        )
        num_rows = changes.count()
        deltas = list(manifest.deltas)
        if num_rows == 0:
            return
        needs_compaction = (
            num_rows + sum(n for _, n in deltas)
            >= MAX_DELTA_RATIO * manifest.slice_rows
        )
        while deltas and (needs_compaction or deltas[-1][1] <= 2 * num_rows):
            num_rows += deltas.pop()[1]
        deltas_to_merge = self.warehouse.load_deltas(manifest)[len(deltas) :]
        changes = get_latest_changes([*deltas_to_merge, changes], self.keys)
        if needs_compaction:
            labels = self.labels(changes)
            base_rows = self.warehouse.load(replace(manifest.only(labels), deltas=()))
            new_manifest = self._staged(
                apply_changes(base_rows, changes, self.keys), labels
            )
        else:
            folder = self.warehouse.stage(self.name, changes).slices["all"]
            new_manifest = replace(manifest, deltas=[*deltas, (folder, num_rows)])
        last_batch = manifest.last_batch if batch is None else batch
        self.warehouse.publish(self.name, replace(new_manifest, last_batch=last_batch))
