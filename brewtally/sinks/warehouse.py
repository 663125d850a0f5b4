"""Parquet tables under one destination, written so that a failed job leaves them unchanged.

A fully refreshed table is a plain Parquet folder named after the table. It has one partition,
which Spark's dynamic partition overwrite replaces only after all new files are written.

An incrementally updated table has versioned manifests in that folder instead. The latest manifest
lists the table's active data folders under `_files/`, so an update and its batch ID are committed
atomically. Each table supports one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from brewtally.filesystem import Folder, escape_glob
from brewtally.functions.times import month_of
from brewtally.operators.columns import quoted
from brewtally.operators.dedup import keep_last
from brewtally.operators.joins import null_safe_filter_join, stack
from brewtally.session import empty_dataframe, new_scratch_dir

DELETED = "is_deleted"
_SLICE_COLUMN = "table_slice"
_MONTH_COLUMN = "table_month"
_UNPARTITIONED_SLICE = f"{_SLICE_COLUMN}=all"


class MissingTableError(LookupError):
    """The table has never been published."""


@dataclass(frozen=True)
class CatalogDestination:
    """A destination whose tables are also registered in a Spark catalog namespace.

    `names` maps table names to catalog names. Unmapped tables keep their own name.
    """

    folder: str | None
    namespace: str
    names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if len({name.lower() for name in self.names.values()}) < len(self.names):
            raise ValueError("two tables cannot be published under one name")

    def name_of(self, table: str) -> str:
        return self.names.get(table, table)


Destination = str | CatalogDestination | None


@dataclass(frozen=True)
class TableManifest:
    """Metadata for a table version: its schema and the folder of each slice (partition).

    `deltas` holds (folder, row count) pairs, oldest first. Delta rows are upserts or deletes,
    matched to the slices on `keys`. `slice_rows` is the total row count of the slices.
    """

    schema: StructType
    slices: dict[str, str] = field(default_factory=dict)
    sliced_by: str | None = None
    last_batch: int | None = None
    keys: Sequence[str] = ()
    slice_rows: int = 0
    deltas: Sequence[tuple[str, int]] = ()

    def only(self, labels: Iterable[str]) -> TableManifest:
        selected = set(labels)
        return replace(
            self, slices={k: path for k, path in self.slices.items() if k in selected}
        )


def _manifest_path(table: str, version: int) -> str:
    return f"{table}/{version:010d}.json"


def qualified_name(namespace: str, name: str) -> str:
    return ".".join(map(quoted, [*namespace.split("."), name]))


def get_latest_changes(deltas: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    if len(deltas) == 1:
        return deltas[0]
    indexed_deltas = (
        delta.withColumn("_delta", lit(i)) for i, delta in enumerate(deltas)
    )
    return keep_last(stack(indexed_deltas), keys, ["_delta"]).drop("_delta")


def apply_changes(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes by key. `rows` is not shuffled if `changes` can be broadcast."""
    upserts = changes.filter(~col(DELETED)).drop(DELETED)
    return null_safe_filter_join(rows, changes, keys, "left_anti").unionByName(upserts)


class Warehouse:
    """The tables under a root folder, which defaults to a new folder in the shared scratch area."""

    def __init__(self, spark: SparkSession, root: Destination = None):
        self.spark = spark
        self.catalog = root if isinstance(root, CatalogDestination) else None
        folder = self.catalog.folder if self.catalog else root
        self.root = Folder(spark, folder or new_scratch_dir(spark, "warehouse").uri)
        self._written: dict[str, tuple[list[str], StructType]] = {}
        if self.catalog:
            namespace = ".".join(map(quoted, self.catalog.namespace.split(".")))
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        dated_by: str | None = None,
        internal: bool = False,
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return the table read back from storage.

        Rows are clustered by the month of the `dated_by` column so that `read` can skip months.
        `internal` tables and those under a prefix such as `quarantine/` get no catalog view.
        """
        if self._has_notes(table):
            self.publish(table, self.stage(table, rows))
            return self.read(table)
        manifest = TableManifest(
            rows.schema, {"all": f"{table}/{_UNPARTITIONED_SLICE}"}
        )
        if dated_by:
            rows = rows.withColumn(_MONTH_COLUMN, month_of(dated_by))
            rows = rows.sortWithinPartitions(_MONTH_COLUMN)
        old_files = self.root.names(f"{table}/{_UNPARTITIONED_SLICE}")
        writer = rows.withColumn(_SLICE_COLUMN, lit("all")).write.partitionBy(
            _SLICE_COLUMN
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.root / table, "overwrite"
        )
        if (
            new_files := self.root.names(f"{table}/{_UNPARTITIONED_SLICE}")
        ) != old_files:
            self._written[table] = new_files, rows.schema
        else:
            # The input was empty, so dynamic overwrite did not replace the partition.
            empty_df = empty_dataframe(self.spark, rows.schema)
            empty_df.write.parquet(
                self.root / f"{table}/{_UNPARTITIONED_SLICE}", "overwrite"
            )
        if self.catalog and not internal and "/" not in table:
            view = qualified_name(self.catalog.namespace, self.catalog.name_of(table))
            self._point_view(view, manifest)
        return self.load(manifest)

    def _free_folder(self, table: str) -> str:
        """Return the first data folder not referenced by the current or previous table version."""
        version = self._version(table)
        manifests = [self._noted(table, v) for v in (version - 1, version) if v > 0]
        paths = [
            path for m in manifests for path in (*m.slices.values(), *dict(m.deltas))
        ]
        in_use = {path.partition(f"/{_SLICE_COLUMN}=")[0] for path in paths}
        return next(
            folder for i in count() if (folder := f"_files/{table}/{i}") not in in_use
        )

    def stage(
        self, table: str, rows: DataFrame, slice_by: str | None = None
    ) -> TableManifest:
        """Write rows without publishing them. `slice_by` is a SQL expression for slice labels."""
        folder = self._free_folder(table)
        if slice_by is None:
            rows.write.parquet(self.root / folder, "overwrite")
            return TableManifest(rows.schema, {"all": folder})
        writer = rows.withColumn(_SLICE_COLUMN, expr(slice_by)).write.partitionBy(
            _SLICE_COLUMN
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self.root / folder, "overwrite"
        )
        slices = {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self.root.names(folder)
        }
        return TableManifest(rows.schema, slices, slice_by)

    def _version(self, table: str) -> int:
        """Find the latest manifest version by binary search, since streams write one per batch."""

        def is_unused(version: int) -> bool:
            return not self.root.exists(_manifest_path(table, version))

        upper_bound = next(2**power for power in count() if is_unused(2**power))
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def publish(self, table: str, manifest: TableManifest) -> None:
        """Atomically commit a staged manifest as the next table version."""
        payload = {**vars(manifest), "schema": manifest.schema.jsonValue()}
        self.root.write_note(_manifest_path(table, self._version(table) + 1), payload)

    def append(self, table: str, rows: DataFrame, label: str) -> None:
        """Append rows as a slice. Reusing a label replaces that slice, so retries are idempotent."""
        staged = self.stage(table, rows)
        existing = self.contents(table).slices if self.exists(table) else {}
        self.publish(
            table, replace(staged, slices={**existing, label: staged.slices["all"]})
        )

    def _has_notes(self, table: str) -> bool:
        return self.root.exists(_manifest_path(table, 1))

    def exists(self, table: str) -> bool:
        return self._has_notes(table) or bool(
            self.root.names(f"{table}/{_UNPARTITIONED_SLICE}")
        )

    def _noted(self, table: str, version: int) -> TableManifest:
        payload = self.root.read_note(_manifest_path(table, version))
        return TableManifest(
            **{**payload, "schema": StructType.fromJson(payload["schema"])}
        )

    def _whole(self, table: str) -> DataFrame:
        """Read a plain Parquet table, skipping schema inference if this instance wrote its files."""
        if not (files := self.root.names(f"{table}/{_UNPARTITIONED_SLICE}")):
            raise MissingTableError(f"no table {table} in {self.root.uri}")
        written_files, schema = self._written.get(table, (None, None))
        reader = (
            self.spark.read.schema(schema)
            if files == written_files
            else self.spark.read
        )
        return reader.parquet(
            escape_glob(self.root / f"{table}/{_UNPARTITIONED_SLICE}")
        )

    def contents(self, table: str) -> TableManifest:
        if self._has_notes(table):
            return self._noted(table, self._version(table))
        return TableManifest(
            self.read(table).schema, {"all": f"{table}/{_UNPARTITIONED_SLICE}"}
        )

    def load_deltas(self, manifest: TableManifest) -> list[DataFrame]:
        schema = StructType(list(manifest.schema)).add(DELETED, "boolean")
        paths = (escape_glob(self.root / folder) for folder, _ in manifest.deltas)
        return [self.spark.read.schema(schema).parquet(path) for path in paths]

    def load(self, manifest: TableManifest) -> DataFrame:
        if paths := [escape_glob(folder) for folder in self.folders(manifest)]:
            rows = self.spark.read.schema(manifest.schema).parquet(*paths)
        else:
            rows = empty_dataframe(self.spark, manifest.schema)
        if not manifest.deltas:
            return rows
        changes = get_latest_changes(self.load_deltas(manifest), manifest.keys)
        return apply_changes(rows, changes, manifest.keys)

    def folders(self, manifest: TableManifest) -> list[str]:
        """Return the plain Parquet folder of each slice, for use by external tools."""
        return [self.root / path for path in manifest.slices.values()]

    def read(self, table: str, from_month: date | None = None) -> DataFrame:
        """Read the current table. For `dated_by` tables, `from_month` excludes earlier months."""
        if self._has_notes(table):
            return self.load(self.contents(table))
        rows = self._whole(table)
        if from_month and _MONTH_COLUMN in rows.columns:
            rows = rows.filter(col(_MONTH_COLUMN) >= from_month.replace(day=1))
        return rows.drop(_MONTH_COLUMN)

    def _point_view(self, view: str, manifest: TableManifest) -> None:
        types = {
            quoted(column.name): column.dataType.simpleString()
            for column in manifest.schema
        }
        nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        queries = [
            f"SELECT {', '.join(types)} FROM parquet.{quoted(escape_glob(folder))}"
            for folder in self.folders(manifest)
        ] or [f"SELECT {nulls} WHERE false"]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {' UNION ALL '.join(queries)}"
        )

    def register(self, table: str, namespace: str) -> None:
        """Create or replace the view `<namespace>.<table>` over the current table version."""
        manifest = self.contents(table)
        if manifest.deltas:
            raise ValueError(f"{table} has changes that only `read` applies")
        self._point_view(qualified_name(namespace, table), manifest)
