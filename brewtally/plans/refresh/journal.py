"""Per-table refresh outcomes and the persistent journal used to resume a run."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brewtally.filesystem import Folder

WRITTEN = "written"
BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class TableOutcome:
    """The result for one table in a single run attempt."""

    table_name: str
    status: str
    row_count: int | None = None
    rejected_count: int = 0
    unmapped_rows: int = 0
    omitted_columns: list[str] = field(default_factory=list)
    attempt: int = 1
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in (WRITTEN, BUILT)

    @property
    def is_final(self) -> bool:
        """Whether a resumed run can skip this table.

        Tables with omitted columns are rebuilt in case the upstream feed has recovered.
        """
        return self.succeeded and not self.omitted_columns


_SUMMARY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "rejected_count": pa.int64(),
        "unmapped_rows": pa.int64(),
        "omitted_columns": pa.list_(pa.string()),
        "attempt": pa.int64(),
        "error": pa.string(),
    }
)


def summarize_outcomes(
    spark: SparkSession, outcomes: Iterable[TableOutcome]
) -> DataFrame:
    rows = [asdict(outcome) for outcome in outcomes]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SUMMARY_SCHEMA))


class RunJournal:
    """Store one JSON entry per attempt and table under `_runs/<run id>/` once its outcome is known."""

    def __init__(self, root: Folder, run_id: str):
        if not re.fullmatch(r"\w[\w.-]*", run_id):
            raise ValueError(f"a run id must be a plain name, not {run_id!r}")
        self._root = root
        self._folder = f"_runs/{run_id}"

    def record(self, outcome: TableOutcome) -> None:
        path = f"{self._folder}/{outcome.attempt:04d}.{outcome.table_name}.json"
        self._root.write_note(path, asdict(outcome))

    def outcomes(self) -> list[TableOutcome]:
        """Return all recorded outcomes, ordered by attempt."""
        file_names = self._root.names(self._folder)
        return [
            TableOutcome(**self._root.read_note(f"{self._folder}/{name}"))
            for name in file_names
        ]
