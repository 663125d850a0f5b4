"""File listing, renaming and JSON metadata I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from brewtally import worker_files

cloudpickle.register_pickle_by_value(worker_files)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on local disk, HDFS or an object store. Used for metadata operations only."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._as_path = self._hadoop_class("Path")
        root = self._as_path(str(path))
        self._files = root.getFileSystem(self._settings)
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def _hadoop_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._as_path(self / name)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's non-hidden entries in sorted order; empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._path(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def walk(self, subpath: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield each file's relative path and size in bytes, including hidden files."""
        for entry in self._files.listStatus(self._path(subpath)):
            path = entry.getPath().toString()[len(self.uri) + 1 :]
            if entry.isDirectory():
                yield from self.walk(path)
            else:
                yield path, entry.getLen()

    def read_note(self, name: str) -> dict:
        stream = self._files.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        self.write_bytes(name, json.dumps(metadata, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str, replace: bool = False) -> None:
        """Rename a file within the folder, overwriting the target only if `replace` is set."""
        source = self._path(name)
        target = self._path(new_name)
        target_exists = self._files.exists(target)
        if target_exists and not replace:
            raise FileExistsError(self / new_name)
        if target_exists:
            self._rename_over(source, target)
        elif not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(source, target)
        ):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite. The faster `FileSystem.rename` fails if the target exists."""
        rename_options = self._hadoop_class("Options$Rename")
        overwrite = self._gateway.new_array(rename_options, 1)
        overwrite[0] = rename_options.OVERWRITE
        context_class = self._hadoop_class("FileContext")
        context = context_class.getFileContext(self._files.getUri(), self._settings)
        context.rename(source, target, overwrite)

    def new_subfolder(self, prefix: str) -> RunScopedFolder:
        return RunScopedFolder(self, prefix)


class RunScopedFolder:
    """A uniquely named subfolder owned by the current run. No other paths are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.uri = parent / self.name

    def discard(self) -> None:
        self._parent._files.delete(self._parent._path(self.name), True)
