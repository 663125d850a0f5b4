"""File I/O on Python workers for operations that Spark's readers and writers do not support.

This module is shipped with the tasks and imports nothing from the package.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

_COPY_BUFFER_BYTES = 8 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def read_whole(
    listings: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Yield a (file_path, file_bytes) batch for each `file_path`, which is relative to `root`."""
    filesystem, base_path = resolve_filesystem(root)
    for listing in listings:
        for path in listing["file_path"].to_pylist():
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                yield pa.record_batch(
                    {"file_path": [path], "file_bytes": [file.read()]}
                )


def concatenate_parts(
    batches: Iterable[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Concatenate each row's `parts` into a sibling file and yield its path relative to `root`.

    Each attempt writes to a unique file name, so retried or speculative tasks are safe.
    """
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        for parts in batch["parts"].to_pylist():
            output_path = f"{parts[0]}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{base_path}/{output_path}") as output:
                for name in parts:
                    with filesystem.open_input_file(f"{base_path}/{name}") as part:
                        shutil.copyfileobj(part, output, _COPY_BUFFER_BYTES)
            yield pa.record_batch({"joined": [output_path]})
