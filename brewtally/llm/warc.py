"""Read and write pages as dictionary-compressed WARC archives.

Each task streams its archive files to a staging directory, using unique file names per attempt,
and Spark commits an index of all records. Only files listed in the index are moved into the
archive, so readers never see output from failed or duplicate task attempts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brewtally.filesystem import Folder, escape_glob
from brewtally.llm.grouping import salted_join
from brewtally.llm.runtime import Batches, map_batches, settle, get_shuffle_partitions
from brewtally.llm.warc_format import (
    ArchiveWriter,
    Record,
    read_records,
    sha1_base32,
    train_dictionary,
)
from brewtally.llm.words import empty_if_null
from brewtally.operators.joins import skew_safe_join
from brewtally.session import discarding_steps
from brewtally.worker_files import resolve_filesystem

_PAGE_ID_HEADER = "Page-ID"
_BATCH_BYTES = 4 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing an archive.

    The compression dictionary is trained on at most `sample_records` responses, sampled uniformly
    from those with payloads of up to `sample_payload_bytes`. The writer rolls over to a new file
    once it reaches `file_bytes` or `file_records`.
    """

    min_revisit_bytes: int = 0
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1500
    sample_payload_bytes: int = 64 << 10
    level: int = 6
    file_bytes: int = 256 << 20
    file_records: int = 100_000
    date: str = field(default_factory=_now)


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{content_hash.hex()}').urn}>"


def _build_record(page: dict, date: str) -> Record:
    page_id = page["page_id"]
    response_id = page.get("response_id")
    content_hash = page["content"]
    refers_to = (
        None
        if response_id in (None, page_id)
        else _record_id(response_id, content_hash)
    )
    url = page["url"] or "about:blank"
    record = Record.of_page(
        _record_id(page_id, content_hash), url, date, page["payload"], refers_to
    )
    if page_id is not None:
        record.fields[_PAGE_ID_HEADER] = str(page_id)
    return record


def _learn_dictionary(
    pages: DataFrame, payloads: DataFrame, options: ArchiveOptions
) -> bytes:
    """Train a compression dictionary on a sample of the payloads.

    Taking the payloads with the smallest digests gives a uniform, deduplicated sample.
    """
    small_payloads = payloads.where(col("size") <= options.sample_payload_bytes)
    sampled = small_payloads.orderBy("content").limit(options.sample_records)
    sample_keys = broadcast(
        sampled.select("content", col("response_id").alias("page_id"))
    )
    sample_pages = pages.join(
        sample_keys, ["page_id", "content"], "left_semi"
    ).dropDuplicates(["content"])
    rows = sorted(sample_pages.collect(), key=lambda row: row.content)
    records = [_build_record(row.asDict(), options.date).to_bytes() for row in rows]
    return train_dictionary(records, options.dictionary_bytes, options.level)


def _write_files(
    batches: Batches, folder: str, dictionary: bytes, options: ArchiveOptions
) -> Batches:
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    slices = (
        batch[i : i + 64] for batch in batches for i in range(0, batch.num_rows, 64)
    )
    pages = chain.from_iterable(rows.to_pylist() for rows in slices)
    for first_page in pages:
        file_id, index = uuid.uuid4(), []
        name = f"{file_id.hex}.warc.zst"
        with fs.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = ArchiveWriter(file, dictionary, options.level)
            writer.write(Record.of_file(f"<{file_id.urn}>", name, options.date))
            for page in chain([first_page], pages):
                offset, length = writer.write(_build_record(page, options.date))
                index.append((page["page_id"], name, offset, length))
                if (
                    offset + length >= options.file_bytes
                    or len(index) >= options.file_records
                ):
                    break
        yield pa.record_batch(list(zip(*index)), schema=_INDEX_SCHEMA)


def _publish(
    pages: DataFrame, folder: Folder, dictionary: bytes, options: ArchiveOptions
) -> None:
    """Stage the files and move them into place. The index moves last, as the commit marker."""
    staging = folder.new_subfolder("_staging")
    write_partition = partial(
        _write_files, folder=staging.uri, dictionary=dictionary, options=options
    )
    try:
        map_batches(
            pages, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{staging.uri}/index")
        files = read_index(pages.sparkSession, staging.uri).select("file").distinct()
        for (name,) in files.toLocalIterator():
            folder.move(f"{staging.name}/{name}", name)
        folder.move(f"{staging.name}/index", "index")
    finally:
        staging.discard()


@discarding_steps()
def write_archive(
    pages: DataFrame,
    destination: str,
    options: ArchiveOptions | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to a new archive, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest id
    becomes the response record and the others become revisit records. Duplicates of that row are
    also written as responses, and null ids rank lowest. Null HTML becomes an empty payload, a null
    URL becomes `about:blank`, and characters that are invalid in a URI are percent-encoded. If
    there are too few pages to train a dictionary, the archive is written without one.
    """
    options = options or ArchiveOptions()
    folder = Folder(pages.sparkSession, destination)
    if folder.exists("index"):
        raise FileExistsError(folder / "index")
    payload = empty_if_null(col(html_column)).cast("binary")
    pages = pages.select(
        col(id_column).cast("long").alias("page_id"),
        make_valid_utf8(col(url_column).cast("string")).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1, used for WARC digests, has known collisions.
        unhex(sha2(payload, 256)).alias("content"),
    )
    payloads = settle(
        pages.groupBy("content", F.length("payload").alias("size")).agg(
            F.max("page_id").alias("response_id"), count("*").alias("members")
        )
    )
    dictionary = _learn_dictionary(pages, payloads, options)
    duplicates = payloads.where(
        (col("members") > 1) & (col("size") >= options.min_revisit_bytes)
    )
    resolved = salted_join(pages, settle(duplicates), "content", col("page_id"), "left")
    _publish(resolved, folder, dictionary, options)


def read_index(spark: SparkSession, archive: str) -> DataFrame:
    """Return the `page_id`, `file`, `offset` and `length` of each record's compressed frame."""
    path = escape_glob(Folder(spark, archive) / "index")
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(path)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = record.payload if fields["WARC-Type"] == "response" else None
    if payload is not None and sha1_base32(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields[_PAGE_ID_HEADER]) if _PAGE_ID_HEADER in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload": payload,
    }


def _read_page_records(folder: str, name: str, expected_count: int) -> Iterator[Record]:
    fs, path = resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{name}") as file:
        for record in read_records(file):
            if record.fields["WARC-Type"] != "warcinfo":
                expected_count -= 1
                yield record
    if expected_count:
        raise ValueError(f"{name} does not hold the records that the index lists")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all page records from the archive files. A corrupt file raises an error.

    The columns are `page_id`, `url`, `record_type`, `record_id`, `refers_to_record`,
    `payload_digest` and `payload`, which is null for revisit records.
    """
    folder = Folder(spark, archive).uri

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_page_records(folder, file["file"], file["count"]):
                rows.append(_record_to_row(record))
                if (
                    buffered_bytes := buffered_bytes + len(record.block) + 1024
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = read_index(spark, archive).groupBy("file").count()
    return map_batches(
        files.repartition(get_shuffle_partitions(files)),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's full payload size and digest, and the id of the page it `refers_to`."""
    metadata = settle(records.withColumn("payload", F.length("payload").cast("long")))
    responses = metadata.where(col("record_type") == "response").selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload AS original"
    )
    is_revisit = col("record_type") == "revisit"
    revisits = skew_safe_join(
        metadata.where(is_revisit), responses.distinct(), ["refers_to_record"]
    )
    return revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        coalesce("payload", "original").alias("payload_bytes"),
        *("payload_digest", "record_type", "refers_to", "url"),
    )
