"""Test the on-disk WARC format and lossless round trips. File corruption is simulated."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import zstandard

from brewtally.llm import queries, warc
from brewtally.llm.runtime import map_batches
from brewtally.llm.warc_format import read_records
from tests.building import make_dataframe
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_clashing_columns

COLUMNS = "page_id payload_bytes payload_digest record_type refers_to"


def write(spark, rows, folder, **options):
    pages_df = with_clashing_columns(
        make_dataframe(spark, "page_id long, url string, html string", rows)
    )
    warc.write_archive(pages_df, str(folder), warc.ArchiveOptions(**options))
    return warc.read_archive(spark, str(folder))


def reference_records(rows, min_revisit_bytes=0):
    def build_record(page_id, payload):
        matching_ids = [
            row_id
            for row_id, _, html in rows
            if (html or "").encode() == payload and row_id is not None
        ]
        latest_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else None
        )
        type_and_reference = (
            ("response", None)
            if latest_id in (None, page_id)
            else ("revisit", latest_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return page_id, len(payload), digest, *type_and_reference

    return [build_record(page_id, (html or "").encode()) for page_id, _, html in rows]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("site") / "an [archive]"
    menu = random_text(rng, 200)
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"<nav>{menu}</nav>{random_text(rng, 40 * (page_id % 2))}",
        )
        for page_id in range(700)
    ]
    write(spark, rows, folder, file_records=200, dictionary_bytes=8192)
    return rows, folder


def test_round_trips_site_with_heavily_duplicated_page(spark, site):
    rows, folder = site
    records_df = warc.read_archive(spark, str(folder))
    assert_rows(warc.resolve_revisits(records_df), COLUMNS, reference_records(rows))
    responses = [
        (page_id, url, html.encode())
        for page_id, url, html in rows
        if page_id % 2 or page_id == 698
    ]
    assert_rows(
        records_df.filter("record_type = 'response'"), "page_id url payload", responses
    )


def test_each_record_decompresses_independently_with_file_dictionary(spark, site):
    rows, folder = site
    index_entries = to_sorted_tuples(
        warc.read_index(spark, str(folder)).filter("page_id % 2 = 1")
    )
    assert len(index_entries) == 350
    for page_id, file_name, offset, length in index_entries:
        content = Path(folder, file_name).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
        frame_bytes = content[offset : offset + length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame_bytes)
        assert magic == 0x184D2A5D and record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert (
            zstandard.get_frame_parameters(frame_bytes).dict_id
            == dictionary.dict_id()
            != 0
        )
        assert length < len(zstandard.compress(record)) / 2
        with Path(folder, file_name).open("rb") as file:
            assert next(read_records(file, offset)).payload.decode() == rows[page_id][2]


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_handles_edge_cases_and_duplicate_rows(spark, tmp_path, min_revisit_bytes):
    html_pages = [*EDGE_CASE_TEXTS, "a\r\n\r\nWARC/1.1\r\n", "one"]
    rows = [
        (page_id, [None, "", "x\r\ny: 北"][page_id % 3], html)
        for page_id, html in enumerate(html_pages)
    ] * 2
    rows += [(None, None, "one"), (None, None, "no id"), (None, None, "no id")]
    records_df = warc.resolve_revisits(
        write(spark, rows, tmp_path, min_revisit_bytes=min_revisit_bytes)
    )
    assert_rows(records_df, COLUMNS, reference_records(rows, min_revisit_bytes))
    assert set(to_sorted_tuples(records_df, "url")) == {
        ("about:blank",),
        ("x%0D%0Ay:%20%E5%8C%97",),
    }


def test_ignores_orphaned_files_and_raises_on_truncated_files(spark, tmp_path):
    records_df = write(spark, [(1, "https://example.org/", "<p>page</p>")], tmp_path)
    (file,) = tmp_path.glob("*.warc.zst")
    Path(tmp_path, "lost.warc.zst").write_bytes(file.read_bytes())
    assert records_df.count() == 1
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="does not hold the records|cut off"):
        records_df.count()


def test_task_retry_is_idempotent(spark, tmp_path, monkeypatch):
    def map_batches_with_retry(df, transform, schema):
        def run_twice(batches):
            batches = list(batches)
            list(transform(iter(batches)))
            return transform(iter(batches))

        return map_batches(df, run_twice, schema)

    monkeypatch.setattr(warc, "map_batches", map_batches_with_retry)
    rows = [
        (page_id, f"https://example.org/{page_id}", f"<p>{page_id}</p>")
        for page_id in range(20)
    ]
    write(spark, rows, tmp_path, file_records=3)
    indexed_files = {
        name
        for (name,) in to_sorted_tuples(warc.read_index(spark, str(tmp_path)), "file")
    }
    assert {path.name for path in tmp_path.iterdir()} == {*indexed_files, "index"}
    with pytest.raises(FileExistsError):
        write(spark, rows, tmp_path)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.resolve_revisits(write(spark, [], tmp_path)).isEmpty()


def test_sample_records_match_reference(spark, sample):
    rows = to_sorted_tuples(queries.read_table(spark, sample("sf0.01"), "pages"))
    assert_rows(
        queries.page_archive_records(spark, sample("sf0.01")),
        "",
        reference_records(rows),
    )
