"""Test file ingestion. The malformed files are synthetic test data."""

import json
import random

import pyarrow.parquet as pq
import pytest

from brewtally.plans.incremental.order_merge import order_file_merge
from brewtally.plans.ingest import csv_loads
from brewtally.plans.ingest.file_audit import inbox_file_audit
from brewtally.plans.ingest.form_pages import form_page_ingest
from brewtally.plans.steps import files as steps
from brewtally.sinks.warehouse import Warehouse
from brewtally.sources import open_feeds
from brewtally.sources.csv_decoding import CsvText
from brewtally.sources.csv_files import (
    CSV_FOLDERS,
    ORDER_FILES,
    RESERVATION_FILES,
    SESSION_FILES,
    VIEW_FILES,
    scan_csv,
)
from brewtally.sources.files import NoFilesError
from brewtally.streaming.inbox import stream_inbox_orders
from brewtally.streaming.runner import TriggerOptions
from tests.building import at, inbox, write_feeds, write_files
from tests.comparing import assert_rows, assert_same_rows, run_reference_sql
from tests.plain_files import (
    as_archive_rows,
    is_csv_in_folder,
    decode,
    read_file_table,
    parse_records,
    split_csv,
    whole,
)

UNDECODABLE = b"\x81 \x81"
EDGE_CASE_FILES = {
    "orders/a b%20[1].csv": (
        "オーダーID,結合ID,登録日\r\n1.9,U1,2025/4/1\r\n\r\nx,NA,\n2,U1,不明"
    ).encode("utf-8-sig"),
    "orders/b.CSV": (
        'ドリンク,備考,オーダーID,ドリンク\n"①髙,\n""濃い""",x,３,second,surplus\na"b\n"open'
    ).encode("cp932"),
    "orders/bad.csv": UNDECODABLE,
    "orders/_late.csv": "ドリンク\n茶".encode(),
    "orders/.copy.csv": "ドリンク\n水".encode("cp932"),
    "orders/empty.csv": b"",
    "orders/blank.csv": b"\r\n\n",
    "orders/header.csv": "結合ID".encode(),
    "orders/long.csv": f"ドリンク\n{'長' * 200_000}\nlone\rreturn\n\"\"\n".encode(),
    "orders/old/c.csv": "オーダーID\n1".encode(),
    "orders/c.csv.bak": "オーダーID\n1".encode(),
    "reservations/bad.csv": UNDECODABLE,
    "sessions/empty.csv": b"",
    "views/a.csv": (
        "日付,店舗番号,z,,a\n,,,,\nNA,,,,,surplus\n,,,,helper\n,,1,2\n,x\n2025/4/1,101.0"
    ).encode(),
}


@pytest.fixture(scope="module")
def tables(sample):
    names = ("stores", "clubs", "drink_orders")
    return {
        name: pq.read_table(f"{sample('sf0.01')}/{name}.parquet").to_pylist()
        for name in names
    }


@pytest.fixture(scope="module")
def files(sample):
    return {**read_file_table(sample("sf0.01")), **EDGE_CASE_FILES}


@pytest.fixture(scope="module")
def source(spark, tables, files, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("inbox"), **tables, inbox_files=inbox(files)
    )


def assert_dicts(df, expected):
    assert_rows(df, "", [tuple(row[name] for name in df.columns) for row in expected])


def test_csv_parser_matches_reference_on_random_text():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(
            rng.choices(
                ['"', '"', ",", "\n", "\r", "\r\n", "a", " ", "\0"], k=rng.randrange(10)
            )
        )
        assert list(CsvText(text.encode(), ["utf-8"]).records()) == split_csv(
            text
        ), repr(text)


def test_order_ingest_reads_directory_and_quarantines_bad_files(
    spark, tmp_path, destination
):
    records_df = csv_loads.order_csv_ingest(
        spark, write_files(tmp_path / "in [box] 受信", EDGE_CASE_FILES), destination
    )
    assert_dicts(records_df, parse_records(EDGE_CASE_FILES, ORDER_FILES))
    assert_rows(
        records_df.filter("file_path = 'orders/b.CSV'"),
        "row_no order_id drink",
        [(1, "３", '①髙,\n"濃い"'), (2, None, 'a"b'), (3, None, "open")],
    )
    quarantined_df = Warehouse(spark, destination).read("quarantine/orders_files")
    assert_rows(quarantined_df, "", [("orders/bad.csv", "undecodable")])


def test_directory_audit_matches_file_table_audit(spark, tmp_path, feeds):
    expected_df = inbox_file_audit(spark, feeds(inbox_files=inbox(EDGE_CASE_FILES)))
    assert_same_rows(
        inbox_file_audit(spark, write_files(tmp_path, EDGE_CASE_FILES)), expected_df
    )


def test_csv_scan_logs_skipped_files(spark, feeds, caplog):
    steps.csv_folder_scan(spark, feeds(inbox_files=inbox(EDGE_CASE_FILES)))
    assert "reservations/bad.csv (undecodable)" in caplog.text


def test_encodings_are_configurable(spark, feeds):
    records_df = csv_loads.order_csv_ingest(
        spark, feeds(inbox_files=inbox(EDGE_CASE_FILES)), encodings=["utf-8"]
    )
    assert_rows(
        records_df.select("file_path").distinct(),
        "",
        [("orders/_late.csv",), ("orders/a b%20[1].csv",), ("orders/long.csv",)],
    )


def test_order_ingest_without_order_files_raises(spark, feeds):
    with pytest.raises(NoFilesError):
        csv_loads.order_csv_ingest(
            spark, feeds(inbox_files=inbox({"orders/notes.txt": "x"}))
        )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (csv_loads.order_csv_ingest, ORDER_FILES),
        (steps.csv_folder_scan, RESERVATION_FILES),
    ],
)
def test_raw_records_match_reference_parser(spark, source, files, job, folder):
    assert_dicts(job(spark, source), parse_records(files, folder))


@pytest.mark.parametrize("records_per_piece", [1, 7])
def test_csv_scan_result_is_independent_of_chunk_size(
    spark, source, files, records_per_piece
):
    order_files_df = ORDER_FILES.own_files(
        open_feeds(spark, source).read("inbox_files")
    )
    scan = scan_csv(
        order_files_df, ORDER_FILES.headers, ORDER_FILES.encodings, records_per_piece
    )
    assert_dicts(scan.records, parse_records(files, ORDER_FILES))
    assert_same_rows(scan.files, ORDER_FILES.scan(order_files_df).files)


def test_encoding_is_detected_per_file(spark, source, files):
    order_paths = [path for path in files if is_csv_in_folder(path, ORDER_FILES)]
    expected = [
        (path, decode(files[path], ["utf-8", "cp932"])[0]) for path in order_paths
    ]
    assert_rows(steps.csv_encoding_fallback(spark, source), "", expected)


@pytest.mark.parametrize(
    ("job", "folder", "feed", "table"),
    [
        (
            csv_loads.reservation_archive_load,
            RESERVATION_FILES,
            "reservations",
            "reservation_table",
        ),
        (
            csv_loads.session_archive_load,
            SESSION_FILES,
            "company_sessions",
            "session_table",
        ),
    ],
)
def test_archive_load_matches_equivalent_feed(
    spark, source, files, tables, feeds, job, folder, feed, table
):
    records = parse_records(files, folder)
    reference_source = feeds(
        stores=tables["stores"],
        clubs=tables["clubs"],
        **{feed: as_archive_rows(records)},
    )
    expected = [
        {**records[row["seq"]], **row}
        for row in run_reference_sql(table, reference_source).to_pylist()
    ]
    assert_dicts(job(spark, source), expected)


def test_viewing_sheet_ingest_matches_reference(spark, source, files, feeds):
    columns = [*VIEW_FILES.headers, "others"]
    non_empty_rows = [
        row
        for row in parse_records(files, VIEW_FILES)
        if any(row[name] for name in columns)
    ]
    valid_code_rows = [
        row
        for row in non_empty_rows
        if row["store_code"] is None or whole(row["store_code"]) is not None
    ]
    for row in valid_code_rows:
        row["extra_cells"] = sorted(
            f"{header}={cell}" for header, cell in row["others"].items()
        )
    reference_rows = run_reference_sql(
        "viewing_table", feeds(video_views=as_archive_rows(valid_code_rows))
    ).to_pylist()
    assert_dicts(
        csv_loads.viewing_sheet_ingest(spark, source),
        [{**valid_code_rows[row["seq"]], **row} for row in reference_rows],
    )


def test_file_audit_reports_status_header_mismatches_and_duplicates(
    spark, source, files
):
    def audit_file(path):
        folder = next(
            (spec for spec in CSV_FOLDERS if is_csv_in_folder(path, spec)), None
        )
        if folder is None:
            return "other", None, None, None, None
        encoding, records = decode(files[path], folder.encodings)
        if not records:
            return "empty" if encoding else "undecodable", None, None, None, None
        expected_cols = set(folder.headers.values())
        actual_cols = set(records[0])
        return (
            "ok",
            encoding,
            len(records) - 1,
            sorted(expected_cols - actual_cols),
            sorted(actual_cols - expected_cols),
        )

    def find_original_file(path):
        return min(
            (other for other in files if other < path and files[other] == files[path]),
            default=None,
        )

    expected = [
        (path, len(files[path]), *audit_file(path), find_original_file(path))
        for path in files
    ]
    assert_rows(inbox_file_audit(spark, source), "", expected)


def test_order_file_merge_matches_full_rebuild_and_is_idempotent(
    spark, source, files, tables, feeds, destination
):
    incoming_rows = as_archive_rows(parse_records(files, ORDER_FILES), first_seq=2**60)
    path_by_seq = {row["seq"]: row["file_path"] for row in incoming_rows}
    full_source = feeds(
        stores=tables["stores"], drink_orders=tables["drink_orders"] + incoming_rows
    )
    rebuilt = run_reference_sql("order_table", full_source).to_pylist()
    merged_df = order_file_merge(spark, source, destination)
    assert_dicts(
        merged_df,
        [{**row, "file_path": path_by_seq.get(row["seq"])} for row in rebuilt],
    )
    assert (
        order_file_merge(spark, source, destination).inputFiles()
        == merged_df.inputFiles()
    )


def test_stream_ledger_records_status_and_stats_per_file(spark, source, files, feeds):
    records = parse_records(files, ORDER_FILES)
    checked_orders = run_reference_sql(
        "checked_orders", feeds(drink_orders=as_archive_rows(records))
    ).to_pylist()

    def build_ledger_entry(path):
        rows = [
            row for row in checked_orders if records[row["seq"]]["file_path"] == path
        ]
        accepted_times = [row["ordered_at"] for row in rows if not row["bad_columns"]]
        non_null_times = list(filter(None, accepted_times))
        status = (
            "loaded" if decode(files[path], ORDER_FILES.encodings)[0] else "undecodable"
        )
        time_range = min(non_null_times, default=None), max(
            non_null_times, default=None
        )
        return (
            path,
            status,
            len(accepted_times),
            len(rows) - len(accepted_times),
            *time_range,
        )

    expected = [
        build_ledger_entry(path)
        for path in files
        if is_csv_in_folder(path, ORDER_FILES)
    ]
    assert_rows(stream_inbox_orders(spark, source), "", expected)


def test_directory_stream_loads_each_file_once(spark, tmp_path, feeds, destination):
    input_dir = write_files(
        tmp_path / "in box", dict(list(EDGE_CASE_FILES.items())[:2])
    )
    stream_inbox_orders(spark, input_dir, destination)
    write_files(tmp_path / "in box", EDGE_CASE_FILES)
    ledger_df = stream_inbox_orders(
        spark, input_dir, destination, TriggerOptions(files_per_batch=5)
    )
    assert_same_rows(
        ledger_df, stream_inbox_orders(spark, feeds(inbox_files=inbox(EDGE_CASE_FILES)))
    )
    loaded_df = Warehouse(spark, destination).read("inbox_orders")
    assert_rows(
        loaded_df,
        "file_path row_no order_id",
        [("orders/a b%20[1].csv", 1, 1), ("orders/b.CSV", 1, 3)],
    )


def test_form_ingest_handles_edge_cases_and_quarantines_malformed_pages(
    spark, feeds, destination
):
    page = """\N{BYTE ORDER MARK}{"other": 1, "responses": [
        {"answers": {"q": {"textAnswers": {"answers": [{"value": "old"}]}},
                     "q": {"textAnswers": {"answers": [{"value": "\\u5317"}, {"value": "2"}]}},
                     "upload": {"fileUploadAnswers": {}}, "none": null},
         "createTime": "2025-01-01T15:00:00.5Z", "responseId": "R1"},
        {"responseId": "R2", "answers": {}}, {}]}\n"""
    malformed_files = {
        "forms/cut.json": page[:-9],
        "forms/trailing.json": page + "x",
        "forms/twice.json": '{"responses": [{}]}{"responses": [{}]}',
        "forms/closed.json": '{"responses": [{}]}}',
        "forms/member.json": '{"responses": [{"responseId": "A"}]},"x":1',
        "forms/body.json": '{"responses": []},"body":{"responses": [{}]}',
        "forms/object_id.json": '{"responses": [{"responseId": {"a": 1}}]}',
        "forms/number.json": '{"responses": [{"createTime": 1}]}',
        "forms/list_value.json": page.replace('"2"', "[1, 2]"),
        "forms/list.json": '[{"responses": [{}]}]',
        "forms/shape.json": '{"responses": [{"answers": [1]}]}',
        "forms/quotes.json": "{'responses': [{}]}",
        "forms/cp932.json": '{"responses": [{"responseId": "北"}]}'.encode("cp932"),
        "forms/null.json": "null",
        "forms/nothing.json": "",
    }
    other_files = {
        "forms/a.json": page,
        "forms/none.json": "{}",
        "forms/old/a.json": page,
        "forms/a.txt": page,
    }
    assert_rows(
        form_page_ingest(
            spark,
            feeds(inbox_files=inbox({**malformed_files, **other_files})),
            destination,
        ),
        "response_no response_id submitted_at question_id answer",
        [
            *(
                (1, "R1", at("2025-01-02"), *answer)
                for answer in [("q", "北"), ("upload", ""), ("none", "")]
            ),
            (2, "R2", None, None, None),
            (3, None, None, None, None),
        ],
    )
    quarantined_df = Warehouse(spark, destination).read("quarantine/forms_files")
    assert_rows(quarantined_df, "file_path", [(path,) for path in malformed_files])


def test_sample_form_pages_match_reference_parser(spark, source, files):
    answers, responses = [], []
    for path in (path for path in files if path.startswith("forms/")):
        try:
            page = json.loads(files[path])
        except ValueError:
            continue
        for response_no, response in enumerate(page.get("responses", []), start=1):
            raw_answers = response.get("answers", {})
            responses.append(
                (
                    path,
                    response_no,
                    response["responseId"],
                    response["createTime"],
                    len(raw_answers),
                )
            )
            for question_id, answer in raw_answers.items() or [(None, None)]:
                first_text = (
                    answer
                    and answer.get("textAnswers", {"answers": [{"value": ""}]})[
                        "answers"
                    ][0]
                )
                answers.append(
                    (path, response_no, question_id, first_text and first_text["value"])
                )
    assert_rows(
        form_page_ingest(spark, source),
        "file_path response_no question_id answer",
        answers,
    )
    assert_rows(steps.form_responses_scan(spark, source), "", responses)
