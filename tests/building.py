"""Builders for small test feeds. All names, ids and texts are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewtally.plans.tables.shift_reports import COMMON_FIELD_TITLES
from brewtally.sources.schemas import FEED_SCHEMAS

at = datetime.fromisoformat

STORE_CODES = {
    "北店": 101,
    "南店": 102,
    "提携店": 117,
    "別館": 499,
    "屋台店": 500,
    "OVERSEAS": 901,
}
STORES = [{"store": name, "store_code": code} for name, code in STORE_CODES.items()]


def question(question_id: str | None, title: str | None) -> dict:
    item = {"question": {"question_id": question_id}}
    return {"title": title, "is_page_break": False, "question_item": item}


def page_break(title: str | None) -> dict:
    return {"title": title, "is_page_break": True}


# Each common question uses its field name as its id.
COMMON_QUESTIONS = [
    question(field, title) for field, title in COMMON_FIELD_TITLES.items()
]


def order(
    order_id: int | None, ordered_at: str | None, customer: str | None = "U1", **cells
) -> dict:
    defaults = {"origin": "archive", "store": "北店", "connected_id": customer}
    return {**defaults, "order_id": order_id, "ordered_at": ordered_at, **cells}


def reservation(
    event_id: int | None, member_id: int | None, status: str | None = "参加", **cells
) -> dict:
    defaults = {
        "origin": "archive",
        "event_date": "2025/9/1",
        "event_time": "10:00:00 - 11:00:00",
        "store": "北店",
        "connected_id": f"U{member_id}",
        "meetup_type": "Meetup (店舗開催)",
    }
    return {
        **defaults,
        "event_id": event_id,
        "member_id": member_id,
        "attend_status": status,
        **cells,
    }


def session(event_id: int | None, **cells) -> dict:
    defaults = {
        "origin": "archive",
        "event_date": "2025-09-01",
        "start_time": "10:00",
        "store": "北店",
        "company_attendance": "1",
        "student_attendance_max": "8",
        "student_attendance": "4",
    }
    return {**defaults, "event_id": event_id, **cells}


def response(response_id: str, create_time: str, shift: str | None, **answers) -> dict:
    """Build a form response. Each answer is a string, a list of strings, or None to omit it."""
    defaults = {
        "store": "北店",
        "staff_number": "0000007",
        "customer_count": "10",
        "target_count": "8",
        "non_announcement": "2",
    }
    entries = [
        {
            "question_id": question_id,
            "text_answers": [texts] if isinstance(texts, str) else texts,
        }
        for question_id, texts in {**defaults, "shift": shift, **answers}.items()
        if texts is not None
    ]
    return {"response_id": response_id, "create_time": create_time, "answers": entries}


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    arrow_schema = _arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_rows(path: Path, feed: str, rows: Iterable[dict]) -> None:
    """Write feed rows to Parquet, defaulting `seq` and `item_no` to the 1-based row number."""
    numbered = [
        {"seq": row_num, "item_no": row_num, **row}
        for row_num, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(numbered, _arrow_schema(FEED_SCHEMAS[feed])), path
    )


def write_feeds(folder: Path, **rows: Iterable[dict] | None) -> str:
    """Write every feed to `folder`, skipping any passed as None.

    Stores and form items have default rows. Other unspecified feeds are written empty.
    """
    rows = {"stores": STORES, "form_items": COMMON_QUESTIONS, **rows}
    for feed in FEED_SCHEMAS:
        if rows.get(feed, []) is not None:
            write_rows(
                folder / f"{feed}.parquet" / "0.parquet", feed, rows.get(feed, [])
            )
    return str(folder)


def csv_bytes(
    headers: Mapping[str, str], rows: Iterable[dict], encoding: str = "utf-8", **dialect
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers.values())
    writer.writerows([row.get(column) for column in headers] for row in rows)
    return buffer.getvalue().encode(encoding)


def page_bytes(responses: Iterable[dict], **json_options) -> bytes:
    """Serialize response rows as a JSON page, keeping the first entry for each question."""

    def as_json(row: dict) -> dict:
        entries = [
            entry for entry in row["answers"] or [] if entry and entry["question_id"]
        ]
        answers = {
            entry["question_id"]: {
                "textAnswers": {
                    "answers": [{"value": text} for text in entry["text_answers"] or []]
                }
            }
            for entry in reversed(entries)
        }
        return {
            "responseId": row["response_id"],
            "createTime": row["create_time"],
            "answers": answers,
        }

    return json.dumps(
        {"responses": [as_json(row) for row in responses]}, **json_options
    ).encode()


def inbox(files: Mapping[str, bytes | str]) -> list[dict]:
    return [
        {
            "file_path": path,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for path, content in files.items()
    ]


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
