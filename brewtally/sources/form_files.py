"""Parse the shift form's JSON documents: response pages and the form definition."""

from __future__ import annotations

import operator
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    forall,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    posexplode,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from brewtally.operators.validation import evaluate_once
from brewtally.session import materialize
from brewtally.sources.feeds import FeedUnavailableError
from brewtally.sources.files import is_in_folder

FORMS_FOLDER = "forms"
DEFINITION_FILE = "form_definition.json"

# Answers are a map so that pages can contain arbitrary question IDs. Text fields are read as
# variants because Spark would otherwise silently coerce non-string JSON values to strings.
PAGE_SCHEMA = """struct<responses: array<struct<
    responseId: variant,
    createTime: variant,
    answers: map<string, struct<textAnswers: struct<answers: array<struct<value: variant>>>>>
>>>"""
DEFINITION_SCHEMA = """struct<items: array<struct<
    title: variant,
    pageBreakItem: map<string, string>,
    questionItem: struct<question: struct<questionId: variant>>
>>>"""
_END_SENTINEL_KEY = uuid.uuid4().hex
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _contains_only_strings(value: Column, data_type: DataType) -> Column:
    """Check recursively that every variant in `value` is a string or null."""
    if isinstance(data_type, VariantType):
        is_valid = schema_of_variant(value).isin("STRING", "VOID")
    elif isinstance(data_type, StructType):
        is_valid = reduce(
            operator.and_,
            (_contains_only_strings(value[f.name], f.dataType) for f in data_type),
        )
    elif isinstance(data_type, ArrayType):
        is_valid = forall(
            value, lambda x: _contains_only_strings(x, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        is_valid = forall(
            map_values(value), lambda x: _contains_only_strings(x, data_type.valueType)
        )
    else:
        return lit(True)
    return coalesce(is_valid, lit(True))


def _parse_json_documents(files_df: DataFrame, schema: str) -> DataFrame:
    """Return (file_path, document), with null for files that are not UTF-8 JSON matching `schema`.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect this,
    the text is wrapped in an object, followed by a random sentinel key that no file can predict.
    The file holds exactly one value only if the object's keys are `body` and then the sentinel.
    """
    decoded = try_validate_utf8(col("file_bytes").cast("string"))
    text = regexp_replace(decoded, r"\A\x{FEFF}", "")
    envelope = from_json(
        concat(
            lit('{"members":{"body":'), text, lit(f',"{_END_SENTINEL_KEY}":null}}}}')
        ),
        f"struct<members: map<string, {schema}>, malformed: string>",
        _STRICT_JSON,
    )
    body = col("envelope.members")["body"]
    is_valid = (
        isnull("envelope.malformed")
        & (map_keys("envelope.members") == lit(["body", _END_SENTINEL_KEY]))
        & _contains_only_strings(body, DataType.fromDDL(schema))
    )
    document = when(is_valid, body.cast(schema.replace("variant", "string"))).alias(
        "document"
    )
    return evaluate_once(files_df, {"envelope": envelope}).select("file_path", document)


def _answer_entries(answers: Column) -> Column:
    """Convert an answer map to the feed's array of entries, keeping the last value for each key."""
    reversed_entries = reverse(map_entries(answers))

    def build_entry(question_id: Column) -> Column:
        position = array_position(reversed_entries["key"], question_id).cast("int")
        text_answers = element_at(reversed_entries, position)["value"]["textAnswers"][
            "answers"
        ]["value"]
        return struct(
            question_id.alias("question_id"), text_answers.alias("text_answers")
        )

    return transform(array_distinct(map_keys(answers)), build_entry)


@dataclass(frozen=True)
class PageScan:
    """The result of parsing response pages, with one row per file."""

    pages: DataFrame

    @property
    def responses(self) -> DataFrame:
        """One row per response, with `file_path`, `response_no` and the `form_responses` columns."""
        exploded_df = self.pages.select(
            "file_path", posexplode("document.responses").alias("at", "it")
        )
        return exploded_df.select(
            "file_path",
            (col("at") + 1).cast("long").alias("response_no"),
            col("it.responseId").alias("response_id"),
            col("it.createTime").alias("create_time"),
            _answer_entries(col("it.answers")).alias("answers"),
        )

    @property
    def malformed(self) -> DataFrame:
        malformed_df = self.pages.filter("document IS NULL")
        return malformed_df.select("file_path", lit("malformed").alias("reason"))


def filter_page_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(is_in_folder(FORMS_FOLDER, r"[^/]*\.json"))


def scan_pages(files_df: DataFrame) -> PageScan:
    """Parse the `.json` files directly in `forms/` within the JVM and materialize the result."""
    return PageScan(
        materialize(_parse_json_documents(filter_page_files(files_df), PAGE_SCHEMA))
    )


def read_form_definition(files_df: DataFrame) -> DataFrame:
    """Parse a form definition into the `form_items` feed, raising an error if it is malformed."""
    parsed_df = materialize(_parse_json_documents(files_df, DEFINITION_SCHEMA))
    for (path,) in parsed_df.filter("document IS NULL").select("file_path").take(1):
        raise FeedUnavailableError(f"the form definition {path} is malformed")
    exploded_df = parsed_df.select(posexplode("document.items").alias("at", "it"))
    question = struct(col("it.questionItem.question.questionId").alias("question_id"))
    return exploded_df.select(
        col("at").cast("long").alias("item_no"),
        "it.title",
        isnotnull("it.pageBreakItem").alias("is_page_break"),
        when(isnotnull("it.questionItem"), struct(question.alias("question"))).alias(
            "question_item"
        ),
    )
