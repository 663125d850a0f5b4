"""Accessors for a form response's answers, an array of (question_id, text_answers) structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

from brewtally.functions import ColumnOrName


def first_text(texts: ColumnOrName) -> Column:
    """Return the first text answer, or '' if there is none (e.g. for a file upload)."""
    return coalesce(get(texts, 0), lit(""))


def get_answer(question_id: Column) -> Column:
    """Return the first text answer of the first entry for a question, or null if unanswered."""
    position = array_position("answers.question_id", question_id).cast("int")
    return when(position > 0, first_text(get("answers", position - 1)["text_answers"]))
