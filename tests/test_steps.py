"""Test step behavior not covered by the SQL comparison: column names, row order and profiling."""

import pyarrow.parquet as pq
import pytest

from brewtally.plans.steps.aggregating import table_profile
from brewtally.plans.steps.ordering import sort_by_store, sort_by_time, table_head
from brewtally.plans.steps.selecting import rename_from_metadata
from tests.building import at, page_break, question, response
from tests.comparing import assert_rows, run_reference_sql


@pytest.mark.parametrize("job", [sort_by_time, sort_by_store, table_head])
def test_sort_steps_match_reference_row_order(spark, messy, job):
    assert (
        job(spark, messy).toArrow().to_pylist()
        == run_reference_sql(job.__name__, messy).to_pylist()
    )


def test_common_answer_columns_are_renamed_to_question_titles(spark, feeds):
    items = [
        question("shift", "日時"),
        question("x", None),
        page_break("101"),
        question("store", "店"),
    ]
    responses = [response("R1", "2025-01-01T00:00:00Z", "1-1 8:00")]
    renamed = rename_from_metadata(
        spark, feeds(form_items=items, form_responses=responses)
    )
    assert renamed.columns == ["response_id", "submitted_at", "日時", "x"]
    assert_rows(renamed, "", [("R1", at("2025-01-01 09:00"), "1-1 8:00", None)])


def test_table_profile_counts_rows_and_nulls_in_raw_feeds(spark, messy):
    tables = {
        feed: pq.read_table(f"{messy}/{feed}.parquet")
        for feed in ("drink_orders", "reservations")
    }
    expected = [
        (name, column, table.num_rows, table[column].null_count)
        for name, table in tables.items()
        for column in table.column_names
    ]
    assert_rows(
        table_profile(spark, messy),
        "table_name column_name row_count null_count",
        expected,
    )
