"""Validate queries with exact results against independent SQL or plain Python reference implementations."""

import pytest

from spendmart.catalog import discover_queries
from spendmart.jobs.file_loads import EXPENSE_FILES
from spendmart.operators.validation import filter_valid_records
from spendmart.sources.files import read_input
from tests.support import brute_force, tidy
from tests.support.compare import (
    SQL_DEFINITIONS,
    assert_same_rows,
    collect_sorted,
    run_sql,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def tidy_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("tidy")
    tidy.write_clean_tables(directory)
    return str(directory)


def collect_validated_rows(spark, query_name: str, data_dir: str) -> list[dict]:
    """Assert that a query matches its reference implementation and return its rows."""
    result_df = QUERIES[query_name](spark, data_dir)
    sql = SQL_DEFINITIONS.get(query_name)
    assert_same_rows(
        result_df,
        (
            run_sql(sql, data_dir).fetchall()
            if sql
            else brute_force.EXPECTED[query_name](data_dir)
        ),
    )
    return [row.asDict() for row in result_df.collect()]


def test_readers_see_previous_mart_while_rebuild_is_interrupted(spark, tidy_dir):
    tables = collect_validated_rows(spark, "job_expenses_mart_restart", tidy_dir)
    assert all(
        0 < table["rows_while_stopped"] < table["rows_after_restart"]
        for table in tables
    )


def test_reframed_json_round_trip_preserves_objects(spark, data_dir):
    expected = {
        (file["file_id"], record_number): value
        for file in brute_force.read(data_dir, "expense_files")
        for record_number, value in enumerate(
            brute_force.valid(brute_force.parse_json_objects(file["content"])), 1
        )
    }
    rows = collect_sorted(QUERIES["reframe_expense_json"](spark, data_dir))
    assert [row[:2] for row in rows] == sorted(expected)
    for file_id, record_number, line, key_count, detail in rows:
        original = expected[file_id, record_number]
        description = original.get("no_natureza_despesa_deta")
        assert "\n" not in line and "\r" not in line
        assert brute_force.DECODER.decode(line) == original
        assert (key_count, detail) == (
            len(original),
            description if type(description) is str else None,
        )


def test_reframed_files_load_same_valid_records_as_originals(spark, data_dir):
    expected_df = filter_valid_records(
        EXPENSE_FILES.records(read_input(spark, data_dir, "expense_files"))
    )
    loaded_df = QUERIES["job_load_reframed_expenses"](spark, data_dir)
    assert collect_sorted(loaded_df) == collect_sorted(
        expected_df, *EXPENSE_FILES.feed.columns
    )
