"""Tests for the predefined queries on the sample corpus."""

import duckdb
import pytest

from spendmart.llm import queries
from spendmart.llm.__main__ import main
from tests.support.compare import SQL_DEFINITIONS, assert_same_rows, collect_sorted


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.repeated_passages])
def test_query_matches_its_sql_definition(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    result_df = query(spark, sample_dir)
    expected = connection.execute(SQL_DEFINITIONS[query.__name__])
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(
        [
            "document_fingerprints",
            "--data",
            sample_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    fingerprints = collect_sorted(
        spark.read.parquet(f"{tmp_path}/result"), "fingerprint"
    )
    texts = collect_sorted(queries.read_table(spark, sample_dir, "documents"), "text")
    assert (
        len(fingerprints) == len(texts)
        and 0.95 < len(set(fingerprints)) / len(set(texts)) <= 1
    )
