"""What the key gates cost, and that they stay exact. All rows are made up for the tests."""

from pathlib import Path

import pytest

from spendmart.jobs.marts import rebuild_mart, define_rides_mart
from spendmart.operators.gates import DataQualityError, check_unique_key, enforce_checks
from spendmart.session import create_small_df
from tests.support.plans import measure_io_bytes
from tests.support.rows import ride, table


def test_unique_key_check_does_not_shuffle_full_ids(spark):
    ids_df = spark.range(50_000).selectExpr("sha2(string(id), 256) AS id")
    shuffle_bytes, _ = measure_io_bytes(
        spark, lambda: enforce_checks(check_unique_key("ids", ids_df))
    )
    assert shuffle_bytes < 16 * 50_000


def test_unique_key_check_handles_hash_collisions(spark):
    keys_df = create_small_df(
        spark, zip([[1, None], [None, 1], [1], [2], [2], [3], None]), "id array<int>"
    )
    assert keys_df.dropna().selectExpr("xxhash64(id)").distinct().count() == 3
    check = check_unique_key("keys", keys_df)
    assert (check.row_count, check.distinct_keys, check.null_keys) == (7, 5, 1)


def test_other_dimensions_are_validated_but_not_written_when_requests_conflict(
    spark, warehouse
):
    raw_df = table(
        spark, "raw_rides", [ride(), ride(qru_corrida=None, motivo_corrida="other")]
    )
    for _ in range(2):
        with pytest.raises(DataQualityError) as exc_info:
            rebuild_mart(define_rides_mart(), raw_df, warehouse, "monday")
        assert [
            (check.table_name, check.row_count, check.passed)
            for check in exc_info.value.checks
        ] == [
            ("raw_rides", 2, True),
            ("dim_requests", 2, False),
            ("dim_rides", 2, False),
            ("dim_dates", 3, True),
        ]
    assert [table_dir.name for table_dir in Path(warehouse.root).glob("dim_*")] == [
        "dim_requests"
    ]
    assert warehouse.snapshot().table_names == []
