"""Tests for job guarantees: atomicity, exactly-once loads and isolation of monthly partitions."""

import pytest

from spendmart.jobs import marts
from spendmart.jobs.daily import run_expenses_daily, run_rides_daily
from spendmart.jobs.expense_ingestion import ingest_expenses
from spendmart.jobs.expense_landing import LANDED_MONTHS
from spendmart.jobs.file_loads import BACKFILL_LEDGER, backfill_expenses
from spendmart.jobs.incremental_expenses import (
    LIVE_MONTHLY_EXPENSES,
    refresh_monthly_expenses,
)
from spendmart.jobs.raw_tables import (
    RAW_EXPENSES,
    RAW_RIDES,
    import_history,
    reset_raw_table,
)
from spendmart.jobs.ride_ingestion import LANDED_SNAPSHOTS, ingest_rides
from spendmart.operators.gates import DataQualityError
from spendmart.plans.expenses import FACT_MONTHLY_EXPENSES, build_monthly_expenses
from spendmart.plans.rides import FACT_DAILY_RIDES, daily_rides
from spendmart.storage.filesystem import FileSystem
from tests.support.compare import collect_sorted
from tests.support.rows import (
    archive,
    day,
    expense,
    json_text,
    make_response,
    ride,
    table,
)

BROKEN_RECORD = ["made up for the test"]


def test_daily_ride_run_enforces_error_budget_boundary(spark, warehouse):
    archives = [
        archive(1, "2023-01-02", [ride(valor_corrida="1"), *[BROKEN_RECORD] * 99]),
        archive(2, "2023-01-03", [ride(valor_corrida="2"), *[BROKEN_RECORD] * 100]),
        archive(3, "2023-01-04", []) | {"content": b"no archive"},
    ]
    report = run_rides_daily(table(spark, "ride_archives", archives), warehouse)
    assert report.loads == {"loaded": 1, "over_budget": 1, "unreadable": 1}
    assert [check.table_name for check in report.checks] == [
        "raw_rides",
        "dim_requests",
        "dim_rides",
        "dim_dates",
    ]
    assert collect_sorted(
        warehouse.read(FACT_DAILY_RIDES), "ride_requests_count", "total_rides_cost"
    ) == [(1, 1)]
    assert collect_sorted(warehouse.read(LANDED_SNAPSHOTS), "archive_id") == [(2,)]
    assert (
        collect_sorted(warehouse.read(RAW_RIDES.ledger.quarantine), "record")
        == [tuple(BROKEN_RECORD)] * 199
    )


def test_archives_load_exactly_once_in_download_order_after_crash(
    spark, warehouse, monkeypatch
):
    def make_snapshot(number):
        return archive(
            number,
            f"2023-01-0{number}",
            [ride(qru_corrida=n, km_total=str(number)) for n in (1, None)],
        )

    def simulate_crash(*_):
        raise OSError("made-up crash before the commit")

    ingest_rides(table(spark, "ride_archives", [make_snapshot(2)]), warehouse)
    archives_df = table(spark, "ride_archives", [make_snapshot(1), make_snapshot(2)])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileSystem, "rename", simulate_crash)
        ingest_rides(archives_df, warehouse)
    assert RAW_RIDES.read(warehouse).count() == 2

    assert ingest_rides(archives_df, warehouse) == {"loaded": 1}
    assert ingest_rides(archives_df, warehouse) == {}
    assert collect_sorted(RAW_RIDES.read(warehouse), "qru_corrida", "km_total") == [
        (1, 2),
        (None, 1),
        (None, 2),
    ]


def test_table_reset_allows_reingestion(spark, warehouse):
    archives_df = table(spark, "ride_archives", [archive(1, "2023-01-02", [ride()])])
    ingest_rides(archives_df, warehouse)
    reset_raw_table(RAW_RIDES, warehouse)
    assert ingest_rides(archives_df, warehouse) == {"loaded": 1}
    assert RAW_RIDES.read(warehouse).count() == 1


def test_incomplete_fetch_loads_after_last_page_arrives(spark, warehouse):
    import_history(
        RAW_EXPENSES,
        table(spark, "raw_expenses", [expense(), expense(me_referencia=2)]),
        warehouse,
    )
    february_folders = warehouse.snapshot().folders(RAW_EXPENSES.table, {(2022, 2)})
    pages = [
        make_response(
            1, 0, [expense(co_situacao_icc=None, va_custo="3")], False, organizacao="B"
        ),
        make_response(2, 0, [expense(va_custo="1"), {}], True),
        make_response(3, 2, [expense(va_custo="2")], False),
    ]
    assert ingest_expenses(table(spark, "expense_pages", pages[:2]), warehouse) == {
        "loaded": 1,
        "missing_page": 1,
    }
    assert collect_sorted(warehouse.read(RAW_EXPENSES.ledger.log), "resume_offset") == [
        (2,),
        (None,),
    ]
    assert ingest_expenses(table(spark, "expense_pages", pages), warehouse) == {
        "loaded": 1
    }

    assert collect_sorted(
        RAW_EXPENSES.read(warehouse), "me_referencia", "va_custo"
    ) == [(1, 1), (1, 2), (1, 3), (2, 10)]
    assert (
        warehouse.snapshot().folders(RAW_EXPENSES.table, {(2022, 2)})
        == february_folders
    )
    assert collect_sorted(
        warehouse.read(RAW_EXPENSES.ledger.quarantine), "record", "reason"
    ) == [("{}", "missing")]
    assert warehouse.read(LANDED_MONTHS).count() == 4


def test_daily_expense_run_reads_only_run_date_month(spark, warehouse):
    pages = [
        make_response(month, 0, [expense(me_referencia=month)], False, mes=month)
        for month in (1, 2)
    ]
    run_expenses_daily(
        table(spark, "expense_pages", pages), warehouse, day("2022-02-14")
    )
    assert collect_sorted(warehouse.read(FACT_MONTHLY_EXPENSES)) == [
        (2022, 2, "A", "A", "A", "A", 10)
    ]


def test_backfill_overwrites_table_and_partitions_by_reference_month(spark, warehouse):
    import_history(RAW_EXPENSES, table(spark, "raw_expenses", [expense()]), warehouse)
    file = {
        "file_id": 1,
        "file_name": "A/data_202212.json",
        "content": json_text([expense(me_referencia=11)]),
    }
    for _ in range(2):
        backfill_expenses(table(spark, "expense_files", [file]), warehouse)
    assert RAW_EXPENSES.read(warehouse).count() == 1
    assert warehouse.snapshot().partitions(RAW_EXPENSES.table) == {(2022, 11)}
    assert collect_sorted(warehouse.read(BACKFILL_LEDGER.log), "run_number") == [
        (1,),
        (2,),
    ]


def test_failed_quality_check_preserves_published_mart(spark, warehouse):
    mart = marts.define_expenses_mart(strict_hierarchy=True)
    marts.rebuild_mart(mart, table(spark, "raw_expenses", [expense("A/B")]), warehouse)
    published_folders = [
        warehouse.snapshot().folders(mart_table) for mart_table in mart.tables
    ]

    multi_parent_df = table(spark, "raw_expenses", [expense("A/B"), expense("C/B")])
    for raw_df in (None, multi_parent_df.limit(0), multi_parent_df):
        with pytest.raises(DataQualityError):
            marts.rebuild_mart(mart, raw_df, warehouse)
    assert (
        all(published_folders)
        and [warehouse.snapshot().folders(mart_table) for mart_table in mart.tables]
        == published_folders
    )


@pytest.mark.parametrize(("run_id", "total"), [("monday", 1), ("tuesday", 2)])
def test_staged_dimensions_are_reused_only_for_same_run_id(
    spark, warehouse, run_id, total
):
    mart = marts.define_expenses_mart()
    marts.stage_dimensions(
        mart, table(spark, "raw_expenses", [expense(va_custo="1")]), warehouse, "monday"
    )
    assert warehouse.snapshot().table_names == []
    marts.rebuild_mart(
        mart, table(spark, "raw_expenses", [expense(va_custo="2")]), warehouse, run_id
    )
    assert collect_sorted(warehouse.read(FACT_MONTHLY_EXPENSES), "total_expense") == [
        (total,)
    ]


def test_expense_refresh_recomputes_months_affected_by_hierarchy_paths_and_ids(
    spark, warehouse
):
    existing_rows = [
        expense("A/U", me_referencia=1),
        expense("A/B", me_referencia=2),
        expense("A/C", me_referencia=3),
        expense("X/C", me_referencia=4),
        expense("A/D", me_referencia=5, co_situacao_icc=None),
    ]
    incoming_rows = [
        expense("X/B", me_referencia=4),
        expense("A/E", me_referencia=4, co_situacao_icc=None),
    ]
    import_history(RAW_EXPENSES, table(spark, "raw_expenses", existing_rows), warehouse)
    updates_df = table(
        spark,
        "expense_updates",
        [row | {"delivered_on": day("2023-01-02")} for row in incoming_rows],
    )

    assert refresh_monthly_expenses(updates_df, warehouse) == {
        (2022, month) for month in (2, 3, 4, 5)
    }
    assert collect_sorted(warehouse.read(LIVE_MONTHLY_EXPENSES)) == collect_sorted(
        build_monthly_expenses(RAW_EXPENSES.read(warehouse))
    )
