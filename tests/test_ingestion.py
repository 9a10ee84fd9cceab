"""Ingestion costs what is new, and what it lands can be loaded. The broken records are made up for the tests."""

import os

import pytest
from py4j.protocol import Py4JJavaError

from spendmart.jobs.daily import run_live_expenses_daily, run_rides_daily
from spendmart.jobs.expense_fetching import (
    RECORDED_PAGES,
    find_interrupted_fetches,
    plan_fetches,
    fetch_and_record_pages,
)
from spendmart.jobs.expense_ingestion import (
    ingest_expenses,
    land_expense_fetches,
    land_then_load,
    rebuild_expenses,
)
from spendmart.jobs.expense_landing import LANDED_MONTHS
from spendmart.jobs.file_loads import (
    EXPENSE_FILES,
    RIDE_FILES,
    load_files,
    mirror_files,
    mirror_json_lines,
    replay_ride_quarantine,
)
from spendmart.jobs.json_lines import JSON_LINES, write_json_lines
from spendmart.jobs.raw_tables import RAW_EXPENSES, RAW_RIDES, import_history
from spendmart.jobs.ride_ingestion import (
    ingest_rides,
    land_ride_archives,
    rebuild_rides,
)
from spendmart.operators.gates import DataQualityError
from spendmart.schemas import EXPENSES
from spendmart.session import create_small_df
from spendmart.sources.files import (
    read_archive_folder,
    read_line_folder,
    read_text_folder,
)
from spendmart.sources.json_records import read_json_records
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Warehouse
from tests.support.compare import collect_sorted
from tests.support.plans import plan_text, shuffled_columns
from tests.support.rows import (
    archive,
    csv_text,
    day,
    expense,
    json_text,
    parse_timestamp,
    make_response,
    ride,
    table,
    make_zip,
)


@pytest.fixture
def staged_plans(monkeypatch) -> list[str]:
    """Capture the query plan of every DataFrame staged during the test."""
    plans, original_stage = [], Workspace.stage
    monkeypatch.setattr(
        Workspace,
        "stage",
        lambda self, rows: plans.append(plan_text(rows)) or original_stage(self, rows),
    )
    return plans


def stored(spark, base_dir, name: str, rows: list[dict]):
    table(spark, name, rows).write.mode("append").parquet(f"{base_dir}/{name}")
    return spark.read.parquet(f"{base_dir}/{name}")


def make_fake_transport(pages: dict[tuple, dict]):
    """Return a transport that serves pages by (organisation, month, offset) and responds with 503 otherwise."""
    bodies = {key: json_text(page) for key, page in pages.items()}

    def handle_request(request):
        body = bodies.get((request["organizacao"], request["mes"], request["offset"]))
        return (200, body) if body else (503, None)

    return handle_request


def test_processed_archives_are_skipped_by_filter_pushdown(
    spark, warehouse, tmp_path, staged_plans
):
    for number in (1, 2):
        archives_df = stored(
            spark,
            tmp_path,
            "ride_archives",
            [archive(number, "2023-01-02", [ride(qru_corrida=number)])],
        )
        staged_plans.clear()
        assert ingest_rides(archives_df, warehouse) == {"loaded": 1}
    assert "EqualTo(archive_id,2)" in staged_plans[0]
    assert not any("content" in shuffled_columns(plan) for plan in staged_plans)


def test_processed_file_is_not_reopened(spark, warehouse, tmp_path):
    first_path = tmp_path / "first.zip"
    second_path = tmp_path / "second.zip"
    first_path.write_bytes(make_zip({"corridas.csv": csv_text([ride()])}))
    ingest_rides(read_archive_folder(spark, str(tmp_path)), warehouse)
    second_path.write_bytes(first_path.read_bytes())
    # An invalid checksum file makes any Hadoop read of the first archive fail.
    (tmp_path / ".first.zip.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(64))
    archives_df = read_archive_folder(spark, str(tmp_path))
    assert ingest_rides(archives_df, warehouse) == {"loaded": 1}
    with pytest.raises(Py4JJavaError, match="first.zip"):
        archives_df.collect()


def test_processed_responses_are_skipped_by_filter_pushdown_and_logged_once(
    spark, warehouse, tmp_path, staged_plans
):
    incomplete_response = make_response(2, 0, [expense()], True, organizacao="B")
    responses_df = stored(
        spark,
        tmp_path,
        "expense_pages",
        [make_response(1, 0, [expense()], False), incomplete_response],
    )
    ingest_expenses(responses_df, warehouse)
    staged_plans.clear()
    assert ingest_expenses(responses_df, warehouse) == {} and staged_plans == []

    responses_df = stored(
        spark,
        tmp_path,
        "expense_pages",
        [make_response(3, 0, [], False, organizacao="C")],
    )
    assert ingest_expenses(responses_df, warehouse) == {"loaded": 1}
    assert "EqualTo(response_id,3)" in staged_plans[0]
    log = collect_sorted(
        warehouse.read(RAW_EXPENSES.ledger.log), "organizacao", "status", "run_number"
    )
    assert log == [("A", "loaded", 1), ("B", "missing_page", 1), ("C", "loaded", 3)]


def test_empty_run_increments_run_number(spark, warehouse):
    ingest_rides(table(spark, "ride_archives", []), warehouse)
    ingest_rides(
        table(spark, "ride_archives", [archive(1, "2023-01-05", [ride()])]), warehouse
    )
    assert collect_sorted(warehouse.read(RAW_RIDES.ledger.log), "run_number") == [(2,)]


def test_reset_and_reload_commit_atomically(spark, warehouse):
    import_history(
        RAW_RIDES, table(spark, "raw_rides", [ride(qru_corrida=9)]), warehouse
    )
    import_history(
        RAW_EXPENSES,
        table(spark, "raw_expenses", [expense(me_referencia=9)]),
        warehouse,
    )
    ingest_rides(
        table(spark, "ride_archives", [archive(1, "2023-01-02", [ride()])]),
        warehouse,
        reset=True,
    )
    ingest_expenses(
        table(spark, "expense_pages", [make_response(1, 0, [expense()], False)]),
        warehouse,
        reset=True,
    )
    assert warehouse.snapshot().version == 4
    assert collect_sorted(RAW_RIDES.read(warehouse), "qru_corrida") == [(1,)]
    assert collect_sorted(RAW_EXPENSES.read(warehouse), "me_referencia") == [(1,)]


def test_rebuild_permanently_removes_rides_deleted_at_source(spark, warehouse):
    rides = [ride(qru_corrida=number) for number in (1, None, 2)]
    snapshots = [
        archive(1, "2023-01-02", rides),
        archive(2, "2023-01-03", [*rides[:2], ["x"]]),
    ]
    archives_df = table(spark, "ride_archives", snapshots)
    ingest_rides(archives_df, warehouse)
    for _ in range(2):
        assert rebuild_rides(warehouse, warehouse) == {"loaded": 1}
    assert ingest_rides(archives_df, warehouse) == {}
    assert collect_sorted(RAW_RIDES.read(warehouse), "qru_corrida") == [(1,), (None,)]
    assert collect_sorted(
        warehouse.read(RAW_RIDES.ledger.quarantine), "archive_id", "reason"
    ) == [(2, "field_count")]


def test_rebuild_preserves_table_when_all_loads_fail(spark, warehouse, tmp_path):
    landing = Warehouse(spark, str(tmp_path / "landing"))
    land_ride_archives(
        table(spark, "ride_archives", [archive(1, "2023-01-02", [ride(), ["x"]])]),
        landing,
    )
    land_expense_fetches(
        table(spark, "expense_pages", [make_response(1, 0, [expense(), {}], False)]),
        landing,
    )
    import_history(
        RAW_RIDES, table(spark, "raw_rides", [ride(qru_corrida=9)]), warehouse
    )
    import_history(
        RAW_EXPENSES,
        table(spark, "raw_expenses", [expense(me_referencia=9)]),
        warehouse,
    )
    assert (
        rebuild_rides(landing, warehouse, 1)
        == rebuild_expenses(landing, warehouse, 1)
        == {"over_budget": 1}
    )
    assert collect_sorted(RAW_RIDES.read(warehouse), "qru_corrida") == [(9,)]
    assert collect_sorted(RAW_EXPENSES.read(warehouse), "me_referencia") == [(9,)]

    empty_response = make_response(
        2, 0, [], False, fetched_at=parse_timestamp("2023-02-01")
    )
    land_expense_fetches(table(spark, "expense_pages", [empty_response]), landing)
    assert rebuild_expenses(landing, warehouse, 1) == {"loaded": 1}
    assert RAW_EXPENSES.read(warehouse).count() == 0


def test_landed_and_json_lines_files_parse_to_original_records(spark, warehouse):
    items = [
        expense(no_situacao_icc='a "b"\n},{'),
        expense(va_custo="12345678901234.56"),
        {},
        {"va_custo": True},
    ]
    files_df = table(
        spark,
        "expense_files",
        [{"file_id": 1, "file_name": "a", "content": json_text(items)}],
    )
    write_json_lines(files_df, warehouse)
    responses_df = table(
        spark, "expense_pages", [make_response(1, 0, items, False, organizacao='"}\\')]
    )
    for _ in range(2):
        land_expense_fetches(responses_df, warehouse)

    def parse_records(df) -> list[tuple]:
        return collect_sorted(
            read_json_records(df.select("file_id", "content"), EXPENSES),
            "reason",
            *EXPENSES.columns,
        )

    for output_table in (JSON_LINES, LANDED_MONTHS):
        [folder] = warehouse.snapshot().folders(output_table)
        assert parse_records(
            read_text_folder(
                spark, f"{warehouse.root}/{output_table.name}/{folder}", "part-*"
            )
        ) == parse_records(files_df)


def test_mirror_ignores_touched_file_and_replaces_rows_of_changed_file(
    spark, warehouse, tmp_path
):
    def write_and_mirror(name: str, rides: list, mtime: int) -> list[int]:
        (tmp_path / name).write_text(csv_text(rides))
        os.utime(tmp_path / name, (mtime, mtime))
        mirror_files(
            RIDE_FILES,
            read_text_folder(spark, str(tmp_path), "*.csv"),
            warehouse,
            max_errors=2,
        )
        return [
            number
            for (number,) in collect_sorted(
                warehouse.read(RIDE_FILES.rows), "qru_corrida"
            )
        ]

    assert write_and_mirror("other.csv", [ride(qru_corrida=9)], 1000) == [9]
    unrelated_folders = warehouse.snapshot().folders(RIDE_FILES.rows)
    assert (
        write_and_mirror("a.csv", [ride(), ["x"]], 1000)
        == write_and_mirror("a.csv", [ride(), ["x"]], 2000)
        == [1, 9]
    )
    assert write_and_mirror("a.csv", [ride(qru_corrida=2), ["x"], ["x"]], 3000) == [
        1,
        9,
    ]
    assert write_and_mirror("a.csv", [ride(qru_corrida=3)], 4000) == [3, 9]
    assert set(unrelated_folders) < set(warehouse.snapshot().folders(RIDE_FILES.rows))
    assert warehouse.read(RIDE_FILES.ledger.quarantine).count() == 0


def test_json_lines_are_numbered_consecutively_across_splits(
    spark, warehouse, tmp_path, settings
):
    lines = [json_text(expense(va_custo=str(number))) for number in range(1, 41)]
    lines[9], lines[19], lines[29] = lines[9][:-5], lines[19] * 2, "{}"
    folder = tmp_path / "landed"
    folder.mkdir()
    (folder / "large.jsonl").write_text("\r\n \n".join(lines))
    (folder / "empty.jsonl").write_text("\n")
    settings({"spark.sql.files.maxPartitionBytes": str(7 * len(lines[0]))})
    assert (
        read_line_folder(spark, str(folder), "*.jsonl")
        .select("split")
        .distinct()
        .count()
        > 4
    )

    assert mirror_json_lines(str(folder), warehouse) == {"loaded": 2}
    rows = collect_sorted(
        warehouse.read(EXPENSE_FILES.rows), "record_number", "va_custo"
    )
    assert rows == [
        (number, number) for number in range(1, 41) if number not in (10, 20, 30)
    ]
    quarantined_rows = collect_sorted(
        warehouse.read(EXPENSE_FILES.ledger.quarantine),
        "record_number",
        "reason",
        "record",
    )
    assert quarantined_rows == [
        (10, "unreadable", lines[9]),
        (20, "unreadable", lines[19]),
        (30, "missing", "{}"),
    ]

    os.utime(folder / "large.jsonl", (1000, 1000))
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    assert mirror_json_lines(str(folder), warehouse) == {}
    (folder / "large.jsonl").write_text(lines[4])
    # An invalid checksum file makes any Hadoop read of the already processed file fail.
    (folder / ".empty.jsonl.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + bytes(64))
    assert mirror_json_lines(str(folder), warehouse) == {"loaded": 1}
    assert collect_sorted(
        warehouse.read(EXPENSE_FILES.rows), "record_number", "va_custo"
    ) == [(1, 5)]


def test_quarantine_replay_recovers_locale_formats_once_and_keeps_other_records(
    spark, warehouse
):
    recoverable = [{"km_total": "7,35"}, {"km_total": "R$ -41.905"}]
    recoverable += [{"km_total": "R$ 3", "data_final": "31/12/2022 23:59"}]
    unrecoverable = [
        {"km_total": text}
        for text in ("1.234,56", "R$ ", "R$7", "7,", "R$ 1" + "0" * 14)
    ]
    unrecoverable += [
        {"km_total": "1,5", "data_final": text}
        for text in ("30/02/2022 10:00", "1/2/2022 10:00")
    ]
    records = [
        list((ride(origem_uf="R$ 7,35") | overrides).values())
        for overrides in recoverable + unrecoverable
    ]
    contents = [csv_text([ride(), *records]), csv_text(records * 2)]
    files = [
        {"file_id": file_id, "file_name": "a", "content": content}
        for file_id, content in enumerate(contents)
    ]
    report = load_files(
        RIDE_FILES, table(spark, "ride_csv_files", files), warehouse, max_errors=11
    )
    assert report == {"loaded": 1, "over_budget": 1}

    assert [replay_ride_quarantine(warehouse) for _ in range(2)] == [3, 0]
    loaded_df = warehouse.read(RIDE_FILES.rows).selectExpr(
        "record_number", "string(km_total)", "data_final", "origem_uf"
    )
    assert collect_sorted(loaded_df) == [
        (1, "5.00", None, ""),
        (2, "7.35", None, "R$ 7,35"),
        (3, "-41.91", None, "R$ 7,35"),
        (4, "3.00", parse_timestamp("2022-12-31 23:59"), "R$ 7,35"),
    ]
    quarantine_counts_df = (
        warehouse.read(RIDE_FILES.ledger.quarantine)
        .groupBy("file_id", "column_name")
        .count()
    )
    assert collect_sorted(quarantine_counts_df) == [
        (0, "data_final", 2),
        (0, "km_total", 5),
        (1, "km_total", 20),
    ]


def test_resumed_fetch_requests_only_missing_pages_and_loads_once(spark, warehouse):
    first_page, second_page = (
        {
            "items": [expense(co_situacao_icc=None, va_custo=cost)],
            "hasMore": cost == "1",
        }
        for cost in "12"
    )
    fetches_df = plan_fetches(
        create_small_df(spark, [("A",)], "organizacao string"), (2022, 1), (2022, 1)
    )
    fetch_and_record_pages(
        fetches_df,
        make_fake_transport({("A", 1, 0): first_page}),
        warehouse,
        attempts=1,
    )
    assert ingest_expenses(warehouse.read(RECORDED_PAGES), warehouse) == {
        "missing_page": 1
    }

    resumed_df = fetch_and_record_pages(
        find_interrupted_fetches(warehouse),
        make_fake_transport({("A", 1, 1): second_page}),
        warehouse,
        attempts=1,
    )
    assert collect_sorted(resumed_df, "page_offset") == [(1,)]
    assert [
        ingest_expenses(warehouse.read(RECORDED_PAGES), warehouse) for _ in range(2)
    ] == [{"loaded": 1}, {}]
    assert collect_sorted(RAW_EXPENSES.read(warehouse), "va_custo") == [(1,), (2,)]
    assert find_interrupted_fetches(warehouse).count() == 0


def test_live_daily_run_fetches_run_date_month(spark, warehouse):
    pages = {
        ("A", month, 0): {"items": [expense(me_referencia=month), 7], "hasMore": False}
        for month in range(1, 13)
    }
    organisations_df = create_small_df(spark, zip("AB"), "organizacao string")
    report = run_live_expenses_daily(
        make_fake_transport(pages),
        organisations_df,
        warehouse,
        day("2022-03-31"),
        attempts=1,
    )
    assert report.loads == {"loaded": 1, "missing_page": 1}
    assert collect_sorted(
        warehouse.find("fact_monthly_expenses"), "reference_month", "total_expense"
    ) == [(3, 10)]
    assert warehouse.read(RAW_EXPENSES.ledger.quarantine).count() == 1

    with pytest.raises(ValueError, match="later fetch"):
        land_then_load(
            table(spark, "expense_pages", [make_response(1, 0, [], False, mes=3)]),
            warehouse,
        )


def test_data_quality_error_includes_daily_load_report(spark, warehouse):
    with pytest.raises(DataQualityError) as exc_info:
        run_rides_daily(
            table(
                spark,
                "ride_archives",
                [archive(1, "2023-01-02", []) | {"content": b""}],
            ),
            warehouse,
        )
    assert exc_info.value.report.loads == {"unreadable": 1}
    assert [check.passed for check in exc_info.value.report.checks] == [False]
