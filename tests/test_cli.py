import json

import pytest

from spendmart import cli
from tests.support.compare import collect_sorted
from tests.support.rows import csv_text, expense, json_text, ride, make_zip


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit status and report."""

    def run_command(*args):
        status = cli.main(list(map(str, args)))
        return status, json.loads(capsys.readouterr().out)["report"]

    return run_command


def test_rides_daily_builds_fact_table_from_archive_directory(run, warehouse, tmp_path):
    download_dir = tmp_path / "downloads"
    (download_dir / "monday").mkdir(parents=True)
    (download_dir / "monday" / "export.zip").write_bytes(
        make_zip({"all.csv": csv_text([ride(), ride(qru_corrida=2)])})
    )

    source_args = ["--source", download_dir, "--files", "--member=all.csv"]
    status, report = run("rides-daily", *source_args, "--warehouse", warehouse.root)
    assert (status, report["loads"]) == (0, {"loaded": 1})
    assert collect_sorted(warehouse.find("fact_daily_rides"), "rides_count") == [(2,)]
    assert (
        run("check", "dim_rides", "--unique", "id", "--warehouse", warehouse.root)[0]
        == 0
    )
    assert (
        run(
            "check",
            "dim_rides",
            "--unique",
            "request_id",
            "--warehouse",
            warehouse.root,
        )[0]
        == 1
    )


def test_backfill_from_directory_respects_max_errors(run, warehouse, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "data_20221.json").write_text(json_text([expense()]))
    (landing_dir / "data_20222.json").write_text(json_text([expense(), {}]))
    result = run(
        "backfill-expenses",
        "--source",
        landing_dir,
        "--files",
        "--max-errors=1",
        "--warehouse",
        warehouse.root,
    )
    assert result == (0, {"loaded": 1, "over_budget": 1})


def test_failed_quality_check_is_reported_and_exits_nonzero(run, warehouse):
    run("reset", "expenses", "--warehouse", warehouse.root)
    failed_check = {
        "table_name": "raw_expenses",
        "table_exists": True,
        "row_count": 0,
        "passed": False,
    }
    assert run("rebuild-mart", "expenses", "--warehouse", warehouse.root) == (
        1,
        [failed_check],
    )


def test_converts_json_to_json_lines_and_records_ride_versions(
    run, warehouse, sample_dir, tmp_path
):
    (tmp_path / "cut.json").write_text(json_text([expense(), expense()])[:-9])
    assert run(
        "reframe-json", "--source", tmp_path, "--files", "--warehouse", warehouse.root
    ) == (0, {"cut_files": 1})
    table_args = [
        "--history",
        f"{sample_dir}/raw_rides.parquet",
        "--source",
        f"{sample_dir}/ride_updates.parquet",
    ]
    run("ride-versions", *table_args, "--warehouse", warehouse.root)
    assert (
        warehouse.find("json_lines").count() == 1
        and warehouse.find("ride_versions").filter("version > 1").count()
    )


def test_load_json_lines_respects_max_errors(run, warehouse, tmp_path):
    (tmp_path / "good.jsonl").write_text(json_text(expense()))
    (tmp_path / "bad.jsonl").write_text(json_text(expense()) + "\n{}")
    result = run(
        "load-json-lines",
        "--source",
        tmp_path,
        "--max-errors=1",
        "--warehouse",
        warehouse.root,
    )
    assert result == (0, {"loaded": 1, "over_budget": 1})


def test_commands_are_noops_on_empty_warehouse(run, warehouse):
    assert run("rebuild-raw", "expenses", "--warehouse", warehouse.root) == (0, {})
    assert run("replay-quarantine", "--warehouse", warehouse.root) == (
        0,
        {"recovered": 0},
    )
    assert run(
        "resume-fetches", "--url=https://feed.invalid", "--warehouse", warehouse.root
    ) == (0, {"responses": 0})


def test_queries_have_descriptions_and_export_to_parquet(
    spark, run, sample_dir, tmp_path
):
    assert all(run("queries")[1].values())
    run(
        "query",
        "dim_cost_centers",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["id", "name"]
