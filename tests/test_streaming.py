import pytest
from pyspark.errors import StreamingQueryException

from spendmart.sources.files import INPUT_TABLES
from spendmart.storage.scratch import Workspace
from spendmart.streaming import expenses, rides
from spendmart.streaming.inbox import read_inbox_stream
from spendmart.streaming.sink import STATE_SETTINGS
from tests.support.compare import collect_sorted
from tests.support.rows import expense, parse_timestamp, make_response, ride, table


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends rows to the inbox directory, starts a streaming job and awaits termination."""

    def write_and_run_stream(start_stream, input_table, rows):
        inbox_dir = str(tmp_path / "inbox")
        table(spark, input_table, rows).coalesce(1).write.mode("append").parquet(
            inbox_dir
        )
        start_stream(
            read_inbox_stream(spark, inbox_dir, INPUT_TABLES[input_table]), warehouse
        ).awaitTermination()

    return write_and_run_stream


def test_batch_replay_after_crash_is_idempotent(spark, warehouse, deliver, monkeypatch):
    def simulate_crash(*_):
        raise OSError("made-up crash between the commit and the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Workspace, "__exit__", simulate_crash)
        deliver(rides.stream_daily_totals, "raw_rides", [ride(qru_corrida=1)])
    assert collect_sorted(rides.read_daily_totals(warehouse), "rides") == [(1,)]

    deliver(
        rides.stream_daily_totals,
        "raw_rides",
        [ride(qru_corrida=1), ride(qru_corrida=2)],
    )
    assert collect_sorted(
        rides.read_daily_totals(warehouse), "rides", "total_cost"
    ) == [(2, 40)]
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_stream_rejects_tables_written_with_different_checkpoint(warehouse, deliver):
    deliver(rides.stream_daily_totals, "raw_rides", [ride(qru_corrida=1)])
    with warehouse.transaction() as transaction:
        transaction.marks["daily_rides.stream"]["checkpoint"] += "-other"
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        deliver(rides.stream_daily_totals, "raw_rides", [ride(qru_corrida=2)])
    assert collect_sorted(rides.read_daily_totals(warehouse), "rides") == [(1,)]


def test_late_request_merges_bursts_across_year_boundary(warehouse, deliver):
    def make_rides(*timestamps):
        return [ride(data_abertura=opened_at) for opened_at in timestamps]

    isolated_rides = make_rides(
        "2021-12-31 23:55", "2022-01-01 00:15", "2022-01-01 00:25:00.000001"
    )
    deliver(rides.stream_bursts, "raw_rides", isolated_rides)
    assert collect_sorted(rides.read_bursts(warehouse)) == []
    deliver(
        rides.stream_bursts,
        "raw_rides",
        make_rides("2022-01-01 00:05", "2022-01-01 00:15"),
    )
    merged_burst = (
        "AGENCY",
        parse_timestamp("2021-12-31 23:55"),
        parse_timestamp("2022-01-01 00:15"),
        3,
    )
    assert collect_sorted(rides.read_bursts(warehouse)) == [merged_burst]


def test_fetch_is_published_only_when_complete_and_retracted_when_incomplete(
    warehouse, deliver
):
    def make_page(response_id, offset, cost, has_more, hour="09"):
        return make_response(
            response_id,
            offset,
            [expense(va_custo=cost)],
            has_more,
            fetched_at=parse_timestamp(f"2023-01-02 {hour}:00"),
        )

    steps = [
        ([make_page(1, 0, "1", False, hour="08"), make_page(2, 0, "20", True)], (1, 1)),
        ([make_page(3, 1, "300", False)], (2, 320)),
        ([make_page(4, 1, "300", True)], (1, 1)),
    ]
    for incoming_pages, expected in steps:
        deliver(expenses.stream_fetches, "expense_pages", incoming_pages)
        assert collect_sorted(
            expenses.read_published_months(warehouse), "line_count", "net_expense"
        ) == [expected]


def test_batch_does_not_rewrite_other_month_partitions(warehouse, deliver):
    deliver(rides.stream_daily_totals, "raw_rides", [ride(data_inicio="2022-03-01")])
    march_folders = warehouse.snapshot().folders(rides.DAILY_SUMS)
    deliver(rides.stream_daily_totals, "raw_rides", [ride(data_inicio="2022-04-01")])
    assert set(march_folders) < set(warehouse.snapshot().folders(rides.DAILY_SUMS))


def test_expense_month_partitions_are_published_and_read_independently(
    warehouse, deliver
):
    deliver(
        expenses.stream_fetches,
        "expense_pages",
        [make_response(1, 0, [expense()], False)],
    )
    january_folders = warehouse.snapshot().folders(expenses.PUBLISHED_PAGES)
    deliver(
        expenses.stream_fetches,
        "expense_pages",
        [make_response(2, 0, [expense(va_custo="2")], False, mes=2)],
    )
    assert set(january_folders) < set(
        warehouse.snapshot().folders(expenses.PUBLISHED_PAGES)
    )
    february_df = expenses.read_published_lines(warehouse.snapshot(), {(2022, 2)})
    assert collect_sorted(february_df, "va_custo") == [(2,)] and all(
        "/month=2/" in file for file in february_df.inputFiles()
    )


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, tmp_path):
    inbox_dir = str(tmp_path / "inbox")
    table(
        spark, "raw_rides", [ride(qru_corrida=ride_id) for ride_id in range(2)]
    ).repartition(2).write.parquet(inbox_dir)
    rides.stream_daily_totals(
        read_inbox_stream(spark, inbox_dir, INPUT_TABLES["raw_rides"], 1), warehouse
    ).awaitTermination()
    assert warehouse.snapshot().marks["daily_rides.stream"]["batch"] == 1
    assert collect_sorted(rides.read_daily_totals(warehouse), "rides") == [(2,)]
