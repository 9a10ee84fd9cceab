"""Command-line interface with one subcommand per job, for use with cron or any other scheduler.

Each command prints its report as JSON and exits with status 1 if a data quality check fails.
"""

import argparse
import datetime
import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendmart.catalog import discover_queries
from spendmart.functions.calendar import Month
from spendmart.jobs import (
    daily,
    expense_fetching,
    expense_ingestion,
    file_loads,
    marts,
    raw_tables,
    ride_ingestion,
)
from spendmart.jobs.incremental_expenses import refresh_monthly_expenses
from spendmart.jobs.incremental_rides import refresh_daily_rides
from spendmart.jobs.json_lines import write_json_lines
from spendmart.jobs.ride_history import record_ride_versions
from spendmart.operators.gates import (
    DataQualityError,
    check_not_empty,
    check_unique_key,
    enforce_checks,
)
from spendmart.schemas import EXPENSES, RIDES
from spendmart.session import build_session, create_small_df
from spendmart.sources.archives import RIDE_MEMBER
from spendmart.sources.feed_client import HttpTransport
from spendmart.sources.files import (
    INPUT_TABLES,
    find_parquet,
    read_archive_folder,
    read_text_folder,
)
from spendmart.storage.warehouse import Warehouse
from spendmart.streaming.expenses import stream_fetches
from spendmart.streaming.inbox import read_inbox_stream
from spendmart.streaming.rides import (
    stream_bursts,
    stream_daily_totals,
    stream_deliveries,
    stream_files,
)

RAW_TABLES = {"rides": raw_tables.RAW_RIDES, "expenses": raw_tables.RAW_EXPENSES}

# Maps each streaming job to its start function and the input table that defines its source schema.
STREAMS = {
    "ride-files": (stream_files, "ride_csv_files"),
    "ride-deliveries": (stream_deliveries, "ride_updates"),
    "daily-rides": (stream_daily_totals, "raw_rides"),
    "request-bursts": (stream_bursts, "raw_rides"),
    "expense-fetches": (stream_fetches, "expense_pages"),
}


def month(text: str) -> Month:
    year, month_number = text.split("-")
    return int(year), int(month_number)


ARGUMENTS = {
    "feed": {"choices": RAW_TABLES},
    "job": {"choices": STREAMS},
    "table": {"help": "a table of the warehouse"},
    "name": {
        "choices": discover_queries(),
        "metavar": "name",
        "help": "a query's name; see the command `queries`",
    },
    "--warehouse": {
        "dest": "folder",
        "required": True,
        "help": "the warehouse folder, on any Hadoop filesystem",
    },
    "--source": {"required": True, "help": "the input, as a Parquet table"},
    "--files": {
        "action": "store_true",
        "help": "the source is a folder of the files themselves",
    },
    "--pattern": {"default": "*.jsonl", "help": "the names of the files to read"},
    "--pages": {
        "help": "a Parquet table of responses to read instead of those that fetch-expenses recorded"
    },
    "--raw": {
        "help": "a Parquet table to build from instead of the warehouse's raw table"
    },
    "--max-errors": {
        "type": int,
        "help": "invalid records that fail a load (default: 100 for rides, 20 for expenses)",
    },
    "--member": {"default": RIDE_MEMBER, "help": "the CSV's name inside each archive"},
    "--months": {
        "nargs": 2,
        "type": month,
        "metavar": "YYYY-MM",
        "help": "the first and the last month",
    },
    "--run-date": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--run-id": {"help": "resume an interrupted rebuild that had this id"},
    "--url": {"required": True, "help": "the paged expense service"},
    "--organisations": {"nargs": "+", "required": True},
    "--reset": {
        "action": "store_true",
        "help": "start from an empty table, in the same commit",
    },
    "--landing": {
        "help": "the warehouse folder whose landing area to read; by default the same warehouse"
    },
    "--history": {
        "required": True,
        "help": "the rides before the deliveries, as a Parquet table",
    },
    "--connections": {"type": int, "default": 8, "help": "requests in flight at once"},
    "--refresh": {
        "action": "store_true",
        "help": "also bring the live fact up to date",
    },
    "--cost-basis": {"choices": ("rides", "distance"), "default": "rides"},
    "--grain": {"choices": ("key", "line"), "default": "key"},
    "--strict-hierarchy": {
        "action": "store_true",
        "help": "refuse a cost centre that ends several paths",
    },
    "--unique": {
        "nargs": "*",
        "default": [],
        "metavar": "COLUMN",
        "help": "columns that must identify the rows",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch this often, such as '1 minute'",
    },
    "--keep-versions": {"type": int, "default": 7},
    "--data": {"required": True, "help": "the folder that holds the input tables"},
    "--output": {
        "help": "a new folder to write the result to as Parquet; by default its first rows are shown"
    },
}
EXPENSE_RUN_OPTIONS = (
    "--run-date",
    "--warehouse",
    "--max-errors",
    "--grain",
    "--strict-hierarchy",
)


class Invocation(argparse.Namespace):
    """Parsed command arguments, with accessors for the Spark session and the tables they refer to."""

    @cached_property
    def spark(self) -> SparkSession:
        settings = dict(setting.split("=", 1) for setting in self.conf)
        return SparkSession.getActiveSession() or build_session(settings=settings)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def source_table(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def archives(self) -> DataFrame:
        return (
            read_archive_folder(self.spark, self.source)
            if self.files
            else self.source_table()
        )

    def text_files(self, pattern: str) -> DataFrame:
        return (
            read_text_folder(self.spark, self.source, pattern)
            if self.files
            else self.source_table()
        )

    def responses(self) -> DataFrame:
        if self.pages:
            return self.spark.read.parquet(self.pages)
        return self.warehouse.read(expense_fetching.RECORDED_PAGES)

    def organisation_table(self) -> DataFrame:
        return create_small_df(
            self.spark, zip(self.organisations), "organizacao string"
        )

    def record(self, fetches: DataFrame) -> dict:
        transport = HttpTransport(self.url)
        responses = expense_fetching.fetch_and_record_pages(
            fetches, transport, self.warehouse, connections=self.connections
        )
        return {"responses": responses.count()}

    def mart(self, feed: str) -> marts.Mart:
        if feed == "rides":
            return marts.define_rides_mart(cost_basis=self.cost_basis)
        return marts.define_expenses_mart(self.grain, self.strict_hierarchy)


Command = Callable[[Invocation], object]
COMMANDS: dict[Command, Sequence[str]] = {}


def command(*arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler] = arguments
        return handler

    return register


@command("feed", "--source", "--warehouse")
def import_history(args: Invocation) -> object:
    """Initialise a raw table from typed historical rows."""
    return raw_tables.import_history(
        RAW_TABLES[args.feed], args.source_table(), args.warehouse
    )


@command("feed", "--warehouse")
def reset(args: Invocation) -> object:
    """Drop a raw table and recreate it empty."""
    return raw_tables.reset_raw_table(RAW_TABLES[args.feed], args.warehouse)


@command("--source", "--files", "--warehouse", "--max-errors", "--member", "--reset")
def ingest_rides(args: Invocation) -> object:
    """Unzip, land, validate and upsert downloaded ride archives."""
    max_errors = RIDES.budget(args.max_errors)
    return ride_ingestion.ingest_rides(
        args.archives(), args.warehouse, max_errors, args.member, args.reset
    )


@command("--url", "--organisations", "--months", "--connections", "--warehouse")
def fetch_expenses(args: Invocation) -> object:
    """Fetch expense API responses into the expense_pages table. Defaults to the current month."""
    now = datetime.datetime.now(datetime.UTC)
    month_range = args.months or [(now.year, now.month)] * 2
    return args.record(
        expense_fetching.plan_fetches(args.organisation_table(), *month_range)
    )


@command("--url", "--connections", "--warehouse")
def resume_fetches(args: Invocation) -> object:
    """Request and store the missing pages of fetches that ingestion marked as incomplete."""
    return args.record(expense_fetching.find_interrupted_fetches(args.warehouse))


@command("--pages", "--months", "--warehouse", "--max-errors", "--reset")
def ingest_expenses(args: Invocation) -> object:
    """Parse, land, validate and upsert recorded expense API responses."""
    max_errors = EXPENSES.budget(args.max_errors)
    return expense_ingestion.ingest_expenses(
        args.responses(), args.warehouse, args.months, max_errors, args.reset
    )


@command("feed", "--landing", "--warehouse", "--max-errors")
def rebuild_raw(args: Invocation) -> object:
    """Rebuild a raw table from the landing area, removing rows that were deleted at the source."""
    rebuild = (
        ride_ingestion.rebuild_rides
        if args.feed == "rides"
        else expense_ingestion.rebuild_expenses
    )
    landing = Warehouse(args.spark, args.landing or args.folder)
    return rebuild(
        landing, args.warehouse, RAW_TABLES[args.feed].feed.budget(args.max_errors)
    )


@command("--source", "--files", "--warehouse", "--max-errors")
def backfill_expenses(args: Invocation) -> object:
    """Reset the raw expense table and load it from monthly JSON files."""
    files = args.text_files("*.json")
    return file_loads.backfill_expenses(
        files, args.warehouse, EXPENSES.budget(args.max_errors)
    )


@command("feed", "--source", "--files", "--warehouse", "--max-errors")
def load_files(args: Invocation) -> object:
    """Append valid records from landed CSV or JSON files, once per file. If a file changes, replace its rows."""
    source, pattern = (
        (file_loads.RIDE_FILES, "*.csv")
        if args.feed == "rides"
        else (file_loads.EXPENSE_FILES, "*.json")
    )
    load = file_loads.mirror_files if args.files else file_loads.load_files
    return load(source, args.text_files(pattern), args.warehouse, args.max_errors)


@command("--source", "--pattern", "--warehouse", "--max-errors")
def load_json_lines(args: Invocation) -> object:
    """Load a folder of JSON Lines expense files of any size, with the same semantics as load-files."""
    return file_loads.mirror_json_lines(
        args.source, args.warehouse, args.max_errors, args.pattern
    )


@command("--warehouse")
def replay_quarantine(args: Invocation) -> object:
    """Reprocess quarantined ride file records that failed only on locale-specific number or date formats."""
    return {"recovered": file_loads.replay_ride_quarantine(args.warehouse)}


@command("--source", "--files", "--warehouse")
def reframe_json(args: Invocation) -> object:
    """Convert JSON files of any layout to JSON Lines and write them to the json_lines table."""
    return {"cut_files": write_json_lines(args.text_files("*.json"), args.warehouse)}


@command("--history", "--source", "--warehouse")
def ride_versions(args: Invocation) -> object:
    """Store each ride's version history with effective dates (SCD Type 2), based on the source deliveries."""
    return record_ride_versions(
        args.spark.read.parquet(args.history), args.source_table(), args.warehouse
    )


@command("feed", "--source", "--warehouse", "--refresh")
def apply_deliveries(args: Invocation) -> object:
    """Upsert typed daily batches into a raw table."""
    deliveries = args.source_table()
    warehouse = args.warehouse
    if args.refresh:
        months = (
            refresh_daily_rides if args.feed == "rides" else refresh_monthly_expenses
        )(deliveries, warehouse)
    else:
        months = raw_tables.apply_deliveries(
            RAW_TABLES[args.feed], deliveries, warehouse
        )
    return {
        "changed_months": sorted(
            months, key=lambda partition: [value or 0 for value in partition]
        )
    }


@command(
    "feed",
    "--raw",
    "--warehouse",
    "--run-id",
    "--cost-basis",
    "--grain",
    "--strict-hierarchy",
)
def rebuild_mart(args: Invocation) -> object:
    """Rebuild a mart's three dimensions and fact table, and publish them if the data quality checks pass."""
    mart = args.mart(args.feed)
    warehouse = args.warehouse
    raw = (
        find_parquet(args.spark, args.raw, INPUT_TABLES[mart.source])
        if args.raw
        else warehouse.find(mart.source)
    )
    return marts.rebuild_mart(mart, raw, warehouse, args.run_id)


@command(
    "--source", "--files", "--warehouse", "--max-errors", "--member", "--cost-basis"
)
def rides_daily(args: Invocation) -> object:
    """Run the daily ride pipeline: ingest new archives, then rebuild the mart."""
    archives = args.archives()
    max_errors = RIDES.budget(args.max_errors)
    return daily.run_rides_daily(
        archives, args.warehouse, max_errors, args.member, args.mart("rides")
    )


@command("--pages", *EXPENSE_RUN_OPTIONS)
def expenses_daily(args: Invocation) -> object:
    """Run the daily expense pipeline: ingest the run date's month, then rebuild the mart."""
    responses = args.responses()
    max_errors = EXPENSES.budget(args.max_errors)
    return daily.run_expenses_daily(
        responses, args.warehouse, args.run_date, max_errors, args.mart("expenses")
    )


@command("--url", "--organisations", "--connections", *EXPENSE_RUN_OPTIONS)
def live_expenses_daily(args: Invocation) -> object:
    """Fetch the run date's month from the expense API, land and load it, then rebuild the mart."""
    source_args = HttpTransport(args.url), args.organisation_table()
    run_args = (
        args.warehouse,
        args.run_date,
        EXPENSES.budget(args.max_errors),
        args.mart("expenses"),
    )
    return daily.run_live_expenses_daily(
        *source_args, *run_args, connections=args.connections
    )


@command("table", "--warehouse", "--unique")
def check(args: Invocation) -> object:
    """Check that a table exists, is not empty and has unique values in each of the given columns."""
    df = args.warehouse.find(args.table)
    checks = [check_not_empty(args.table, df)]
    if df is not None:
        checks += [check_unique_key(args.table, df, column) for column in args.unique]
    enforce_checks(*checks)
    return checks


@command("job", "--source", "--warehouse", "--every")
def stream(args: Invocation) -> object:
    """Run a streaming job on the Parquet files that arrive in the source folder."""
    start_stream, input_table = STREAMS[args.job]
    input_stream = read_inbox_stream(args.spark, args.source, INPUT_TABLES[input_table])
    return start_stream(input_stream, args.warehouse, args.every).awaitTermination()


@command("table", "--warehouse")
def compact(args: Invocation) -> object:
    """Compact a table into a small number of appropriately sized files."""
    return args.warehouse.compact(args.table)


@command("--warehouse", "--keep-versions")
def unused_folders(args: Invocation) -> object:
    """List folders that are at least a week old and referenced only by older warehouse versions."""
    return args.warehouse.unused_folders(args.keep_versions)


@command()
def queries(args: Invocation) -> object:
    """List the built-in queries."""
    return {name: query_fn.__doc__ for name, query_fn in discover_queries().items()}


@command("name", "--data", "--output")
def query(args: Invocation) -> object:
    """Run a built-in query on a folder of input tables."""
    result = discover_queries()[args.name](args.spark, args.data)
    return (
        result.write.parquet(args.output)
        if args.output
        else result.show(truncate=False)
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser("spendmart", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv, Invocation())

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendmart").setLevel(logging.INFO)
    try:
        succeeded, report = True, args.run(args)
    except DataQualityError as error:
        succeeded, report = False, error.report
    print(
        json.dumps({"succeeded": succeeded, "report": report}, default=vars, indent=2)
    )
    return 0 if succeeded else 1
