"""Naive row-by-row reference implementations of queries SQL cannot express, independent of the Spark versions."""

import csv
import datetime
import hashlib
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from spendmart.schemas import AMOUNT, EXPENSES, RIDES, TIMESTAMP, Feed, Field
from tests.support.awkward import arrow_table
from tests.support.compare import SQL_DEFINITIONS, run_sql

EXPECTED: dict[str, Callable[[str], Iterable]] = {}

# A valid record is a dict of typed values; a rejected record is a (reason, column name) tuple.
ParsedRecord = dict | tuple


class Number(str):
    """A JSON number preserved as its source text."""


DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=int)


def expects(function):
    EXPECTED[function.__name__] = function
    return function


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def valid(records: Iterable[ParsedRecord]) -> list[dict]:
    return [record for record in records if isinstance(record, dict)]


def count_errors(records: list[ParsedRecord]) -> int:
    return len(records) - len(valid(records))


def total(rows: list[dict], column: str, default=None):
    amounts = [row[column] for row in rows if row[column] is not None]
    return sum(amounts) if amounts else default


def cost_center(line: dict) -> str | None:
    subunit_codes = (line[f"co_siorg_n0{level}"] for level in (7, 6, 5))
    return next(
        (code for code in subunit_codes if code not in (None, "-9")),
        line["co_siorg_n04"],
    )


def parse_value(text: str, field: Field):
    if field.type == "string":
        return str(text)
    if field.type == TIMESTAMP:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        ):
            return datetime.datetime.fromisoformat(text)
    elif field.type == AMOUNT:
        if re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
            amount = Decimal(text).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=999)
            )
            if abs(amount) < 10**14:
                return amount
    elif re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        limit = 2**31 if field.type == "int" else 2**63
        if -limit <= int(text) < limit:
            return int(text)
    raise ValueError(text)


def check(raw_values: list, feed: Feed) -> ParsedRecord:
    row = {}
    for field, text in zip(feed.fields, raw_values):
        if text is None and field.required:
            return "missing", field.name
        if not isinstance(text, str | None):
            return "bad_value", field.name
        if text and field.type == "string" and len(text.encode()) > field.width:
            return "too_long", field.name
        try:
            row[field.name] = None if text is None else parse_value(text, field)
        except ValueError:
            return "bad_value", field.name
    return row


def as_written(text: str, field: Field) -> str | None:
    return text if text or field.type == "string" else None


def in_standard_form(text: str, field: Field) -> str | None:
    if field.type == AMOUNT and text:
        return text.removeprefix("R$ ").replace(",", ".")
    if field.type == TIMESTAMP and re.fullmatch(r"../../.... ..:..", text):
        return f"{text[6:10]}-{text[3:5]}-{text[:2]}{text[10:]}:00"
    return as_written(text, field)


def csv_records(content: str, spelling: Callable = as_written) -> list[ParsedRecord]:
    records = [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]
    return [
        (
            check(list(map(spelling, record, RIDES.fields)), RIDES)
            if len(record) == len(RIDES.fields)
            else ("field_count", None)
        )
        for record in records
    ]


def parse_json_objects(content: str) -> list[dict | None]:
    """Parse a file's JSON objects, appending None and stopping at the first malformed or non-object value."""
    objects = []
    while content := content.lstrip(" \t\r\n,[]"):
        try:
            value, end = DECODER.raw_decode(content)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return [*objects, None]
        objects.append(value)
        content = content[end:]
    return objects


def check_item(item) -> ParsedRecord:
    if not isinstance(item, dict):
        return "unreadable", None
    values = (item.get(name) for name in EXPENSES.columns)
    return check(
        [
            None if isinstance(text, str) and not text.strip(" \t\r\n") else text
            for text in values
        ],
        EXPENSES,
    )


def json_records(content: str) -> list[ParsedRecord]:
    return list(map(check_item, parse_json_objects(content)))


def archives(data_dir: str) -> list[dict]:
    """Return archives in load order with their `csv` bytes and parsed `records` (both None if unreadable)."""
    rows = sorted(
        read(data_dir, "ride_archives"), key=itemgetter("downloaded_at", "archive_id")
    )
    for row in rows:
        try:
            row["csv"] = zipfile.ZipFile(io.BytesIO(row["content"])).read(
                "corridas.csv"
            )
            row["records"] = csv_records(row["csv"].decode())
        except (zipfile.BadZipFile, KeyError):
            row["csv"] = row["records"] = None
    return rows


def filter_within_error_budget(rows: list[dict], error_budget: int) -> list[dict]:
    return [
        row
        for row in rows
        if row["records"] is not None and count_errors(row["records"]) < error_budget
    ]


def parse_valid_page(response: dict) -> dict | None:
    try:
        page = (
            DECODER.decode(response["body"]) if response["status_code"] == 200 else None
        )
        return (
            page
            if isinstance(page["items"], list) and isinstance(page["hasMore"], bool)
            else None
        )
    except (ValueError, TypeError, KeyError):
        return None


def follow_pagination(responses: list[dict]) -> tuple[str, int, list]:
    """Paginate through one fetch and return its outcome, the number of pages read and their items."""
    oldest_first = sorted(responses, key=itemgetter("response_id"))
    pages = {
        response["page_offset"]: page
        for response in oldest_first
        if (page := parse_valid_page(response))
    }
    items, pages_read = [], 0
    while page := pages.get(len(items)):
        items = items + page["items"]
        pages_read = pages_read + 1
        if not page["hasMore"]:
            return "complete", pages_read, items
        if not page["items"]:
            return "no_progress", pages_read, items
    return "missing_page", pages_read, items


def fetch_reports(responses: list[dict]) -> Iterable[tuple]:
    for key, group in group_by(
        responses, itemgetter("organizacao", "ano", "mes", "fetched_at")
    ).items():
        outcome, pages, items = follow_pagination(group)
        yield *key, outcome, pages, len(items), (
            None if outcome == "complete" else len(items)
        ), len(group) - pages


def complete_fetches(data_dir: str) -> list[dict]:
    """Return complete fetches ordered by `fetched_at`."""
    fetches = []
    responses = read(data_dir, "expense_pages")
    for key, group in group_by(
        responses, itemgetter("fetched_at", "organizacao", "ano", "mes")
    ).items():
        outcome, _, items = follow_pagination(group)
        if outcome == "complete":
            fetches.append(
                {
                    "fetched_at": key[0],
                    "month": key[1:],
                    "records": list(map(check_item, items)),
                }
            )
    return sorted(fetches, key=itemgetter("fetched_at"))


def upsert(table: list[dict], batch: list[dict], feed: Feed) -> list[dict]:
    get_key = itemgetter(*feed.load_key)
    batch_keys = {get_key(row) for row in batch if None not in get_key(row)}
    return [row for row in table if get_key(row) not in batch_keys] + batch


def ingested_rides(data_dir: str) -> list[dict]:
    table = read(data_dir, "raw_rides")
    for load in filter_within_error_budget(archives(data_dir), 100):
        table = upsert(
            table,
            [
                row | {"archive_id": load["archive_id"]}
                for row in valid(load["records"])
            ],
            RIDES,
        )
    return table


def ingested_expenses(data_dir: str, only_month: tuple | None = None) -> list[dict]:
    table = read(data_dir, "raw_expenses")
    fetches = [
        fetch
        for fetch in filter_within_error_budget(complete_fetches(data_dir), 20)
        if only_month in (None, fetch["month"][1:])
    ]
    for batch in group_by(fetches, itemgetter("fetched_at")).values():
        rows = [
            row | {"fetch": (*f["month"], f["fetched_at"])}
            for f in batch
            for row in valid(f["records"])
        ]
        table = upsert(table, rows, EXPENSES)
    return table


def latest_per_month(fetches: list[dict]) -> list[dict]:
    return list({fetch["month"]: fetch for fetch in fetches}.values())


def iter_rejected_records(files: list[dict], parse: Callable) -> Iterable[tuple]:
    for file in files:
        numbered = enumerate(parse(file["content"]), 1)
        yield from (
            (file["file_id"], number, *record)
            for number, record in numbered
            if isinstance(record, tuple)
        )


@expects
def load_ride_csv(data_dir):
    files = read(data_dir, "ride_csv_files")
    return [
        (file["file_id"], *row.values())
        for file in files
        for row in valid(csv_records(file["content"]))
    ]


@expects
def ride_load_rejects(data_dir):
    return iter_rejected_records(read(data_dir, "ride_csv_files"), csv_records)


@expects
def expense_load_rejects(data_dir):
    return iter_rejected_records(read(data_dir, "expense_files"), json_records)


@expects
def load_error_budget(data_dir):
    feeds = [
        ("rides", "ride_csv_files", csv_records, 100),
        ("expenses", "expense_files", json_records, 20),
    ]
    for feed, table_name, parse, budget in feeds:
        for file in read(data_dir, table_name):
            records = parse(file["content"])
            n_valid = len(valid(records))
            n_errors = count_errors(records)
            yield feed, file["file_id"], n_valid, n_errors, n_errors < budget, (
                n_valid if n_errors < budget else 0
            )


@expects
def flatten_expense_pages(data_dir):
    for response in read(data_dir, "expense_pages"):
        page = parse_valid_page(response)
        for number, record in enumerate(
            map(check_item, page["items"] if page else []), 1
        ):
            if isinstance(record, dict):
                yield response["response_id"], number, *record.values()


@expects
def scan_paged_feed(data_dir):
    return fetch_reports(read(data_dir, "expense_pages"))


@expects
def expense_feed_freshness(data_dir):
    for month, fetches in group_by(
        scan_paged_feed(data_dir), itemgetter(0, 1, 2)
    ).items():
        success_times = [fetch[3] for fetch in fetches if fetch[4] == "complete"]
        last_attempt = max(fetch[3] for fetch in fetches)
        n_failed = len(fetches) - len(success_times)
        yield *month, len(fetches), n_failed, last_attempt, max(
            success_times, default=None
        ), last_attempt not in success_times


@expects
def job_ingest_rides(data_dir):
    return map(itemgetter(*RIDES.columns), ingested_rides(data_dir))


@expects
def job_ingest_rides_restart(data_dir):
    retained_counts = Counter(row.get("archive_id") for row in ingested_rides(data_dir))
    for load in archives(data_dir):
        records = load["records"]
        run = 1 if load["downloaded_at"] < datetime.datetime(2023, 1, 5) else 2
        outcome = ("unreadable", None, None)
        if records is not None:
            outcome = (
                "loaded" if count_errors(records) < 100 else "over_budget",
                len(valid(records)),
                count_errors(records),
            )
        yield load["archive_id"], *outcome, run, retained_counts[load["archive_id"]]


@expects
def job_rides_daily_run(data_dir):
    raw_rides = arrow_table("raw_rides", ingested_rides(data_dir))
    return run_sql(
        SQL_DEFINITIONS["job_rides_mart"], data_dir, raw_rides=raw_rides
    ).fetchall()


@expects
def job_ingest_expenses(data_dir):
    return map(itemgetter(*EXPENSES.columns), ingested_expenses(data_dir))


@expects
def job_ingest_expenses_restart(data_dir):
    def is_in_first_run(response: dict) -> bool:
        fetch_date = response["fetched_at"].date().isoformat()
        return fetch_date < "2023-01-05" and (
            fetch_date != "2023-01-03" or response["page_offset"] == 0
        )

    retained_rows = group_by(ingested_expenses(data_dir), lambda row: row.get("fetch"))
    fetches = group_by(
        read(data_dir, "expense_pages"),
        itemgetter("organizacao", "ano", "mes", "fetched_at"),
    )
    for key, responses in fetches.items():
        outcome, _, items = follow_pagination(responses)
        records = list(map(check_item, items))
        entry = ("incomplete", None, None, None)
        if outcome == "complete":
            run = (
                1
                if follow_pagination(list(filter(is_in_first_run, responses)))[0]
                == "complete"
                else 2
            )
            entry = (
                "loaded" if count_errors(records) < 20 else "over_budget",
                len(valid(records)),
                count_errors(records),
                run,
            )
        yield *key, *entry, len(retained_rows[key]), total(
            retained_rows[key], "va_custo", 0
        )


@expects
def job_rebuild_rides_from_landing(data_dir):
    readable = [load for load in archives(data_dir) if load["csv"] is not None]
    landed_ids = {load["file_name"]: load["archive_id"] for load in readable}.values()
    loads = [
        load
        for load in filter_within_error_budget(readable, 100)
        if load["archive_id"] in landed_ids
    ]
    table = [] if loads else read(data_dir, "raw_rides")
    for load in loads:
        table = upsert(table, valid(load["records"]), RIDES)
    return map(itemgetter(*RIDES.columns), table)


@expects
def job_rebuild_expenses_from_landing(data_dir):
    loads = filter_within_error_budget(latest_per_month(complete_fetches(data_dir)), 20)
    table = (
        [row for load in loads for row in valid(load["records"])]
        if loads
        else read(data_dir, "raw_expenses")
    )
    return map(itemgetter(*EXPENSES.columns), table)


@expects
def job_replay_ride_quarantine(data_dir):
    for file in read(data_dir, "ride_csv_files"):
        parsed_pairs = zip(
            csv_records(file["content"]), csv_records(file["content"], in_standard_form)
        )
        for number, (strict, lenient) in enumerate(parsed_pairs, 1):
            if isinstance(strict, tuple) and isinstance(lenient, dict):
                yield file["file_id"], number, *lenient.values()


@expects
def expense_source_mismatches(data_dir):
    get_key = itemgetter("co_siorg_n04", "an_referencia", "me_referencia")
    get_values = itemgetter(*EXPENSES.columns)
    fetches = latest_per_month(
        filter_within_error_budget(complete_fetches(data_dir), 20)
    )
    source = group_by(
        (row for fetch in fetches for row in valid(fetch["records"])), get_key
    )
    target = group_by(ingested_expenses(data_dir), get_key)
    for key in {*source, *(fetch["month"] for fetch in fetches)}:
        source_counts = Counter(map(get_values, source[key]))
        target_counts = Counter(map(get_values, target[key]))
        unmatched = (source_counts - target_counts, target_counts - source_counts)
        costs = (sum(line[-1] or 0 for line in lines.elements()) for lines in unmatched)
        yield *key, (source_counts & target_counts).total(), *map(
            Counter.total, unmatched
        ), *costs


@expects
def job_expenses_daily_run(data_dir):
    raw_expenses = arrow_table(
        "raw_expenses", ingested_expenses(data_dir, only_month=(2023, 1))
    )
    return run_sql(
        SQL_DEFINITIONS["job_expenses_mart"], data_dir, raw_expenses=raw_expenses
    ).fetchall()


@expects
def job_backfill_expenses(data_dir):
    for files in group_by(
        read(data_dir, "expense_files"), itemgetter("file_name")
    ).values():
        records = json_records(max(files, key=itemgetter("file_id"))["content"])
        if count_errors(records) < 20:
            yield from (row.values() for row in valid(records))


@expects
def land_ride_snapshots(data_dir):
    for name, loads in group_by(archives(data_dir), itemgetter("file_name")).items():
        if readable := [load for load in loads if load["csv"] is not None]:
            latest_csv = readable[-1]["csv"]
            digest = hashlib.sha256(latest_csv).hexdigest()
            yield name, readable[-1]["archive_id"], len(latest_csv), digest, len(
                loads
            ) - len(readable)


@expects
def land_expense_months(data_dir):
    for month, fetch in {
        fetch["month"]: fetch for fetch in complete_fetches(data_dir)
    }.items():
        yield *month, fetch["fetched_at"], len(fetch["records"]), total(
            valid(fetch["records"]), "va_custo", 0
        )


@expects
def ride_snapshot_diff(data_dir):
    def index_by_key(load: dict) -> dict:
        groups = group_by(valid(load["records"]), itemgetter(*RIDES.load_key))
        return {
            key: {tuple(row.values()) for row in group}
            for key, group in groups.items()
            if None not in key
        }

    for name, loads in group_by(
        filter_within_error_budget(archives(data_dir), 100), itemgetter("file_name")
    ).items():
        for previous, current in pairwise(loads):
            before = index_by_key(previous)
            after = index_by_key(current)
            for key in before.keys() | after.keys():
                if before.get(key) != after.get(key):
                    change_type = (
                        "added"
                        if key not in before
                        else "removed" if key not in after else "changed"
                    )
                    yield name, current["archive_id"], previous[
                        "archive_id"
                    ], *key, change_type


@expects
def expense_schema_drift(data_dir):
    type_names = {
        str: "string",
        Number: "number",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    seen = defaultdict(list)
    for file in read(data_dir, "expense_files"):
        for record in valid(parse_json_objects(file["content"])):
            for key in {*record, *EXPENSES.columns}:
                seen[
                    key, type_names[type(record[key])] if key in record else "absent"
                ].append(file["file_id"])
    return [
        (key, json_type, key in EXPENSES.columns, len(ids), len(set(ids)))
        for (key, json_type), ids in seen.items()
    ]


@expects
def expense_reversal_matching(data_dir):
    lines = [line for line in read(data_dir, "raw_expenses") if line["va_custo"]]
    open_charges = defaultdict(list)
    for line in sorted(
        lines,
        key=lambda line: (
            line["an_referencia"],
            line["me_referencia"],
            -line["va_custo"],
        ),
    ):
        key = (
            cost_center(line),
            line["co_natureza_despesa_deta"],
            abs(line["va_custo"]),
        )
        period = line["an_referencia"] * 100 + line["me_referencia"]
        if line["va_custo"] < 0:
            yield *key, period, open_charges[key].pop(0) if open_charges[key] else None
        elif None not in key:
            open_charges[key].append(period)


@expects
def stream_ride_file_load(data_dir):
    files = [
        file | {"records": csv_records(file["content"])}
        for file in read(data_dir, "ride_csv_files")
    ]
    rows = [
        row | {"file_id": file["file_id"]}
        for file in filter_within_error_budget(files, 100)
        for row in valid(file["records"])
    ]

    def get_base_and_month(row: dict) -> tuple:
        return row["base_origem"], row["data_abertura"] and row[
            "data_abertura"
        ].date().replace(day=1)

    for key, group in group_by(rows, get_base_and_month).items():
        files = len({row["file_id"] for row in group})
        yield *key, len(group), files, total(group, "valor_corrida"), total(
            group, "km_total"
        )


@expects
def stream_expense_fetches(data_dir):
    for month, fetch in {
        fetch["month"]: fetch
        for fetch in filter_within_error_budget(complete_fetches(data_dir), 20)
    }.items():
        lines = valid(fetch["records"])
        cost_centers = set(map(cost_center, lines)) - {None}
        yield *month, fetch["fetched_at"], len(lines), len(cost_centers), total(
            lines, "va_custo", 0
        )
