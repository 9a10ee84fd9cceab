"""Fetch pages from the expense API. Every response is stored, so ingestion can be replayed without the API."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import Month
from spendmart.jobs.expense_ingestion import LEDGER, land_then_load
from spendmart.jobs.loading import LoadReport
from spendmart.operators.ranking import deduplicate_by_key
from spendmart.schemas import EXPENSES
from spendmart.sources.feed_client import (
    CONNECTIONS,
    Transport,
    fetch_pages,
    batch_fetches,
)
from spendmart.sources.files import INPUT_TABLES
from spendmart.sources.paged_feed import MONTH_KEY
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Table, Warehouse

# The partition values are the requested months, so they need no range check.
RECORDED_PAGES = Table(
    "expense_pages", INPUT_TABLES["expense_pages"], {"ano": "ano", "mes": "mes"}
)
NEXT_RESPONSE_ID_KEY = "expense_pages.next_response_id"


def plan_fetches(
    organisations: DataFrame,
    start: Month,
    end: Month,
    fetched_at: datetime.datetime | None = None,
) -> DataFrame:
    """Plan one fetch per `organizacao` and month from `start` through `end`. `fetched_at` (UTC) defaults to now."""
    started_at = (fetched_at or datetime.datetime.now(datetime.UTC)).replace(
        tzinfo=None
    )
    start_index, end_index = (year * 12 + month - 1 for year, month in (start, end))
    org_months = organisations.select(
        "organizacao",
        F.explode(F.sequence(F.lit(start_index), F.lit(end_index), F.lit(1))).alias(
            "at"
        ),
    )
    return org_months.selectExpr(
        "organizacao",
        "CAST(at div 12 AS int) AS ano",
        "at % 12 + 1 AS mes",
        f"TIMESTAMP_NTZ '{started_at}' AS fetched_at",
    )


def find_interrupted_fetches(warehouse: Warehouse) -> DataFrame:
    """Return fetches logged as incomplete, with their `resume_offset`, excluding any superseded by a later fetch."""
    latest_fetches = deduplicate_by_key(
        warehouse.read(LEDGER.log), MONTH_KEY, [F.desc("fetched_at")]
    )
    return latest_fetches.filter("resume_offset IS NOT NULL")


def fetch_and_record_pages(
    fetches: DataFrame,
    transport: Transport,
    warehouse: Warehouse,
    connections: int = CONNECTIONS,
    **options,
) -> DataFrame:
    """Run or resume `fetches`, append every response to `expense_pages` and return the new responses.

    Large sets of fetches run in batches of `connections` tasks, all committed in one transaction. `options` are passed
    to `fetch_pages`. Response IDs increase monotonically across batches and runs.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        existing_folders = set(transaction.folders(RECORDED_PAGES))
        for batch in batch_fetches(fetches, workspace, connections):
            first_id = transaction.marks.get(NEXT_RESPONSE_ID_KEY, 1)
            responses = fetch_pages(batch, transport, connections, **options)
            numbered_responses = responses.withColumn(
                "response_id", F.col("response_id") + first_id
            )
            # A retried task may receive different responses, so its rows must not be shuffled.
            appended = transaction.append(
                RECORDED_PAGES, numbered_responses, clustered=True
            )
            transaction.marks[NEXT_RESPONSE_ID_KEY] = (
                appended.agg(F.max("response_id") + 1).first()[0] or first_id
            )
    return transaction.read_folders(
        RECORDED_PAGES,
        sorted(set(transaction.folders(RECORDED_PAGES)) - existing_folders),
    )


def fetch_and_load_expenses(
    transport: Transport,
    organisations: DataFrame,
    run_date: datetime.date,
    warehouse: Warehouse,
    max_errors: int = EXPENSES.max_errors,
    **options,
) -> LoadReport:
    """Fetch the month of `run_date` for each `organizacao`, land the responses and load the landed files.

    All fetches in the run form one batch. A failed fetch is reported and does not block the others.
    """
    month = (run_date.year, run_date.month)
    responses = fetch_and_record_pages(
        plan_fetches(organisations, month, month), transport, warehouse, **options
    )
    return land_then_load(responses, warehouse, max_errors)
