"""Daily ride and expense pipelines, from feed ingestion to mart publication."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendmart.jobs.expense_fetching import fetch_and_load_expenses
from spendmart.jobs.expense_ingestion import ingest_expenses
from spendmart.jobs.loading import LoadReport
from spendmart.jobs.marts import (
    Mart,
    define_expenses_mart,
    rebuild_mart,
    define_rides_mart,
)
from spendmart.jobs.ride_ingestion import ingest_rides
from spendmart.operators.gates import Check, DataQualityError
from spendmart.schemas import EXPENSES, RIDES
from spendmart.sources.archives import RIDE_MEMBER
from spendmart.sources.feed_client import Transport
from spendmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReport:
    loads: LoadReport
    checks: list[Check]


def run_rides_daily(
    archives: DataFrame,
    warehouse: Warehouse,
    max_errors: int = RIDES.max_errors,
    archive_member: str = RIDE_MEMBER,
    mart: Mart | None = None,
) -> DailyReport:
    """Ingest the new archives, then rebuild the ride mart.

    Failed loads are reported without stopping the run. A failed data quality check raises `DataQualityError` with the
    run's report attached. In that case the raw table keeps its new rows and the mart stays at its last good version.
    """
    load_report = ingest_rides(archives, warehouse, max_errors, archive_member)
    return _rebuild_and_report(mart or define_rides_mart(), warehouse, load_report)


def run_expenses_daily(
    responses: DataFrame,
    warehouse: Warehouse,
    run_date: datetime.date,
    max_errors: int = EXPENSES.max_errors,
    mart: Mart | None = None,
) -> DailyReport:
    """Ingest the fetches for the month of `run_date`, then rebuild the expense mart over all months.

    Failures are handled as in `run_rides_daily`.
    """
    month = (run_date.year, run_date.month)
    load_report = ingest_expenses(responses, warehouse, (month, month), max_errors)
    return _rebuild_and_report(mart or define_expenses_mart(), warehouse, load_report)


def run_live_expenses_daily(
    transport: Transport,
    organisations: DataFrame,
    warehouse: Warehouse,
    run_date: datetime.date,
    max_errors: int = EXPENSES.max_errors,
    mart: Mart | None = None,
    **options,
) -> DailyReport:
    """Like `run_expenses_daily`, but fetch the month from the API first. `options` are passed to `fetch_pages`."""
    load_report = fetch_and_load_expenses(
        transport, organisations, run_date, warehouse, max_errors, **options
    )
    return _rebuild_and_report(mart or define_expenses_mart(), warehouse, load_report)


def _rebuild_and_report(
    mart: Mart, warehouse: Warehouse, load_report: LoadReport
) -> DailyReport:
    try:
        return DailyReport(
            load_report, rebuild_mart(mart, warehouse.find(mart.source), warehouse)
        )
    except DataQualityError as error:
        raise DataQualityError(
            error.checks, DailyReport(load_report, error.checks)
        ) from None
