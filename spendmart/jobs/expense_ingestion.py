"""Ingest paginated expense API responses into the raw expense table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import Month, in_months
from spendmart.jobs.expense_landing import (
    LANDED_FETCHES,
    land_fetches,
    parse_landed_lines,
    read_landed_lines,
)
from spendmart.jobs.loading import LoadReport, validate_and_log_loads
from spendmart.jobs.raw_tables import RAW_EXPENSES
from spendmart.operators.joins import IdSet, broadcast_if_small, lookup
from spendmart.operators.validation import LOADED
from spendmart.schemas import EXPENSES, Feed
from spendmart.session import run_concurrently
from spendmart.sources.paged_feed import (
    COMPLETE,
    FETCH_KEY,
    page_headers,
    page_items,
    read_page_items,
    resolve_pagination,
)
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

LEDGER = RAW_EXPENSES.ledger
# The load log partition that holds fetches with missing pages.
INCOMPLETE_PARTITIONS = {(0,)}


def land_expense_fetches(responses: DataFrame, warehouse: Warehouse) -> None:
    """Land the raw items of the latest complete fetch per organisation and month, without loading them."""
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        fetches, items = _parse_fetches(responses, workspace)
        land_fetches(transaction, _filter_complete_fetches(fetches), items)


def ingest_expenses(
    responses: DataFrame,
    warehouse: Warehouse,
    month_range: tuple[Month, Month] | None = None,
    max_errors: int = EXPENSES.max_errors,
    reset: bool = False,
) -> LoadReport:
    """Parse, land, validate and upsert the fetches in `responses`, optionally limited to an inclusive `month_range`.

    Fetches are applied in `fetched_at` order. A fetch that is incomplete or exceeds the error threshold changes no raw
    table rows and does not block the others. The load log has one entry per fetch, so complete fetches are processed
    exactly once. Incomplete fetches are logged with a resume offset and re-evaluated when more responses arrive.

    With `reset`, the table and its load log are cleared in the same commit, so readers never see an intermediate state.
    """
    if month_range:
        responses = responses.filter(in_months("ano", "mes", *month_range))
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        LEDGER.begin_run(transaction)
        if reset:
            RAW_EXPENSES.start_over(transaction)
        pending_responses = _find_pending_responses(responses, transaction)
        if pending_responses is None:
            log.info("no new responses")
            return LoadReport()
        fetches, items = _parse_fetches(pending_responses, workspace, EXPENSES)
        report, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: _load_fetches(transaction, fetches, items, max_errors),
                lambda: land_fetches(
                    transaction, _filter_complete_fetches(fetches), items
                ),
            ],
        )
        return report


def land_then_load(
    responses: DataFrame, warehouse: Warehouse, max_errors: int = EXPENSES.max_errors
) -> LoadReport:
    """Like `ingest_expenses`, but load from the newly landed files. Fetches must be newer than those already landed."""
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        LEDGER.begin_run(transaction)
        pending_responses = _find_pending_responses(responses, transaction)
        if pending_responses is None:
            return LoadReport()
        fetches, items = _parse_fetches(pending_responses, workspace)
        complete_keys = _filter_complete_fetches(fetches).select(*FETCH_KEY)
        partitions = land_fetches(transaction, complete_keys, items)
        if not complete_keys.subtract(
            transaction.read(LANDED_FETCHES, partitions)
        ).isEmpty():
            raise ValueError(
                "a later fetch is landed already; load these responses with ingest_expenses"
            )
        lines = read_landed_lines(transaction, partitions).join(
            broadcast_if_small(complete_keys), list(FETCH_KEY), "semi"
        )
        return _load_fetches(
            transaction, fetches, workspace.stage(parse_landed_lines(lines)), max_errors
        )


def rebuild_expenses(
    landing: Warehouse, target: Warehouse, max_errors: int = EXPENSES.max_errors
) -> LoadReport:
    """Rebuild the raw expense table in `target` from the data landed in `landing`, which may be the same warehouse.

    Each organisation and month is a separate load, checked against the error threshold. All loads form a single batch,
    so no row overwrites another. If no load succeeds, the table is left unchanged.
    """
    snapshot = landing.snapshot()
    fetches = snapshot.read(LANDED_FETCHES)
    with Workspace(target.spark) as workspace, target.transaction() as transaction:
        LEDGER.begin_run(transaction)
        LEDGER.forget(transaction, fetches)
        records = workspace.stage(parse_landed_lines(read_landed_lines(snapshot)))
        loads = fetches.withColumns(
            dict.fromkeys(("responses", "resume_offset"), F.lit(None).cast("bigint"))
        )
        accepted, report = validate_and_log_loads(
            transaction, LEDGER, loads, records, max_errors
        )
        if report[LOADED]:
            transaction.replace(
                RAW_EXPENSES.table, RAW_EXPENSES.delivered(accepted, at="fetched_at")
            )
    return report


def _find_pending_responses(
    responses: DataFrame, snapshot: Snapshot
) -> DataFrame | None:
    """Return the responses of new fetches and of incomplete fetches with new responses, or None if there are none.

    The lookup uses only key columns, so other response bodies are never shuffled and usually not read.
    """
    keys = responses.select(*FETCH_KEY, "response_id")
    if not snapshot.folders(LEDGER.log):
        return None if keys.isEmpty() else responses
    fetches = lookup(
        keys.groupBy(*FETCH_KEY).count(), snapshot.read(LEDGER.log), FETCH_KEY
    )
    pending_keys = fetches.filter(
        "status IS NULL OR (resume_offset IS NOT NULL AND count <> responses)"
    ).select(*FETCH_KEY)
    pending_ids = IdSet(
        lookup(keys, pending_keys, FETCH_KEY, "left_semi").select("response_id")
    )
    return pending_ids.keep(responses) if pending_ids else None


def _parse_fetches(
    responses: DataFrame, workspace: Workspace, feed: Feed | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return all fetches with their outcomes, and the items of complete fetches. Each response body is parsed once."""
    parsed_rows = workspace.stage(read_page_items(responses, feed))
    pagination = resolve_pagination(page_headers(parsed_rows))
    fetches, used_response_ids = run_concurrently(
        responses.sparkSession,
        [
            lambda: workspace.stage(pagination.fetches),
            lambda: IdSet(workspace.stage(pagination.pages.select("response_id"))),
        ],
    )
    return fetches, page_items(used_response_ids.keep(parsed_rows))


def _filter_complete_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.filter(F.col("outcome") == COMPLETE)


def _load_fetches(
    transaction: Transaction, fetches: DataFrame, records: DataFrame, max_errors: int
) -> LoadReport:
    if transaction.folders(LEDGER.log, INCOMPLETE_PARTITIONS):
        remaining_incomplete = transaction.read(LEDGER.log, INCOMPLETE_PARTITIONS).join(
            fetches, list(FETCH_KEY), "anti"
        )
        transaction.replace_partitions(
            LEDGER.log, INCOMPLETE_PARTITIONS, remaining_incomplete
        )
    failure = F.nullif(F.col("outcome"), F.lit(COMPLETE))
    loads = fetches.withColumns(
        {
            "failure": failure,
            "responses": F.col("pages_read") + F.col("unused_responses"),
        }
    )
    accepted, report = validate_and_log_loads(
        transaction, LEDGER, loads, records, max_errors
    )
    # Fetches with the same `fetched_at` form one batch, even if they complete in different runs.
    RAW_EXPENSES.load(transaction, accepted, at="fetched_at", partial=True)
    return report
