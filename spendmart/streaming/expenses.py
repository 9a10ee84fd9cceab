"""Assemble fetches from a stream of paginated responses, publishing a month only once it has a complete fetch."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmart.functions.numbers import sum_amount_or_zero
from spendmart.operators.joins import (
    broadcast_if_small,
    lookup,
    null_safe_semi_join,
    union_by_name,
)
from spendmart.operators.validation import filter_valid_records
from spendmart.plans.expenses import cost_center
from spendmart.schemas import EXPENSES
from spendmart.session import run_concurrently
from spendmart.sources.files import FETCH_COLUMNS
from spendmart.sources.paged_feed import (
    FETCH_KEY,
    MONTH_KEY,
    latest_usable_pages,
    count_page_errors,
    read_page_items,
)
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import (
    Partition,
    Snapshot,
    Table,
    Transaction,
    Warehouse,
    month_partitioning,
)
from spendmart.streaming.sink import start_stream

MONTH_PARTITIONING = month_partitioning("ano", "mes")

# Each page is parsed once, on arrival. Publishing or retracting a fetch only updates references to staged pages.
STAGED_PAGES = Table(
    "streamed_expense_pages",
    f"{FETCH_COLUMNS}, response_id bigint, page_offset int, has_more boolean, item_count int, invalid_records bigint",
    MONTH_PARTITIONING,
)
STAGED_LINES = Table(
    "streamed_expense_lines",
    f"ano int, mes int, response_id bigint, {EXPENSES.ddl}",
    MONTH_PARTITIONING,
)
PUBLISHED_PAGES = Table(
    "published_expense_pages",
    f"{FETCH_COLUMNS}, response_id bigint",
    MONTH_PARTITIONING,
)


def stream_fetches(
    responses: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_errors: int = EXPENSES.max_errors,
) -> StreamingQuery:
    """Publish the latest complete fetch within the error threshold for each organisation and month.

    Each micro-batch re-evaluates the affected months using all pages received so far. A late page can therefore
    complete a fetch, revise it, or retract it in favour of an earlier one.
    """
    process_batch = partial(_stage_and_publish_fetches, max_errors=max_errors)
    return start_stream(
        read_page_items(responses, EXPENSES),
        warehouse,
        "expense_fetches",
        process_batch,
        every,
    )


def read_published_lines(
    snapshot: Snapshot, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Read the valid lines of the published fetches, optionally limited to the given (year, month) partitions."""
    pages_df = broadcast_if_small(snapshot.read(PUBLISHED_PAGES, partitions))
    return snapshot.read(STAGED_LINES, partitions).join(
        pages_df, ["ano", "mes", "response_id"]
    )


def read_published_months(warehouse: Warehouse) -> DataFrame:
    """Return the published fetch per organisation and month, with its line count, cost centre count and net amount."""
    snapshot = warehouse.snapshot()
    by_fetch = union_by_name(
        [snapshot.read(PUBLISHED_PAGES), read_published_lines(snapshot)]
    ).groupBy(*FETCH_KEY)
    return by_fetch.agg(
        F.count("an_referencia").alias("line_count"),
        F.count_distinct(cost_center()).alias("cost_centers"),
        sum_amount_or_zero("va_custo").alias("net_expense"),
    )


def _stage_and_publish_fetches(
    transaction: Transaction, items: DataFrame, max_errors: int
) -> None:
    partitions, *_ = run_concurrently(
        transaction.spark,
        [
            lambda: STAGED_PAGES.partitions_of(items),
            lambda: transaction.append(STAGED_PAGES, count_page_errors(items)),
            lambda: transaction.append(STAGED_LINES, filter_valid_records(items)),
        ],
    )
    month_keys_df = items.select(*MONTH_KEY).distinct()
    staged_df = null_safe_semi_join(
        transaction.read(STAGED_PAGES, partitions), month_keys_df, MONTH_KEY
    )
    with Workspace(transaction.spark) as workspace:
        republished_df = latest_usable_pages(staged_df, workspace, max_errors)
        unchanged_df = lookup(
            transaction.read(PUBLISHED_PAGES, partitions),
            month_keys_df,
            MONTH_KEY,
            "left_anti",
        )
        transaction.replace_partitions(
            PUBLISHED_PAGES, partitions, union_by_name([unchanged_df, republished_df])
        )
