"""Expense landing area, which stores the latest complete fetch per organisation and month as JSON Lines.

Each line is a raw feed item with a `_fetch` key prepended to identify its fetch. Loaders ignore unknown keys, so the
files load as expense records. Items that are not JSON objects are wrapped under an `_item` key and remain invalid.

    {"_fetch":{"organizacao":"1001","ano":2023,"mes":1,"fetched_at":"2023-01-02T08:00:00.000000"},"va_custo": 9.5, ...}
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.operators.joins import broadcast_if_small, union_by_name
from spendmart.operators.validation import clear_valid_raw_text
from spendmart.schemas import EXPENSES
from spendmart.session import run_concurrently
from spendmart.sources.files import FETCH_COLUMNS
from spendmart.sources.json_records import strip_line_breaks, parse_json_column
from spendmart.sources.paged_feed import FETCH_KEY, MONTH_KEY
from spendmart.storage.scratch import checkpoint
from spendmart.storage.warehouse import (
    EXACT_JSON,
    Partition,
    Snapshot,
    Table,
    Transaction,
    month_partitioning,
)

LANDED_MONTHS = Table(
    "landed_expense_months",
    "value string",
    month_partitioning("ano", "mes"),
    format="text",
)
# One row per organisation and month, including fetches that returned no items.
LANDED_FETCHES = Table(
    "landed_expense_fetches", FETCH_COLUMNS, month_partitioning("ano", "mes")
)

FETCH_KEY_PATTERN = r'\A\{"_fetch":(\{(?:"(?:[^"\\]++|\\.)*+"|[^"}]++)*+\})'


def land_fetches(
    transaction: Transaction, fetches: DataFrame, items: DataFrame
) -> set[Partition]:
    """Land the `items` of complete `fetches`, keeping only the latest fetch per organisation and month.

    Returns the month partitions covered by `fetches`. No other partitions are read or written.
    """
    partitions = LANDED_FETCHES.partitions_of(fetches)
    if not partitions:
        return partitions
    is_new = F.lit(True).alias("is_new")
    candidates = union_by_name(
        [
            transaction.read(LANDED_FETCHES, partitions),
            fetches.select(*FETCH_KEY, is_new),
        ]
    ).fillna(False)
    latest_fetches = candidates.groupBy(*MONTH_KEY).agg(
        F.max(F.struct("fetched_at", "is_new")).alias("latest")
    )
    latest_fetches = checkpoint(latest_fetches.select(*MONTH_KEY, "latest.*"))

    def write_lines() -> None:
        lines = union_by_name(
            [
                read_landed_lines(transaction, partitions),
                items.select(*FETCH_KEY, _build_json_line(), is_new),
            ]
        ).fillna(False)
        latest_lines = lines.join(
            broadcast_if_small(latest_fetches), latest_fetches.columns, "semi"
        )
        transaction.replace_partitions(LANDED_MONTHS, partitions, latest_lines)

    write_fetches = partial(
        transaction.replace_partitions, LANDED_FETCHES, partitions, latest_fetches
    )
    run_concurrently(transaction.spark, [write_lines, write_fetches])
    return partitions


def read_landed_lines(
    snapshot: Snapshot, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Read each landed line as `value`, along with its fetch key columns."""
    fetch_key = F.from_json(
        F.regexp_extract("value", FETCH_KEY_PATTERN, 1), FETCH_COLUMNS, EXACT_JSON
    )
    return snapshot.read(LANDED_MONTHS, partitions).select(
        F.inline(F.array(fetch_key)), "value"
    )


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line as an expense record. Page lineage is not retained, so those columns are null."""
    null_lineage_cols = (
        F.lit(None).cast("bigint").alias(name)
        for name in ("response_id", "item_number")
    )
    records = lines.select(
        *FETCH_KEY, *null_lineage_cols, F.col("value").alias("record"), "value"
    )
    return clear_valid_raw_text(parse_json_column(records, "value", EXPENSES))


def _build_json_line() -> Column:
    item = strip_line_breaks("record")
    json_suffix = (
        F.when(~item.startswith("{"), F.concat(F.lit(',"_item":'), item, F.lit("}")))
        .when(item.contains('"'), F.concat(F.lit(","), F.substr(item, F.lit(2))))
        .otherwise("}")
    )
    return F.concat(
        F.lit('{"_fetch":'), F.to_json(F.struct(*FETCH_KEY), EXACT_JSON), json_suffix
    ).alias("value")
