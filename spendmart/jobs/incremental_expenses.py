"""Incrementally refresh the monthly expense fact by rewriting only affected months. No data quality gates apply.

Two summaries are stored per month: the top-ranked candidate for each expense id, and the hierarchy paths. They capture
all cross-month dependencies, so a refresh reads raw records only from the delivered months.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.jobs.raw_tables import RAW_EXPENSES
from spendmart.operators.joins import null_safe_semi_join, union_by_name
from spendmart.operators.ranking import deduplicate_by_key
from spendmart.plans.expenses import (
    DIM_EXPENSES,
    FACT_MONTHLY_EXPENSES,
    LEAF_COLUMN,
    LEVEL_COLUMNS,
    LEVELS_DDL,
    MONTH_COLUMNS,
    MONTH_DDL,
    build_expense_candidates,
    fact_monthly_expenses,
    month_columns,
    path_columns,
)
from spendmart.session import run_concurrently
from spendmart.storage.warehouse import (
    Partition,
    Snapshot,
    Table,
    Warehouse,
    month_partitioning,
)

MONTH_PARTITIONING = month_partitioning(*MONTH_COLUMNS)
LIVE_CANDIDATES = replace(
    DIM_EXPENSES, name="live_expense_candidates", partitioning=MONTH_PARTITIONING
)
LIVE_PATHS = Table(
    "live_expense_paths", f"{MONTH_DDL}, {LEVELS_DDL}", MONTH_PARTITIONING
)
LIVE_MONTHLY_EXPENSES = replace(
    FACT_MONTHLY_EXPENSES, name="live_monthly_expenses", partitioning=MONTH_PARTITIONING
)

# Tracks the raw folders the live tables were built from. A mismatch means another job wrote to the raw table.
SOURCE_CHECKPOINT_KEY = "live_monthly_expenses.source"


def build_monthly_expenses(warehouse: Warehouse) -> None:
    """Build the live fact table and its summary tables from the full raw table."""
    with warehouse.transaction() as transaction:
        raw_expenses = transaction.read(RAW_EXPENSES.table)
        run_concurrently(
            warehouse.spark,
            [
                lambda: transaction.replace(
                    LIVE_CANDIDATES, _build_candidates(raw_expenses)
                ),
                lambda: transaction.replace(
                    LIVE_PATHS, _extract_monthly_paths(raw_expenses)
                ),
            ],
        )
        expenses = deduplicate_by_key(transaction.read(LIVE_CANDIDATES), ["id"])
        transaction.replace(
            LIVE_MONTHLY_EXPENSES,
            fact_monthly_expenses(expenses, _read_distinct_paths(transaction)),
        )
        transaction.marks[SOURCE_CHECKPOINT_KEY] = transaction.folders(
            RAW_EXPENSES.table
        )


def refresh_monthly_expenses(
    deliveries: DataFrame, warehouse: Warehouse
) -> set[Partition]:
    """Upsert the deliveries, refresh the live fact table in the same commit and return the rewritten months.

    The result always matches a full build. If the fact table is out of sync with the raw table, it is fully rebuilt
    first.
    """
    before = warehouse.snapshot()
    if before.marks.get(SOURCE_CHECKPOINT_KEY) != before.folders(RAW_EXPENSES.table):
        build_monthly_expenses(warehouse)
        before = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        delivered_months = RAW_EXPENSES.load(transaction, deliveries)
        raw_expenses = transaction.read(RAW_EXPENSES.table, delivered_months)
        run_concurrently(
            warehouse.spark,
            [
                lambda: transaction.replace_partitions(
                    LIVE_CANDIDATES, delivered_months, _build_candidates(raw_expenses)
                ),
                lambda: transaction.replace_partitions(
                    LIVE_PATHS, delivered_months, _extract_monthly_paths(raw_expenses)
                ),
            ],
        )
        months = delivered_months | _find_affected_months(
            before, transaction, delivered_months
        )
        candidates = null_safe_semi_join(
            transaction.read(LIVE_CANDIDATES),
            transaction.read(LIVE_CANDIDATES, months),
            ["id"],
        )
        expenses = deduplicate_by_key(candidates, ["id"]).filter(
            LIVE_CANDIDATES.in_partitions(months)
        )
        fact = fact_monthly_expenses(expenses, _read_distinct_paths(transaction))
        transaction.replace_partitions(LIVE_MONTHLY_EXPENSES, months, fact)
        transaction.marks[SOURCE_CHECKPOINT_KEY] = transaction.folders(
            RAW_EXPENSES.table
        )
    return months


def _build_candidates(raw_expenses: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        build_expense_candidates(raw_expenses), ["id", *MONTH_COLUMNS]
    )


def _extract_monthly_paths(raw_expenses: DataFrame) -> DataFrame:
    return raw_expenses.select(*month_columns(), *path_columns()).distinct()


def _read_distinct_paths(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(LIVE_PATHS).select(*LEVEL_COLUMNS).distinct()


def _find_affected_months(
    before: Snapshot, after: Snapshot, delivered_months: set[Partition]
) -> set[Partition]:
    """Return the months that may be affected by changes in `delivered_months`.

    A month is affected if a path to one of its cost centres was added or removed, or if it shares an expense id with
    a delivered month. Null ids match each other, as do distinct keys whose parts concatenate to the same string.
    """
    path_counts = (
        union_by_name([_read_distinct_paths(before), _read_distinct_paths(after)])
        .groupBy(*LEVEL_COLUMNS)
        .count()
    )
    changed_leaves = path_counts.filter("count = 1").select(
        F.col(LEAF_COLUMN).alias("cost_center")
    )
    delivered_rows = union_by_name(
        [
            before.read(LIVE_CANDIDATES, delivered_months),
            after.read(LIVE_CANDIDATES, delivered_months),
        ]
    )
    candidates = after.read(LIVE_CANDIDATES)
    affected = [
        null_safe_semi_join(candidates, changed_leaves, ["cost_center"]),
        null_safe_semi_join(candidates, delivered_rows, ["id"]),
    ]
    return LIVE_CANDIDATES.partitions_of(union_by_name(affected))
