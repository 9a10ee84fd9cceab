"""Shared load helpers for enforcing error budgets, quarantining invalid records and logging load outcomes."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.operators.joins import IdSet, broadcast_if_small, lookup
from spendmart.operators.validation import (
    LOADED,
    budget_status,
    count_records,
    invalid,
    filter_valid_records,
)
from spendmart.session import run_concurrently
from spendmart.storage.warehouse import Snapshot, Table, Transaction

log = logging.getLogger(__name__)

OUTCOME_COLUMNS = (
    "status string, valid_records bigint, invalid_records bigint, run_number int"
)
REJECT_COLUMNS = "reason string, column_name string, record string"

LoadReport = Counter[str]


@dataclass(frozen=True)
class LoadLedger:
    """A job's audit tables: `log` has one row per load and `quarantine` has one row per invalid record."""

    key: tuple[str, ...]
    log: Table
    quarantine: Table

    @property
    def run_mark(self) -> str:
        return f"{self.log.name}.runs"

    def begin_run(self, transaction: Transaction) -> None:
        """Increment the run counter, even if the run has nothing to process."""
        transaction.marks[self.run_mark] = transaction.marks.get(self.run_mark, 0) + 1

    def forget(self, transaction: Transaction, loads: DataFrame) -> None:
        """Delete the log and quarantine entries for `loads` before they are revalidated."""
        for table in filter(transaction.folders, (self.log, self.quarantine)):
            transaction.replace(
                table, transaction.read(table).join(loads, list(self.key), "anti")
            )


def find_unprocessed_files(
    files: DataFrame, snapshot: Snapshot, log_table: Table, id_column: str
) -> DataFrame | None:
    """Return the `files` whose `id_column` value is not in `log_table`, or None if there are none.

    The anti join uses only ids, so the content of processed files is never shuffled and usually not read.
    """
    ids = files.select(id_column)
    if not snapshot.folders(log_table):
        return None if ids.isEmpty() else files
    new_ids = IdSet(ids.join(snapshot.read(log_table), id_column, "anti"))
    return new_ids.keep(files) if new_ids else None


def validate_and_log_loads(
    transaction: Transaction,
    ledger: LoadLedger,
    loads: DataFrame,
    records: DataFrame,
    max_errors: int,
) -> tuple[DataFrame, LoadReport]:
    """Check each load in the current run against the error budget, log it and quarantine its invalid records.

    `loads` has one row per load, with an optional `failure` status column for unreadable loads. `records` is scanned
    three times and should be staged. Returns the valid records from accepted loads and the load count per status.
    """
    run_number = transaction.marks[ledger.run_mark]
    failure = F.col("failure") if "failure" in loads.columns else F.lit(None)
    is_readable = failure.isNull()
    outcomes = count_records(records, loads, ledger.key).withColumns(
        {
            "status": F.coalesce(failure, budget_status(max_errors)),
            "valid_records": F.when(is_readable, F.col("valid_records")),
            "invalid_records": F.when(is_readable, F.col("invalid_records")),
            "run_number": F.lit(run_number),
        }
    )

    def write_log() -> tuple[DataFrame, LoadReport]:
        log_entries = transaction.append(ledger.log, outcomes, clustered=True)
        return log_entries, Counter(
            dict(log_entries.groupBy("status").count().collect())
        )

    (log_entries, report), _ = run_concurrently(
        transaction.spark,
        [write_log, lambda: transaction.append(ledger.quarantine, invalid(records))],
    )
    for status, count in sorted(report.items()):
        level = logging.INFO if status == LOADED else logging.WARNING
        log.log(
            level,
            "%s: %d loads; see run %d in table %s",
            status,
            count,
            run_number,
            ledger.log.name,
        )
    if report.total() == report[LOADED]:
        return filter_valid_records(records), report
    rejected_loads = log_entries.filter(F.col("status") != LOADED).select(*ledger.key)
    rejected_loads = broadcast_if_small(rejected_loads, report.total() - report[LOADED])
    return (
        lookup(filter_valid_records(records), rejected_loads, ledger.key, "left_anti"),
        report,
    )
