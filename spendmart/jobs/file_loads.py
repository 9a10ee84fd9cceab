"""Load landed CSV and JSON files, applying an error budget to each file."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.jobs.loading import (
    OUTCOME_COLUMNS,
    REJECT_COLUMNS,
    LoadLedger,
    LoadReport,
    validate_and_log_loads,
    find_unprocessed_files,
)
from spendmart.jobs.raw_tables import RAW_EXPENSES
from spendmart.operators.joins import IdSet, union_by_name
from spendmart.operators.validation import LOADED, invalid, filter_valid_records
from spendmart.schemas import EXPENSES, RIDES, Feed
from spendmart.sources.csv_records import parse_csv_records, read_csv_records
from spendmart.sources.files import read_line_folder, read_text_folder
from spendmart.sources.json_records import read_json_records, read_line_records
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Table, Transaction, Warehouse

FILE_REJECT_COLUMNS = f"file_id bigint, record_number bigint, {REJECT_COLUMNS}"


def build_file_ledger(prefix: str) -> LoadLedger:
    return LoadLedger(
        key=("file_id",),
        log=Table(
            f"{prefix}_loads", f"file_id bigint, file_name string, {OUTCOME_COLUMNS}"
        ),
        quarantine=Table(f"{prefix}_rejects", FILE_REJECT_COLUMNS),
    )


@dataclass(frozen=True)
class FileFeed:
    """A file-based feed with its reader and the target tables for its rows, digests and load outcomes."""

    feed: Feed
    reader: Callable[[DataFrame, Feed], DataFrame]
    rows: Table
    digests: Table
    ledger: LoadLedger

    def records(self, files: DataFrame) -> DataFrame:
        """Parse the files and return all records, including invalid ones."""
        return self.reader(files.select("file_id", "content"), self.feed)

    def staged_records(self, files: DataFrame, workspace: Workspace) -> DataFrame:
        return workspace.stage(self.records(files))

    def digests_of(self, files: DataFrame) -> DataFrame:
        return files.select(
            "file_id", "file_name", F.sha2("content", 256).alias("sha256")
        )


@dataclass(frozen=True)
class JsonLinesFeed(FileFeed):
    """A JSON Lines feed that reads individual `lines` instead of whole file contents."""

    lines: DataFrame

    def staged_records(self, files: DataFrame, workspace: Workspace) -> DataFrame:
        return read_line_records(self._lines_of(files), self.feed, workspace)

    def digests_of(self, files: DataFrame) -> DataFrame:
        """Compute file digests from summed line hashes, so they are independent of line order and input splits."""
        hash_sums = [
            F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(28, 0)")).cast("string")
            for seed in range(2)
        ]
        digests = (
            self._lines_of(files)
            .groupBy("file_id")
            .agg(F.concat_ws(" ", *hash_sums).alias("content"))
        )
        return super().digests_of(
            files.drop("content").join(digests, "file_id", "left").fillna("", "content")
        )

    def _lines_of(self, files: DataFrame) -> DataFrame:
        return IdSet(files.select("file_id")).keep(self.lines)


def build_file_feed(
    prefix: str, feed: Feed, reader: Callable[[DataFrame, Feed], DataFrame]
) -> FileFeed:
    rows_table = Table(
        f"{prefix}_rows",
        f"file_id bigint, record_number bigint, {feed.ddl}, recovered boolean",
    )
    digests_table = Table(
        f"{prefix}_digests", "file_id bigint, file_name string, sha256 string"
    )
    return FileFeed(feed, reader, rows_table, digests_table, build_file_ledger(prefix))


RIDE_FILES = build_file_feed("ride_file", RIDES, read_csv_records)
EXPENSE_FILES = build_file_feed("expense_file", EXPENSES, read_json_records)
BACKFILL_LEDGER = build_file_ledger("expense_backfill")


def append_files(
    transaction: Transaction, source: FileFeed, files: DataFrame, max_errors: int
) -> LoadReport:
    """Append valid records from files within the error budget, skipping files already in the load log."""
    source.ledger.begin_run(transaction)
    pending = find_unprocessed_files(files, transaction, source.ledger.log, "file_id")
    if pending is None:
        return LoadReport()
    with Workspace(transaction.spark) as workspace:
        records = source.staged_records(pending, workspace)
        accepted, report = validate_and_log_loads(
            transaction, source.ledger, pending.drop("content"), records, max_errors
        )
        transaction.append(source.rows, accepted.withColumn("recovered", F.lit(False)))
    return report


def load_files(
    source: FileFeed,
    files: DataFrame,
    warehouse: Warehouse,
    max_errors: int | None = None,
) -> LoadReport:
    """Run `append_files` in its own transaction. `max_errors` defaults to the feed's error budget."""
    with warehouse.transaction() as transaction:
        return append_files(transaction, source, files, source.feed.budget(max_errors))


def mirror_files(
    source: FileFeed,
    files: DataFrame,
    warehouse: Warehouse,
    max_errors: int | None = None,
) -> LoadReport:
    """Load new and changed files from a folder, matching by file name because each write produces a new file id.

    A file rewritten with identical content is not reloaded. If its content changed, its previous rows and rejects
    are replaced, unless the new version exceeds the error budget.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        pending = find_unprocessed_files(files, transaction, source.digests, "file_id")
        if pending is None:
            return LoadReport()
        digests = workspace.stage(source.digests_of(pending))
        previous_digests = transaction.read(source.digests)
        previous_loads = transaction.read(source.ledger.log)
        changed_ids = IdSet(
            digests.join(previous_digests, ["file_name", "sha256"], "anti").select(
                "file_id"
            )
        )
        transaction.replace(
            source.digests,
            union_by_name(
                [previous_digests.join(digests, "file_name", "anti"), digests]
            ),
        )

        report = append_files(
            transaction, source, changed_ids.keep(files), source.feed.budget(max_errors)
        )
        loaded = changed_ids.keep(transaction.read(source.ledger.log)).filter(
            F.col("status") == LOADED
        )
        if stale_ids := IdSet(
            previous_loads.join(loaded.select("file_name"), "file_name", "semi").select(
                "file_id"
            )
        ):
            for table in (source.rows, source.ledger.quarantine):
                _delete_file_rows(transaction, table, stale_ids)
    return report


def mirror_json_lines(
    folder: str,
    warehouse: Warehouse,
    max_errors: int | None = None,
    pattern: str = "*.jsonl",
) -> LoadReport:
    """Run `mirror_files` on the JSON Lines expense files under `folder`. Files may be of any size."""
    source = JsonLinesFeed(
        **vars(EXPENSE_FILES), lines=read_line_folder(warehouse.spark, folder, pattern)
    )
    return mirror_files(
        source,
        read_text_folder(warehouse.spark, folder, pattern),
        warehouse,
        max_errors,
    )


def replay_ride_quarantine(
    warehouse: Warehouse,
    ledger: LoadLedger = RIDE_FILES.ledger,
    target: Table = RIDE_FILES.rows,
) -> int:
    """Reparse the quarantined records in `ledger`, allowing locale-specific formats, and return the number recovered.

    Recovered records move to `target` in a single commit, so each is loaded exactly once. Records that are still
    invalid stay quarantined with their current reject reason. Files that exceeded the error budget are not replayed.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        rejected_ids = IdSet(
            transaction.read(ledger.log)
            .filter(F.col("status") != LOADED)
            .select("file_id")
        )
        quarantined = transaction.read(ledger.quarantine)
        replayable = rejected_ids.drop(quarantined).select(
            "file_id", "record_number", "record"
        )
        records = workspace.stage(
            parse_csv_records(replayable, RIDES, local_forms=True)
        )
        if recovered_count := filter_valid_records(records).count():
            transaction.append(
                target,
                filter_valid_records(records).withColumn("recovered", F.lit(True)),
            )
            transaction.replace(
                ledger.quarantine,
                union_by_name([rejected_ids.keep(quarantined), invalid(records)]),
            )
    return recovered_count


def quarantine_invalid_records(
    source: FileFeed, files: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine and return the files' invalid records without loading the valid ones."""
    with warehouse.transaction() as transaction:
        return transaction.append(
            source.ledger.quarantine, invalid(source.records(files))
        )


def backfill_expenses(
    files: DataFrame, warehouse: Warehouse, max_errors: int = EXPENSES.max_errors
) -> LoadReport:
    """Reset the raw expense table and reload it from the landed monthly files in a single batch.

    Only the latest file with each name is used, even if it fails validation. Each record is stored under its own
    reference month, since file names can be wrong. Readers see the old table until the reload commits.
    """
    latest_files = files.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        BACKFILL_LEDGER.begin_run(transaction)
        records = workspace.stage(
            EXPENSE_FILES.records(IdSet(latest_files.select("file_id")).keep(files))
        )
        accepted, report = validate_and_log_loads(
            transaction, BACKFILL_LEDGER, latest_files, records, max_errors
        )
        RAW_EXPENSES.start_over(transaction)
        transaction.append(RAW_EXPENSES.table, RAW_EXPENSES.with_lineage(accepted))
    return report


def _delete_file_rows(transaction: Transaction, table: Table, file_ids: IdSet) -> None:
    """Delete the rows for `file_ids`, rewriting only the affected folders. There is one folder per run."""
    folder_col = F.element_at(F.split(F.input_file_name(), "/"), -2)
    matching_rows = file_ids.keep(
        transaction.read(table).select("file_id", folder_col.alias("folder"))
    )
    affected_folders = {
        row.folder for row in matching_rows.select("folder").distinct().collect()
    }
    new_folders = transaction.write(
        table, file_ids.drop(transaction.read_folders(table, affected_folders))
    )
    transaction.publish(
        table,
        set(transaction.folders(table)).difference(affected_folders).union(new_folders),
    )
