"""Ride ingestion: from downloaded ZIP snapshots to the raw ride table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.jobs.loading import (
    LoadReport,
    validate_and_log_loads,
    find_unprocessed_files,
)
from spendmart.jobs.raw_tables import RAW_RIDES
from spendmart.operators.joins import union_by_name
from spendmart.operators.merge import Upsert
from spendmart.operators.validation import LOADED
from spendmart.schemas import RIDES
from spendmart.session import run_concurrently
from spendmart.sources.archives import (
    BLOCK_COLUMNS,
    RIDE_MEMBER,
    UnzipResult,
    get_source_archives,
    unzip_csv,
)
from spendmart.sources.csv_records import read_csv_records
from spendmart.sources.files import ARCHIVE_COLUMNS
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Table, Transaction, Warehouse

log = logging.getLogger(__name__)

UNREADABLE = "unreadable"

LANDED_SNAPSHOTS = Table(
    "landed_ride_snapshots",
    f"{ARCHIVE_COLUMNS}, {BLOCK_COLUMNS}",
    {
        "download_day": "year(downloaded_at) * 10000 + month(downloaded_at) * 100 + day(downloaded_at)"
    },
)
UNUSABLE_ARCHIVES = Table("unusable_ride_archives", ARCHIVE_COLUMNS)


def land_ride_archives(
    archives_df: DataFrame, warehouse: Warehouse, member: str = RIDE_MEMBER
) -> int:
    """Store the latest readable CSV of each export in the landing table, byte for byte, without loading it.

    An unreadable archive leaves the previous snapshot in place and is recorded in `unusable_ride_archives`. Returns
    the number of archives added to that table.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        unzipped = unzip_csv(archives_df, workspace, member)
        unusable_df = unzipped.unreadable.join(
            transaction.read(UNUSABLE_ARCHIVES), "archive_id", "anti"
        )
        _, unusable_count = run_concurrently(
            warehouse.spark,
            [
                lambda: _land_snapshots(transaction, unzipped),
                lambda: transaction.append(UNUSABLE_ARCHIVES, unusable_df).count(),
            ],
        )
    if unusable_count:
        log.warning(
            "%d archives are unusable; see table %s",
            unusable_count,
            UNUSABLE_ARCHIVES.name,
        )
    return unusable_count


def ingest_rides(
    archives_df: DataFrame,
    warehouse: Warehouse,
    max_errors: int = RIDES.max_errors,
    member: str = RIDE_MEMBER,
    reset: bool = False,
) -> LoadReport:
    """Unzip, land, validate and upsert every archive that is not yet in the load log.

    Archives are applied in order of `downloaded_at`, then `archive_id`. An archive that is unreadable or exceeds
    `max_errors` is skipped without blocking the others. The log and the rides are committed atomically, so a run can
    be retried after any failure and every archive is applied exactly once.

    With `reset`, the table and its log are cleared in the same commit: rides missing from `archives_df` are removed,
    and readers never see an intermediate state.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        RAW_RIDES.ledger.begin_run(transaction)
        if reset:
            RAW_RIDES.start_over(transaction)
        pending_df = find_unprocessed_files(
            archives_df, transaction, RAW_RIDES.ledger.log, "archive_id"
        )
        if pending_df is None:
            log.info("no new archives")
            return LoadReport()
        unzipped = unzip_csv(pending_df, workspace, member)

        def load_rides() -> LoadReport:
            failed_df = unzipped.unreadable.withColumn("failure", F.lit(UNREADABLE))
            loads_df = union_by_name([get_source_archives(unzipped.blocks), failed_df])
            records_df = workspace.stage(_parse_ride_records(unzipped.blocks))
            accepted_df, report = validate_and_log_loads(
                transaction, RAW_RIDES.ledger, loads_df, records_df, max_errors
            )
            RAW_RIDES.load(transaction, accepted_df, at="downloaded_at")
            return report

        report, _ = run_concurrently(
            warehouse.spark,
            [load_rides, lambda: _land_snapshots(transaction, unzipped)],
        )
        return report


def rebuild_rides(
    landing: Warehouse, target: Warehouse, max_errors: int = RIDES.max_errors
) -> LoadReport:
    """Rebuild the raw ride table in `target` from the snapshots in `landing`, which may be the same warehouse.

    Rides no longer present in their export are removed. Each snapshot is one load, as in `ingest_rides`; if none
    succeeds, the table is unchanged. Older archives stay in the log so that the next ingestion does not reload them.
    """
    blocks_df = landing.read(LANDED_SNAPSHOTS)
    ledger = RAW_RIDES.ledger
    with Workspace(target.spark) as workspace, target.transaction() as transaction:
        ledger.begin_run(transaction)
        ledger.forget(transaction, get_source_archives(blocks_df))
        records_df = workspace.stage(_parse_ride_records(blocks_df))
        accepted_df, report = validate_and_log_loads(
            transaction, ledger, get_source_archives(blocks_df), records_df, max_errors
        )
        if report[LOADED]:
            transaction.reset(RAW_RIDES.table)
            RAW_RIDES.load(transaction, accepted_df, at="downloaded_at")
    return report


def _parse_ride_records(blocks_df: DataFrame) -> DataFrame:
    return read_csv_records(
        blocks_df.select("archive_id", "downloaded_at", "records_before", "content"),
        RIDES,
    )


def _land_snapshots(transaction: Transaction, unzipped: UnzipResult) -> None:
    snapshot_upsert = Upsert(
        keys=["file_name"], version=["downloaded_at", "archive_id"]
    )
    snapshot_upsert.apply(transaction, LANDED_SNAPSHOTS, unzipped.blocks)
