"""Detect changes between consecutive ride export snapshots, including deletes that the upsert cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.keys import row_fingerprint
from spendmart.operators.joins import lookup
from spendmart.operators.validation import (
    LOADED,
    budget_status,
    count_records,
    filter_valid_records,
)
from spendmart.schemas import RIDES
from spendmart.sources.archives import RIDE_MEMBER, get_source_archives, unzip_csv
from spendmart.sources.csv_records import read_csv_records
from spendmart.storage.scratch import Workspace, checkpoint


def diff_snapshots(
    archives: DataFrame, max_errors: int = RIDES.max_errors, member: str = RIDE_MEMBER
) -> DataFrame:
    """Return rides 'added', 'removed' or 'changed' between consecutive loadable snapshots of each export.

    Rows are compared after type casting. Duplicates, record order and number formatting do not affect the result.
    """
    load_key = list(RIDES.load_key)
    with Workspace(archives.sparkSession) as workspace:
        unzipped = unzip_csv(archives, workspace, member)
        parsed = read_csv_records(
            unzipped.blocks.select("archive_id", "records_before", "content"), RIDES
        )
        records = checkpoint(
            parsed.select(
                "archive_id",
                *load_key,
                "reason",
                row_fingerprint(RIDES.columns).alias("row"),
            )
        )
        load_stats = checkpoint(
            count_records(records, get_source_archives(unzipped.blocks), ["archive_id"])
        )

    snapshot_window = Window.partitionBy("file_name").orderBy(
        "downloaded_at", "archive_id"
    )
    snapshots = load_stats.filter(budget_status(max_errors) == LOADED).select(
        "archive_id",
        "file_name",
        F.lag("archive_id").over(snapshot_window).alias("previous"),
        F.lead("archive_id").over(snapshot_window).alias("next"),
    )

    # Emit each row twice: once to compare with the previous snapshot and once to compare with the next.
    comparison_rows = lookup(
        filter_valid_records(records), snapshots, ["archive_id"], "inner"
    ).selectExpr(
        "file_name",
        *load_key,
        "row",
        "stack(2, archive_id, previous, true, next, archive_id, false) AS (archive_id, previous_archive_id, later)",
    )
    diff_key = ["file_name", "archive_id", "previous_archive_id", *load_key]
    row_presence = comparison_rows.dropna().groupBy(*diff_key, "row")
    row_presence = row_presence.agg(
        F.bool_or("later").alias("now"), F.bool_or(~F.col("later")).alias("before")
    )
    change_type = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("now"), "removed")
        .when(F.bool_or(F.col("now") != F.col("before")), "changed")
    )
    return (
        row_presence.groupBy(*diff_key)
        .agg(change_type.alias("change"))
        .dropna(subset="change")
    )
