"""Convert JSON files of any framing to JSON Lines, which Spark and most loaders can split and read in parallel."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from spendmart.functions.keys import row_fingerprint
from spendmart.operators.joins import lookup
from spendmart.operators.validation import invalid, filter_valid_records
from spendmart.session import run_concurrently
from spendmart.sources.json_records import strip_line_breaks, split_json_files
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

JSON_LINES = Table("json_lines", "value string", format="text")
# Maps each line to its source record. The join key is a fingerprint, since text files do not store line numbers.
LINE_LINEAGE = Table(
    "json_line_origins",
    "file_id bigint, record_number bigint, line struct<high:bigint, low:bigint>",
)
UNPARSED_REMAINDERS = Table(
    "json_unreadable_rests", "file_id bigint, record_number bigint, record string"
)


def write_json_lines(files: DataFrame, warehouse: Warehouse) -> int:
    """Write one complete JSON object per line and return the number of files with unparseable trailing content.

    Objects are never re-serialised, so values are preserved exactly and no fields are added.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        records = workspace.stage(split_json_files(files.select("file_id", "content")))
        lines = _add_line_fingerprint(
            filter_valid_records(records).withColumn(
                "value", strip_line_breaks("record")
            )
        )
        writes = (
            (JSON_LINES, lines),
            (LINE_LINEAGE, lines),
            (UNPARSED_REMAINDERS, invalid(records)),
        )
        run_concurrently(
            warehouse.spark, [partial(transaction.replace, *write) for write in writes]
        )
        malformed_file_count = transaction.read(UNPARSED_REMAINDERS).count()
    if malformed_file_count:
        log.warning(
            "%d files end in an unreadable rest; see table %s",
            malformed_file_count,
            UNPARSED_REMAINDERS.name,
        )
    return malformed_file_count


def read_json_lines(warehouse: Warehouse) -> DataFrame:
    """Return the stored objects with columns `file_id`, `record_number` and `json_line`."""
    snapshot = warehouse.snapshot()
    lines = _add_line_fingerprint(snapshot.read(JSON_LINES).distinct())
    lines_with_lineage = lookup(snapshot.read(LINE_LINEAGE), lines, ["line"], "inner")
    return lines_with_lineage.selectExpr(
        "file_id", "record_number", "value AS json_line"
    )


def _add_line_fingerprint(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", row_fingerprint(["value"]))
