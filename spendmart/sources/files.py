"""Readers for input tables and landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.schemas import EXPENSES, RIDES
from spendmart.storage.filesystem import FileSystem

ARCHIVE_COLUMNS = "archive_id bigint, file_name string, downloaded_at timestamp_ntz"
FETCH_COLUMNS = "organizacao string, ano int, mes int, fetched_at timestamp_ntz"
FILE_COLUMNS = "file_id bigint, file_name string, content string"

# Explicit input schemas avoid a schema inference job on each read and fail fast if a type changes.
INPUT_TABLES = {
    "raw_rides": RIDES.ddl,
    "ride_updates": f"delivered_on date, {RIDES.ddl}",
    "ride_archives": f"{ARCHIVE_COLUMNS}, content binary",
    "ride_csv_files": FILE_COLUMNS,
    "raw_expenses": EXPENSES.ddl,
    "expense_updates": f"delivered_on date, {EXPENSES.ddl}",
    "expense_pages": f"response_id bigint, {FETCH_COLUMNS}, page_offset int, status_code int, body string",
    "expense_files": FILE_COLUMNS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir/name.parquet`."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def find_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read the input table `name`, or return None if it does not exist."""
    return find_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def find_parquet(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame | None:
    """Read the Parquet table at `path`, or return None if it does not exist."""
    return (
        spark.read.schema(schema_ddl).parquet(path)
        if FileSystem(spark, path).exists(path)
        else None
    )


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ZIP files under `folder` as a `ride_archives` table.

    The base name identifies the export, and the modification time in UTC is used as the download time. A file that is
    downloaded again to the same path is therefore treated as a new archive.
    """
    return _listed(spark, folder, "*.zip").select(
        F.col("file_id").alias("archive_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.expr(
            "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
        ).alias("downloaded_at"),
        "content",
    )


def read_text_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the UTF-8 files under `folder` that match `pattern` as a `ride_csv_files` or `expense_files` table."""
    return _listed(spark, folder, pattern).select(
        "file_id", F.col("path").alias("file_name"), F.col("content").cast("string")
    )


def read_line_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the matching files as one row per `line`, with its `file_id` and the byte offset of its input `split`.

    Unlike `read_text_folder`, this splits a file across tasks, so files can be of any size.
    """
    return _listed(spark, folder, pattern, "text").select(
        "file_id",
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def _listed(
    spark: SparkSession, folder: str, pattern: str, file_format: str = "binaryFile"
) -> DataFrame:
    """Load the matching files recursively and add a `file_id` that changes whenever a file is rewritten.

    The ID is derived from listing metadata, so filtering on it prunes other files without opening them.
    """
    files = (
        spark.read.format(file_format)
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    metadata_cols = (
        f"_metadata.{name}"
        for name in ("file_path", "file_modification_time", "file_size")
    )
    return files.withColumn("file_id", F.xxhash64(*metadata_cols))
