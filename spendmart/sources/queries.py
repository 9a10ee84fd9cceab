"""Queries that apply the source readers to the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.validation import filter_valid_records
from spendmart.schemas import EXPENSES, RIDES
from spendmart.sources.csv_records import read_csv_records
from spendmart.sources.files import read_input
from spendmart.sources.paged_feed import (
    page_items,
    read_page_headers,
    read_page_items,
    resolve_pagination,
)


def load_ride_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from the ride CSV files as typed rows."""
    files = read_input(spark, data_dir, "ride_csv_files").select("file_id", "content")
    return filter_valid_records(read_csv_records(files, RIDES)).selectExpr(
        "file_id", *RIDES.columns
    )


def flatten_expense_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid items from every valid page as typed expense rows."""
    items = page_items(
        read_page_items(read_input(spark, data_dir, "expense_pages"), EXPENSES)
    )
    return filter_valid_records(items).selectExpr(
        "response_id", "item_number", *EXPENSES.columns
    )


def scan_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination outcome and resume offset for each fetch."""
    return resolve_pagination(
        read_page_headers(read_input(spark, data_dir, "expense_pages"))
    ).fetches
