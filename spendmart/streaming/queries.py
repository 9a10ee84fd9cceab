"""Queries that replay the input tables in `data_dir` through the streaming jobs, with checkpoint restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.calendar import to_date, month_start
from spendmart.functions.numbers import total
from spendmart.jobs.file_loads import RIDE_FILES
from spendmart.jobs.raw_tables import RAW_RIDES, import_history
from spendmart.schemas import RIDES
from spendmart.sources.files import read_input
from spendmart.storage.warehouse import Warehouse
from spendmart.streaming import expenses, rides
from spendmart.streaming.inbox import replay


def stream_ride_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ride CSV files incrementally and return totals per base and month."""
    warehouse = Warehouse.temporary(spark)
    replay(read_input(spark, data_dir, "ride_csv_files"), rides.stream_files, warehouse)
    by_base_month = warehouse.read(RIDE_FILES.rows).groupBy(
        "base_origem", month_start("data_abertura").alias("month")
    )
    return by_base_month.agg(
        F.count("*").alias("records"),
        F.count_distinct("file_id").alias("files"),
        total("valor_corrida").alias("total_cost"),
        total("km_total").alias("total_distance"),
    )


def stream_ride_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partial, out-of-order deliveries and return the resulting raw ride table."""
    warehouse = Warehouse.temporary(spark)
    import_history(RAW_RIDES, read_input(spark, data_dir, "raw_rides"), warehouse)
    replay(
        read_input(spark, data_dir, "ride_updates"), rides.stream_deliveries, warehouse
    )
    return warehouse.read(RAW_RIDES.table).select(
        to_date("delivered_at").alias("delivered_on"), *RIDES.columns
    )


def stream_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides and return the totals per base and date."""
    warehouse = Warehouse.temporary(spark)
    replay(
        read_input(spark, data_dir, "raw_rides"), rides.stream_daily_totals, warehouse
    )
    return rides.read_daily_totals(warehouse)


def stream_request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all ride requests and return each agency's bursts of closely spaced requests."""
    warehouse = Warehouse.temporary(spark)
    requests_df = read_input(spark, data_dir, "raw_rides").select(
        "nome_orgao", "data_abertura"
    )
    replay(requests_df, rides.stream_bursts, warehouse)
    return rides.read_bursts(warehouse)


def stream_expense_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all page responses and return the published fetch for each organisation and month."""
    warehouse = Warehouse.temporary(spark)
    replay(
        read_input(spark, data_dir, "expense_pages"), expenses.stream_fetches, warehouse
    )
    return expenses.read_published_months(warehouse)
