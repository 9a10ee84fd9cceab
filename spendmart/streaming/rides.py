"""Streaming ride jobs: file ingestion, delivery upserts, daily totals and request bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendmart.functions.calendar import to_date, minute_index, minutes_between
from spendmart.functions.keys import row_fingerprint
from spendmart.functions.numbers import floor_divide, integer_divide
from spendmart.functions.text import normalize_text
from spendmart.jobs.file_loads import RIDE_FILES, append_files
from spendmart.jobs.raw_tables import RAW_RIDES
from spendmart.operators.joins import union_by_name
from spendmart.plans.rides import driven
from spendmart.schemas import RIDES, TOTAL
from spendmart.storage.warehouse import Table, Transaction, Warehouse
from spendmart.streaming.sink import start_stream

BURST_GAP_MINUTES = 10

DAILY_SUMS = Table(
    "streamed_daily_rides",
    f"base_origem string, date date, rides bigint, total_cost {TOTAL}, total_distance {TOTAL}, "
    "total_minutes bigint, timed_rides bigint",
    {"month": "year(date) * 100 + month(date)"},
)
# Single-request bursts are stored too, since a late request may still extend them.
BURSTS = Table(
    "request_bursts",
    "agency string, first_request_at timestamp_ntz, last_request_at timestamp_ntz, requests bigint",
    {"quarter": "year(last_request_at) * 10 + quarter(last_request_at)"},
)


def stream_files(
    files: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_errors: int = RIDES.max_errors,
) -> StreamingQuery:
    """Append the valid records of each incoming CSV file that is within the error threshold."""

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_files(transaction, RIDE_FILES, batch_df, max_errors)

    return start_stream(files, warehouse, "ride_files", append_batch, every)


def stream_deliveries(
    deliveries: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert into the raw ride table. A delivery may span batches, and late data never overwrites newer data."""

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        RAW_RIDES.load(transaction, batch_df, partial=True)

    return start_stream(deliveries, warehouse, "ride_deliveries", upsert_batch, every)


def stream_daily_totals(
    raw_rides: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ride totals per base and date. State holds one fingerprint per ride to deduplicate resent rows."""
    duration_minutes = minutes_between("data_inicio", "data_final")
    rides = driven(raw_rides.dropna(subset="data_inicio")).select(
        row_fingerprint(RIDES.columns).alias("fingerprint"),
        "base_origem",
        to_date("data_inicio").alias("date"),
        F.lit(1).alias("rides"),
        F.col("valor_corrida").alias("total_cost"),
        F.col("km_total").alias("total_distance"),
        duration_minutes.alias("total_minutes"),
        duration_minutes.isNotNull().cast("int").alias("timed_rides"),
    )
    deduplicated_df = rides.dropDuplicates(["fingerprint"]).drop("fingerprint")
    return start_stream(
        deduplicated_df, warehouse, "daily_rides", _add_to_daily_sums, every
    )


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    duration = integer_divide(F.col("total_minutes"), F.col("timed_rides"))
    return (
        warehouse.read(DAILY_SUMS)
        .withColumn("average_ride_duration", duration)
        .drop("total_minutes", "timed_rides")
    )


def stream_bursts(
    raw_rides: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each agency's requests into bursts, with at most ten minutes between consecutive requests.

    Spark's session windows would require a watermark, which drops late requests, and process each agency in one task.
    """
    requests = raw_rides.select(
        F.nullif(normalize_text("nome_orgao"), F.lit("")).alias("agency"),
        "data_abertura",
    )
    return start_stream(
        requests.dropna().dropDuplicates(),
        warehouse,
        "request_bursts",
        _merge_into_bursts,
        every,
    )


def read_bursts(warehouse: Warehouse, min_requests: int = 2) -> DataFrame:
    return warehouse.read(BURSTS).filter(F.col("requests") >= min_requests)


def _add_to_daily_sums(transaction: Transaction, rides: DataFrame) -> None:
    group_keys = ["base_origem", "date"]
    months = DAILY_SUMS.partitions_of(rides)
    by_base_date = union_by_name([transaction.read(DAILY_SUMS, months), rides]).groupBy(
        *group_keys
    )
    sums_df = by_base_date.agg(
        *(F.sum(name).alias(name) for name in rides.columns if name not in group_keys)
    )
    transaction.replace_partitions(DAILY_SUMS, months, sums_df)


def _merge_into_bursts(transaction: Transaction, requests: DataFrame) -> None:
    """Merge new requests into bursts, rewriting from the earliest affected quarter. Older bursts cannot change.

    Requests in the same gap-sized time bucket always share a burst, so they are pre-aggregated. This bounds the size
    of each agency's window partition by the time range, regardless of request volume.
    """
    gap = F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")
    lookback_quarters = BURSTS.partitions_of(
        requests.select((F.col("data_abertura") - gap).alias("last_request_at"))
    )
    if not lookback_quarters:
        return
    affected_quarters = {
        quarter
        for quarter in transaction.partitions(BURSTS)
        if quarter >= min(lookback_quarters)
    }
    time_bucket = floor_divide(minute_index("data_abertura"), BURST_GAP_MINUTES)
    buckets_df = requests.groupBy("agency", time_bucket.alias("slot")).agg(
        F.min("data_abertura").alias("first_request_at"),
        F.max("data_abertura").alias("last_request_at"),
        F.count("*").alias("requests"),
    )

    agency_window = Window.partitionBy("agency").orderBy("first_request_at")
    previous_end = F.max("last_request_at").over(
        agency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts_df = (
        union_by_name([transaction.read(BURSTS, affected_quarters), buckets_df])
        .withColumn("opens", F.col("first_request_at") > previous_end + gap)
        .withColumn("burst", F.count_if("opens").over(agency_window))
        .groupBy("agency", "burst")
        .agg(
            F.min("first_request_at").alias("first_request_at"),
            F.max("last_request_at").alias("last_request_at"),
            F.sum("requests").alias("requests"),
        )
    )
    transaction.replace_partitions(BURSTS, affected_quarters, bursts_df)
