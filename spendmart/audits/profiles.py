"""Data profiling and quality metrics that complement load-time validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import month_start
from spendmart.functions.numbers import sum_or_zero
from spendmart.functions.text import is_blank
from spendmart.operators.joins import union_by_name
from spendmart.schemas import RIDE_LIFECYCLE, Feed
from spendmart.session import create_small_df
from spendmart.sources.json_records import read_json_key_types
from spendmart.sources.paged_feed import COMPLETE, MONTH_KEY


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency for each column.

    String columns also get a blank count and maximum byte length. All columns share one scan and one shuffle, and
    map-side aggregation combines frequent values before the shuffle.
    """
    string_df = df.selectExpr(
        *(f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns)
    )
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # A placeholder row with a null count keeps each column in the report when the table is empty.
    placeholders = create_small_df(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    is_string = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    value, count = F.col("value"), F.col("count")
    return (
        union_by_name([value_counts, placeholders])
        .groupBy(F.lit(table_name).alias("table_name"), "column_name")
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            F.when(is_string, sum_or_zero(F.when(is_blank("value"), count))).alias(
                "blank_count"
            ),
            F.when(is_string, F.max(F.octet_length(value)).cast("bigint")).alias(
                "max_bytes"
            ),
        )
    )


def detect_schema_drift(files: DataFrame, feed: Feed) -> DataFrame:
    """Count records and files per JSON key and type. Declared keys missing from a record have type 'absent'.

    Records with the same schema are aggregated before their keys are exploded.
    """
    schema_counts = (
        read_json_key_types(files.select("file_id", "content"))
        .groupBy("file_id", "keys", "types")
        .count()
    )
    missing_keys = F.array_except(F.lit(feed.columns), "keys")
    key_types = schema_counts.select(
        "file_id",
        "count",
        F.inline(F.arrays_zip(F.concat("keys", missing_keys), "types")).alias(
            "key_name", "json_type"
        ),
    )
    return (
        key_types.fillna("absent", ["json_type"])
        .groupBy(
            "key_name",
            "json_type",
            F.col("key_name").isin(feed.columns).alias("declared"),
        )
        .agg(
            F.sum("count").alias("records"), F.count_distinct("file_id").alias("files")
        )
    )


def count_lifecycle_violations(raw_rides: DataFrame) -> DataFrame:
    """Count rows with invalid timestamps or amounts per base and request month."""
    timestamps = F.array_compact(F.array(*RIDE_LIFECYCLE))
    distance = F.col("km_total")
    cost = F.col("valor_corrida")
    rules = {
        "out_of_order": timestamps != F.sort_array(timestamps),
        "untimed": (distance > 0)
        & (F.col("data_inicio").isNull() | F.col("data_final").isNull()),
        "negative_amount": (distance < 0) | (cost < 0),
        "cost_without_distance": (cost > 0) & (distance.isNull() | (distance <= 0)),
    }
    flagged_rides = raw_rides.withColumns(rules).withColumn(
        "any_violation", F.greatest(*rules)
    )
    return flagged_rides.groupBy(
        "base_origem", month_start("data_abertura").alias("month")
    ).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(rule).alias(rule) for rule in [*rules, "any_violation"]),
    )


def compute_feed_freshness(fetches: DataFrame) -> DataFrame:
    """Count failed fetches per organisation and month, and flag months whose latest fetch failed.

    Expects `fetches` with pagination already resolved. The input check only verifies that the raw table is non-empty,
    so it cannot detect stale months.
    """
    is_complete = F.col("outcome") == COMPLETE
    monthly_stats = fetches.groupBy(*MONTH_KEY).agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_complete).alias("failed_fetches"),
        F.max("fetched_at").alias("last_tried_at"),
        F.max(F.when(is_complete, F.col("fetched_at"))).alias("last_complete_at"),
    )
    return monthly_stats.withColumn(
        "is_stale", F.expr("last_tried_at IS DISTINCT FROM last_complete_at")
    )
