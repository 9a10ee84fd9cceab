"""Ride warehouse tables: the request, ride and date dimensions and the daily fact table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName
from spendmart.functions.calendar import (
    WEEKEND,
    to_date,
    day_of_week,
    is_weekend,
    minutes_between,
)
from spendmart.functions.keys import (
    natural_key,
    key_to_binary,
    row_fingerprint,
    surrogate_key,
    key_to_hex,
)
from spendmart.functions.numbers import divide_and_truncate, integer_divide
from spendmart.operators.joins import lookup, split_duplicate_candidates, union_by_name
from spendmart.operators.ranking import deduplicate_by_key
from spendmart.schemas import AMOUNT, RIDE_LIFECYCLE, RIDES, TOTAL
from spendmart.storage.warehouse import Table

# Placeholder used in the ride key when the drop-off is null.
UNKNOWN_DESTINATION = "UNKNOWN_DESTINATION"

# Maps the raw pickup and drop-off coordinate columns to their warehouse names.
ROUTE_COLUMN_MAPPING = {
    "origem_latitude": "pickup_latitude",
    "origem_longitude": "pickup_longitude",
    "destino_efetivo_latitude": "dropoff_latitude",
    "destino_efetivo_longitude": "dropoff_longitude",
}

CostBasis = Literal["rides", "distance"]

DIM_REQUESTS = Table(
    "dim_requests",
    "id string, requested_by string, requested_at timestamp_ntz, approved_at timestamp_ntz, reason string, "
    f"requested_dropoff_latitude {AMOUNT}, requested_dropoff_longitude {AMOUNT}, commentary string",
)
DIM_RIDES = Table(
    "dim_rides",
    f"id string, request_id string, started_at timestamp_ntz, ended_at timestamp_ntz, pickup_latitude {AMOUNT}, "
    f"pickup_longitude {AMOUNT}, dropoff_latitude {AMOUNT}, dropoff_longitude {AMOUNT}, "
    f"distance {AMOUNT}, cost {AMOUNT}",
)
DIM_DATES = Table(
    "dim_dates",
    "id string, ts timestamp_ntz, date date, month int, year int, day_of_week int, is_weekend boolean",
)
FACT_DAILY_RIDES = Table(
    "fact_daily_rides",
    f"date date, ride_requests_count bigint, rides_count bigint, total_rides_cost {TOTAL}, "
    "average_cost_per_kilometer decimal(22,4), average_ride_duration bigint, average_ride_request_sla bigint, "
    "average_ride_cost decimal(18,2), average_ride_distance decimal(18,2)",
)


def request_id() -> Column:
    """Return a request's surrogate key, built from its opening timestamp and unnormalized agency name."""
    return surrogate_key("data_abertura", "nome_orgao")


def ride_key() -> Column:
    """Return the natural key that is hashed into the ride id. It excludes the base, so it can collide across bases."""
    destination = F.coalesce(
        F.col("destino_efetivo_longitude").cast("string"), F.lit(UNKNOWN_DESTINATION)
    )
    return natural_key("qru_corrida", destination)


def driven(raw_rides: DataFrame) -> DataFrame:
    """Filter to raw rows with a positive distance, regardless of status."""
    return raw_rides.filter(F.col("km_total") > 0)


def distinct_rides(raw_rides: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` from rows with a positive distance, deduplicating on all raw columns."""
    fingerprinted = driven(raw_rides).select(
        *columns, row_fingerprint(RIDES.columns).alias("_row")
    )
    return fingerprinted.distinct().drop("_row")


def dim_requests(raw_rides: DataFrame, sifted: bool = False) -> DataFrame:
    """Build the dimension of distinct requests, including unfulfilled ones. Conflicting rows produce duplicate ids.

    With `sifted`, only potential duplicates are shuffled; see `split_duplicate_candidates`.
    """
    # Hash the id after the shuffle to avoid doubling the shuffle size. Rows with no id need not preserve agency casing.
    agency_name = F.when(
        F.col("data_abertura").isNull(), F.upper("nome_orgao")
    ).otherwise(F.col("nome_orgao"))
    attributes = {
        "approved_at": F.col("data_despacho"),
        "reason": F.upper("motivo_corrida"),
        "requested_dropoff_latitude": F.col("destino_solicitado_latitude"),
        "requested_dropoff_longitude": F.col("destino_solicitado_longitude"),
        "commentary": F.col("conteste_info"),
    }
    requests = raw_rides.withColumns(attributes).select(
        "data_abertura", agency_name.alias("nome_orgao"), *attributes
    )
    if sifted:
        duplicate_candidates, unique_rows = split_duplicate_candidates(
            requests, requests.columns
        )
        requests = union_by_name([unique_rows, duplicate_candidates.distinct()])
    else:
        requests = requests.distinct()
    return requests.select(
        request_id().alias("id"),
        F.upper("nome_orgao").alias("requested_by"),
        F.col("data_abertura").alias("requested_at"),
        *attributes,
    )


def filter_requests_with_id(requests: DataFrame) -> DataFrame:
    """Keep requests with a non-null id. A filter on the id itself would be pushed down and hash every row twice."""
    return requests.dropna(subset=["requested_at", "requested_by"])


def dim_rides(
    raw_rides: DataFrame, short_ids: bool = False, sifted: bool = False
) -> DataFrame:
    """Build the dimension of rides with a positive distance, keeping the lowest-sorting row per id for determinism.

    With `short_ids`, the ids are the natural ride key and the binary request id; expand them with `with_full_ids`.
    With `sifted`, only rows with a potentially duplicate id are shuffled; see `split_duplicate_candidates`.
    """
    rides = _build_compact_dim_rides(raw_rides, sifted)
    return rides if short_ids else with_full_ids(rides)


def with_full_ids(rides: DataFrame) -> DataFrame:
    return rides.withColumns(
        {"id": surrogate_key("id"), "request_id": key_to_hex("request_id")}
    )


def dim_dates(raw_rides: DataFrame, weekend_days: Sequence[int] = WEEKEND) -> DataFrame:
    """Build the date dimension from all ride lifecycle timestamps in one scan. A null timestamp gets its own row."""
    timestamps = raw_rides.select(
        F.explode(F.array(*RIDE_LIFECYCLE)).alias("ts")
    ).distinct()
    return timestamps.select(
        surrogate_key(F.coalesce(F.col("ts").cast("string"), F.lit(""))).alias("id"),
        "ts",
        to_date("ts").alias("date"),
        F.month("ts").alias("month"),
        F.year("ts").alias("year"),
        day_of_week("ts").alias("day_of_week"),
        is_weekend("ts", weekend_days).alias("is_weekend"),
    )


def ride_details(rides: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one denormalized row per ride, with its request and its duration and approval wait in minutes.

    Rides without a matching request are kept. For duplicate request ids, the lowest-sorting row is used.
    """
    unique_requests = deduplicate_by_key(
        filter_requests_with_id(requests), ["id"]
    ).withColumnRenamed("id", "request_id")
    return lookup(rides, unique_requests.hint("merge"), ["request_id"]).withColumns(
        {
            "ride_minutes": minutes_between("started_at", "ended_at"),
            "approval_minutes": minutes_between("requested_at", "approved_at"),
        }
    )


def fact_daily_rides(
    rides: DataFrame, requests: DataFrame, cost_basis: CostBasis = "rides"
) -> DataFrame:
    """Aggregate requests, rides, cost, duration, approval wait and distance by start date. Averages are truncated.

    `average_cost_per_kilometer` defaults to the cost per ride, for compatibility with existing consumers.
    With `cost_basis="distance"`, it is the actual cost per kilometre over rides with a non-null cost.
    """
    return _aggregate_daily_measures(
        rides.withColumn("request_id", key_to_binary("request_id")),
        requests,
        cost_basis,
    )


def daily_rides(raw_rides: DataFrame, cost_basis: CostBasis = "rides") -> DataFrame:
    """Build the daily fact table directly from the raw table, without stored dimensions or data quality checks."""
    return _aggregate_daily_measures(
        _build_compact_dim_rides(raw_rides), dim_requests(raw_rides), cost_basis
    )


def _build_compact_dim_rides(raw_rides: DataFrame, sifted: bool = False) -> DataFrame:
    """Build the ride dimension with compact ids (natural ride key, binary request id) to reduce shuffle size."""
    rides = driven(raw_rides).select(
        ride_key().alias("id"),
        key_to_binary(request_id()).alias("request_id"),
        F.col("data_inicio").alias("started_at"),
        F.col("data_final").alias("ended_at"),
        *(
            F.col(source).alias(target)
            for source, target in ROUTE_COLUMN_MAPPING.items()
        ),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
    )
    if sifted:
        duplicate_candidates, unique_rows = split_duplicate_candidates(rides, ["id"])
        return union_by_name(
            [unique_rows, deduplicate_by_key(duplicate_candidates, ["id"])]
        )
    return deduplicate_by_key(rides, ["id"])


def _aggregate_daily_measures(
    rides: DataFrame, requests: DataFrame, cost_basis: CostBasis
) -> DataFrame:
    """Compute the daily measures over rides left-joined to all matching request rows.

    Both sides are pre-aggregated by request before the join, and the request row count is used as a weight, so a hot
    or duplicate request id causes neither skew nor join fan-out.
    """
    duration = minutes_between("started_at", "ended_at")
    ride_totals = rides.groupBy("request_id", to_date("started_at").alias("date")).agg(
        F.count("*").alias("rows"),
        F.count("id").alias("rides"),
        F.sum("cost").alias("cost"),
        F.count("cost").alias("costs"),
        F.sum("distance").alias("distance"),
        F.count("distance").alias("distances"),
        F.sum(F.when(F.col("cost").isNotNull(), F.col("distance"))).alias(
            "priced_distance"
        ),
        F.sum(duration).alias("duration"),
        F.count(duration).alias("durations"),
    )
    wait = minutes_between("requested_at", "approved_at")
    # No ride has an empty request id. With a nullable join key, Spark would hash every request twice to filter nulls.
    request_totals = requests.groupBy(
        F.coalesce(key_to_binary("id"), F.lit(b"")).alias("request_id")
    ).agg(
        F.count("*").alias("versions"),
        F.sum(wait).alias("wait"),
        F.count(wait).alias("waits"),
    )

    def weighted_ride_sum(measure: str) -> Column:
        return F.sum(F.col(measure) * F.coalesce("versions", F.lit(1)))

    def weighted_request_sum(measure: str) -> Column:
        return F.sum(F.col(measure) * F.col("rows"))

    cost = weighted_ride_sum("cost")
    distance = weighted_ride_sum("distance")
    cost_denominator = {
        "rides": F.sum("rides"),
        "distance": weighted_ride_sum("priced_distance"),
    }[cost_basis]
    return (
        ride_totals.join(request_totals.hint("merge"), "request_id", "left")
        .groupBy("date")
        .agg(
            F.count("versions").alias("ride_requests_count"),
            F.sum("rides").alias("rides_count"),
            cost.cast(TOTAL).alias("total_rides_cost"),
            divide_and_truncate(cost, cost_denominator, 22, 4).alias(
                "average_cost_per_kilometer"
            ),
            integer_divide(
                weighted_ride_sum("duration"), weighted_ride_sum("durations")
            ).alias("average_ride_duration"),
            integer_divide(
                weighted_request_sum("wait"), weighted_request_sum("waits")
            ).alias("average_ride_request_sla"),
            divide_and_truncate(cost, weighted_ride_sum("costs"), 18, 2).alias(
                "average_ride_cost"
            ),
            divide_and_truncate(distance, weighted_ride_sum("distances"), 18, 2).alias(
                "average_ride_distance"
            ),
        )
    )
