"""Anomaly detection for ride fares and destinations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.geo import position
from spendmart.functions.keys import key_to_binary, key_to_hex
from spendmart.operators.grid import with_nearest_distance_km
from spendmart.operators.joins import lookup
from spendmart.operators.ranking import exact_percentiles
from spendmart.plans.rides import distinct_rides, filter_requests_with_id


def find_fare_outliers(
    raw_rides: DataFrame, factor: int = 2, min_peers: int = 5
) -> DataFrame:
    """Find rides that cost more than `factor` times the median fare for their base and whole-kilometre distance."""
    rides = distinct_rides(
        raw_rides.filter("valor_corrida > 0"),
        "base_origem",
        "qru_corrida",
        F.col("data_inicio").alias("started_at"),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
    ).withColumn("whole_km", F.floor("distance"))
    group_key = ["base_origem", "whole_km"]
    medians = exact_percentiles(rides, group_key, "cost", {"median_cost": 50}).filter(
        F.col("observations") >= min_peers
    )
    medians = medians.select(
        *group_key, "median_cost", F.col("observations").alias("peer_count")
    )
    return (
        lookup(rides, medians, group_key, "inner")
        .filter(F.col("cost") > F.col("median_cost") * factor)
        .drop("whole_km")
    )


def find_destination_deviations(
    rides: DataFrame, requests: DataFrame, tolerance_km: float = 3
) -> DataFrame:
    """Find rides that ended more than `tolerance_km` from the nearest destination in their request."""
    requested_position = position(
        "requested_dropoff_latitude", "requested_dropoff_longitude"
    )
    destinations = filter_requests_with_id(requests).select(
        key_to_binary("id").alias("request"), requested_position.alias("position")
    )
    dropoffs = rides.select(
        F.col("id").alias("ride_id"),
        key_to_binary("request_id").alias("request"),
        "started_at",
        "distance",
        "cost",
        position("dropoff_latitude", "dropoff_longitude").alias("position"),
    )
    deviations = with_nearest_distance_km(
        dropoffs, destinations, "request", "deviation_km"
    ).filter(F.col("deviation_km") > tolerance_km)
    request_id = key_to_hex("request").alias("request_id")
    return deviations.select(
        "ride_id", request_id, "started_at", "distance", "cost", "deviation_km"
    )
