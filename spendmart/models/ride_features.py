"""Feature engineering for the ride models."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import (
    MICROS_PER_MINUTE,
    to_date,
    epoch_micros,
    is_weekend,
)
from spendmart.functions.text import is_blank
from spendmart.plans.rides import distinct_rides

# Taxis charge their higher tariff at weekends and outside these hours.
FIRST_DAY_HOUR, LAST_DAY_HOUR = 6, 19

# Paces are in minutes per kilometre. Missing or out-of-range durations are imputed using USUAL_PACE.
USUAL_PACE, SLOWEST_PACE = 2.0, 10.0


def build_ride_features(raw_rides: DataFrame) -> DataFrame:
    """Build one feature row per deduplicated ride with a non-null start time.

    `units` is the distance plus one kilometre for the flag fall, so that `unit_price` is comparable between short and
    long rides.
    """
    booked_at = F.coalesce("data_abertura", "data_inicio")
    distance_km = F.col("km_total").cast("double")
    units = distance_km + 1
    minutes = (
        epoch_micros("data_final") - epoch_micros("data_inicio")
    ) / MICROS_PER_MINUTE
    requested_col = "destino_solicitado_endereco"
    actual_col = "destino_efetivo_endereco"
    return distinct_rides(
        raw_rides.dropna(subset="data_inicio"),
        "base_origem",
        "qru_corrida",
        F.col("data_inicio").alias("started_at"),
        F.col("km_total").alias("distance"),
        F.col("valor_corrida").alias("cost"),
        units.alias("units"),
        (F.col("valor_corrida") / units).alias("unit_price"),
        F.when(minutes.between(0, units * SLOWEST_PACE), minutes)
        .otherwise(distance_km * USUAL_PACE)
        .alias("minutes"),
        (
            is_weekend(booked_at)
            | ~F.hour(booked_at).between(FIRST_DAY_HOUR, LAST_DAY_HOUR)
        ).alias("off_hours"),
        F.coalesce(F.col(requested_col) != F.col(actual_col), F.lit(False)).alias(
            "address_differs"
        ),
        F.coalesce(is_blank(requested_col) | is_blank(actual_col), F.lit(True)).alias(
            "address_unknown"
        ),
        F.coalesce(~is_blank("conteste_info"), F.lit(False)).alias("contested"),
    )


def split_by_cutoff(
    rides: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split rides into a training set (started before `cutoff`) and a test set (started on or after it)."""
    is_before_cutoff = to_date("started_at") < cutoff
    return rides.filter(is_before_cutoff), rides.filter(~is_before_cutoff)
