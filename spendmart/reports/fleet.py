"""Reports on required fleet capacity and ride pooling opportunities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import (
    MICROS_PER_MINUTE,
    to_date,
    epoch_micros,
    minute_index,
    month_start,
)
from spendmart.functions.geo import cell_index
from spendmart.functions.numbers import floor_divide
from spendmart.functions.text import normalize_text
from spendmart.operators.grid import count_neighbours
from spendmart.operators.joins import lookup, null_safe_semi_join
from spendmart.operators.sequences import running_total
from spendmart.plans.rides import ROUTE_COLUMN_MAPPING, driven
from spendmart.schemas import RIDES
from spendmart.session import run_concurrently
from spendmart.storage.scratch import checkpoint


def peak_concurrency(raw_rides: DataFrame) -> DataFrame:
    """Compute peak concurrent rides per base and date, measured at ride starts, and when the peak was first reached.

    Uses a sweep line (+1 per start, -1 per end), with the running total computed in parallel over hourly buckets.
    """
    valid_rides = driven(raw_rides).filter("data_inicio < data_final")
    rides = valid_rides.select(*RIDES.load_key, "data_inicio", "data_final").distinct()
    events = rides.selectExpr(
        "base_origem", "stack(2, data_inicio, 1, data_final, -1) AS (instant, step)"
    )
    deltas = events.groupBy("base_origem", "instant")
    deltas = deltas.agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("started")
    )
    hour = floor_divide(minute_index("instant"), 60)
    starts = running_total(
        deltas, ["base_origem"], ["instant"], "change", "under_way", hour
    ).filter("started > 0")
    return starts.groupBy("base_origem", to_date("instant").alias("date")).agg(
        F.sum("started").alias("rides_started"),
        F.max("under_way").alias("peak_rides"),
        F.min_by("instant", F.struct(-F.col("under_way"), "instant")).alias("peak_at"),
    )


def poolable_trips(raw_rides: DataFrame, within_minutes: int = 15) -> DataFrame:
    """Count poolable trips and their pooling partners per agency and month.

    Partners are trips from the same agency but different rides that start within `within_minutes` of each other, with
    pickups and drop-offs in the same or adjacent grid cells. Pairs are counted without being materialized.
    """
    key_columns = list(RIDES.load_key)
    cell_columns = list(ROUTE_COLUMN_MAPPING.values())
    trips = driven(raw_rides).select(
        F.nullif(normalize_text("nome_orgao"), F.lit("")).alias("agency"),
        *key_columns,
        *(
            cell_index(source).alias(target)
            for source, target in ROUTE_COLUMN_MAPPING.items()
        ),
        epoch_micros("data_inicio").alias("start"),
        month_start("data_inicio").alias("month"),
    )
    trips = checkpoint(trips.dropna().distinct())
    # A corrected ride appears as multiple trips, which must not count as each other's partners.
    corrected_trips = null_safe_semi_join(
        trips, trips.groupBy(*key_columns).count().filter("count > 1"), key_columns
    )

    tolerance_micros = within_minutes * MICROS_PER_MINUTE
    neighbour_counts, same_ride_counts = run_concurrently(
        trips.sparkSession,
        [
            lambda: count_neighbours(
                trips, ["agency"], cell_columns, "start", tolerance_micros
            ),
            lambda: count_neighbours(
                corrected_trips,
                ["agency", *key_columns],
                cell_columns,
                "start",
                tolerance_micros,
            ),
        ],
    )
    join_keys = ["start", "agency", *cell_columns]
    joined = lookup(trips, neighbour_counts.hint("merge"), join_keys)
    joined = lookup(
        joined,
        same_ride_counts.withColumnRenamed("neighbours", "own"),
        [*join_keys, *key_columns],
    )
    partner_count = F.col("neighbours") - F.coalesce("own", F.lit(1))
    return joined.groupBy("agency", "month").agg(
        F.count("*").alias("trips"),
        F.count_if(partner_count > 0).alias("poolable_trips"),
        F.sum(partner_count).alias("partner_links"),
        F.max(partner_count).alias("max_partners"),
    )
