"""Reports on ride demand by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.calendar import (
    to_date,
    day_of_week,
    is_weekend,
    minutes_between,
    month_start,
)
from spendmart.functions.geo import cell_degrees, cell_index
from spendmart.functions.numbers import sum_or_zero, total, sum_amount_or_zero
from spendmart.functions.text import normalize_text
from spendmart.operators.grid import label_connected_cells
from spendmart.operators.joins import lookup, union_by_name
from spendmart.operators.ranking import top_n_per_key
from spendmart.plans.rides import ROUTE_COLUMN_MAPPING, distinct_rides
from spendmart.schemas import TOTAL
from spendmart.storage.scratch import checkpoint


def demand_by_weekday_and_hour(rides: DataFrame) -> DataFrame:
    """Aggregate ride count, active days, cost and mean duration by start year, weekday and hour."""
    duration = F.when(
        F.col("ended_at") >= F.col("started_at"),
        minutes_between("started_at", "ended_at"),
    )
    # Derive calendar attributes inline to avoid joining the date dimension, which is several times the size of `rides`.
    time_slots = rides.dropna(subset="started_at").groupBy(
        F.year("started_at").alias("year"),
        day_of_week("started_at").alias("day_of_week"),
        F.hour("started_at").alias("hour"),
        is_weekend("started_at").alias("is_weekend"),
    )
    return time_slots.agg(
        F.count("*").alias("rides"),
        F.count_distinct(to_date("started_at")).alias("active_days"),
        total("cost").alias("total_cost"),
        F.avg(duration).alias("average_minutes"),
    )


def daily_trend(daily_rides: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with rolling seven-day totals, month-to-date cost and week-over-week change."""
    dated = daily_rides.dropna(subset="date")
    daily_totals = checkpoint(
        dated.selectExpr("date", "rides_count AS rides", "total_rides_cost AS cost")
    )
    date_range = daily_totals.selectExpr(
        "min(date) AS first", "datediff(max(date), min(date)) AS length"
    )
    date_spine = date_range.selectExpr("first", "explode(sequence(0, length)) AS day")
    date_spine = date_spine.selectExpr("date_add(first, day) AS date", "day")
    # Replicate each row to its own date and the next seven to avoid an unpartitioned window.
    lagged = daily_totals.selectExpr("*", "explode(sequence(0, 7)) AS ago").withColumn(
        "date", F.date_add("date", "ago")
    )

    lag_days = F.col("ago")
    rides = F.col("rides")
    cost = F.col("cost")
    series = (
        union_by_name([date_spine, lagged])
        .groupBy("date")
        .agg(
            sum_or_zero(F.when(lag_days == 0, rides)).alias("rides"),
            sum_amount_or_zero(F.when(lag_days == 0, cost)).alias("cost"),
            sum_or_zero(F.when(lag_days < 7, rides)).alias("rides_7d"),
            sum_amount_or_zero(F.when(lag_days < 7, cost)).alias("cost_7d"),
            sum_or_zero(F.when(lag_days == 7, rides)).alias("week_ago"),
            F.max("day").alias("day"),
        )
        .dropna(subset="day")
    )
    return series.withColumns(
        {
            "cost_month_to_date": F.sum(cost)
            .over(Window.partitionBy(month_start("date")).orderBy("date"))
            .cast(TOTAL),
            "rides_week_change": F.when(F.col("day") >= 7, rides - F.col("week_ago")),
        }
    ).drop("week_ago", "day")


def top_routes(raw_rides: DataFrame, routes_per_base: int = 10) -> DataFrame:
    """Return each base's busiest routes between grid cells, with their total cost and distinct agency count."""
    route_columns = list(ROUTE_COLUMN_MAPPING.values())
    rides = distinct_rides(
        raw_rides, "base_origem", *ROUTE_COLUMN_MAPPING, "nome_orgao", "valor_corrida"
    )
    rides = rides.withColumnsRenamed(ROUTE_COLUMN_MAPPING).dropna(subset=route_columns)
    routes = rides.groupBy("base_origem", *route_columns).agg(
        F.count("*").alias("rides"),
        total("valor_corrida").alias("total_cost"),
        F.count_distinct(normalize_text("nome_orgao")).alias("agencies"),
    )
    ranked = top_n_per_key(
        routes,
        ["base_origem"],
        [F.desc("rides"), *route_columns],
        routes_per_base,
        "route_rank",
    )
    return ranked.select(
        "base_origem", "route_rank", *route_columns, "rides", "total_cost", "agencies"
    )


def pickup_hotspots(raw_rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Assign each grid cell with at least `min_rides` pickups to a hotspot, a connected component of such cells."""
    x = cell_index("origem_latitude").alias("x")
    y = cell_index("origem_longitude").alias("y")
    rides = distinct_rides(
        raw_rides.dropna(subset=["origem_latitude", "origem_longitude"]),
        x,
        y,
        "valor_corrida",
    )
    cells = rides.groupBy("x", "y").agg(
        F.count("*").alias("rides"), total("valor_corrida").alias("cost")
    )
    labelled = label_connected_cells(
        checkpoint(cells.filter(F.col("rides") >= min_rides))
    )
    hotspots = labelled.groupBy("island").agg(
        F.count("*").alias("hotspot_cells"),
        F.sum("rides").alias("hotspot_rides"),
        sum_amount_or_zero("cost").alias("hotspot_cost"),
    )
    return lookup(labelled, hotspots, ["island"]).select(
        cell_degrees("x").alias("latitude"),
        cell_degrees("y").alias("longitude"),
        "rides",
        cell_degrees("island.x").alias("hotspot_latitude"),
        cell_degrees("island.y").alias("hotspot_longitude"),
        "hotspot_cells",
        "hotspot_rides",
        "hotspot_cost",
    )
