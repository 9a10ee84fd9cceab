"""Fare prediction using per-base tariffs estimated from billed rides.

The model is a table of flag fall, per-kilometre and per-minute rates for each base, split by daytime and off hours.
All tariffs are fitted in one aggregation, so the number of passes over the rides is independent of the number of bases.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.models.evaluation import Evaluation
from spendmart.models.ride_features import build_ride_features, split_by_cutoff
from spendmart.operators.joins import lookup
from spendmart.operators.ranking import exact_percentiles
from spendmart.schemas import AMOUNT
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Table, Warehouse

# A unit price more than this factor above or below the base's median indicates an invalid distance or cost.
MAX_PLAUSIBLE_PRICE_FACTOR = 1.6
MIN_RIDES_PER_TARIFF = 30
# Avoids a singular fit when a tariff's rides all have the same features; its effect shrinks as the sample grows.
RIDGE_PENALTY = 0.01

# Nulls mark rollup rows: a null base covers all bases, and null off_hours covers all hours.
TARIFFS = Table(
    "fare_tariffs",
    "base_origem string, off_hours boolean, tariff struct<flag_fall: double, per_km: double, per_minute: double>",
)
PRICED_RIDES = Table(
    "priced_rides",
    f"base_origem string, qru_corrida bigint, started_at timestamp_ntz, distance {AMOUNT}, cost {AMOUNT}, "
    "predicted_cost double",
)


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit least-squares tariffs to `rides`, excluding price outliers, and return them as `TARIFFS` rows.

    The regression target is the unit price, so errors are relative to the fare and long rides do not dominate.
    """
    log_prices = rides.select(
        "base_origem", F.round(F.log("unit_price"), 2).alias("log_price")
    )
    medians = exact_percentiles(log_prices, ["base_origem"], "log_price", {"usual": 50})
    samples = (
        lookup(rides, medians, ["base_origem"], "inner")
        .filter(
            (F.col("unit_price") / F.exp("usual")).between(
                1 / MAX_PLAUSIBLE_PRICE_FACTOR, MAX_PLAUSIBLE_PRICE_FACTOR
            )
        )
        .selectExpr(
            "off_hours",
            "base_origem",
            "unit_price AS y",
            "1 / units AS u",
            "minutes / units AS v",
        )
    )

    ridge = RIDGE_PENALTY / F.count("*")
    var_u = F.var_pop("u") + ridge
    var_v = F.var_pop("v") + ridge
    cov_uv = F.covar_pop("u", "v")
    cov_uy = F.covar_pop("u", "y")
    cov_vy = F.covar_pop("v", "y")
    determinant = var_u * var_v - cov_uv * cov_uv
    u_slope = (cov_uy * var_v - cov_vy * cov_uv) / determinant
    v_slope = (cov_vy * var_u - cov_uy * cov_uv) / determinant
    intercept = F.avg("y") - u_slope * F.avg("u") - v_slope * F.avg("v")
    rates = {
        "flag_fall": intercept + u_slope,
        "per_km": intercept,
        "per_minute": v_slope,
    }
    # Round to six decimal places to mask differences caused by floating-point summation order.
    tariff = F.struct(*(F.round(rate, 6).alias(name) for name, rate in rates.items()))
    fitted = samples.rollup("off_hours", "base_origem").agg(
        tariff.alias("tariff"), F.count("*").alias("rides")
    )
    return fitted.filter(
        (F.col("rides") >= MIN_RIDES_PER_TARIFF) | F.col("off_hours").isNull()
    ).drop("rides")


def predict_fares(rides: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add `predicted_cost` using the base's tariff, falling back to the global tariff. Null only if neither exists."""
    global_tariffs = dict(
        tariffs.filter("base_origem IS NULL").select("off_hours", "tariff").collect()
    )
    day_tariff, off_hours_tariff = (
        global_tariffs.get(off_hours, global_tariffs.get(None))
        for off_hours in (False, True)
    )

    def get_rate(name: str) -> Column:
        fallback = (
            F.when(F.col("off_hours"), off_hours_tariff[name]).otherwise(
                day_tariff[name]
            )
            if global_tariffs
            else F.lit(None)
        )
        return F.coalesce(F.col("tariff")[name], fallback)

    fare = (
        get_rate("flag_fall")
        + get_rate("per_km") * F.col("distance")
        + get_rate("per_minute") * F.col("minutes")
    )
    with_tariff = lookup(
        rides, tariffs.dropna(subset="base_origem"), ["base_origem", "off_hours"]
    )
    return with_tariff.withColumn(
        "predicted_cost", F.when(fare < 0, 0.0).otherwise(fare)
    ).drop("tariff")


def train_and_evaluate_fare_model(
    raw_rides: DataFrame, warehouse: Warehouse, cutoff: datetime.date
) -> Evaluation:
    """Fit and save tariffs on rides before `cutoff`, then evaluate the saved tariffs on the remaining rides.

    The baseline is a flat rate: the training set's median cost per kilometre.
    """
    with Workspace(
        warehouse.spark
    ) as workspace, warehouse.transaction() as transaction:
        train_df, test_df = split_by_cutoff(
            workspace.stage(build_ride_features(raw_rides.filter("valor_corrida > 0"))),
            cutoff,
        )
        transaction.replace(TARIFFS, fit_tariffs(train_df))
        transaction.replace(
            PRICED_RIDES, predict_fares(test_df, transaction.read(TARIFFS))
        )

        cost = F.col("cost").cast("double")
        distance = F.col("distance")
        flat_rate = train_df.agg(F.percentile_approx(cost / distance, 0.5)).first()[0]
        fares = (F.col("predicted_cost"), distance * F.lit(flat_rate).cast("double"))
        errors = transaction.read(PRICED_RIDES).agg(
            *(F.percentile_approx(F.abs(fare - cost), 0.5) for fare in fares)
        )
        return Evaluation("median absolute error", *errors.first()).record(
            transaction, PRICED_RIDES
        )
