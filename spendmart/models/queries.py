"""Entry points that train and apply the models on the input tables in `data_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from spendmart.functions.calendar import Month
from spendmart.models.fares import PRICED_RIDES, train_and_evaluate_fare_model
from spendmart.models.forecast import FORECASTS, publish_forecast
from spendmart.models.objections import SCORED_RIDES, train_and_evaluate_objection_model
from spendmart.models.peer_groups import peer_groups
from spendmart.sources.files import read_input
from spendmart.storage.warehouse import Warehouse

TRAINING_CUTOFF = datetime.date(2022, 7, 1)


def predict_ride_fare(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict fares for rides on or after `cutoff`, training on earlier rides."""
    warehouse = Warehouse.temporary(spark)
    train_and_evaluate_fare_model(
        read_input(spark, data_dir, "raw_rides"), warehouse, cutoff
    )
    return warehouse.read(PRICED_RIDES)


def predict_contested_rides(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each ride on or after `cutoff` is contested, training on earlier rides."""
    warehouse = Warehouse.temporary(spark)
    train_and_evaluate_objection_model(
        read_input(spark, data_dir, "raw_rides"), warehouse, cutoff
    )
    return warehouse.read(SCORED_RIDES)


def cluster_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cost centres into five peer groups and report each one's distance to its centroid."""
    return peer_groups(read_input(spark, data_dir, "raw_expenses"))


def forecast_monthly_expenses(
    spark: SparkSession, data_dir: str, history_through: Month = (2022, 9)
) -> DataFrame:
    """Return each organisation's forecast and actual spend for the three months after `history_through`."""
    warehouse = Warehouse.temporary(spark)
    publish_forecast(
        read_input(spark, data_dir, "raw_expenses"), warehouse, history_through
    )
    return warehouse.read(FORECASTS).drop("baseline")
