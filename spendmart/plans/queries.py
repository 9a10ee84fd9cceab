"""The warehouse tables, built from the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.plans import expenses, rides
from spendmart.sources.files import read_input


def dim_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct ride request."""
    return rides.dim_requests(read_input(spark, data_dir, "raw_rides"))


def dim_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ride with a positive distance."""
    return rides.dim_rides(read_input(spark, data_dir, "raw_rides"))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for every ride lifecycle timestamp."""
    return rides.dim_dates(read_input(spark, data_dir, "raw_rides"))


def fact_daily_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, rides, cost, duration, approval wait time and distance by start date."""
    return rides.daily_rides(read_input(spark, data_dir, "raw_rides"))


def fact_daily_rides_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fact, using distance as the denominator of the cost per kilometre."""
    return rides.daily_rides(
        read_input(spark, data_dir, "raw_rides"), cost_basis="distance"
    )


def ride_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides underlying the daily fact, each joined to its request."""
    raw_rides = read_input(spark, data_dir, "raw_rides")
    return rides.ride_details(rides.dim_rides(raw_rides), rides.dim_requests(raw_rides))


def dim_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name for each cost centre with booked expenses."""
    return expenses.dim_cost_centers(read_input(spark, data_dir, "raw_expenses"))


def dim_cost_centers_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct four-level hierarchy path."""
    return expenses.dim_cost_centers_relationship(
        read_input(spark, data_dir, "raw_expenses")
    )


def dim_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one positive expense per accounting status, expense nature and month."""
    return expenses.dim_expenses(read_input(spark, data_dir, "raw_expenses"))


def fact_monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum expenses by month and hierarchy path."""
    return expenses.build_monthly_expenses(read_input(spark, data_dir, "raw_expenses"))


def fact_monthly_expenses_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fact from every distinct charge instead of one per status, expense nature and month.

    As in `fact_monthly_expenses`, a reparented cost centre is counted under each of its paths, so the totals exceed the
    sum of the source lines. `monthly_expenses_all_lines` counts every line once.
    """
    return expenses.build_monthly_expenses(
        read_input(spark, data_dir, "raw_expenses"), grain="line"
    )
