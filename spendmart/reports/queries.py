"""Entry points that run each report on the input tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from spendmart.operators.joins import union_by_name
from spendmart.plans.expenses import dim_cost_centers, build_monthly_expenses
from spendmart.plans.rides import daily_rides, dim_requests, dim_rides
from spendmart.reports import agencies, demand, fleet, organisation, sketches, spending
from spendmart.sources.files import read_input
from spendmart.storage.warehouse import Warehouse


def agency_monthly_ride_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agencies by monthly taxi spending."""
    raw = read_input(spark, data_dir, "raw_rides")
    return agencies.monthly_spend(dim_rides(raw), dim_requests(raw))


def request_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel from request to approval to ride, per agency and reason."""
    raw = read_input(spark, data_dir, "raw_rides")
    return agencies.request_fulfilment(dim_rides(raw), dim_requests(raw))


def approval_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the approval wait per agency and month."""
    return agencies.approval_waits(read_input(spark, data_dir, "raw_rides"))


def attestation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agency's finished rides that still await attestation at month end."""
    return agencies.attestation_backlog(read_input(spark, data_dir, "raw_rides"))


def ride_demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride demand and cost by weekday and hour."""
    return demand.demand_by_weekday_and_hour(
        dim_rides(read_input(spark, data_dir, "raw_rides"))
    )


def daily_ride_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily ride series with rolling and month-to-date totals."""
    return demand.daily_trend(daily_rides(read_input(spark, data_dir, "raw_rides")))


def top_ride_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base's ten busiest routes."""
    return demand.top_routes(read_input(spark, data_dir, "raw_rides"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-demand pickup cells into hotspots."""
    return demand.pickup_hotspots(read_input(spark, data_dir, "raw_rides"))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rides per base and date."""
    return fleet.peak_concurrency(read_input(spark, data_dir, "raw_rides"))


def poolable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that could have been pooled, per agency and month."""
    return fleet.poolable_trips(read_input(spark, data_dir, "raw_rides"))


def monthly_expenses_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spending per hierarchy path, counting every expense line exactly once."""
    return spending.monthly_spend_by_path(read_input(spark, data_dir, "raw_expenses"))


def cost_center_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cost centre's net spending month over month and year over year."""
    return spending.cost_center_trend(read_input(spark, data_dir, "raw_expenses"))


def top_expense_natures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five expense categories (natures) by cost per organisation and year."""
    return spending.top_natures(read_input(spark, data_dir, "raw_expenses"))


def expense_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a cost centre's spending far exceeds its trailing median."""
    return spending.detect_spikes(read_input(spark, data_dir, "raw_expenses"))


def expense_posting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's costs by posting lag."""
    return spending.posting_lag(read_input(spark, data_dir, "raw_expenses"))


def expense_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly fact table at every hierarchy level, with unit names."""
    raw = read_input(spark, data_dir, "raw_expenses")
    return organisation.hierarchy_rollup(
        build_monthly_expenses(raw), dim_cost_centers(raw)
    )


def cost_center_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each unit's name and parent changes."""
    return organisation.unit_history(read_input(spark, data_dir, "raw_expenses"))


def cost_center_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table linking each unit to all of its current and past ancestors."""
    return organisation.unit_closure(read_input(spark, data_dir, "raw_expenses"))


def approx_expense_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line amounts per expense element and year."""
    return sketches.estimate_amount_quantiles(
        read_input(spark, data_dir, "raw_expenses")
    )


def approx_frequent_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent destinations, with estimated ride counts."""
    return sketches.estimate_frequent_destinations(
        read_input(spark, data_dir, "raw_rides")
    )


def monthly_spending_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly taxi cost with monthly public expenses."""
    rides = read_input(spark, data_dir, "raw_rides")
    expenses = read_input(spark, data_dir, "raw_expenses")
    return spending.monthly_overview(
        daily_rides(rides), build_monthly_expenses(expenses)
    )


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct requests and destinations per base, both monthly and overall, from stored sketches."""
    warehouse = Warehouse.temporary(spark)
    raw = read_input(spark, data_dir, "raw_rides")
    with warehouse.transaction() as transaction:
        transaction.replace(sketches.DEMAND_SKETCHES, sketches.demand_sketches(raw))
    stored = warehouse.read(sketches.DEMAND_SKETCHES)
    return union_by_name(
        sketches.estimate_distinct_demand(stored, *keys)
        for keys in (["base_origem", "month"], ["base_origem"])
    )
