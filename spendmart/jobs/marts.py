"""Rebuild a mart: validate the input, stage the dimensions, check their keys, build the fact and publish atomically."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.functions.calendar import WEEKEND
from spendmart.operators.gates import (
    Check,
    UniqueKeyCheck,
    check_not_empty,
    check_unique_key,
    enforce_checks,
)
from spendmart.plans import expenses, rides
from spendmart.session import lent_settings, run_concurrently
from spendmart.storage.warehouse import SORT_SPLIT_SETTINGS, Table, Warehouse

log = logging.getLogger(__name__)

# A hash prefix of this many hex digits is unlikely to collide across a billion ids.
ID_PREFIX_DIGITS = 16


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its build functions and uniqueness constraints.

    Set `check_first` for a dimension prone to key violations. It must pass its checks before the others are written.
    `build_sifted` returns the same rows as `build`, trading extra scans of the raw table for smaller shuffles.
    """

    table: Table
    build: Callable[[DataFrame], DataFrame]
    unique_columns: tuple[str, ...] = ("id",)
    check_first: bool = False
    build_sifted: Callable[[DataFrame], DataFrame] | None = None

    def from_stored(self, raw: DataFrame) -> DataFrame:
        return (self.build_sifted or self.build)(raw)


@dataclass(frozen=True)
class Mart:
    """Dimensions built from the raw table `source`, and a fact table built from the dimensions in `fact_inputs`."""

    source: str
    dimensions: tuple[Dimension, ...]
    fact: Table
    fact_inputs: tuple[Table, ...]
    build_fact: Callable[..., DataFrame]

    @property
    def tables(self) -> list[Table]:
        return [*(dimension.table for dimension in self.dimensions), self.fact]

    @property
    def draft_mark(self) -> str:
        return f"{self.fact.name}.draft"


def define_rides_mart(
    weekend_days: Sequence[int] = WEEKEND, cost_basis: rides.CostBasis = "rides"
) -> Mart:
    return Mart(
        source="raw_rides",
        dimensions=(
            Dimension(
                rides.DIM_REQUESTS,
                rides.dim_requests,
                check_first=True,
                build_sifted=partial(rides.dim_requests, sifted=True),
            ),
            Dimension(
                rides.DIM_RIDES,
                rides.dim_rides,
                build_sifted=partial(rides.dim_rides, sifted=True),
            ),
            Dimension(
                rides.DIM_DATES, partial(rides.dim_dates, weekend_days=weekend_days)
            ),
        ),
        fact=rides.FACT_DAILY_RIDES,
        fact_inputs=(rides.DIM_RIDES, rides.DIM_REQUESTS),
        build_fact=partial(_build_ride_fact, cost_basis=cost_basis),
    )


def define_expenses_mart(
    grain: expenses.Grain = "key", strict_hierarchy: bool = False
) -> Mart:
    """Define the expense mart. `strict_hierarchy` requires one path per leaf cost centre to prevent double counting."""
    path_keys = ("id", expenses.LEAF_COLUMN) if strict_hierarchy else ("id",)
    return Mart(
        source="raw_expenses",
        dimensions=(
            Dimension(expenses.DIM_COST_CENTERS, expenses.dim_cost_centers),
            Dimension(
                expenses.DIM_COST_CENTERS_RELATIONSHIP,
                expenses.dim_cost_centers_relationship,
                path_keys,
            ),
            Dimension(
                expenses.DIM_EXPENSES, partial(expenses.dim_expenses, grain=grain)
            ),
        ),
        fact=expenses.FACT_MONTHLY_EXPENSES,
        fact_inputs=(expenses.DIM_EXPENSES, expenses.DIM_COST_CENTERS_RELATIONSHIP),
        build_fact=expenses.fact_monthly_expenses,
    )


def rebuild_mart(
    mart: Mart, raw: DataFrame | None, warehouse: Warehouse, run_id: str | None = None
) -> list[Check]:
    """Rebuild all mart tables from `raw` (None if the raw table does not exist) and return the check results.

    Raises `DataQualityError` if a quality gate fails, leaving the last published version of every table in place.
    Restarting an interrupted run with the same `run_id` reuses its staged dimensions.
    """
    input_check = check_not_empty(mart.source, raw)
    if not input_check.passed:
        enforce_checks(input_check)
    checkpoint, key_checks = warehouse.snapshot().marks.get(mart.draft_mark, {}), []
    if run_id is not None and checkpoint.get("run_id") == run_id:
        log.info("resuming run %s from its stored dimensions", run_id)
    else:
        key_checks = stage_dimensions(mart, raw, warehouse, run_id)
    if all(check.passed for check in key_checks):
        key_checks = publish_staged_mart(mart, warehouse, key_checks)
    enforce_checks(input_check, *key_checks)
    return [input_check, *key_checks]


def stage_dimensions(
    mart: Mart, raw: DataFrame, warehouse: Warehouse, run_id: str | None = None
) -> list[UniqueKeyCheck]:
    """Write the dimensions to unpublished folders and checkpoint their locations (phase one of a rebuild).

    Returns the results of the checks run during staging. If a `check_first` dimension fails, nothing can be published:
    the remaining dimensions are built and checked without being written, and the checkpoint is cleared.
    """
    priority_dims = [
        dimension for dimension in mart.dimensions if dimension.check_first
    ]
    other_dims = [
        dimension for dimension in mart.dimensions if not dimension.check_first
    ]
    spark, folders = warehouse.spark, {}
    with lent_settings(
        spark, SORT_SPLIT_SETTINGS
    ), warehouse.transaction() as transaction:

        def write_dimension(dimension: Dimension) -> DataFrame:
            folders[dimension.table.name] = transaction.write(
                dimension.table, dimension.from_stored(raw)
            )
            return transaction.read_folders(
                dimension.table, folders[dimension.table.name]
            )

        checks = _check_unique_keys(
            spark,
            [(dimension, write_dimension(dimension)) for dimension in priority_dims],
        )
        if not all(check.passed for check in checks):
            transaction.marks.pop(mart.draft_mark, None)
            return checks + _check_unique_keys(
                spark,
                [(dimension, dimension.from_stored(raw)) for dimension in other_dims],
            )
        run_concurrently(
            spark, [partial(write_dimension, dimension) for dimension in other_dims]
        )
        staged_folders = [
            folders[dimension.table.name] for dimension in mart.dimensions
        ]
        transaction.marks[mart.draft_mark] = {
            "run_id": run_id,
            "folders": staged_folders,
        }
    return checks


def publish_staged_mart(
    mart: Mart, warehouse: Warehouse, prior_checks: Sequence[UniqueKeyCheck] = ()
) -> list[UniqueKeyCheck]:
    """Validate the staged dimensions and publish them with the fact table (phase two of a rebuild).

    If any check fails, the staged dimensions are discarded. Dimensions covered by `prior_checks` are not rechecked.
    """
    with warehouse.transaction() as transaction:
        staged_dims = list(
            zip(
                mart.dimensions,
                transaction.marks.pop(mart.draft_mark)["folders"],
                strict=True,
            )
        )
        unchecked_dims = [
            (dimension, transaction.read_folders(dimension.table, folders))
            for dimension, folders in staged_dims
            if all(check.table_name != dimension.table.name for check in prior_checks)
        ]
        checks = [*prior_checks, *_check_unique_keys(warehouse.spark, unchecked_dims)]
        if all(check.passed for check in checks):
            for dimension, folders in staged_dims:
                transaction.publish(dimension.table, folders)
            transaction.replace(
                mart.fact, mart.build_fact(*map(transaction.read, mart.fact_inputs))
            )
    return checks


def _build_ride_fact(
    dim_rides: DataFrame, dim_requests: DataFrame, cost_basis: rides.CostBasis
) -> DataFrame:
    """Build the daily ride fact. Both dimensions must come from the same raw table, so every ride has a request.

    Ids account for most of the shuffled data. If the request id prefixes are unique, they match the same rows as the
    full ids and are used as the join key to reduce shuffle size.
    """
    short_id_requests = dim_requests.withColumn(
        "id", F.substring("id", 1, ID_PREFIX_DIGITS)
    )
    if check_unique_key(rides.DIM_REQUESTS.name, short_id_requests).passed:
        dim_rides = dim_rides.withColumn(
            "request_id", F.substring("request_id", 1, ID_PREFIX_DIGITS)
        )
        dim_requests = short_id_requests
    return rides.fact_daily_rides(dim_rides, dim_requests, cost_basis)


def _check_unique_keys(
    spark: SparkSession, built: Sequence[tuple[Dimension, DataFrame]]
) -> list[UniqueKeyCheck]:
    check_tasks = [
        partial(check_unique_key, dimension.table.name, df, column)
        for dimension, df in built
        for column in dimension.unique_columns
    ]
    return run_concurrently(spark, check_tasks)
