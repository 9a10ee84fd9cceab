"""Audit queries over the input tables in `data_dir`."""

from collections.abc import Callable
from dataclasses import astuple
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from spendmart.audits import (
    expense_lines,
    keys,
    profiles,
    reconciliation,
    snapshots,
    source_lines,
    suspect_rides,
)
from spendmart.jobs.expense_ingestion import ingest_expenses
from spendmart.jobs.marts import (
    Dimension,
    Mart,
    define_expenses_mart,
    define_rides_mart,
)
from spendmart.jobs.raw_tables import (
    RAW_EXPENSES,
    RAW_RIDES,
    import_history,
    preview_deliveries,
    reset_raw_table,
)
from spendmart.operators import gates
from spendmart.operators.joins import union_by_name
from spendmart.plans.expenses import dim_cost_centers_relationship, dim_expenses
from spendmart.plans.rides import dim_requests, dim_rides
from spendmart.schemas import EXPENSES
from spendmart.session import run_concurrently, create_small_df
from spendmart.sources.files import find_input, read_input
from spendmart.sources.paged_feed import read_page_headers, resolve_pagination
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Warehouse

RAW_TABLES = ("raw_rides", "raw_expenses")


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the non-empty check on both raw tables, a freshly reset table and a missing table."""
    warehouse = Warehouse.temporary(spark)
    reset_raw_table(RAW_RIDES, warehouse)
    tables = {name: find_input(spark, data_dir, name) for name in RAW_TABLES}
    tables |= {
        "reset_rides": warehouse.find(RAW_RIDES.table.name),
        "absent": warehouse.find("absent"),
    }
    results = [
        astuple(gates.check_not_empty(name, table)) for name, table in tables.items()
    ]
    return create_small_df(
        spark,
        results,
        "table_name string, table_exists boolean, row_count bigint, passed boolean",
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unique key check on all six dimensions, before and after upserting the deliveries."""

    def check_dimension(state: str, dimension: Dimension, raw: DataFrame) -> tuple:
        result = gates.check_unique_key(dimension.table.name, dimension.build(raw))
        return (
            state,
            result.table_name,
            result.row_count,
            result.distinct_keys,
            result.null_keys,
            result.passed,
        )

    def check_mart(
        state: str, mart: Mart, upsert: Callable[[SparkSession, str], DataFrame]
    ) -> list[tuple]:
        raw = (
            read_input(spark, data_dir, mart.source)
            if state == "stored"
            else workspace.stage(upsert(spark, data_dir))
        )
        return run_concurrently(
            spark,
            [
                partial(check_dimension, state, dimension, raw)
                for dimension in mart.dimensions
            ],
        )

    feeds = (
        (define_rides_mart(), _preview_upserted_rides),
        (define_expenses_mart(), _preview_upserted_expenses),
    )
    tasks = [
        partial(check_mart, state, *feed)
        for state in ("updated", "stored")
        for feed in feeds
    ]
    with Workspace(spark) as workspace:
        results = chain.from_iterable(run_concurrently(spark, tasks))
    counts_ddl = "row_count bigint, distinct_keys bigint, null_keys bigint"
    return create_small_df(
        spark, results, f"state string, table_name string, {counts_ddl}, passed boolean"
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension that reference a missing request or cost centre."""
    return keys.count_orphans(
        _build_dimensions(*(read_input(spark, data_dir, name) for name in RAW_TABLES))
    )


def request_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request IDs that fail the unique key check after the upsert, with their conflicting columns."""
    return keys.find_key_conflicts(
        dim_requests(_preview_upserted_rides(spark, data_dir))
    )


def ride_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride IDs shared by rides from different bases."""
    return keys.find_ride_id_collisions(read_input(spark, data_dir, "raw_rides"))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hierarchy paths of cost centres that the monthly fact table counts more than once."""
    return keys.find_hierarchy_conflicts(read_input(spark, data_dir, "raw_expenses"))


def reconcile_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and costs between the raw rides and the ride dimension."""
    raw = read_input(spark, data_dir, "raw_rides")
    return reconciliation.reconcile_rides(raw, dim_rides(raw))


def reconcile_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals between the raw expenses and the fact table."""
    raw = read_input(spark, data_dir, "raw_expenses")
    return reconciliation.reconcile_expenses(
        raw, dim_expenses(raw), dim_cost_centers_relationship(raw)
    )


def expense_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each delivery restated the monthly totals."""
    history = read_input(spark, data_dir, "raw_expenses")
    deliveries = read_input(spark, data_dir, "expense_updates")
    return reconciliation.compute_restatements(history, deliveries)


def expense_displaced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each organisation's lines overwritten by another organisation's delivery with the same load key."""
    history = read_input(spark, data_dir, "raw_expenses")
    deliveries = read_input(spark, data_dir, "expense_updates")
    return reconciliation.find_overwritten_lines(history, deliveries)


def expense_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the last complete fetch time per organisation and month, and whether a later fetch failed."""
    headers = read_page_headers(read_input(spark, data_dir, "expense_pages"))
    return profiles.compute_feed_freshness(resolve_pagination(headers).fetches)


def expense_source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source lines lost during ingestion and stored lines no longer in the feed, per organisation and month."""
    warehouse = Warehouse.temporary(spark)
    responses = read_input(spark, data_dir, "expense_pages")
    import_history(RAW_EXPENSES, read_input(spark, data_dir, "raw_expenses"), warehouse)
    ingest_expenses(responses, warehouse)
    return source_lines.find_source_mismatches(RAW_EXPENSES.read(warehouse), responses)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, cardinality, skew and maximum byte length for every column in both raw tables."""
    return union_by_name(
        profiles.profile_columns(name, read_input(spark, data_dir, name))
        for name in RAW_TABLES
    )


def expense_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added keys, missing keys and JSON type changes in the expense files."""
    return profiles.detect_schema_drift(
        read_input(spark, data_dir, "expense_files"), EXPENSES
    )


def ride_lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides with invalid timestamps or amounts per base and month."""
    return profiles.count_lifecycle_violations(read_input(spark, data_dir, "raw_rides"))


def ride_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides added, changed or removed between consecutive snapshots of each export."""
    return snapshots.diff_snapshots(read_input(spark, data_dir, "ride_archives"))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that cost more than twice the median fare for their base and distance."""
    return suspect_rides.find_fare_outliers(read_input(spark, data_dir, "raw_rides"))


def destination_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that ended more than three kilometres from the requested destination."""
    raw = read_input(spark, data_dir, "raw_rides")
    return suspect_rides.find_destination_deviations(dim_rides(raw), dim_requests(raw))


def expense_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary unit sample of expense lines."""
    return expense_lines.monetary_unit_sample(
        read_input(spark, data_dir, "raw_expenses")
    )


def expense_reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each negative expense line to the charge it reverses, if any."""
    return expense_lines.match_reversals(read_input(spark, data_dir, "raw_expenses"))


def _build_dimensions(
    raw_rides: DataFrame, raw_expenses: DataFrame
) -> dict[str, DataFrame]:
    marts = ((define_rides_mart(), raw_rides), (define_expenses_mart(), raw_expenses))
    return {
        dimension.table.name: dimension.build(raw)
        for mart, raw in marts
        for dimension in mart.dimensions
    }


def _preview_upserted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_input(spark, data_dir, "raw_rides")
    deliveries = read_input(spark, data_dir, "ride_updates")
    return preview_deliveries(RAW_RIDES, history, deliveries)


def _preview_upserted_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_input(spark, data_dir, "raw_expenses")
    deliveries = read_input(spark, data_dir, "expense_updates")
    return preview_deliveries(RAW_EXPENSES, history, deliveries)
