"""SCD Type 2 ride history: preserves the versions that upserts overwrite, with their validity ranges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions.keys import row_fingerprint
from spendmart.operators.joins import lookup, null_safe_semi_join, union_by_name
from spendmart.schemas import RIDES
from spendmart.storage.warehouse import Table, Warehouse

LOAD_KEY = list(RIDES.load_key)
RIDE_VERSIONS = Table(
    "ride_versions", f"{RIDES.ddl}, version int, valid_from date, valid_to date"
)


def ride_versions(history_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the distinct rows of every version of each ride with a non-null load key.

    A ride's states are its rows in `history_df`, followed by its rows in each delivery. A state that differs from the
    previous one starts a new version; an unchanged redelivery does not. `valid_from` is null for the state from
    `history_df`, and `valid_to` is null for the current version.
    """
    # Wrap the date in a struct so the historical state's null date compares like a regular value and sorts first.
    records_df = (
        union_by_name([history_df, deliveries_df])
        .dropna(subset=LOAD_KEY)
        .withColumn("state", F.struct("delivered_on"))
    )
    fingerprint = row_fingerprint(RIDES.columns).alias("row")
    versions_df = _assign_versions(
        null_safe_semi_join(
            records_df.select(*LOAD_KEY, "state", fingerprint), deliveries_df, LOAD_KEY
        )
    )
    joined_df = lookup(
        records_df.distinct(), versions_df, [*LOAD_KEY, "state"]
    ).withColumnRenamed("delivered_on", "valid_from")
    # The historical state is always version 1, so rides that were never redelivered can skip change detection.
    version = F.when(F.col("valid_from").isNull(), 1).otherwise(F.col("version"))
    return (
        joined_df.withColumn("version", version)
        .dropna(subset="version")
        .selectExpr(*RIDE_VERSIONS.schema.names)
    )


def record_ride_versions(
    history_df: DataFrame, deliveries_df: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the version history table with the result of `ride_versions`."""
    with warehouse.transaction() as transaction:
        transaction.replace(RIDE_VERSIONS, ride_versions(history_df, deliveries_df))


def _assign_versions(fingerprints_df: DataFrame) -> DataFrame:
    """Assign `version` and `valid_to` to each state that differs from the previous one.

    States are compared without collecting their rows: two are equal if their row counts match and every row of the
    later state was last seen in the earlier one.
    """
    fingerprint_window = Window.partitionBy("row", *LOAD_KEY).orderBy("state")
    last_seen_df = fingerprints_df.distinct().withColumn(
        "last_seen", F.lag("state").over(fingerprint_window)
    )
    states_df = last_seen_df.groupBy(*LOAD_KEY, "state").agg(
        F.count("*").alias("size"),
        F.count("last_seen").alias("seen_before"),
        F.min("last_seen").alias("last_seen"),
    )
    ride_window = Window.partitionBy(*LOAD_KEY).orderBy("state")
    is_unchanged = (
        (F.col("seen_before") == F.col("size"))
        & (F.col("size") == F.lag("size").over(ride_window))
        & (F.col("last_seen") == F.lag("state").over(ride_window))
    )
    changes_df = states_df.withColumn("resent", is_unchanged).filter("NOT resent")
    valid_to = F.lead("state.delivered_on").over(ride_window)
    return changes_df.select(
        *LOAD_KEY,
        "state",
        F.row_number().over(ride_window).alias("version"),
        valid_to.alias("valid_to"),
    )
