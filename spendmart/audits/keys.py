"""Audits for duplicate keys, key collisions and orphaned foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.functions.calendar import period
from spendmart.functions.numbers import sum_or_zero, total
from spendmart.operators.joins import lookup, union_by_name
from spendmart.plans.expenses import LEAF_COLUMN, LEVEL_COLUMNS, path_columns
from spendmart.plans.rides import distinct_rides
from spendmart.session import create_small_df


@dataclass(frozen=True)
class ForeignKeys:
    """Foreign key columns in the `child` table, each referencing `id` in the `parent` table."""

    child: str
    columns: tuple[str, ...]
    parent: str


MART_LINKS = (
    ForeignKeys("dim_rides", ("request_id",), "dim_requests"),
    ForeignKeys("dim_expenses", ("cost_center",), "dim_cost_centers"),
    ForeignKeys("dim_cost_centers_relationship", LEVEL_COLUMNS, "dim_cost_centers"),
)


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKeys] = MART_LINKS
) -> DataFrame:
    """Count total rows, nulls, orphaned rows and distinct orphaned values for each foreign key column."""

    def count_key_values(fk: ForeignKeys) -> DataFrame:
        child = tables[fk.child]
        value_counts = (
            child.unpivot([], list(fk.columns), "child_column", "id")
            .groupBy("child_column", "id")
            .count()
        )
        parent_keys = (
            tables[fk.parent].select("id", F.lit(True).alias("found")).distinct()
        )
        joined = value_counts.join(parent_keys.hint("merge"), "id", "left")
        # A placeholder row with a null count keeps each column in the report when the table is empty.
        placeholders = create_small_df(
            child.sparkSession, zip(fk.columns), "child_column string"
        )
        return union_by_name([joined, placeholders]).withColumn(
            "child_table", F.lit(fk.child)
        )

    is_orphan = F.col("id").isNotNull() & F.col("found").isNull()
    return (
        union_by_name(map(count_key_values, foreign_keys))
        .groupBy("child_table", "child_column")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(F.col("id").isNull(), F.col("count"))).alias(
                "null_rows"
            ),
            sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_key_conflicts(df: DataFrame, key: str = "id") -> DataFrame:
    """Return null or duplicate keys that fail the unique key check, with their row counts and conflicting columns."""

    def name_if_conflicting(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return F.when(is_partially_null | (F.min(name) != F.max(name)), name)

    differing_columns = F.concat_ws(
        ",", *(name_if_conflicting(name) for name in df.columns if name != key)
    )
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("versions"), differing_columns.alias("differing_columns")
    )
    return key_stats.filter((F.col("versions") > 1) | F.col(key).isNull())


def find_ride_id_collisions(raw_rides: DataFrame) -> DataFrame:
    """Find ride ID collisions that cause the ride dimension to merge rides from different bases."""
    longitude = F.col("destino_efetivo_longitude").alias("dropoff_longitude")
    rides = distinct_rides(
        raw_rides, "base_origem", "qru_corrida", longitude, "valor_corrida"
    )
    rides_by_id = rides.dropna(subset="qru_corrida").groupBy(
        "qru_corrida", "dropoff_longitude"
    )
    return rides_by_id.agg(
        F.count_distinct("base_origem").alias("base_count"),
        F.min("base_origem").alias("first_base"),
        F.max("base_origem").alias("last_base"),
        F.count("*").alias("row_count"),
        total("valor_corrida").alias("total_cost"),
    ).filter("base_count > 1")


def find_hierarchy_conflicts(raw_expenses: DataFrame) -> DataFrame:
    """Find hierarchy paths that share a leaf cost centre, which the monthly fact table counts once per path."""
    reference_period = period("an_referencia", "me_referencia")
    paths = raw_expenses.groupBy(path_columns()).agg(
        F.count("*").alias("line_count"),
        F.min(reference_period).alias("first_period"),
        F.max(reference_period).alias("last_period"),
    )
    shared_leaves = (
        paths.groupBy(LEAF_COLUMN)
        .agg(F.count(LEAF_COLUMN).alias("path_count"))
        .filter("path_count > 1")
    )
    conflicts = lookup(paths, shared_leaves, [LEAF_COLUMN], "inner")
    return conflicts.select(
        *LEVEL_COLUMNS, "path_count", "line_count", "first_period", "last_period"
    )
