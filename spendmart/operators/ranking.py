"""Per-group ranking: top N, deduplication and percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Keep the first row per key. Sorts ascending by all non-key columns by default, so input order does not matter."""
    order_by = order_by or [
        F.asc_nulls_last(name) for name in df.columns if name not in keys
    ]
    if not order_by:
        return df.distinct()
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute, per key, the number of `observations` and a nearest-rank percentile for each entry of `percentiles`.

    Rows are first aggregated into a histogram, so the cost per key depends on its distinct values, not its row count.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy(value_col)),
            "_size": F.sum("count").over(window),
        }
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("_size").alias("observations"),
        *(
            F.min(
                F.when(
                    F.col("_reached") * 100 >= F.col("_size") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
