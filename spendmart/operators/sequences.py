"""Running totals and row repetition for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.functions import ColumnOrName
from spendmart.operators.joins import union_by_name
from spendmart.storage.scratch import checkpoint


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    block_id: Column | None = None,
) -> DataFrame:
    """Add `output_col`: the cumulative sum of `value_col` per key, up to and including the current row.

    A plain window would sort all rows of a key in one task. Instead, the ordered rows are split into blocks that are
    summed in parallel, each offset by the total of the preceding blocks, so only one subtotal per block goes through the
    per-key window. `block_id` must be non-decreasing along `order_by`. If it is omitted, range partitioning produces
    blocks of roughly equal size at the cost of an extra shuffle.
    """
    if block_id is None:
        df = df.repartitionByRange(*keys, *order_by)
        block_id = F.spark_partition_id()
    # Checkpoint because the rows are read twice, and both reads must see the same block assignment.
    with_blocks = checkpoint(df.withColumn("_block", block_id))

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = with_blocks.groupBy(*keys, "_block").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = subtotals.withColumn(
        value_col, F.sum(value_col).over(preceding_blocks)
    ).dropna(subset=value_col)
    with_offsets = union_by_name(
        [offsets.withColumnRenamed(value_col, "_balance"), with_blocks]
    )

    block_window = Window.partitionBy("_block", *keys).orderBy(
        F.col("_balance").isNull(), *order_by
    )
    cumulative_sum = F.sum(F.coalesce("_balance", value_col)).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_offsets.withColumn(output_col, cumulative_sum)
        .filter("_balance IS NULL")
        .select(*df.columns, output_col)
    )


def repeat_rows(
    df: DataFrame, repeat_count: Column, index_col: str, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row `repeat_count` times, numbered from 1 in `index_col`. Large expansions are split across tasks."""
    with_counts = df.withColumn("_times", repeat_count.cast("bigint")).filter(
        "_times > 0"
    )
    chunks = with_counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_times", F.lit(chunk_size)))
    )
    chunk_end = F.least(F.col("_first") + (chunk_size - 1), "_times")
    # Set the partition count explicitly, or Spark would size it by the few chunk rows rather than the exploded output.
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.withColumn(
        index_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_times", "_first")
