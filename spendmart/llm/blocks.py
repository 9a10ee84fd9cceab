"""Helpers for sizing partitions and passing a corpus to Python tasks in size-bounded Arrow blocks."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendmart.session import lent_settings
from spendmart.storage.scratch import Workspace

BLOCK_BYTES = 4 << 20
# Fixed overhead added to each row's text size, so that blocks of empty texts are bounded too.
ROW_OVERHEAD_BYTES = 64
# Each batch is buffered several times during transfer to Python, and Spark's default is far larger than a block needs.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 12_000_000
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def clean_text(column: str = "text") -> Column:
    """Cast `column` to string, replace invalid UTF-8 and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, cleaned `text` and `extra_columns` from rows with a non-null ID.

    Also sets the session's Arrow batch size if unset. The setting is not restored, because evaluation is lazy.
    """
    if documents_df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        documents_df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    valid_df = documents_df.where(F.col("doc_id").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("bigint"), clean_text().alias("text"), *extra_columns
    )


def estimate_text_bytes(texts_df: DataFrame) -> int:
    """Return the total text size in bytes, including per-row overhead."""
    return (
        texts_df.select(
            F.sum(F.octet_length("text").cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def compute_partition_count(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return a partition count that limits each partition to roughly `max_size`, or less to improve parallelism."""
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(64 * total_size / max_size),
    )
    return max(1, parallelism, math.ceil(total_size / max_size))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace in the shared directory. While it is open, shuffle files are deleted as each step finishes."""
    with lent_settings(spark, SHUFFLE_CLEANUP_CONF), Workspace(spark) as workspace:
        yield workspace


class OutputSchema:
    """A Python task's output schema. Exposes the Spark schema as `struct` and builds matching Arrow output."""

    def __init__(self, schema: str | StructType):
        self.struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._arrow = to_arrow_schema(self.struct)

    def table(self, batches: Iterable[Iterable]) -> pa.Table:
        """Build an Arrow table from `batches`, each given as an iterable of columns."""
        return pa.Table.from_batches(map(self.batch, batches), self._arrow)

    def batch(self, columns: Iterable) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, self._arrow, strict=True)
        ]
        return pa.record_batch(arrays, schema=self._arrow)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into blocks of at most `size` bytes or items in `column`, not counting each block's last row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        row_sizes = (
            length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        _, starts, counts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // size,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
            pa.default_memory_pool().release_unused()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str | StructType,
    sized_by: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of `df`. It must return one array per `schema` field, with any number of rows."""
    output_schema = OutputSchema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output_schema.batch(func(block))
            for block in split_into_blocks(batches, sized_by, size)
        )

    return df.mapInArrow(process_batches, output_schema.struct)
