"""Shared `mapInArrow` helper for running reader logic on Python workers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def expand_column(
    df: DataFrame,
    column: str,
    expand: Callable[[Any], Iterable[tuple]],
    schema_ddl: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Expand each value of `column` into zero or more rows of `schema_ddl`, like `inline` for a Python generator.

    The other columns are repeated on each output row without leaving Arrow. Output batches have at most `batch_rows`
    rows, regardless of how many rows a single value produces.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    added_fields = list(to_arrow_schema(added_schema))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([column])
            names = [*passthrough.schema.names, *(field.name for field in added_fields)]
            expanded = (
                (index, *row)
                for index, value in enumerate(batch[column])
                for row in expand(value.as_py())
            )
            while chunk := list(islice(expanded, batch_rows)):
                source_indices, *values = zip(*chunk)
                arrays = [
                    pa.array(cells, field.type)
                    for cells, field in zip(values, added_fields, strict=True)
                ]
                repeated = [array.take(source_indices) for array in passthrough.columns]
                yield pa.record_batch(repeated + arrays, names=names)

    passthrough_fields = [field for field in df.schema if field.name != column]
    return df.mapInArrow(
        expand_batches, StructType(passthrough_fields + added_schema.fields)
    )
