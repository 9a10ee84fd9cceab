"""ORC-backed token ID store for training jobs that need parallel scans or per-document lookups.

A store is a directory with two ORC tables. `tokens` has one row per document and is range-partitioned by ascending
`doc_id`. `shards` has one row per file, with its `doc_id` range and the corpus offset of its first token.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendmart.llm.blocks import (
    OutputSchema,
    split_into_blocks,
    compute_partition_count,
    select_texts,
    estimate_text_bytes,
)
from spendmart.llm.ragged import to_lists
from spendmart.llm.vocabulary import TOKEN_BLOCK_BYTES, Vocabulary
from spendmart.operators.joins import broadcast_if_small

FILE_TEXT_BYTES = 256 << 20
TOKENS_SCHEMA = (
    "shard int, doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, start bigint"
)
ORC_OPTIONS = {
    # ORC format 0.12 encodes integers with RLE v2.
    "orc.write.format": "0.12",
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size more often than the default.
    "orc.rows.between.memory.checks": "1000",
}


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
    orc_options: dict[str, str] | None = None,
) -> None:
    """Tokenize each document, append `end_id`, and write the token IDs in `doc_id` order to a new store at `path`.

    Texts are sorted before encoding to avoid shuffling token IDs. A null or empty text encodes to just `end_id`.
    Rows with a duplicate `doc_id` are all written, ordered by text; rows with a null `doc_id` are dropped. Empty input
    produces an empty store. An existing store is never overwritten, and a partially written store cannot be read.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    output_schema = OutputSchema(TOKENS_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block in split_into_blocks(batches, "text", TOKEN_BLOCK_BYTES):
            ids, offsets = vocabulary.encode(block["text"], end_id)
            shard_ids = np.full(len(block), TaskContext.get().partitionId())
            starts = tokens_written + offsets[:-1]
            yield output_schema.batch(
                [
                    shard_ids,
                    block["doc_id"],
                    starts,
                    np.diff(offsets),
                    to_lists(ids, offsets),
                ]
            )
            tokens_written += len(ids)

    partitioned = texts.repartitionByRange(
        compute_partition_count(spark, estimate_text_bytes(texts), file_text_bytes),
        "doc_id",
    )
    encoded = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode_partition, output_schema.struct
    )
    encoded.write.options(**ORC_OPTIONS | (orc_options or {})).orc(f"{path}/tokens")

    shards = (
        _read_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", shard_offset).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each stored document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    Tasks read stripes in parallel. Filters on `doc_id` are pushed down to ORC, which uses statistics, row indexes and
    Bloom filters to skip row groups that cannot contain the requested documents.
    """
    offsets = broadcast_if_small(
        spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards").select("shard", "start")
    )
    joined = _read_tokens(spark, path).join(offsets, "shard")
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("start_in_shard")).alias("start"),
        "n_tokens",
        "ids",
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
