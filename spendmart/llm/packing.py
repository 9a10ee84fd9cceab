"""Pack documents into training sequences that fit a fixed context window with little padding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import map_blocks, scratch, select_texts
from spendmart.llm.packing_plan import PackingStrategy, plan_sequences
from spendmart.llm.ragged import concat_ranges, to_strings
from spendmart.llm.vocabulary import TOKEN_BLOCK_BYTES, Vocabulary
from spendmart.operators.sequences import running_total
from spendmart.session import create_small_df

SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Encode each document, append `eos_id`, and split it into chunks only if it exceeds `max_length` tokens.

    Each chunk has its `doc_id`, its `start` and `length` in the document, the document's `doc_tokens`, and its token
    `ids` as little-endian 32-bit integers. A null or empty text yields one chunk containing only `eos_id`. Duplicate
    rows are each chunked; rows with a null id are dropped.
    """

    def chunk_block(block: pa.RecordBatch) -> list:
        token_ids, doc_offsets = vocabulary.encode(block["text"], eos_id)
        doc_lengths = np.diff(doc_offsets)
        counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(block)), counts)
        starts = max_length * concat_ranges(np.zeros_like(counts), counts)
        chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
        token_bytes = to_strings(token_ids.astype("<u4"), chunk_offsets)
        return [
            block["doc_id"].take(doc_indices),
            starts,
            np.diff(chunk_offsets),
            doc_lengths[doc_indices],
            token_bytes,
        ]

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_blocks(
        select_texts(documents), chunk_block, schema, size=TOKEN_BLOCK_BYTES
    )


def pack_chunks(chunks: DataFrame, max_length: int, max_depth: int = 3) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `chunks` (`doc_id`, `start`, `length` and any other columns).

    Non-negative least squares determines how often to repeat each combination of up to `max_depth` lengths that fills
    `max_length`. The counts are rounded, and the remaining chunks are packed greedily. Only the length histogram is
    collected to the driver. Each chunk is then assigned a slot by its rank among chunks of the same length, ordered
    by `doc_id` and `start`. Sequences are numbered and filled from 0 without gaps.

    Duplicate rows each get a slot. Existing `sequence_id` and `offset` columns are replaced. Raises ValueError if a
    length is null or not between 1 and `max_length`.
    """
    spark = chunks.sparkSession
    input_df = chunks.drop("sequence_id", "offset")
    nested_df = input_df.select(
        F.col("length").cast("bigint"), "doc_id", "start", F.struct("*").alias("piece")
    )
    with scratch(spark) as workspace:
        staged_df = workspace.stage(nested_df)
        valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
        histogram = dict(staged_df.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces do not have a length from 1 to {max_length}"
            )
        ranked_df = running_total(
            staged_df.withColumn("one", F.lit(1)),
            ["length"],
            ["doc_id", "start"],
            "one",
            "rank",
        )

    slots = create_small_df(
        spark,
        _generate_slots(plan_sequences(histogram, max_length, max_depth)),
        SLOTS_SCHEMA,
    )
    packed_df = ranked_df.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return packed_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id`, with its unpadded `ids`, `doc_ids` and `lengths`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _generate_slots(strategies: list[PackingStrategy]) -> Iterator[tuple]:
    """Yield `SLOTS_SCHEMA` rows that map the rank ranges of each chunk length to sequences.

    Like the number of strategies, the number of rows is bounded by the context window size.
    """
    next_rank, sequence_id = {}, 0
    for strategy in strategies:
        offset = 0
        for length, copies in strategy.parts:
            first_rank = next_rank.get(length, 1)
            next_rank[length] = first_rank + copies * strategy.repeats
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += strategy.repeats
