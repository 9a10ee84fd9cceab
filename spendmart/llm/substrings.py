"""Substring deduplication: remove passages seen earlier in the corpus, with a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks once. Each pass reads those blocks and exchanges messages with shards of the
hash space:

1. Each block sends the sparse count-min sketch of its windows. Each shard merges its slice of all sketches and returns
   the windows with an estimated count of at least two. A sketch can only overestimate, so no duplicate is missed.
2. Each block sends the 128-bit fingerprints of those candidate windows only. The shards group them by exact match and
   report every occurrence except the earliest.
3. Each block removes the words covered by those occurrences.

The sketch stays sharded, so it scales with the corpus without ever being collected or broadcast.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from spendmart.llm.blocks import (
    BLOCK_BYTES,
    OutputSchema,
    compute_partition_count,
    select_texts,
    estimate_text_bytes,
)
from spendmart.llm.parcels import MESSAGE_SCHEMA, Mail, ShuffleRoute
from spendmart.llm.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    to_strings,
)
from spendmart.llm.words import WordSpans, hash_spans, hash_words, split_words

# One odd multiplier for each row of the sketch.
SKETCH_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Minimum counters per window in each sketch row. Keeps the false positive rate for unique windows under 3%.
COUNTERS_PER_WINDOW = 3
COUNT_COLUMNS = ("n_words", "n_removed")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start in the same document. Windows are matched against the original
    input, without normalizing words. Returns `doc_id`, the remaining `text`, the passthrough columns in `carry`,
    `n_words` and `n_removed`. Each word is removed with its trailing whitespace; all other text is preserved.

    Null and empty texts are returned empty, and texts shorter than the window are unchanged. Rows with a duplicate id
    are ordered by text. Rows with a null id are dropped. A passthrough column with the same name as an output column
    is replaced by that output column.
    """
    passthrough_columns = [
        name for name in carry if name.lower() not in ("doc_id", "text", *COUNT_COLUMNS)
    ]
    texts = select_texts(
        documents,
        F.struct(
            F.lit(0).alias("n_words"), *map(_quote_identifier, passthrough_columns)
        ).alias("carried"),
    )
    total_bytes = estimate_text_bytes(texts)
    spark = documents.sparkSession
    block_count, shard_count = (
        compute_partition_count(spark, total_bytes, size)
        for size in (block_bytes, 2 * block_bytes)
    )
    to_blocks = ShuffleRoute(block_count)
    to_shards = ShuffleRoute(shard_count)
    deduplicator = _BlockDeduplicator(window, shard_count)
    result_schema = OutputSchema(
        StructType([*texts.schema]).add("n_words", "long").add("n_removed", "long")
    )
    # All three passes share one shuffle of the texts.
    blocks = texts.withColumn(
        "address", -1 - F.pmod(F.xxhash64("doc_id"), F.lit(block_count))
    ).groupBy("address")

    def query_shards(
        requests_df: DataFrame, handler: Callable[[Mail], Mail]
    ) -> PandasCogroupedOps:
        shards = to_shards.deliver(requests_df)
        responses_df = shards.applyInArrow(
            lambda key, messages: to_blocks.send(handler(Mail.open(messages)), key),
            MESSAGE_SCHEMA,
        )
        return blocks.cogroup(to_blocks.deliver(responses_df))

    def send_sketch(key: tuple, rows: pa.Table) -> pa.Table:
        return to_shards.send(deduplicator.sketch(key[0].as_py(), rows), key)

    def send_fingerprints(key: tuple, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        return to_shards.send(
            (
                deduplicator.fingerprint(key[0].as_py(), rows, Mail.open(candidates))
                if candidates
                else None
            ),
            key,
        )

    def remove_duplicates(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        return result_schema.table(
            [
                deduplicator.cut(
                    rows,
                    (
                        Mail.open(duplicates).columns[0]
                        if duplicates
                        else np.zeros(0, np.int32)
                    ),
                )
            ]
        )

    candidates_df = query_shards(
        blocks.applyInArrow(send_sketch, MESSAGE_SCHEMA), _flag_candidate_duplicates
    ).applyInArrow(send_fingerprints, MESSAGE_SCHEMA)
    deduplicated_df = query_shards(candidates_df, _find_later_occurrences).applyInArrow(
        remove_duplicates, result_schema.struct
    )
    return deduplicated_df.select(
        "doc_id",
        "text",
        *(F.col("carried")[name].alias(name) for name in passthrough_columns),
        *COUNT_COLUMNS
    )


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Add the 32-bit `keys` to a count-min sketch and return each key's estimated count (never an underestimate)."""
    bits = min(32, (COUNTERS_PER_WINDOW * len(keys)).bit_length())
    estimates = np.full(len(keys), len(keys), np.uint32)
    for multiplier in SKETCH_HASH_MULTIPLIERS:
        counters = np.zeros(1 << bits, np.uint32)
        buckets = (keys * np.uint32(multiplier) >> 32 - bits).astype(np.int64)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _flag_candidate_duplicates(sketches: Mail) -> Mail:
    return sketches.reply(
        sketches.columns, only=count_min_estimates(*sketches.columns) >= 2
    )


def _find_later_occurrences(suspects: Mail) -> Mail:
    high, low, doc_ids, starts, is_duplicate = suspects.columns
    order = np.flatnonzero(~is_duplicate)
    order = order[np.lexsort((doc_ids[order], low[order], high[order]))]
    is_duplicate[order] = ~run_starts(high[order], low[order])
    return suspects.reply([starts], only=is_duplicate)


class _BlockDeduplicator:
    """Per-block logic for each pass. Within a block, a window is identified by the index of its first word."""

    def __init__(self, window: int, shard_count: int):
        self._window = window
        self._shard_count = shard_count

    def sketch(self, address: int, rows: pa.Table) -> Mail:
        words, starts = self._windows(_sort_documents(rows))
        codes = np.sort(self._codes(self._hashes(words, starts, lane=0)))
        # Cap the block's counts at two, since the filter only checks for two or more occurrences.
        codes = np.delete(codes, 2 + np.flatnonzero(codes[2:] == codes[:-2]))
        return Mail.write(address, codes >> 32, [codes.astype(np.uint32)])

    def fingerprint(self, address: int, rows: pa.Table, candidates: Mail) -> Mail:
        block = _sort_documents(rows)
        words, starts = self._windows(block)
        high = self._hashes(words, starts, lane=0)
        candidate_codes = (
            np.repeat(candidates.senders, candidates.sizes).astype(np.uint64) << 32
            | candidates.columns[0]
        )
        is_candidate = pd.Index(self._codes(high)).isin(candidate_codes)
        starts = starts[is_candidate]
        high = high[is_candidate]
        low = self._hashes(words, starts, lane=1)

        order = np.lexsort((low, high))
        starts = starts[order].astype(np.int32)
        high = high[order]
        low = low[order]
        doc_ids = block["doc_id"].to_numpy()[
            np.searchsorted(words.offsets, starts, "right") - 1
        ]
        # Only a window's first occurrence in the block can be the earliest overall. The rest are known duplicates that
        # just need to reach the last pass, so spread them across shards to avoid skew from very common windows.
        is_first = run_starts(high, low)
        shards = np.where(
            is_first,
            (self._codes(high) >> 32).astype(np.int64),
            (starts - address) % self._shard_count,
        )
        order = np.lexsort((~is_first, shards))
        columns = (
            high * is_first,
            low * is_first,
            doc_ids * is_first,
            starts,
            ~is_first,
        )
        return Mail.write(address, shards[order], [column[order] for column in columns])

    def cut(self, rows: pa.Table, duplicate_starts: np.ndarray) -> list:
        block = _sort_documents(rows)
        words = split_words(block["text"])
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self._window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        _, text_offsets = from_strings(block["text"])
        word_counts = np.diff(words.offsets)
        next_starts = np.minimum(
            np.append(words.starts, text_offsets[-1])[1:],
            np.repeat(text_offsets[1:], word_counts),
        )
        removed_lengths = np.where(is_removed, next_starts - words.starts, 0)
        data = np.delete(
            words.data,
            concat_ranges(words.starts[is_removed], removed_lengths[is_removed]),
        )
        texts = to_strings(
            data, text_offsets - lengths_to_offsets(removed_lengths)[words.offsets]
        )
        return [
            block["doc_id"],
            texts,
            block["carried"],
            word_counts,
            row_sums(is_removed, words.offsets, np.int64),
        ]

    def _windows(self, block: pa.RecordBatch) -> tuple[WordSpans, np.ndarray]:
        words = split_words(block["text"])
        return words, concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - self._window + 1, 0)
        )

    def _hashes(self, words: WordSpans, starts: np.ndarray, lane: int) -> np.ndarray:
        return hash_spans(hash_words(words, lane), starts, starts + self._window, lane)

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each window's shard (range-partitioned by hash) into the high 32 bits and its sketch key below."""
        return (hashes >> 32) * self._shard_count >> 32 << 32 | hashes & 0xFFFFFFFF


def _sort_documents(rows: pa.Table) -> pa.RecordBatch:
    return (
        rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
