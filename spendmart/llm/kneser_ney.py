"""An interpolated modified Kneser-Ney language model with sharded counts for both training and scoring.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
Each text is tokenized into unnormalized words and an end token, left-padded with start tokens. Counts are not pruned.

The model stores one record per n-gram of each order. It holds the n-gram's `count` (for lower orders, the continuation
count: the number of distinct preceding words) and its statistics as a history: the `total` count of following words
and how many of them occurred `once`, `twice` or `more` times. Records are hash-partitioned by the whole n-gram, so
frequent words do not cause shard skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import (
    OutputSchema,
    map_blocks,
    compute_partition_count,
    scratch,
    select_texts,
    estimate_text_bytes,
)
from spendmart.llm.parcels import (
    MESSAGE_SCHEMA,
    Arrays,
    Mail,
    ShuffleRoute,
    ShardedJoin,
    concatenate_columns,
    serialize_arrays,
)
from spendmart.llm.ragged import lengths_to_offsets, concat_ranges, row_sums, run_starts
from spendmart.llm.words import hash_words, mix64, split_words
from spendmart.operators.joins import union_by_name
from spendmart.storage.scratch import checkpoint

START, END = 0, 1
# Bit widths of the hashes that identify words and n-grams.
WORD_BITS, KEY_BITS = 48, 56
# Bytes of training text per shard, and bytes of scored text per lookup task.
SHARD_TEXT_BYTES = 6 << 20
# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Weight of the base model when adapting to a document, as a pseudocount of each history in that document.
PRIOR_WEIGHT = 10
FIELDS = COUNT, TOTAL, ONCE, TWICE, MORE = range(5)


@dataclass(frozen=True)
class NgramModel:
    """A sharded model. `records` holds serialized sorted keys and fields; `discounts[n - 1]` applies to order n."""

    records: DataFrame
    shard_count: int
    discounts: list[np.ndarray]


def train_ngram_model(
    training_df: DataFrame, order: int = 2, shard_bytes: int = SHARD_TEXT_BYTES
) -> NgramModel:
    """Train a model by counting the n-grams up to `order` in `training_df`. Duplicate rows are counted each time.

    Each order requires one shuffle: a shard aggregates its n-grams and emits their contributions to their prefixes and
    suffixes. A model trained on an empty corpus assigns every text a perplexity of 1.
    """
    spark = training_df.sparkSession
    texts_df = select_texts(training_df)
    shard_count = compute_partition_count(
        spark, estimate_text_bytes(texts_df), shard_bytes
    )
    route = ShuffleRoute(shard_count)
    merge_schema = OutputSchema(f"{MESSAGE_SCHEMA}, n int, rare array<bigint>")

    def partition_ngrams(ngrams: Arrays, fields: Arrays, source_id: int) -> list[list]:
        keys, ngrams, fields = _aggregate_ngrams(ngrams, fields)
        return route.post(
            Mail.write(
                source_id,
                _assign_shards(keys, shard_count),
                [*ngrams, *map(_downcast_counts, fields)],
            ),
            source_id,
        )

    def count_ngrams(block: pa.RecordBatch) -> list[list]:
        tokens, positions, _ = _tokenize(block["text"], order)
        ones = np.ones(len(positions), np.int8)
        return partition_ngrams(
            [words[positions] for words in _ngrams_ending_at(tokens, order)],
            [ones, *[0 * ones] * 4],
            _block_salt(block),
        )

    def merge_shard(key: tuple, messages: pa.Table) -> pa.Table:
        """Return the shard's order-`n` records, counts of counts 1 to 4 (`rare`), and messages for order `n - 1`."""
        shard = key[0].as_py()
        columns = Mail.open(messages).columns
        keys, ngrams, fields = _aggregate_ngrams(
            columns[: -len(FIELDS)], columns[-len(FIELDS) :]
        )
        counts_of_counts = np.bincount(np.minimum(fields[COUNT], 5), minlength=6)[1:5]
        batches = [
            [
                [shard],
                [serialize_arrays([keys, *map(_downcast_counts, fields)])],
                [len(ngrams)],
                [counts_of_counts],
            ]
        ]
        for contribution in _lower_order_contributions(ngrams, fields[COUNT]):
            addresses, payloads = partition_ngrams(*contribution, shard)
            batches.append([addresses, payloads, *[[None] * len(addresses)] * 2])
        return merge_schema.table(batches)

    with scratch(spark) as workspace:
        messages_df, order_dfs = map_blocks(texts_df, count_ngrams, MESSAGE_SCHEMA), []
        for _ in range(order + 1):
            merged_df = workspace.stage(
                route.deliver(messages_df).applyInArrow(
                    merge_shard, merge_schema.struct
                )
            )
            messages_df = merged_df.filter("n IS NULL")
            order_dfs.append(merged_df.filter("n IS NOT NULL"))
        counts_of_counts = dict(
            union_by_name(order_dfs)
            .groupBy("n")
            .agg(F.array(*(F.sum(F.col("rare")[i]) for i in range(4))))
            .collect()
        )
        records_df = checkpoint(union_by_name(order_dfs).select("address", "content"))
    return NgramModel(
        records_df,
        shard_count,
        [discounts(*counts_of_counts.get(n, [0] * 4)) for n in range(1, order + 1)],
    )


def compute_perplexities(
    documents_df: DataFrame,
    model: NgramModel,
    num_passes: int = 1,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, per-token `perplexity` (including the end token) and `repetition`.

    `repetition` is the factor by which surprisal drops when the model adapts to the document's preceding tokens. It
    is about 1 for prose, below 2 for a text written out twice, and much higher for highly repetitive text.

    Each block looks up the records of its distinct n-grams in the shards and interpolates per-token probabilities.
    This shuffles about twice the size of the texts. Scoring in multiple passes gives the same result and divides
    peak disk usage by `num_passes`.

    Null and empty texts contain only the end token. Duplicate rows are each scored; rows with a null ID are dropped.
    """
    spark = documents_df.sparkSession
    texts_df = select_texts(documents_df)
    shard_count = model.shard_count
    discounts_by_order = model.discounts
    order = len(model.discounts)
    bytes_per_pass = estimate_text_bytes(texts_df) // num_passes
    # Replicate the shards to spread lookups when the corpus is much larger than the training text.
    replica_count = max(1, math.ceil(bytes_per_pass / (shard_count * shard_bytes)))
    replica_address = F.explode(
        F.sequence(
            F.col("address"), F.lit(replica_count * shard_count - 1), F.lit(shard_count)
        )
    )
    replicated_df = model.records.select(replica_address.alias("address"), "content")

    def build_requests(block: pa.RecordBatch) -> tuple[Arrays, np.ndarray, Arrays]:
        tokens, _, lengths = _tokenize(block["text"], order)
        keys = [
            _keys([], 1),
            *(
                _keys(_ngrams_ending_at(tokens, n), len(tokens))
                for n in range(1, order + 1)
            ),
        ]
        keys, record_indices = np.unique(np.concatenate(keys), return_inverse=True)
        shards = (
            _assign_shards(keys, shard_count)
            + _block_salt(block) % replica_count * shard_count
        )
        return (
            [block["doc_id"].to_numpy(), lengths, record_indices.astype(np.int32)],
            shards,
            [keys],
        )

    def lookup_records(requests: Arrays, records: list[Arrays]) -> Arrays:
        # Append a zero-count sentinel record for all unseen n-grams.
        sentinel = [
            np.array([1 << KEY_BITS], np.uint64),
            *[np.zeros(1, np.int8)] * len(FIELDS),
        ]
        (requested_keys,), (keys, *fields) = requests, concatenate_columns(
            [*records, sentinel]
        )
        sort_order = np.argsort(keys, kind="stable")
        candidate_indices = sort_order[
            np.searchsorted(keys[sort_order], requested_keys)
        ]
        match_indices = np.where(
            keys[candidate_indices] == requested_keys, candidate_indices, -1
        )
        return [_downcast_counts(field[match_indices]) for field in fields]

    def score_block(context: Arrays, fields: Arrays) -> list:
        doc_ids, lengths, record_indices = context
        probabilities = _interpolate(
            fields, record_indices, lengths, discounts_by_order
        )
        surprisal = _surprisal(probabilities, lengths)
        adapted_surprisal = _surprisal(
            _adapt_to_document(probabilities, record_indices, lengths, order), lengths
        )
        return [
            doc_ids,
            lengths,
            np.exp(surprisal / (lengths + 1)),
            (1 + surprisal) / (1 + adapted_surprisal),
        ]

    schema = "doc_id bigint, n_words bigint, perplexity double, repetition double"
    join = ShardedJoin(
        build_requests, lookup_records, score_block, schema, replica_count * shard_count
    )

    def run_pass(pass_index: int) -> DataFrame:
        return join.run(
            texts_df.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index
            ),
            bytes_per_pass,
            replicated_df,
        )

    with scratch(spark) as workspace:
        return checkpoint(
            union_by_name(
                [
                    workspace.stage(run_pass(pass_index))
                    for pass_index in range(num_passes)
                ]
            )
        )


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if min(n1, n2, n3, n4) > 0:
        ratio = n1 / (n1 + 2 * n2)
        estimates = (
            1 - 2 * ratio * n2 / n1,
            2 - 3 * ratio * n3 / n2,
            3 - 4 * ratio * n4 / n3,
        )
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *DEFAULT_DISCOUNTS])


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all tokens (including start and end tokens), the positions to predict, and each text's word count."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    positions = _predicted_positions(lengths, order)
    tokens = np.full(positions[-1] + 1, START, np.int64)
    tokens[positions] = np.insert(
        hash_words(words) >> 64 - WORD_BITS, words.offsets[1:], END
    )
    return tokens, positions, lengths


def _predicted_positions(lengths: np.ndarray, order: int) -> np.ndarray:
    return concat_ranges(
        lengths_to_offsets(lengths + order)[:-1] + order - 1, lengths + 1
    )


def _ngrams_ending_at(tokens: np.ndarray, n: int) -> Arrays:
    """Return the words of the n-gram ending at each position. N-grams that cross text boundaries are never used."""
    return [np.roll(tokens, shift) for shift in reversed(range(n))]


def _keys(ngrams: Arrays, count: int) -> np.ndarray:
    keys = np.full(count, len(ngrams) + 1, np.uint64)
    for words in ngrams:
        keys = mix64(keys) + words.view(np.uint64)
    return mix64(keys) >> 64 - KEY_BITS


def _assign_shards(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Range-partition the hash keys, so that sorted keys have non-decreasing shard IDs."""
    return (keys >> KEY_BITS - 32) * shard_count >> 32


def _block_salt(block: pa.RecordBatch) -> int:
    """Return a deterministic pseudorandom salt derived from the block's first `doc_id`."""
    return int(mix64(block["doc_id"].to_numpy().view(np.uint64))[0] >> 1)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def _aggregate_ngrams(
    ngrams: Arrays, fields: Arrays
) -> tuple[np.ndarray, Arrays, Arrays]:
    """Group n-grams by key, and return the sorted keys, distinct n-grams and summed fields."""
    keys = _keys(ngrams, len(fields[0]))
    sort_order = np.argsort(keys)
    starts = np.flatnonzero(run_starts(keys[sort_order]))
    sums = [
        (
            np.add.reduceat(field[sort_order], starts, dtype=np.int64)
            if field.any()
            else 0 * starts
        )
        for field in fields
    ]
    return (
        keys[sort_order[starts]],
        [words[sort_order[starts]] for words in ngrams],
        sums,
    )


def _lower_order_contributions(
    ngrams: Arrays, counts: np.ndarray
) -> Iterator[tuple[Arrays, Arrays]]:
    """Yield continuation counts for the suffixes of distinct n-grams, then history statistics for their prefixes."""
    if ngrams and counts.any():
        ngrams, counts = [words[counts > 0] for words in ngrams], counts[counts > 0]
        zeros = np.zeros(len(counts), np.int8)
        yield ngrams[1:], [zeros + 1, zeros, zeros, zeros, zeros]
        yield ngrams[:-1], [zeros, counts, counts == 1, counts == 2, counts > 2]


def _interpolate(
    fields: Arrays,
    record_indices: np.ndarray,
    lengths: np.ndarray,
    discounts_by_order: list,
) -> np.ndarray:
    """Compute each predicted token's interpolated probability. `record_indices` points to the record of the empty
    history first, then, for each order, to the record of the n-gram ending at each position.
    """
    positions = _predicted_positions(lengths, len(discounts_by_order))
    history_indices, indices_by_order = record_indices[:1], record_indices[1:].reshape(
        len(discounts_by_order), -1
    )
    # The lowest order distributes its discounted mass uniformly over the vocabulary plus one unknown word.
    probabilities = 1 / (
        1.0
        + fields[ONCE][history_indices]
        + fields[TWICE][history_indices]
        + fields[MORE][history_indices]
    )
    for ngram_indices, discount in zip(indices_by_order, discounts_by_order):
        counts = fields[COUNT][ngram_indices[positions]]
        totals = fields[TOTAL][history_indices]
        backoff_mass = sum(
            amount * fields[bucket][history_indices]
            for amount, bucket in zip(discount[1:], (ONCE, TWICE, MORE))
        )
        smoothed = (
            counts - discount[np.minimum(counts, 3)] + backoff_mass * probabilities
        ) / np.maximum(totals, 1)
        probabilities, history_indices = (
            np.where(totals > 0, smoothed, probabilities),
            ngram_indices[positions - 1],
        )
    return probabilities


def _adapt_to_document(
    probabilities: np.ndarray,
    record_indices: np.ndarray,
    lengths: np.ndarray,
    order: int,
) -> np.ndarray:
    """Estimate each token's probability from earlier n-grams in its document, using `probabilities` as the prior."""
    positions = _predicted_positions(lengths, order)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths + 1)
    indices_by_order = record_indices[1:].reshape(order, -1)
    history_indices = (
        indices_by_order[-2][positions - 1] if order > 1 else np.zeros_like(positions)
    )
    counts = _count_prior_occurrences(indices_by_order[-1][positions], doc_indices)
    totals = _count_prior_occurrences(history_indices, doc_indices)
    return (counts + PRIOR_WEIGHT * probabilities) / (totals + PRIOR_WEIGHT)


def _count_prior_occurrences(
    ngram_indices: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Count the earlier occurrences of each n-gram in the same document. `doc_indices` must be sorted ascending."""
    positions = np.arange(len(ngram_indices), dtype=np.int32)
    sort_order = np.sort(ngram_indices.astype(np.int64) << 32 | positions).astype(
        np.int32
    )
    prior_counts = np.empty_like(positions)
    prior_counts[sort_order] = positions - np.maximum.accumulate(
        positions * run_starts(ngram_indices[sort_order], doc_indices[sort_order])
    )
    return prior_counts


def _surprisal(probabilities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return -row_sums(np.log(probabilities), lengths_to_offsets(lengths + 1))
