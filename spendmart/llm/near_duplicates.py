"""Near-duplicate detection with MinHash, using an inverted-index join on signature coordinates.

1. Documents with identical shingle sets are deduplicated into a single item.
2. Each item is indexed under every (coordinate, value) pair of its signature. Items that collide on `needed`
   coordinates must share one of their `num_hashes - needed + 1` rarest pairs, so only that prefix is joined (prefix
   filtering). Long posting lists are skipped, and a candidate's full collision count is computed from its signature.
3. Items with at least `needed` collisions form clusters, within which every link is verified on the full shingle sets.
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import (
    map_blocks,
    compute_partition_count,
    scratch,
    select_texts,
    estimate_text_bytes,
)
from spendmart.llm.linking import TILE_WEIGHT, link_within_groups
from spendmart.llm.parcels import Arrays, ShardedJoin
from spendmart.llm.ragged import (
    Ragged,
    distinct_per_row,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
    to_lists,
    to_strings,
)
from spendmart.llm.words import hash_spans, hash_words, mix64, split_words
from spendmart.operators.joins import broadcast_if_small, lookup, union_by_name
from spendmart.storage.scratch import checkpoint

# Maximum probability that a pair exactly at the similarity threshold has too few collisions to become a candidate.
# The probability drops quickly for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-6
# Number of shingles that add one unit to a set's weight in a tile.
SHINGLES_PER_WEIGHT = 4096
CACHE_SHINGLES = 1 << 15
SHARD_POSTINGS = 1 << 21


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    num_hashes: int = 128,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` flag.

    A document's shingles are its distinct n-grams of `shingle_words` words after ASCII lowercasing; a shorter text is
    a single shingle. Documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`.

    Null and empty texts have no shingles and are never linked, even to each other. Rows with a duplicate id each get
    a result and can merge the components of their texts. Rows with a null id are dropped.
    """
    texts = select_texts(documents).withColumnRenamed("doc_id", "id")
    matcher = _Match(shingle_words, similarity, num_hashes)
    with scratch(documents.sparkSession) as workspace:
        digests = workspace.stage(
            map_blocks(
                texts, matcher.digest, "id bigint, n_shingles bigint, digest binary"
            )
        )
        with_items = lookup(
            digests,
            digests.groupBy("digest").agg(F.min("id").alias("item")),
            ["digest"],
            "inner",
        )
        doc_items = workspace.stage(
            with_items.selectExpr(
                "id", "n_shingles", "if(n_shingles > 0, item, id) AS item"
            )
        )
        excluded_ids = (
            doc_items.groupBy("id")
            .agg(F.expr("any(id = item AND n_shingles > 0) AS item"))
            .filter("NOT item")
        )
        items = texts.join(
            broadcast_if_small(workspace.stage(excluded_ids.select("id"))),
            "id",
            "left_anti",
        )

        shard_count = compute_partition_count(
            documents.sparkSession, doc_items.count() * num_hashes, SHARD_POSTINGS
        )
        prefixes = _build_prefix_join(matcher, shard_count).run(
            items.withColumnRenamed("id", "doc_id"), estimate_text_bytes(texts)
        )
        prefixes = workspace.stage(prefixes.filter("size(prefix) > 0"))
        postings = prefixes.select(
            F.explode("prefix").alias("group"), "id", F.lit(1).alias("weight")
        )
        clusters = link_within_groups(
            postings, prefixes.drop("prefix"), matcher.collide, workspace, tile_weight
        )

        candidates = union_by_name(
            [clusters, clusters.selectExpr("root AS id", "root").distinct()]
        )
        candidates = workspace.stage(candidates.withColumnRenamed("root", "group"))
        candidate_texts = texts.join(broadcast_if_small(candidates), "id")
        schema = "id bigint, group bigint, weight bigint, shingles binary"
        shingle_sets = workspace.stage(
            map_blocks(candidate_texts, matcher.with_sets, schema)
        )
        members = shingle_sets.drop("shingles")
        payloads = shingle_sets.select("id", "shingles")
        roots = link_within_groups(
            members, payloads, matcher.confirm, workspace, tile_weight
        )

        linked_df = doc_items.join(
            broadcast_if_small(roots.withColumnRenamed("id", "item")), "item", "left"
        )
        result_df = linked_df.selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(root, item) AS component_id"
        )
        return checkpoint(
            result_df.withColumn("kept", F.col("doc_id") == F.col("component_id"))
        )


def compute_collision_threshold(similarity: float, num_hashes: int) -> int:
    """Return the highest collision threshold that misses at most `MAX_FALSE_NEGATIVE_RATE` of pairs at `similarity`."""
    binomial_pmf = (
        math.comb(num_hashes, hits)
        * similarity**hits
        * (1 - similarity) ** (num_hashes - hits)
        for hits in range(num_hashes + 1)
    )
    return max(
        1, sum(cdf <= MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))
    )


def _build_prefix_join(matcher: "_Match", shard_count: int) -> ShardedJoin:
    """Build the sharded join that computes each item's `marks` and `prefix`.

    `prefix` holds the keys of the posting lists the item shares with other items, excluding its longest lists.
    `marks` is a compact signature with one byte per coordinate, so it can overcount collisions but never undercount.
    """

    def build_requests(block: pa.RecordBatch) -> tuple[Arrays, np.ndarray, Arrays]:
        has_shingles, posting_keys = matcher.coordinate_pairs(block["text"])
        keys, counts = np.unique(posting_keys, return_counts=True)
        block_state = [block["doc_id"].to_numpy()[has_shingles], posting_keys]
        return (
            block_state,
            (keys >> 32) * shard_count >> 32,
            [keys, counts.astype(np.int32)],
        )

    def count_postings(requests: Arrays, _: list[Arrays]) -> Arrays:
        keys, counts = requests
        _, key_indices = np.unique(keys, return_inverse=True)
        return [np.bincount(key_indices, counts).astype(np.int64)[key_indices]]

    def build_prefixes(block_state: Arrays, responses: list[Arrays]) -> list:
        ids, posting_keys = block_state
        if not len(ids):
            return [[], [], []]
        (keys, key_indices), (list_lengths,) = (
            np.unique(posting_keys, return_inverse=True),
            responses,
        )
        # All blocks must sort the posting lists the same way: by length, then by key.
        sorted_indices = np.sort(
            (list_lengths[key_indices] * len(keys) + key_indices).reshape(len(ids), -1)
        ) % len(keys)
        prefixes = sorted_indices[:, : sorted_indices.shape[1] - matcher.needed + 1]
        is_shared = list_lengths[prefixes] > 1
        signatures = to_strings(
            posting_keys.astype(np.uint8),
            sorted_indices.shape[1] * np.arange(len(ids) + 1),
        )
        return [
            ids,
            signatures,
            to_lists(
                keys[prefixes[is_shared]].view(np.int64),
                lengths_to_offsets(is_shared.sum(axis=1)),
            ),
        ]

    schema = "id bigint, marks binary, prefix array<bigint>"
    return ShardedJoin(
        build_requests, count_postings, build_prefixes, schema, shard_count
    )


class _Match:
    """Near-duplicate search parameters and the vectorised operations that depend on them."""

    def __init__(self, shingle_words: int, similarity: float, num_hashes: int):
        self._shingle_words = shingle_words
        self._coordinates = num_hashes
        self._share = Fraction(similarity).limit_denominator(10_000)
        self.needed = compute_collision_threshold(similarity, num_hashes)

    def digest(self, block: pa.RecordBatch) -> list:
        shingles, offsets = self._sets(block["text"])
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return [block["id"], np.diff(offsets), digests]

    def coordinate_pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the texts that have shingles, and their posting keys, one per (coordinate, value) pair."""
        shingles, offsets = self._sets(texts)
        posting_keys = mix64(self._signatures(shingles, offsets)) + np.arange(
            self._coordinates, dtype=np.uint64
        )
        return np.diff(offsets) > 0, posting_keys.ravel()

    def with_sets(self, block: pa.RecordBatch) -> list:
        shingles, offsets = self._sets(block["text"])
        weights = 1 + np.diff(offsets) // SHINGLES_PER_WEIGHT
        return [block["id"], block["group"], weights, to_strings(shingles, offsets)]

    def collide(
        self, members: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        signatures = from_strings(members.field("marks"))[0].reshape(
            -1, self._coordinates
        )
        return (
            np.count_nonzero(signatures[left] == signatures[right], axis=1)
            >= self.needed
        )

    def confirm(
        self, members: pa.StructArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        shingles, offsets = from_strings(members.field("shingles"), np.uint64)
        sizes = np.diff(offsets)
        intersection = np.zeros(len(left), np.int64)
        for probe, pair_slice in runs(left):
            probe_shingles = shingles[offsets[probe] : offsets[probe] + sizes[probe]]
            targets = right[pair_slice]
            if len(probe_shingles):
                target_shingles = shingles[
                    concat_ranges(offsets[targets], sizes[targets])
                ]
                is_shared = (
                    probe_shingles.take(
                        np.searchsorted(probe_shingles, target_shingles), mode="clip"
                    )
                    == target_shingles
                )
                intersection[pair_slice] = row_sums(
                    is_shared, lengths_to_offsets(sizes[targets]), np.int64
                )
        union = sizes[left] + sizes[right] - intersection
        return (intersection > 0) & (
            intersection * self._share.denominator >= union * self._share.numerator
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self._shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(
            np.minimum(word_counts, self._shingle_words), shingle_counts
        )
        return distinct_per_row(
            hash_spans(hash_words(words), starts, ends),
            lengths_to_offsets(shingle_counts),
        )

    def _signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each non-empty set. Each permutation is a multiplication modulo 2**64."""
        multipliers = mix64(np.arange(1, self._coordinates + 1, dtype=np.uint64)) | 1
        set_offsets = np.unique(offsets)
        signatures = np.empty((self._coordinates, len(set_offsets) - 1), np.uint64)
        for _, batch_slice in runs(set_offsets[:-1] // CACHE_SHINGLES):
            batch_shingles = (
                shingles[set_offsets[batch_slice.start] : set_offsets[batch_slice.stop]]
                | 1
            )
            starts = set_offsets[batch_slice] - set_offsets[batch_slice.start]
            for min_hashes, multiplier in zip(signatures, multipliers):
                np.minimum.reduceat(
                    batch_shingles * multiplier, starts, out=min_hashes[batch_slice]
                )
        return signatures.T
