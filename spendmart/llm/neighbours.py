"""Approximate nearest neighbour search by inner product, using random rotation and one-bit quantisation.

The codes and their error bound follow Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a
Theoretical Error Bound for Approximate Nearest Neighbor Search" (2024).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.llm.blocks import OutputSchema, map_blocks
from spendmart.llm.ragged import from_strings, lengths_to_offsets, to_lists, to_strings
from spendmart.storage.scratch import checkpoint

# Number of indexed vector components (rows x dimensions) per tile. A tile holds a quarter as many query components.
TILE_COMPONENTS = 1 << 20
ESTIMATE_BATCH_SIZE = 1 << 20
# Tolerance for rounding error in the single-precision estimates, relative to the vector norms.
ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class VectorIndex:
    """RaBitQ index whose `rows` hold each vector's `vec_id`, `embedding`, one-bit `code` and three correction factors.

    The code stores the sign bits of the rotated direction from the centroid (`centre`) to the vector. `radius` is the
    distance from the centroid, `alignment` is the cosine similarity between that direction and its code, and `lean`
    is the inner product of the direction with the centroid.
    """

    rows: DataFrame
    count: int
    centre: np.ndarray
    rotation: np.ndarray


def build_index(vectors: DataFrame, seed: int = 0) -> VectorIndex:
    """Index every valid row of `vectors` (`vec_id`, `embedding`); other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, is all zeros, has a null or non-finite component, or
    does not have the most common dimension. Rows with a duplicate id are each indexed. The index is empty if there
    are no valid rows.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    means = dict(
        valid_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .collect()
    )
    centroid = np.array([means.get(dim, 0.0) for dim in range(dimensions)])
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )

    def encode_block(block: pa.RecordBatch) -> list:
        directions, radii = _normalize_rows(_to_matrix(block["embedding"]) - centroid)
        rotated = directions @ rotation
        bits = np.packbits(rotated > 0, axis=1)
        codes = to_strings(bits.ravel(), bits.shape[1] * np.arange(len(bits) + 1))
        alignments = np.where(
            radii > 0, np.abs(rotated).sum(axis=1) / math.sqrt(dimensions), 1
        )
        return [*block.columns, codes, radii, alignments, directions @ centroid]

    schema = "vec_id bigint, embedding array<double>, code binary, radius double, alignment double, lean double"
    encoded_df = checkpoint(
        map_blocks(valid_df, encode_block, schema, "embedding", TILE_COMPONENTS)
    )
    return VectorIndex(encoded_df, count, centroid, rotation)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the top `k` indexed vectors by inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Each pair of a query block and an index block forms a tile. Within a tile, all inner products are estimated from
    the codes, and a vector is scored exactly only if its estimate plus `confidence` standard errors could reach the
    tile's top `k`. Scores are exact in double precision, and ties go to the smaller `vec_id`.

    A query never matches a row with its own `vec_id`, and matches all other rows if there are at most `k`. Queries
    that would be invalid for indexing return no results. Queries with a duplicate id share one ranking, deduplicated
    by `vec_id`.
    """
    centroid = index.centre
    rotation = index.rotation
    dimensions = len(index.centre)
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == dimensions
    )
    num_index_blocks = max(1, math.ceil(index.count * dimensions / tile_components))
    num_query_blocks = max(
        1, math.ceil(4 * valid_queries.count() * dimensions / tile_components)
    )
    schema = OutputSchema("query_id bigint, vec_id array<bigint>, score array<double>")

    def search_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not len(queries) or not len(vectors):
            return schema.table([])
        tile = _Tile(
            vectors.combine_chunks().to_batches()[0], centroid, rotation, confidence
        )
        batches = queries.combine_chunks().to_batches(
            max(1, ESTIMATE_BATCH_SIZE // len(vectors))
        )
        return schema.table(tile.nearest(batch, k) for batch in batches)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.groupBy("query_block", "index_block")

    query_side = group_by_tile(
        valid_queries, "query_block", num_query_blocks, "index_block", num_index_blocks
    )
    index_side = group_by_tile(
        index.rows, "index_block", num_index_blocks, "query_block", num_query_blocks
    )
    tile_results = query_side.cogroup(index_side).applyInArrow(
        search_tile, schema.struct
    )
    pairs = tile_results.repartition("query_id").select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    max_scores = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Tile:
    """One block of the index, decoded for search."""

    def __init__(
        self,
        vectors: pa.RecordBatch,
        centroid: np.ndarray,
        rotation: np.ndarray,
        confidence: float,
    ):
        dimensions = len(centroid)
        radii, alignments, centroid_dots = (
            vectors[name].to_numpy() for name in ("radius", "alignment", "lean")
        )
        bits = np.unpackbits(
            from_strings(vectors["code"])[0].reshape(len(vectors), -1),
            axis=1,
            count=dimensions,
        )
        standard_errors = np.sqrt(
            np.maximum(1 / alignments**2 - 1, 0) / max(dimensions - 1, 1)
        )

        self._centre, self._rotation = centroid, rotation
        self._ids = vectors["vec_id"].to_numpy()
        self._vectors = _to_matrix(vectors["embedding"])
        self._signs = 2 * bits.T.astype(np.float32) - 1
        self._scales = radii / alignments / math.sqrt(dimensions)
        self._shifts = radii * centroid_dots
        self._errors = radii * (confidence * standard_errors + ROUNDING_TOLERANCE)
        # Over-fetch by this many rows so that k ids remain after dropping duplicates and the query's own id.
        self._spare = 1 + len(self._ids) - len(np.unique(self._ids))

    def nearest(self, queries: pa.RecordBatch, k: int) -> list:
        query_vectors = _to_matrix(queries["embedding"])
        directions, radii = _normalize_rows(query_vectors - self._centre)
        code_dots = (directions @ self._rotation).astype(np.float32) @ self._signs
        tolerances = (
            ROUNDING_TOLERANCE
            * np.linalg.norm(query_vectors, axis=1)
            * np.linalg.norm(self._centre)
        )
        ids, scores = [], []
        for row, query_id in enumerate(queries["vec_id"].to_numpy()):
            estimates = (
                query_vectors[row] @ self._centre
                + self._shifts
                + radii[row] * self._scales * code_dots[row]
            )
            upper_bounds = estimates + radii[row] * self._errors + tolerances[row]
            candidates = self._worth_scoring(
                query_vectors[row], estimates, upper_bounds, k + self._spare
            )
            candidates = candidates[self._ids[candidates] != query_id]
            exact_scores = self._scores(candidates, query_vectors[row])
            top_indices = np.lexsort((self._ids[candidates], -exact_scores))[
                : k + self._spare
            ]
            ids.append(self._ids[candidates[top_indices]])
            scores.append(exact_scores[top_indices])
        offsets = lengths_to_offsets(np.array([*map(len, ids)]))
        return [
            queries["vec_id"],
            to_lists(np.concatenate(ids), offsets),
            to_lists(np.concatenate(scores), offsets),
        ]

    def _worth_scoring(
        self,
        query: np.ndarray,
        estimates: np.ndarray,
        upper_bounds: np.ndarray,
        top_n: int,
    ) -> np.ndarray:
        """Return the indices of the candidates to rerank with exact scores.

        These are a shortlist of the highest estimates, plus every vector whose upper bound reaches the shortlist's
        `top_n`-th highest exact score.
        """
        if len(estimates) <= 4 * top_n:
            return np.arange(len(estimates))
        shortlist = np.argpartition(estimates, -4 * top_n)[-4 * top_n :]
        is_candidate = upper_bounds >= np.sort(self._scores(shortlist, query))[-top_n]
        is_candidate[shortlist] = True
        return np.flatnonzero(is_candidate)

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors get identical scores.
        return np.einsum("ij,j->i", self._vectors.take(indices, axis=0), query)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    return typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda component: component != 0)
    )


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows scaled to unit length, and their L2 norms. Zero rows stay zero."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms
