"""I-Match fingerprints: hashes of a document's distinct terms within random subsets of a mid-frequency lexicon.

Based on Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection
via Lexicon Randomization" (2004). The first subset is the whole lexicon, and each subsequent one is slightly sparser.
Dense subsets tolerate only small edits while sparse subsets tolerate larger ones, so together they also provide an
estimate of document similarity.
"""

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendmart.llm.blocks import clean_text, map_blocks, scratch, select_texts
from spendmart.llm.ragged import (
    Ragged,
    distinct_per_row,
    filter_rows,
    from_lists,
    row_indices,
    row_sums,
)
from spendmart.llm.words import hash_words, mix64, split_words
from spendmart.storage.scratch import checkpoint

NUM_SUBSETS = 64
# The fraction of the lexicon in each subset, which halves every six subsets.
SUBSET_DENSITIES = 0.5 ** (np.arange(NUM_SUBSETS) / 6)
HASH_DIGITS = 16
EMPTY_HASH = "0" * HASH_DIGITS
# Texts with fewer lexicon terms than this are fingerprinted using all their terms; otherwise they would all match.
MIN_TERMS = 5
MAX_BROADCAST_TERMS = 4_000_000
TERM_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Lexicon:
    """The selected term hashes (column `term` of `terms`) and their count."""

    terms: DataFrame
    size: int


def build_lexicon(
    documents_df: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> Lexicon:
    """Build a lexicon of terms whose IDF, ln(document count / document frequency), is within the given range.

    Terms are lowercased and split on ASCII whitespace and punctuation. All rows with a non-null ID are counted,
    including empty and duplicate rows. Terms that occur in only one document cannot match and are excluded.
    """

    def count_terms(block: pa.RecordBatch) -> list:
        terms, counts = np.unique(
            _hash_distinct_terms(block["text"])[0], return_counts=True
        )
        return [terms.view(np.int64), counts]

    texts_df = select_texts(documents_df)
    doc_count = texts_df.count()
    counts_by_term = map_blocks(
        texts_df, count_terms, "term bigint, documents bigint"
    ).groupBy("term")
    frequencies_df = counts_by_term.agg(F.sum("documents").alias("documents"))
    in_idf_range = F.col("documents").between(
        max(2, doc_count * math.exp(-max_idf)), doc_count * math.exp(-min_idf)
    )
    with scratch(documents_df.sparkSession) as workspace:
        terms_df = workspace.stage(frequencies_df.where(in_idf_range).select("term"))
        return Lexicon(checkpoint(terms_df), terms_df.count())


def add_fingerprints(
    df: DataFrame,
    lexicon: Lexicon,
    column_map: Mapping[str, str] | None = None,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace each text column in `column_map` with its fingerprint, stored under the mapped name.

    By default `text` becomes `fingerprint`. A fingerprint contains one 16-digit hex hash per subset, all zeros if the
    text has no terms in that subset. Identical texts get identical fingerprints, and null is treated as empty text.
    All rows and other columns are preserved, but existing columns with an output name are overwritten.

    A lexicon of up to `broadcast_terms` terms is sent to every task. A larger one is joined with the texts' terms.
    """
    column_map = column_map or {"text": "fingerprint"}
    text_columns = [f"text_{i}" for i in range(len(column_map))]
    passthrough = _with_fields(F.struct("*"), dict.fromkeys(column_map, F.lit("")))
    wrapped_df = df.select(
        passthrough.alias("carried"),
        *(
            clean_text(name).alias(alias)
            for name, alias in zip(column_map, text_columns)
        ),
    )
    if lexicon.size <= broadcast_terms:
        fingerprinted_df = _fingerprint_by_broadcast(wrapped_df, lexicon, text_columns)
    else:
        fingerprinted_df = _fingerprint_by_join(wrapped_df, lexicon, text_columns)
    output_struct = _with_fields(
        F.col("carried"), dict(zip(column_map.values(), map(F.col, text_columns)))
    )
    return (
        fingerprinted_df.select(output_struct.alias("row"))
        .select("row.*")
        .drop(*column_map.keys() - column_map.values())
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two term sets from their fingerprints. Equal fingerprints give 1.

    Larger term sets intersect more subsets. The number of differing hashes therefore estimates the size of the
    symmetric difference, and the number of subsets that are non-empty for either text estimates the size of the union.
    """
    set_sizes = np.append(0, np.geomspace(1, 1e6, 400))
    expected_subsets = (1 - (1 - SUBSET_DENSITIES) ** set_sizes[:, None]).sum(axis=1)
    size_lookup = F.lit(
        np.interp(
            np.minimum(np.arange(NUM_SUBSETS + 1), NUM_SUBSETS - 0.5),
            expected_subsets,
            set_sizes,
        ).tolist()
    )

    left_hashes, right_hashes = (
        F.regexp_extract_all(column, F.lit(f".{{{HASH_DIGITS}}}"), 0)
        for column in (left, right)
    )
    matching = F.array_compact(
        F.zip_with(left_hashes, right_hashes, lambda x, y: F.when(x == y, x))
    )
    both_empty = F.filter(matching, lambda x: x == EMPTY_HASH)
    difference_size, union_size = (
        size_lookup[NUM_SUBSETS - F.size(subsets)] for subsets in (matching, both_empty)
    )
    return F.when(left == right, 1.0).otherwise(1 - difference_size / union_size)


def _with_fields(struct: Column, fields: Mapping[str, Column]) -> Column:
    for name, value in fields.items():
        struct = struct.withField(name, value)
    return struct


def _fingerprint_by_broadcast(
    wrapped_df: DataFrame, lexicon: Lexicon, text_columns: list[str]
) -> DataFrame:
    lexicon_index = pd.Index(lexicon.terms.toArrow()["term"].to_numpy().view(np.uint64))

    def fingerprint_texts(texts: pa.Array) -> list[str]:
        terms, offsets = _hash_distinct_terms(texts)
        return _compute_fingerprints(
            terms, offsets, lexicon_index.get_indexer(terms) >= 0
        )

    schema = StructType(
        [
            wrapped_df.schema["carried"],
            *(StructField(column, StringType()) for column in text_columns),
        ]
    )
    return map_blocks(
        wrapped_df,
        lambda block: [block[0], *map(fingerprint_texts, block.columns[1:])],
        schema,
        text_columns[0],
    )


def _fingerprint_by_join(
    wrapped_df: DataFrame, lexicon: Lexicon, text_columns: list[str]
) -> DataFrame:
    def explode_terms(block: pa.RecordBatch) -> list:
        terms, offsets = _hash_distinct_terms(block["text"])
        return [block["digest"].take(row_indices(offsets)), terms.view(np.int64)]

    def fingerprint_block(block: pa.RecordBatch) -> list:
        flagged_terms, offsets = from_lists(block["terms"])
        terms = flagged_terms.field("term").to_numpy().view(np.uint64)
        sort_order = np.lexsort((terms, row_indices(offsets)))
        in_lexicon = (
            flagged_terms.field("known").is_valid().to_numpy(zero_copy_only=False)
        )
        return [
            block["digest"],
            _compute_fingerprints(terms[sort_order], offsets, in_lexicon[sort_order]),
        ]

    texts_df = (
        wrapped_df.select(F.explode(F.array(*text_columns)).alias("text"))
        .distinct()
        .withColumn("digest", F.sha2("text", 256))
    )
    terms_df = map_blocks(texts_df, explode_terms, "digest string, term bigint")
    flagged_df = terms_df.join(
        lexicon.terms.withColumn("known", F.lit(True)), "term", "left"
    )
    term_lists_df = flagged_df.groupBy("digest").agg(
        F.collect_list(F.struct("term", "known")).alias("terms")
    )
    fingerprints_df = checkpoint(
        map_blocks(
            term_lists_df,
            fingerprint_block,
            "digest string, fingerprint string",
            "terms",
        )
    )

    result_df = wrapped_df.withColumns(
        {column: F.sha2(column, 256) for column in text_columns}
    )
    for column in text_columns:
        joined_df = result_df.join(
            fingerprints_df.withColumnRenamed("digest", column), column, "left"
        )
        result_df = joined_df.withColumn(
            column, F.coalesce("fingerprint", F.lit(EMPTY_HASH * NUM_SUBSETS))
        ).drop("fingerprint")
    return result_df


def _hash_distinct_terms(texts: pa.Array) -> Ragged:
    """Return the sorted hashes of each text's distinct terms."""
    words = split_words(pc.utf8_lower(texts), TERM_SEPARATORS)
    return distinct_per_row(hash_words(words), words.offsets)


def _compute_fingerprints(
    terms: np.ndarray, offsets: np.ndarray, in_lexicon: np.ndarray
) -> list[str]:
    below_min_terms = row_sums(in_lexicon, offsets, np.int64) < MIN_TERMS
    terms, offsets = filter_rows(
        terms, offsets, in_lexicon | np.repeat(below_min_terms, np.diff(offsets))
    )
    seeds = terms.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, NUM_SUBSETS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    hashes = np.zeros((NUM_SUBSETS, len(offsets) - 1), ">u8")
    for subset_hashes, multiplier, density in zip(
        hashes, multipliers, SUBSET_DENSITIES
    ):
        subset_terms, subset_offsets = filter_rows(
            terms, offsets, seeds * multiplier <= int(density * 0xFFFFFFFF)
        )
        buffer, non_empty = memoryview(
            subset_terms.astype("<u8", copy=False)
        ), np.flatnonzero(np.diff(subset_offsets))
        spans = zip(
            subset_offsets[non_empty].tolist(), subset_offsets[non_empty + 1].tolist()
        )
        subset_hashes[non_empty] = [
            xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in spans
        ]
    return [text_hashes.tobytes().hex() for text_hashes in hashes.T]
