"""Language identification with a linear softmax classifier over averaged embeddings of hashed subwords.

Probabilities are calibrated, and low-confidence predictions are rejected.
The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendmart.llm.blocks import clean_text, map_blocks, select_texts
from spendmart.llm.ragged import (
    Ragged,
    from_lists,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    take_rows,
)
from spendmart.llm.words import HASH_SEEDS, LOW_BYTE_MASKS
from spendmart.operators.joins import lookup

UNDETERMINED = "und"
BUCKET_BITS = 18
# Subwords are byte n-grams of these sizes, taken from a lowercased word padded with a space on each side.
SUBWORD_BYTES = (2, 3, 5)
SUBWORD_BLOCK_BYTES = 3 << 19
EMBEDDING_DIM = 16
BATCH_SIZE = 16
LEARNING_RATE = 1.0
# Training excerpt lengths in characters. Short excerpts keep the model calibrated on short texts too.
EXCERPT_CHARS = (8, 16, 32, 64, 128, 256)
HOLDOUT_INTERVAL = 5
SHARPNESS_GRID = np.geomspace(1 / 16, 64, 21)
HALFWAY_GRID = (0, 10, 30, 100, 300, 1000)
THRESHOLD_GRID = np.linspace(0.5, 0.99, 50)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose logits are the mean of a text's subword `embeddings` multiplied by `weights`.

    Calibration scales the logits by `sharpness * n / (n + halfway)` for n subwords, since short texts provide less
    evidence. Predictions with a probability below `threshold` are rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    halfway: float = 0.0
    threshold: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each full text, embedding each distinct word once."""
        words, word_indices, text_offsets = _dictionary_encode_words(texts)
        buckets, bucket_offsets = _hash_subwords(words)
        counts = row_sums(np.diff(bucket_offsets)[word_indices], text_offsets)
        sums = [
            row_sums(
                row_sums(dim[buckets], bucket_offsets)[word_indices],
                text_offsets,
                np.float64,
            )
            for dim in self.embeddings
        ]
        return (
            np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None] @ self.weights,
            counts,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _calibrated_probabilities(
            *self.logits(texts), self.sharpness, self.halfway
        )


def train_language_model(
    labelled_df: DataFrame,
    max_documents: int = 6000,
    updates: int = 4000,
    error_cost: float = 1.5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` of at most `max_documents` rows, balanced across languages.

    Rows are sampled by text hash, so the model is independent of ids, row order and partitioning. Rows with a null
    `lang` or no letters are ignored, and duplicates count once. If no rows remain, the model always predicts `und`.
    SGD runs for `updates` steps. A fifth of the sample is held out to calibrate probabilities and to pick the
    threshold that maximises utility, where a correct prediction gains 1 and an incorrect one costs `error_cost`.
    """
    sample = (
        _sample_by_language(labelled_df, max_documents)
        .toArrow()
        .sort_by([("lang", "ascending"), ("hash", "ascending")])
    )
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1, 1 << BUCKET_BITS), np.float32),
            np.zeros((1, 1)),
        )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rank_in_language = np.arange(1, len(labels) + 1) - np.searchsorted(labels, labels)
    is_holdout = np.repeat(rank_in_language % HOLDOUT_INTERVAL == 0, len(EXCERPT_CHARS))
    excerpts = sample["excerpts"].combine_chunks().flatten()
    labels = np.repeat(labels, len(EXCERPT_CHARS))

    embeddings, weights = _fit_sgd(
        excerpts.filter(~is_holdout), labels[~is_holdout], len(languages), updates, seed
    )
    # With fewer languages than dimensions, QR decomposition shrinks the embeddings without changing the logits.
    basis, weights = np.linalg.qr(weights)
    uncalibrated = LanguageModel(
        tuple(languages), np.ascontiguousarray((embeddings @ basis).T), weights
    )
    if not is_holdout.any():
        return uncalibrated
    calibration = _calibrate(
        *uncalibrated.logits(excerpts.filter(is_holdout)),
        labels[is_holdout],
        error_cost
    )
    return LanguageModel(
        uncalibrated.languages,
        uncalibrated.embeddings,
        uncalibrated.weights,
        *calibration
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's `doc_id`, most likely language `lang_pred`, probability `score` and `accepted` flag.

    Predictions use only the text. Ties go to the language that sorts first. Null texts and texts without letters get
    `und` with score 0 and are not accepted; the same applies to all texts if the model had no training data.
    Duplicate rows each get a result; rows with a null id are dropped.
    """

    def predict_block(block: pa.RecordBatch) -> list:
        probabilities = model.probabilities(block["text"])
        has_letters = pc.match_substring_regex(block["text"], r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letters,
            np.array(model.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.where(predictions != UNDETERMINED, probabilities.max(axis=1), 0)
        return [block["doc_id"], predictions, scores, scores >= model.threshold]

    schema = "doc_id bigint, lang_pred string, score double, accepted boolean"
    return map_blocks(
        select_texts(documents), predict_block, schema, size=SUBWORD_BLOCK_BYTES
    )


def _sample_by_language(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample documents roughly round-robin across languages, returning their `lang`, `hash` and `excerpts`."""
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), clean_text().alias("text")
    )
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumns(
        {"hash": F.xxhash64("text"), "chars": F.length("text")}
    )
    distinct_df = hashed_df.select("lang", "hash").distinct()

    # Hashes are uniform, so this approximates a row's rank within its language without a per-language sort.
    approx_rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("count")
    counted_df = lookup(
        distinct_df, distinct_df.groupBy("lang").count(), ["lang"], "inner"
    )
    sampled_df = hashed_df.join(
        F.broadcast(
            counted_df.orderBy(approx_rank, "lang", "hash").limit(max_documents)
        ),
        ["lang", "hash"],
    )

    def extract_excerpt(size: int) -> Column:
        start = F.pmod(
            F.xxhash64("hash", F.lit(size)),
            F.greatest(F.col("chars") - size, F.lit(0)) + 1,
        )
        return F.substring("text", start.cast("int") + 1, F.lit(size))

    return sampled_df.select(
        "lang", "hash", F.array(*map(extract_excerpt, EXCERPT_CHARS)).alias("excerpts")
    ).distinct()


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words, offsets = from_lists(pc.ascii_split_whitespace(texts))
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets


def _hash_subwords(words: pa.Array) -> Ragged:
    """Hash each word's subwords into buckets: one n-gram per size and start byte, truncated at the end of the word."""
    data, offsets = from_strings(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(words.cast(pa.string())), " ", ""
        )
    )
    counts = np.where(np.diff(offsets) > 2, np.diff(offsets) - 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )[starts]
    windows &= LOW_BYTE_MASKS[np.minimum(np.repeat(offsets[1:], counts) - starts, 8)]
    buckets = [
        ((windows & LOW_BYTE_MASKS[size]) + (size << 56)) * HASH_SEEDS[0]
        >> 64 - BUCKET_BITS
        for size in SUBWORD_BYTES
    ]
    return np.stack(buckets, axis=1).ravel().view(np.int64), lengths_to_offsets(
        counts * len(SUBWORD_BYTES)
    )


def _fit_sgd(
    excerpts: pa.Array, labels: np.ndarray, num_classes: int, updates: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with mini-batch SGD, decaying the learning rate linearly to zero."""
    words, word_indices, text_offsets = _dictionary_encode_words(excerpts)
    buckets, bucket_offsets = _hash_subwords(words)
    buckets, bucket_offsets = take_rows(
        buckets.astype(np.int32), bucket_offsets, word_indices
    )
    starts = bucket_offsets[text_offsets[:-1]]
    counts = np.diff(bucket_offsets[text_offsets])

    rng = np.random.default_rng(seed)
    # Unseen subwords keep a zero embedding, so they do not favour any language.
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((EMBEDDING_DIM, num_classes), np.float32)
    for learning_rate in np.linspace(
        LEARNING_RATE, 0, updates, endpoint=False, dtype=np.float32
    ):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        active_buckets, columns = np.unique(
            buckets[concat_ranges(starts[batch], counts[batch])], return_inverse=True
        )
        flat_indices = (
            np.repeat(np.arange(BATCH_SIZE) * len(active_buckets), counts[batch])
            + columns
        )
        occurrences = np.bincount(
            flat_indices, minlength=BATCH_SIZE * len(active_buckets)
        ).reshape(BATCH_SIZE, -1)
        pooling_matrix = (occurrences / np.maximum(counts[batch], 1)[:, None]).astype(
            np.float32
        )

        hidden = pooling_matrix @ embeddings[active_buckets]
        logit_grads = _softmax(hidden @ weights)
        logit_grads[np.arange(BATCH_SIZE), labels[batch]] -= 1
        embeddings[active_buckets] -= pooling_matrix.T @ (
            learning_rate * logit_grads @ weights.T
        )
        weights -= learning_rate / BATCH_SIZE * hidden.T @ logit_grads
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, counts: np.ndarray, labels: np.ndarray, error_cost: float
) -> tuple[float, float, float]:
    """Grid-search the maximum-likelihood `sharpness` and `halfway`, then the threshold with the highest utility."""

    def log_likelihood(params: tuple[float, float]) -> float:
        return np.log(
            _calibrated_probabilities(logits, counts, *params)[
                np.arange(len(labels)), labels
            ]
            + 1e-3
        ).sum()

    sharpness, halfway = max(product(SHARPNESS_GRID, HALFWAY_GRID), key=log_likelihood)
    probabilities = _calibrated_probabilities(logits, counts, sharpness, halfway)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    threshold = max(
        THRESHOLD_GRID,
        key=lambda cutoff: np.where(is_correct, 1, -error_cost)[scores >= cutoff].sum(),
    )
    return float(sharpness), float(halfway), float(threshold)


def _calibrated_probabilities(
    logits: np.ndarray, counts: np.ndarray, sharpness: float, halfway: float
) -> np.ndarray:
    return _softmax(
        logits * (sharpness * counts / np.maximum(counts + halfway, 1))[:, None]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
