"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spendmart.llm.ragged import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# Odd 64-bit multipliers, one for each of the independent hashes that make up a 128-bit fingerprint.
HASH_SEEDS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` contains words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, translation: bytes | None = None) -> WordSpans:
    """Split `texts` into words after applying the optional `bytes.maketrans` table to their UTF-8 bytes."""
    data, text_offsets = from_strings(texts)
    if translation:
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
    is_word_byte = np.zeros(len(data) + 2, bool)
    is_word_byte[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    same_word = is_word_byte[:-1] & is_word_byte[1:]
    same_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte[1:] & ~same_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~same_word)
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_words(words: WordSpans, seed_index: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each word, processing it in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(words.data) + 1, "<u8", padded, strides=1)

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (chunk_view[chunk_starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * HASH_SEEDS[seed_index]
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_idx] - 1) >> 3
    chunk_starts = np.repeat(words.starts[long_idx], extra_chunks) + 8 * concat_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    hashes[long_idx] += row_sums(
        hash_chunks(
            chunk_starts, np.repeat(words.ends[long_idx], extra_chunks) - chunk_starts
        ),
        lengths_to_offsets(extra_chunks),
    )
    return hashes


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed_index: int = 0
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each span `hashes[start:end]`, using prefix sums for constant time per span."""
    base = HASH_SEEDS[seed_index]
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
