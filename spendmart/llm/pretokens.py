"""Pre-tokenization: split texts into the words within which a byte-level BPE tokenizer applies merges.

The tokenizers library takes about ten microseconds per word. The two common split patterns depend only on the classes
of adjacent characters, so they are vectorized over all bytes of a block. The library still determines each character's
class, and is the fallback for any text that these rules do not cover.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spendmart.llm.ragged import from_strings, lengths_to_offsets, to_lists, to_strings

LETTER, NUMBER, OTHER, SPACE = range(4)
# Suffixes that both patterns treat as a separate word when they follow an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Tokenizer config for words that keep their leading space.
SPACED_WORDS = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}
# Tokenizer config for lowercase words and single digits, with whitespace removed.
BARE_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Matches anything except Latin letters and punctuation that are unchanged by NFC and lowercase to a single character.
NEEDS_NORMALIZATION_PATTERN = r"[^\x00-\x{12F}\x{131}-\x{2FF}\x{2010}-\x{2027}]"
WORD_LIST_TYPE = pa.list_(pa.large_binary())


def byte_alphabet() -> str:
    """Return each byte's character in a byte-level vocabulary: itself if printable, else a code point above U+00FF."""
    code_points = iter(range(256, 512))
    return "".join(
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else chr(next(code_points))
        )
        for byte in range(256)
    )


class WordSplitter:
    """Applies a tokenizer's added tokens, normalizer and pre-tokenizer. `description` is the parsed tokenizer file."""

    def __init__(self, tokenizer: Tokenizer, description: dict):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._style = {
            component: description[component]
            for component in ("normalizer", "pre_tokenizer")
        }
        added_tokens = sorted(
            (token["content"] for token in description["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = "|".join(map(re.escape, added_tokens)) or r"[^\s\S]"
        self._to_bytes = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words, as UTF-8 bytes. An added token counts as one word."""
        if self._style not in (SPACED_WORDS, BARE_WORDS):
            return self._split_by_library(texts)
        is_bare = self._style == BARE_WORDS
        needs_fallback = pc.match_substring_regex(
            texts,
            f"{self._added}|{NEEDS_NORMALIZATION_PATTERN}" if is_bare else self._added,
        )
        split_vectorized = _split_bare_words if is_bare else _split_spaced_words
        if not needs_fallback.true_count:
            return split_vectorized(texts)
        results = [
            split_vectorized(texts.filter(pc.invert(needs_fallback))),
            self._split_by_library(texts.filter(needs_fallback)),
        ]
        return pa.concat_arrays(results).take(
            pc.sort_indices(pc.sort_indices(needs_fallback))
        )

    def _split_by_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (list(self._words_of(text)) for text in texts.to_pylist()), WORD_LIST_TYPE
        )

    def _words_of(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(re.split(f"({self._added})", text)):
            if index % 2:
                yield part.encode()
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    yield word.translate(self._to_bytes).encode("latin-1")


def _classify_characters(characters: list[str]) -> np.ndarray:
    """Classify each character by the probe character the library groups it with, to match its Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {LETTER: "a", NUMBER: "1", OTHER: "!", SPACE: "\n"}
    classes = [
        next(
            char_class
            for char_class, probe in probes.items()
            if len(split(probe + char)) == 1
        )
        for char in characters
    ]
    return np.array(classes, np.uint8)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = _classify_characters([chr(code) for code in range(128)]).tobytes()
    classes = np.frombuffer(bytearray(data).translate(ascii_classes * 2), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    characters = to_strings(data[non_ascii], offsets).dictionary_encode()
    non_ascii_classes = _classify_characters(
        characters.dictionary.cast(pa.large_string()).to_pylist()
    )
    classes[non_ascii] = np.repeat(
        non_ascii_classes[characters.indices.to_numpy()], np.diff(offsets)
    )
    return classes


def _find_class_boundaries(classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a text or a run of one class, plus a final entry marking the end."""
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    return is_boundary


def _mark_contractions(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for distance, byte in enumerate(suffix, 1):
            matches = matches[data[matches + distance] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True


def _split_spaced_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = from_strings(texts)
    classes = _classify_bytes(data)
    is_boundary = _find_class_boundaries(classes, offsets)
    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_last_space = (classes == SPACE) & is_boundary[1:]
    is_last_space[offsets[offsets > 0] - 1] = False
    non_ascii = np.flatnonzero(is_last_space & (data >= 0x80))
    is_boundary[:-1] |= is_last_space & (data < 0x80)
    is_boundary[non_ascii - 1 - (data[non_ascii - 1] < 0xC0)] = True
    is_boundary[1:] &= ~(is_last_space & (data == 0x20))
    _mark_contractions(data, offsets, is_boundary)
    split_points = np.flatnonzero(is_boundary)
    return to_lists(
        to_strings(data, split_points), np.searchsorted(split_points, offsets)
    )


def _split_bare_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = from_strings(pc.utf8_lower(texts))
    classes = _classify_bytes(data)
    is_boundary = _find_class_boundaries(classes, offsets)
    is_boundary[:-1] |= (classes == NUMBER) & (data & 0xC0 != 0x80)
    _mark_contractions(data, offsets, is_boundary)
    split_points = np.flatnonzero(is_boundary)
    is_non_space = classes != SPACE
    word_indices = np.flatnonzero(is_non_space[split_points[:-1]])
    strings = to_strings(
        data[is_non_space], lengths_to_offsets(np.diff(split_points)[word_indices])
    )
    return to_lists(strings, np.searchsorted(split_points[word_indices], offsets))
