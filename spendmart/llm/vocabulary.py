"""A byte-level BPE tokenizer as arrays that travel with a task, and rank-synchronous merging over many words."""

import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spendmart.llm.pretokens import WordSplitter, byte_alphabet
from spendmart.llm.ragged import (
    Ragged,
    from_lists,
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    take_rows,
)

NO_RANK = np.iinfo(np.uint32).max
# Encoding a block takes about twenty times its size in memory.
TOKEN_BLOCK_BYTES = 3 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """The tokenizer file `name` in `folder`, which defaults to the environment's TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """Gives the ids that the tokenizers library gives for the file at `path` with `add_special_tokens=False`.

    Only the submitting machine needs the file. Raises ValueError for a tokenizer that is not plain byte-level BPE.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        description = json.loads(content)
        _validate_byte_level_bpe(description)
        model = description["model"]
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        added = {
            token["content"].encode(): token["id"]
            for token in description["added_tokens"]
        }

        self.pieces = _build_token_bytes_table(ids, word_end, added)
        self.id_type = np.min_scalar_type(len(self.pieces))
        self._splitter = WordSplitter(Tokenizer.from_str(content), description)
        self._byte_ids = np.array(
            [ids[character] for character in byte_alphabet()], self.id_type
        )
        self._last_byte_ids = np.array(
            [ids[character + word_end] for character in byte_alphabet()], self.id_type
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], self.id_type
        )
        self._added, self._added_ids = pa.array(added, pa.large_binary()), np.array(
            [*added.values()], self.id_type
        )

    def distinct_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words of `texts`, which of them stands at each position, and each text's offset in those."""
        words, offsets = from_lists(self._splitter.split(texts))
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), offsets

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """The ids of each text, followed by `end_id` if there is one."""
        words, positions, offsets = self.distinct_words(texts)
        ids, word_offsets = take_rows(*self.encode_words(words), positions)
        ids = ids.astype(np.int32)
        offsets = word_offsets[offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_words(self, words: pa.Array) -> Ragged:
        """The ids of each word. No word may be empty."""
        added = pc.index_in(words, self._added)
        data, offsets = from_strings(pc.if_else(added.is_valid(), b"?", words))
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        symbols[offsets[pc.indices_nonzero(added.is_valid())]] = self._added_ids[
            added.drop_null()
        ]
        return self._merge(symbols, offsets)

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> Ragged:
        """In each step every word merges its own lowest-ranked pair; words with no ranked pair leave the arrays."""
        result = np.empty_like(symbols)
        result_lengths = np.diff(offsets)
        words = np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        ranks = np.full(len(symbols), NO_RANK, np.uint32)
        changed = np.ones(len(symbols), bool)
        while len(words):
            bounds = lengths_to_offsets(lengths)
            stale = np.flatnonzero(changed[:-1] | changed[1:])
            pairs = symbols[stale].astype(np.int64) << 32 | symbols[stale + 1]
            ranks[stale] = self._pairs.get_indexer(pairs).astype(np.uint32)
            ranks[bounds[1:] - 1] = NO_RANK

            lowest = np.minimum.reduceat(ranks, bounds[:-1])
            done = lowest == NO_RANK
            wanted = np.repeat(lowest, lengths)
            staying = wanted != NO_RANK
            result[concat_ranges(offsets[words[done]], lengths[done])] = symbols[
                ~staying
            ]
            result_lengths[words[done]] = lengths[done]

            left = _drop_overlapping_pairs(np.flatnonzero((ranks == wanted) & staying))
            symbols[left] = self._merged_ids[ranks[left]]
            changed = np.zeros(len(symbols), bool)
            changed[left], staying[left + 1] = True, False
            words = words[~done]
            lengths = np.add.reduceat(staying, bounds[:-1], dtype=np.int32)[~done]
            kept = np.flatnonzero(staying)
            symbols = symbols[kept]
            ranks = ranks[kept]
            changed = changed[kept]
        return result[concat_ranges(offsets[:-1], result_lengths)], lengths_to_offsets(
            result_lengths
        )


def _drop_overlapping_pairs(left: np.ndarray) -> np.ndarray:
    """Of pairs that begin at neighbouring symbols, as in "aaaaa", every other one from the first."""
    run_start = np.maximum.accumulate(np.where(np.diff(left, prepend=-2) > 1, left, 0))
    return left[(left - run_start) & 1 == 0]


def _build_token_bytes_table(
    ids: dict[str, int], word_end: str, added: dict[bytes, int]
) -> pa.Array:
    """The bytes that each id stands for. A mark for the end of a word stands for a space."""
    to_bytes = {ord(character): byte for byte, character in enumerate(byte_alphabet())}
    spelled = {
        piece.replace(word_end, " ") if word_end else piece: number
        for piece, number in ids.items()
    }
    pieces = {
        number: piece.translate(to_bytes).encode("latin-1", "replace")
        for piece, number in spelled.items()
    }
    pieces.update({number: content for content, number in added.items()})
    return pa.array(
        [pieces.get(number, b"") for number in range(max(pieces) + 1)],
        pa.large_binary(),
    )


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(
        description["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    options = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    for token in description["added_tokens"]:
        options += [
            option for option in ("single_word", "lstrip", "rstrip") if token[option]
        ]
        options += (
            ["normalized"] if token["normalized"] and description["normalizer"] else []
        )
    if options:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(options)))}"
        )
