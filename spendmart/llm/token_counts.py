"""Count tokens without materializing each document's token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendmart.llm.blocks import map_blocks, select_texts
from spendmart.llm.ragged import row_sums
from spendmart.llm.vocabulary import TOKEN_BLOCK_BYTES, Vocabulary


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, in one pass without a shuffle.

    Each block's distinct words are stored as ragged arrays, and BPE merges are applied to all of them at once in rank
    order. A document's token count is the number of symbols left in its words after merging. A special token's string
    inside a text counts as one token. Null and empty texts have zero bytes and zero tokens, duplicate rows are counted
    separately, and rows with a null id are dropped.
    """

    def count_block_tokens(block: pa.RecordBatch) -> list:
        words, word_indices, offsets = vocabulary.distinct_words(block["text"])
        _, word_offsets = vocabulary.encode_words(words)
        return [
            block["doc_id"],
            pc.binary_length(block["text"]),
            row_sums(np.diff(word_offsets)[word_indices], offsets),
        ]

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    return map_blocks(
        select_texts(documents), count_block_tokens, schema, size=TOKEN_BLOCK_BYTES
    )
