"""BPE encoding using a sharded table of distinct corpus words, and decoding using a token piece lookup table."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spendmart.llm.blocks import (
    map_blocks,
    compute_partition_count,
    select_texts,
    estimate_text_bytes,
)
from spendmart.llm.parcels import Arrays, ShardedJoin
from spendmart.llm.ragged import from_lists, from_strings, to_lists, to_strings
from spendmart.llm.vocabulary import Vocabulary
from spendmart.llm.words import WordSpans, hash_words

# Input text per shard of the word table. This bounds the shard size even if every word is unique.
SHARD_TEXT_BYTES = 16 << 20
# Words repeat, so larger blocks shuffle fewer distinct words per input byte.
SPLIT_BLOCK_BYTES = 6 << 20
DECODE_BLOCK_IDS = 1 << 20


def encode_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, shard_bytes: int = SHARD_TEXT_BYTES
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, encoding every distinct word in the corpus exactly once.

    Each block splits its texts into words and hash-partitions the distinct words across shards. A shard encodes each
    word once, regardless of how many blocks requested it. The blocks then join the token IDs back by position.

    Special token strings in a text map to their token IDs. Null and empty texts produce no tokens, duplicate rows are
    each encoded, and rows with a null `doc_id` are dropped.
    """
    texts_df = select_texts(documents_df)
    text_bytes = estimate_text_bytes(texts_df)
    shard_count = compute_partition_count(
        documents_df.sparkSession, text_bytes, shard_bytes
    )

    def build_requests(block: pa.RecordBatch) -> tuple[Arrays, np.ndarray, Arrays]:
        words, positions, offsets = vocabulary.distinct_words(block["text"])
        data, byte_offsets = from_strings(words)
        shards = (
            hash_words(WordSpans(data, byte_offsets[:-1], byte_offsets[1:], offsets))
            % shard_count
        )
        sort_order = np.argsort(shards, kind="stable").astype(np.uint32)
        return (
            [block["doc_id"].to_numpy(), offsets, positions, sort_order],
            shards[sort_order],
            [words.take(sort_order)],
        )

    def encode_shard(requests: Arrays, _: list[Arrays]) -> Arrays:
        words = requests[0].dictionary_encode()
        return [
            to_strings(*vocabulary.encode_words(words.dictionary)).take(words.indices)
        ]

    def assemble_documents(context: Arrays, responses: Arrays) -> list:
        doc_ids, offsets, positions, sort_order = context
        encoded_words = (
            responses[0].take(np.argsort(sort_order)[positions])
            if responses
            else pa.array([], pa.binary())
        )
        token_ids, word_offsets = from_strings(encoded_words, vocabulary.id_type)
        return [doc_ids, to_lists(token_ids, word_offsets[offsets])]

    join = ShardedJoin(
        build_requests,
        encode_shard,
        assemble_documents,
        "doc_id bigint, ids array<int>",
        shard_count,
        SPLIT_BLOCK_BYTES,
    )
    return join.run(texts_df, text_bytes)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `ids` column and any existing `text` column with the decoded `text`, including special tokens.

    The piece table is only as large as the vocabulary, so it is sent to every task for a map-side lookup.
    Null and unknown token IDs are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    pieces = vocabulary.pieces
    input_df = encoded_df.drop("text")

    def decode_block(block: pa.RecordBatch) -> list:
        token_ids, offsets = from_lists(block["ids"])
        in_vocabulary = pc.and_(
            pc.greater_equal(token_ids, 0), pc.less(token_ids, len(pieces))
        )
        data, byte_offsets = from_strings(
            pieces.take(pc.if_else(in_vocabulary, token_ids, None)).fill_null(b"")
        )
        texts = [
            raw_text.decode(errors="replace")
            for raw_text in to_strings(data, byte_offsets[offsets]).to_pylist()
        ]
        return [*block.drop_columns(["ids"]).columns, texts]

    schema = StructType([*input_df.drop("ids").schema]).add("text", "string")
    return map_blocks(
        input_df, decode_block, schema, sized_by="ids", size=DECODE_BLOCK_IDS
    )
