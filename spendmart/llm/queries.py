"""Queries that run the operators with their production settings on a directory of input tables.

Where an operator returns full texts or token ids, its query returns a digest of them.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.llm.blocks import map_blocks, select_texts
from spendmart.llm.bpe import decode_documents, encode_documents
from spendmart.llm.fingerprints import add_fingerprints, build_lexicon
from spendmart.llm.language import identify_languages, train_language_model
from spendmart.llm.near_duplicates import find_near_duplicates
from spendmart.llm.neighbours import build_index, search
from spendmart.llm.packing import chunk_documents, pack_chunks
from spendmart.llm.quality import classify_quality
from spendmart.llm.ragged import from_lists
from spendmart.llm.substrings import remove_repeated_passages
from spendmart.llm.token_counts import count_tokens
from spendmart.llm.token_store import read_token_store, write_token_store
from spendmart.llm.vocabulary import Vocabulary, get_tokenizer_path
from spendmart.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
STORE_END_ID = 0
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 2
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir/name.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled as high quality and not labelled as toxic."""
    return (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third of documents marked `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of documents that share 80% of their word bigrams, and the document to keep from each."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(
        F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the whole corpus."""
    documents = read_table(spark, data_dir, "documents")
    return add_fingerprints(select_texts(documents), build_lexicon(documents))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary(get_tokenizer_path(BYTE_TOKENIZER)),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        "ids",
    )
    return (
        decode_documents(encoded_df, vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a new token store, and read back each document's position and the checksum of its ids."""
    store_path = new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(get_tokenizer_path(BYTE_TOKENIZER))
    write_token_store(
        read_table(spark, data_dir, "documents"), store_path, vocabulary, STORE_END_ID
    )

    def add_checksums(block: pa.RecordBatch) -> list:
        ids, offsets = from_lists(block["ids"])
        ids = ids.to_numpy().astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets[:-1], offsets[1:])
        ]
        return [block["doc_id"], block["start"], block["n_tokens"], checksums]

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_blocks(
        read_token_store(spark, store_path), add_checksums, schema, sized_by="ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and the checksum of its ids."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_sequence_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents and split them into chunks that fit in a training sequence."""
    return chunk_documents(
        documents,
        Vocabulary(get_tokenizer_path(WORD_TOKENIZER)),
        SEQUENCE_END_ID,
        SEQUENCE_TOKENS,
    )


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Build the layout described in `packed_pieces` for any DataFrame of documents."""
    chunks_df = build_sequence_chunks(documents)
    digests_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(digests_df, SEQUENCE_TOKENS)
