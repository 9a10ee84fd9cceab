import json
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException

from spendmart.llm import queries
from spendmart.llm.bpe import decode_documents, encode_documents
from spendmart.llm.token_counts import count_tokens
from spendmart.llm.token_store import read_token_store, write_token_store
from spendmart.llm.vocabulary import Vocabulary, get_tokenizer_path
from spendmart.session import create_small_df
from tests.llm.conftest import TokenizerPair
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support.compare import sort_rows, collect_sorted

FRAGMENTS = [
    *"' \n\t 　\u0085\x1caZé́İΣ12½!中😀’dm",
    "  ",
    "'s",
    "'re",
    "'ll",
    "aaaaa",
    "<|endoftext|>",
]
ROWS = with_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 40, lang) for seed in range(9) for lang in ("aa", "bb")),
        generate_text(0, 60_000),
    ]
)
ROWS_WITH_DUPLICATES = [*ROWS, ROWS[4], (ROWS[4][0], "the same id")]
NULL_ID_ROW = (None, "no id")


def encode_texts(tokenizers: TokenizerPair, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizers.vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, max_examples=150)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_token_ids_match_reference_for_arbitrary_text(byte_bpe, word_bpe, texts):
    for tokenizers in (byte_bpe, word_bpe):
        assert encode_texts(tokenizers, texts) == [
            tokenizers.expected_ids(text) for text in texts
        ]


def test_tokenization_matches_reference_for_common_unicode_scripts(byte_bpe, word_bpe):
    texts = [
        f"A{chr(code_point)}b {chr(code_point) * 2} 1" for code_point in range(0x2100)
    ]
    for tokenizers in (byte_bpe, word_bpe):
        assert encode_texts(tokenizers, texts) == [
            tokenizers.expected_ids(text) for text in texts
        ]


def write_modified_tokenizer(output_dir: Path, section: str, **overrides) -> Path:
    config = json.loads(get_tokenizer_path(queries.BYTE_TOKENIZER).read_text())
    config[section] |= overrides
    (output_dir / "tokenizer.json").write_text(json.dumps(config))
    return output_dir / "tokenizer.json"


def test_unsupported_pre_tokenizer_falls_back_to_library(tmp_path):
    tokenizers = TokenizerPair(
        write_modified_tokenizer(tmp_path, "pre_tokenizer", add_prefix_space=True)
    )
    assert encode_texts(tokenizers, EDGE_CASE_TEXTS[1:]) == [
        tokenizers.expected_ids(text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary(write_modified_tokenizer(tmp_path, "model", dropout=0.1))


def test_token_counts_match_reference(spark, byte_bpe):
    counts_df = count_tokens(
        documents(spark, [*ROWS_WITH_DUPLICATES, NULL_ID_ROW]), byte_bpe.vocabulary
    )
    assert collect_sorted(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(byte_bpe.expected_ids(text)))
        for doc_id, text in ROWS_WITH_DUPLICATES
    )


def test_invalid_utf8_counts_as_replacement_characters(spark, byte_bpe):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF62' AS string) AS text")
    assert collect_sorted(count_tokens(invalid_df, byte_bpe.vocabulary)) == [
        (1, 5, len(byte_bpe.expected_ids("a�b")))
    ]


def test_encoded_documents_match_reference_and_round_trip(
    spark, byte_bpe, many_partitions, any_route
):
    encoded_df = encode_documents(
        documents(spark, [*ROWS_WITH_DUPLICATES, NULL_ID_ROW]),
        byte_bpe.vocabulary,
        shard_bytes=50_000,
    )
    decoded_df = decode_documents(
        encoded_df.selectExpr("*", "ids AS copy"), byte_bpe.vocabulary
    )
    assert collect_sorted(decoded_df) == sort_rows(
        (doc_id, byte_bpe.expected_ids(text), text or "")
        for doc_id, text in ROWS_WITH_DUPLICATES
    )


def test_null_and_empty_texts_have_no_token_ids(spark, byte_bpe):
    assert collect_sorted(
        encode_documents(documents(spark, [(1, None), (2, "")]), byte_bpe.vocabulary)
    ) == [(1, []), (2, [])]


def test_decoding_matches_reference_for_edge_case_token_ids(spark, byte_bpe):
    partial_char_ids = byte_bpe.expected_ids("😀")[:1]
    rows = [
        (1, None, "old"),
        (2, [64, None, -1, 10**6, 65], "old"),
        (3, partial_char_ids, "old"),
    ]
    decoded_df = decode_documents(
        create_small_df(spark, rows, "n int, ids array<int>, text string"),
        byte_bpe.vocabulary,
    )
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, "ab"),
        (3, byte_bpe.library.decode(partial_char_ids)),
    ]


def test_round_trip_query_hashes_token_ids_and_text(spark, byte_bpe, tmp_path):
    documents(spark, ROWS[:10]).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in ROWS[:10]:
        ids = byte_bpe.expected_ids(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(queries.bpe_round_trip(spark, str(tmp_path))) == expected


def test_token_store_returns_ids_in_document_order(spark, byte_bpe, tmp_path):
    store_path = str(tmp_path / "store")
    write_token_store(
        documents(spark, [*ROWS_WITH_DUPLICATES, NULL_ID_ROW]),
        store_path,
        byte_bpe.vocabulary,
        7,
        file_text_bytes=100_000,
    )

    rows = sorted((doc_id, text or "") for doc_id, text in ROWS_WITH_DUPLICATES)
    ids_per_doc = [[*byte_bpe.expected_ids(text), 7] for _, text in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert collect_sorted(read_token_store(spark, store_path)) == expected

    files = sorted(Path(store_path, "tokens").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            documents(spark, ROWS[:1]), store_path, byte_bpe.vocabulary, 7
        )


def test_token_store_lookup_is_pushed_down_to_indexed_stripes(
    spark, byte_bpe, tmp_path, capsys
):
    corpus_df = spark.range(0, 12_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )

    def write_and_open_store(name: str, options: dict[str, str]) -> orc.ORCFile:
        options = {"orc.stripe.size": "100000", **options}
        write_token_store(
            corpus_df, f"{tmp_path}/{name}", byte_bpe.vocabulary, 0, orc_options=options
        )
        return orc.ORCFile(*Path(tmp_path, name, "tokens").glob("*.orc"))

    bloom_file = write_and_open_store("store", {})
    no_bloom_file = write_and_open_store("plain", {"orc.bloom.filter.columns": ""})
    assert (bloom_file.file_version, bloom_file.row_index_stride) == (
        "0.12",
        1000,
    ) and bloom_file.nstripes > 1
    assert bloom_file.content_length > no_bloom_file.content_length + 5000

    filtered_df = read_token_store(spark, f"{tmp_path}/store").filter(
        "doc_id IN (4000, 4001)"
    )
    filtered_df.explain("formatted")
    assert "In(doc_id, [4000,4001])" in capsys.readouterr().out
    assert collect_sorted(filtered_df, "doc_id") == [(4000,)]


def test_empty_input_returns_no_tokens(spark, byte_bpe, tmp_path):
    empty_df = documents(spark, [])
    vocabulary = byte_bpe.vocabulary
    write_token_store(empty_df, str(tmp_path), vocabulary, 0)
    assert collect_sorted(read_token_store(spark, str(tmp_path))) == []
    assert collect_sorted(count_tokens(empty_df, vocabulary)) == []
    assert (
        collect_sorted(
            decode_documents(encode_documents(empty_df, vocabulary), vocabulary)
        )
        == []
    )
