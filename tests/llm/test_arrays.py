import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmart.llm.blocks import split_into_blocks
from spendmart.llm.parcels import (
    FAN_OUT,
    Mail,
    ShuffleRoute,
    ShardedJoin,
    serialize_arrays,
    unpack,
)
from spendmart.llm.words import hash_spans, hash_words, split_words
from tests.llm.corpus import split_on_whitespace
from tests.support.compare import collect_sorted


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \n\t\x00é ", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert np.diff(words.offsets).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    hashes = hash_words(words).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_span_hash_is_order_sensitive_and_position_independent():
    hashes = hash_words(split_words(pa.array(["a b c b a b"])))
    first_hash, reversed_hash, repeated_hash = hash_spans(
        hashes, np.array([0, 3, 4]), np.array([2, 5, 6])
    )
    assert first_hash == repeated_hash != reversed_hash


def test_serialization_round_trip_preserves_values_and_types():
    arrays = [
        np.array([-(2**63), 5]),
        np.zeros(0, np.uint32),
        np.arange(100_000, dtype=np.int32)[::2],
    ]
    arrays += [
        np.array([2**64 - 1, 0, 7], np.uint64),
        pa.array([b"cut", b"", b"x" * 999], pa.large_binary())[1:],
    ]
    assert list(map(pa.array, unpack(serialize_arrays(arrays)))) == list(
        map(pa.array, arrays)
    )


def test_task_fan_out_is_bounded_with_many_shards(spark):
    shards = np.arange(0, 10**7, 50)
    destinations, _ = ShuffleRoute(10**7).post(
        Mail.write(-1, shards, [shards]), origin=-1
    )
    assert 100 < len(destinations) <= FAN_OUT


def test_sharded_join_returns_responses_to_each_block_in_order(spark, any_route):
    def build_requests(block):
        ids = block["doc_id"].to_numpy()
        return (
            [ids],
            np.repeat(np.arange(9), len(ids)),
            [(ids + np.arange(9)[:, None]).ravel()],
        )

    def merge(context, responses):
        return [*context, responses[0].reshape(9, -1).T.tolist()]

    join = ShardedJoin(
        build_requests,
        lambda req, _: [-req[0]],
        merge,
        "id bigint, found array<bigint>",
        9,
        block_bytes=300,
    )
    result_df = join.run(
        spark.range(60).selectExpr("id AS doc_id", "'' AS text"), text_bytes=60 * 64
    )
    assert collect_sorted(result_df) == [
        (doc_id, [-doc_id - shard for shard in range(9)]) for doc_id in range(60)
    ]


def test_blocks_are_size_bounded_and_preserve_rows():
    texts = ["x" * 5000, *[""] * 100, "y" * 10]
    blocks = [
        block["text"].to_pylist()
        for block in split_into_blocks([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert sum(blocks, []) == texts
    assert len(blocks[0]) == 1 and max(map(len, blocks)) <= 16
