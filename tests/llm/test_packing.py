import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmart.llm import queries
from spendmart.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from spendmart.llm.packing_plan import (
    nonnegative_least_squares,
    plan_sequences,
    solve_mixture,
)
from spendmart.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_doc_ids, generate_text
from tests.support.compare import collect_sorted


@pytest.mark.parametrize("seed", range(5))
def test_nonnegative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 30))
    target = rng.random(12) - 0.2
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.allclose(neg_gradient[solution > 0], 0, atol=1e-6)
    )


def test_mixture_beats_greedy_packing_on_adversarial_input():
    histogram = {130: 600, 68: 600, 66: 600, 60: 1200}
    assert dict(solve_mixture(histogram, 256, 4)) == {
        (130, 66, 60): 600,
        (68, 68, 60, 60): 300,
    }
    mixture_count, greedy_count = (
        sum(pattern.repeats for pattern in plan_sequences(histogram, 256, depth))
        for depth in (4, 1)
    )
    assert mixture_count == 900 < greedy_count


@settings(deadline=None, database=None, max_examples=50)
@given(st.dictionaries(st.integers(1, 1000), st.integers(1, 10**9), max_size=40))
def test_plan_packs_each_chunk_once_within_capacity(histogram):
    packed_counts = Counter()
    for padding, length_counts, repeats in plan_sequences(histogram, 1000, 3):
        assert (
            0
            <= padding
            == 1000 - sum(length * count for length, count in length_counts)
            and repeats > 0
        )
        for length, count in length_counts:
            packed_counts[length] += count * repeats
    assert packed_counts == histogram


def test_sequences_contain_all_tokens_with_little_padding(
    spark, word_bpe, many_partitions
):
    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(seed, seed % 70) for seed in range(300)),
            *["a tie"] * 50,
            generate_text(0, 20_000),
        ]
    )
    rows.append(rows[20])
    chunks_df = chunk_documents(
        documents(spark, [*rows, (None, "no id")]), word_bpe.vocabulary, 2, 128
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'other' AS offset", "'other' AS rank"), 128
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text in rows:
        ids = [*word_bpe.expected_ids(text), 2]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 128], "other")
            for start in range(0, len(ids), 128)
        ]
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id][row.offset :][: row.length],
            row.rank,
        )
        for row in packed_df.collect()
    ]
    assert sorted(actual) == sorted(expected)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 128
    )
    assert (
        sum(map(len, sequences.values()))
        == sum(len(chunk[3]) for chunk in expected)
        > 0.99 * 128 * len(sequences)
    )


def test_layout_reports_checksums_of_little_endian_token_ids(spark, word_bpe):
    ids = [*word_bpe.expected_ids("Some text"), 2]
    checksum = zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))
    assert collect_sorted(
        queries.build_packing_layout(documents(spark, [(5, "Some text")]))
    ) == [(5, 0, 3, checksum, 3, 0, 0)]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            create_small_df(
                spark, [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
            ),
            8,
        )


def test_empty_input_returns_no_chunks(spark):
    assert collect_sorted(queries.build_packing_layout(documents(spark, []))) == []
