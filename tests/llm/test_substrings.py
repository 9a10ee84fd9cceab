from hashlib import sha256

import numpy as np

from spendmart.llm import queries
from spendmart.llm.substrings import count_min_estimates, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    with_doc_ids,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import sort_rows, collect_sorted

SHARED_PASSAGE = generate_text(-1, 60)
ROWS = with_doc_ids(
    [
        *(
            f"{generate_text(seed, 30)}\n{SHARED_PASSAGE}\t{generate_text(seed + 100, seed)}"
            for seed in range(40)
        ),
        *(mutate_text(generate_text(7, 200, "bb"), seed, 4) for seed in range(10)),
        *EDGE_CASE_TEXTS * 2,
        generate_text(8, 30_000) + " " + generate_text(8, 30_000)[:2000],
    ]
)


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        words, removed_indices = split_on_whitespace(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append((doc_id, len(words), len(removed_indices), deduped_text))
    return results


def test_count_min_sketch_never_underestimates_and_filters_most_unique_keys():
    keys = np.random.default_rng(0).integers(1 << 32, size=50_000, dtype=np.uint32)
    keys = np.concatenate([keys, keys[:500], keys[:5]])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(keys)
    assert (estimates >= counts[inverse]).all()
    assert 0 < (estimates[counts[inverse] == 1] > 1).mean() < 0.03


def test_matches_brute_force_across_blocks_and_shards(
    spark, many_partitions, any_route
):
    rows = [*ROWS, ROWS[0], (ROWS[1][0], SHARED_PASSAGE)]
    deduped_df = remove_repeated_passages(
        documents(spark, [*rows, (None, SHARED_PASSAGE)]), window=5, block_bytes=8000
    )
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in deduped_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, 5))


def test_query_hashes_deduplicated_text(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (*fields, sha256(deduped_text.encode()).hexdigest())
        for *fields, deduped_text in brute_force(ROWS, 20)
    ]
    assert collect_sorted(queries.repeated_passages(spark, str(tmp_path))) == expected


def test_preserves_remaining_text_and_passthrough_columns(spark):
    rows = [(2, " x\n\na  b\tc y\n"), (1, "a b c "), (3, "A b c"), (4, None)]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=3, carry=["address", "n_words"]
    )
    assert deduped_df.columns == ["doc_id", "text", "address", "n_words", "n_removed"]
    assert collect_sorted(deduped_df) == [
        (1, "a b c ", "other", 3, 0),
        (2, " x\n\ny\n", "other", 5, 3),
        (3, "A b c", "other", 3, 0),
        (4, "", "other", 0, 0),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert collect_sorted(remove_repeated_passages(documents(spark, []))) == []
    assert collect_sorted(remove_repeated_passages(documents(spark, [(1, None)]))) == [
        (1, "", 0, 0)
    ]
