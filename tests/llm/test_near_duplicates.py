import random
from itertools import combinations

from spendmart.llm.linking import link_within_groups
from spendmart.llm.near_duplicates import (
    find_near_duplicates,
    compute_collision_threshold,
)
from spendmart.session import create_small_df
from spendmart.storage.scratch import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    with_doc_ids,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import sort_rows, collect_sorted


def expected_component_roots(
    ids: set[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_on_whitespace(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    roots = expected_component_roots(set(shingles), edges)
    return sort_rows(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def sequential_words(first: int, last: int) -> str:
    return " ".join(f"w{i}" for i in range(first, last + 1))


def test_clusters_match_brute_force(spark, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(seed, 50) for seed in range(30)),
        *[generate_text(1, 50).upper()] * 20,
        # Variants so close to the similarity threshold that many are linked only transitively, or not at all.
        *(
            mutate_text(generate_text(99, 100), seed, 2 + seed % 4)
            for seed in range(80)
        ),
        # A chain of near-duplicates whose first and last documents share no shingles.
        *(sequential_words(start, start + 50) for start in range(1000, 1100, 4)),
        # One pair exactly at the threshold and one just below it.
        *(
            sequential_words(0, 100),
            sequential_words(0, 80),
            sequential_words(200, 300),
            sequential_words(200, 279),
        ),
        *(
            "É é",
            "é É",
            "ONE",
            generate_text(5, 12_000),
            mutate_text(generate_text(5, 12_000), 0, 100),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = with_doc_ids(texts)
    rows += rows[:5]
    clusters_df = find_near_duplicates(
        documents(spark, [*rows, (None, "one")]), shingle_words=2, tile_weight=16
    )
    assert collect_sorted(clusters_df) == brute_force(rows, 2)


def test_shingles_have_five_words_by_default(spark):
    rows = with_doc_ids(
        [
            sequential_words(0, 99),
            mutate_text(sequential_words(0, 99), 1, 1),
            mutate_text(sequential_words(0, 99), 2, 4),
            "a b",
            "A  b",
        ]
    )
    actual = collect_sorted(find_near_duplicates(documents(spark, rows)))
    assert actual == brute_force(rows, 5)
    assert [keep for *_, keep in actual] == [True, False, True, True, False]


def test_finds_isolated_cross_tile_links_in_large_group(spark):
    members_df = create_small_df(
        spark, [(0, i, 1) for i in range(300)], "group bigint, id bigint, weight int"
    )
    payloads_df = members_df.selectExpr("id", "id % 150 AS value")

    def have_equal_values(members, left, right):
        values = members.field("value").to_numpy()
        return values[left] == values[right]

    with Workspace(spark) as workspace:
        roots_df = link_within_groups(
            members_df, payloads_df, have_equal_values, workspace, tile_weight=20
        )
    assert collect_sorted(roots_df) == [(i + 150, i) for i in range(150)]


def test_collision_threshold_increases_with_similarity():
    assert [
        compute_collision_threshold(similarity, 128) for similarity in (0.01, 0.8, 1.0)
    ] == [1, 79, 128]


def test_empty_input_returns_no_clusters(spark):
    assert collect_sorted(find_near_duplicates(documents(spark, []))) == []
