import math
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendmart.llm.fingerprints import (
    EMPTY_HASH,
    NUM_SUBSETS,
    add_fingerprints,
    build_lexicon,
    estimate_jaccard_similarity,
)
from spendmart.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import collect_sorted

TEXTS = [
    *(generate_text(seed, 300) for seed in range(150)),
    *EDGE_CASE_TEXTS,
    generate_text(0, 50_000),
]


def extract_terms(text: str | None) -> set[str]:
    return set(
        split_on_whitespace(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
        )
    )


DOCUMENT_FREQUENCIES = Counter(term for text in TEXTS for term in extract_terms(text))
TERMS_IN_IDF_RANGE = {
    term
    for term, count in DOCUMENT_FREQUENCIES.items()
    if count > 1 and 2 <= math.log(len(TEXTS) / count) <= 9
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, [*with_doc_ids(TEXTS), (None, TEXTS[0])]))


def compute_similarities(spark, lexicon, pairs: list[tuple]) -> list[float]:
    pairs_df = create_small_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    fingerprints_df = add_fingerprints(
        pairs_df, lexicon, {"one": "one", "other": "other"}
    )
    return [
        value
        for _, value in collect_sorted(
            fingerprints_df.select(
                "n", estimate_jaccard_similarity(F.col("one"), F.col("other"))
            )
        )
    ]


def test_lexicon_keeps_terms_in_idf_range(lexicon):
    assert 100 < lexicon.size == len(TERMS_IN_IDF_RANGE) < len(DOCUMENT_FREQUENCIES)


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    text = TEXTS[0]
    equivalent = [
        ", ".join(reversed(text.upper().split())) + f" {text}",
        " ".join(extract_terms(text) & TERMS_IN_IDF_RANGE) + " unheard",
    ]
    modified = f"{text} {min(TERMS_IN_IDF_RANGE - extract_terms(text))}"
    *scores, modified_score = compute_similarities(
        spark, lexicon, [(text, variant) for variant in (*equivalent, modified)]
    )
    assert scores == [1, 1] and 0.9 < modified_score < 1


def test_similarity_approximates_jaccard_of_lexicon_terms(spark, lexicon):
    pairs = [(TEXTS[n], TEXTS[n][: 20 * n] + TEXTS[n + 1][20 * n :]) for n in range(90)]
    term_sets = [
        [extract_terms(text) & TERMS_IN_IDF_RANGE for text in pair] for pair in pairs
    ]
    errors = np.array(compute_similarities(spark, lexicon, pairs)) - [
        len(a & b) / len(a | b) for a, b in term_sets
    ]
    assert abs(errors.mean()) < 0.05 and np.abs(errors).mean() < 0.1


def test_out_of_vocabulary_texts_do_not_all_match(spark, lexicon):
    pairs = [
        ("unheard words", "other sounds"),
        ("unheard words", "Words, unheard!"),
        (None, "?"),
        (None, "word"),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [0, 1, 1, 0]


def test_broadcast_and_join_paths_produce_same_fingerprints(spark, lexicon):
    rows = [*with_doc_ids(TEXTS[-20:]), (None, TEXTS[0]), (5, TEXTS[0]), (5, TEXTS[0])]
    df = documents(spark, rows).withColumns(
        {"fingerprint": F.lit(1), "text_0": F.lit(2), "digest": F.lit(3)}
    )
    broadcast_df, joined_df = (
        add_fingerprints(df, lexicon, broadcast_terms=limit) for limit in (10**6, 0)
    )
    assert collect_sorted(broadcast_df) == collect_sorted(
        joined_df
    ) and broadcast_df.count() == len(rows)
    assert (
        broadcast_df.filter(F.col("fingerprint") == EMPTY_HASH * NUM_SUBSETS).count()
        == 3
    )
    assert collect_sorted(
        broadcast_df.select("carried", "text_0", "digest").distinct()
    ) == [("other", 2, 3)]


def test_empty_input_produces_no_fingerprints(spark):
    empty_df = documents(spark, [])
    assert collect_sorted(add_fingerprints(empty_df, build_lexicon(empty_df))) == []
