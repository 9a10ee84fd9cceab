import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from spendmart.llm import queries
from spendmart.llm.kneser_ney import (
    DEFAULT_DISCOUNTS,
    PRIOR_WEIGHT,
    discounts,
    compute_perplexities,
    train_ngram_model,
)
from spendmart.llm.quality import classify_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_doc_ids,
    generate_text,
    split_on_whitespace,
)
from tests.support.compare import assert_same_rows, collect_sorted

COLUMNS = "doc_id bigint, text string, lang string"
START, END = object(), object()


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney, using the textbook recursion."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = discounts(
                *(counts_of_counts[count] for count in (1, 2, 3, 4))
            ).tolist()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            history: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(history) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for history, word_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[START] * (self.order - 1), *split_on_whitespace(text), END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text: str | None) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )

    def repetition(self, text: str | None) -> float:
        counts = Counter()
        static_loss = 1
        adaptive_loss = 1
        for ngram in self.grams(text):
            prior = self.probability(ngram)
            static_loss -= math.log(prior)
            adaptive_loss -= math.log(
                (counts[ngram] + PRIOR_WEIGHT * prior)
                / (counts[ngram[:-1]] + PRIOR_WEIGHT)
            )
            counts.update([ngram, ngram[:-1]])
        return static_loss / adaptive_loss


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts(100, 50, 20, 10).tolist() == pytest.approx([0, 0.5, 1.4, 2.0])
    assert (
        discounts(100, 50, 0, 10).tolist()
        == discounts(100, 1, 50, 1).tolist()
        == [0, *DEFAULT_DISCOUNTS]
    )


@pytest.mark.parametrize(
    ("order", "waves", "fan_out"), [(1, 1, 256), (2, 2, 256), (3, 1, 3)]
)
def test_sharded_perplexities_match_reference(
    spark, monkeypatch, order, waves, fan_out
):
    monkeypatch.setattr("spendmart.llm.parcels.FAN_OUT", fan_out)
    trusted_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300) for seed in range(40)),
        generate_text(0, 300),
    ]
    reference = ReferenceKneserNey(trusted_texts, order)
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability(("th", "er", word)[-order:]) for word in vocabulary
    ) == pytest.approx(1)

    rows = with_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            generate_text(0, 300),
            generate_text(77, 40),
            generate_text(1, 30, "bb"),
            generate_text(78, 30_000),
        ]
    )
    rows.append(rows[-2])
    model = train_ngram_model(
        documents(spark, with_doc_ids(trusted_texts)), order, shard_bytes=10_000
    )
    perplexities_df = compute_perplexities(
        documents(spark, [*rows, (None, "no id")]), model, waves, shard_bytes=5000
    )
    assert model.shard_count > 1
    expected = [
        (
            doc_id,
            len(split_on_whitespace(text)),
            reference.perplexity(text),
            reference.repetition(text),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(perplexities_df, expected)


def test_scores_each_language_against_its_own_trusted_text(spark):
    def generate_low_entropy_text(seed: int) -> str:
        return " ".join(word[:2] for word in generate_text(seed, 150, "bb").split())

    trusted_rows = [
        (
            (n, generate_text(n, 150), "aa")
            if n % 2
            else (n, generate_low_entropy_text(n), "bb")
        )
        for n in range(400)
    ]
    # Synthetic low-quality text, plus texts that are fluent in only one language.
    low_quality_text = "!! ".join(generate_text(1, 80).upper().split())
    candidates = [
        (generate_text(900, 150), "aa"),
        (generate_text(900, 150), "bb"),
        (generate_text(900, 150), None),
        (low_quality_text, "aa"),
        (None, "aa"),
    ]
    rows = [
        *trusted_rows,
        *((1000 + n, *row) for n, row in enumerate(candidates)),
        trusted_rows[1],
        (None, low_quality_text, None),
    ]
    labels_df = documents(
        spark, [(None, ""), *((n, "") for n in range(-5, 400)), (1, "")]
    )
    actual = collect_sorted(
        classify_quality(documents(spark, rows, COLUMNS), labels_df, waves=1),
        "doc_id",
        "keep",
    )
    assert [keep for _, keep in actual[-5:]] == [True, False, True, False, False]
    assert len(actual) == 406 and all(keep for _, keep in actual[:-5])


def test_rejects_repetitive_text_despite_low_perplexity(spark):
    trusted_rows = [(n, generate_text(n, 150), "aa") for n in range(200)]
    # Two highly repetitive synthetic texts, then prose with a repeated passage, and very long prose.
    candidates = [
        "th " * 300,
        f"{generate_text(500, 6)}\n" * 200,
        f"{generate_text(501, 90)} " * 2,
        generate_text(502, 30_000),
    ]
    corpus_df = documents(
        spark,
        [*trusted_rows, *((1000 + n, text, "aa") for n, text in enumerate(candidates))],
        COLUMNS,
    )
    scores_df = classify_quality(
        corpus_df, corpus_df.filter("doc_id < 200"), waves=1
    ).filter("doc_id >= 1000")
    assert [keep for _, keep in collect_sorted(scores_df, "doc_id", "keep")] == [
        False,
        False,
        True,
        True,
    ]
    assert scores_df.filter("doc_id = 1000 AND perplexity < threshold").count() == 1


def test_quality_filter_agrees_with_sample_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        scores_df.selectExpr("quality", "int(keep) AS keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_rejects_only_empty_documents_when_no_text_is_trusted(spark):
    empty_df = documents(spark, [], COLUMNS)
    corpus_df = documents(spark, [(1, "any text", None), (2, " ", "aa")], COLUMNS)
    scores_df = classify_quality(corpus_df, empty_df, waves=1)
    assert collect_sorted(scores_df) == [
        (1, None, 2, 1.0, None, True, 1.0, None),
        (2, "aa", 0, 1.0, None, False, 1.0, None),
    ]
    assert collect_sorted(classify_quality(empty_df, empty_df, waves=1)) == []
