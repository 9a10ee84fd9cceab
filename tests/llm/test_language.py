import zlib

import numpy as np
import pytest

from spendmart.llm import queries
from spendmart.llm.language import identify_languages, train_language_model
from tests.llm.corpus import SYLLABLES, documents, with_doc_ids, generate_text
from tests.support.compare import collect_sorted

COLUMNS = "doc_id bigint, text string, lang string"
LABELLED_ROWS = [
    (seed, generate_text(seed, 40, lang), lang)
    for seed in range(60)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "dd"),
        (1, "12 !", "dd"),
        (2, generate_text(0, 40), None),
        *[LABELLED_ROWS[0]] * 50,
    ]
    return train_language_model(
        documents(spark, LABELLED_ROWS + edge_case_rows, COLUMNS), updates=500
    )


def test_identifies_held_out_sample_documents(spark, sample_dir):
    true_langs = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    predictions = queries.languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(true_langs)
    assert np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.accepted for row in held_out]) > 0.97


def test_short_text_scores_are_calibrated(spark):
    # Two synthetic languages that share most of their vocabulary.
    def generate_ambiguous_text(seed: int, n_words: int) -> str:
        lang = ("bb", "cc")[seed % 2]
        return " ".join(
            generate_text(seed * 100 + i, 1, lang if (seed * 7 + i) % 11 < 2 else "aa")
            for i in range(n_words)
        )

    train_df = documents(
        spark,
        [
            (seed, generate_ambiguous_text(seed, 60), "xy"[seed % 2])
            for seed in range(600)
        ],
        COLUMNS,
    )
    test_df = documents(
        spark, [(seed, generate_ambiguous_text(seed, 3)) for seed in range(1000, 2000)]
    )
    predictions = identify_languages(
        test_df, train_language_model(train_df, updates=1000)
    ).collect()
    correct = np.array([row.lang_pred == "xy"[row.doc_id % 2] for row in predictions])
    accepted = np.array([row.accepted for row in predictions])
    assert correct.mean() < 0.9 and np.mean(
        [row.score for row in predictions]
    ) == pytest.approx(correct.mean(), abs=0.08)
    assert 0.1 < accepted.mean() < 0.9 and correct[accepted].mean() > 0.9


def test_accepts_documents_containing_a_foreign_passage(spark):
    def generate_mixed_text(seed: int, primary_lang: str) -> str:
        return f"{generate_text(seed, 70, primary_lang)} {generate_text(seed, 15, 'aa' if primary_lang == 'bb' else 'bb')}"

    rows = [
        (seed, generate_mixed_text(seed, lang), lang)
        for seed in range(100)
        for lang in ("aa", "bb")
    ]
    corpus_df = documents(spark, rows, COLUMNS)
    predictions_df = identify_languages(
        corpus_df, train_language_model(corpus_df, updates=500)
    )
    assert collect_sorted(predictions_df, "doc_id", "lang_pred", "accepted") == [
        (seed, lang, True) for seed, _, lang in rows
    ]


def test_handles_edge_case_texts(spark, model):
    text_with_foreign_prefix = (
        generate_text(1, 300, "aa") + " " + generate_text(1, 40_000, "bb")
    )
    rows = with_doc_ids(
        [
            None,
            "",
            "12 + 3 = 15!",
            generate_text(500, 20, "cc").upper(),
            text_with_foreign_prefix,
            "中文字符 " * 30,
        ]
    )
    predictions = collect_sorted(
        identify_languages(documents(spark, [*rows, rows[3], (None, "no id")]), model)
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, False)] * 3
    assert [(lang, accepted) for _, lang, _, accepted in predictions[3:6]] == [
        ("cc", True),
        ("cc", True),
        ("bb", True),
    ]
    assert (
        len(predictions) == 7
        and predictions[6][1] in model.languages
        and not predictions[6][3]
    )


def test_model_is_independent_of_ids_row_order_and_duplicates(spark, model):
    retrained = train_language_model(
        documents(spark, [(0, *row[1:]) for row in LABELLED_ROWS[::-1]], COLUMNS),
        updates=500,
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.threshold == model.threshold
    )


def test_capped_training_sample_includes_rare_language(spark):
    rows = [
        *((seed, generate_text(seed, 9), "aa") for seed in range(400)),
        (0, generate_text(0, 9, "bb"), "bb"),
    ]
    assert train_language_model(
        documents(spark, rows, COLUMNS), max_documents=8, updates=1
    ).languages == ("aa", "bb")


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], COLUMNS)
    model = train_language_model(empty_df)
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0, False)]
    assert collect_sorted(identify_languages(empty_df, model)) == []
