import json

import numpy as np

import corpus_pipeline
from spendmart.llm.documents import deduplicate_by_id, exclude_documents
from spendmart.operators import joins
from spendmart.session import create_small_df
from tests.llm.corpus import documents, mutate_text, generate_text
from tests.support.compare import collect_sorted

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SHARED_PASSAGE = generate_text(-1, 60)
CLEAN_DOCS = {
    doc_id: (generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 150)
}
# Synthetic low-quality text, duplicates and edge-case rows.
EDGE_CASE_DOCS = {
    1000: (None, None),
    1001: ("12345 !!!", "aa"),
    1002: ("!! ".join(generate_text(1, 80).upper().split()), "aa"),
    1003: CLEAN_DOCS[0],
    1004: (mutate_text(CLEAN_DOCS[2][0], 0, 1), "aa"),
    1005: (f"{SHARED_PASSAGE}\n{generate_text(1005, 100)}", "aa"),
    1006: (f"{generate_text(1006, 100)}\n{SHARED_PASSAGE}", None),
    1007: (generate_text(1007, 20_000), "aa"),
    None: (generate_text(1008, 100), "aa"),
}


def write_tables(spark, data_dir, docs_by_id: dict) -> str:
    rows = [
        (doc_id, text, lang, None, text and len(text))
        for doc_id, (text, lang) in docs_by_id.items()
    ]
    documents(spark, rows + rows[:2], COLUMNS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1, None) for doc_id in docs_by_id if doc_id in CLEAN_DOCS]
    create_small_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, word_bpe, tmp_path):
    data_dir = write_tables(spark, tmp_path, CLEAN_DOCS | EDGE_CASE_DOCS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, remaining_ids, dropped_ids, results = (
        docs_df.dtypes,
        {*CLEAN_DOCS, *EDGE_CASE_DOCS},
        {},
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = results[name] = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids = [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
        dropped_ids[name], remaining_ids = remaining_ids - set(doc_ids), set(doc_ids)
        assert name == "packing" or (
            docs_df.dtypes == input_dtypes and len(doc_ids) == len(remaining_ids)
        )

    assert dropped_ids == {
        "language_id": {1000, 1001, None},
        "quality": {1002},
        "near_duplicates": {1003, 1004},
        "repeated_passages": set(),
        "packing": set(),
    }
    expected = {
        doc_id: (CLEAN_DOCS | EDGE_CASE_DOCS)[doc_id][0] for doc_id in remaining_ids
    } | {1006: generate_text(1006, 100) + "\n"}
    cleaned_rows = collect_sorted(
        results["repeated_passages"], "doc_id", "text", "n_chars"
    )
    assert cleaned_rows == sorted(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    packed_bytes = b"".join(
        ids for *_, ids in collect_sorted(results["packing"], "doc_id", "start", "ids")
    )
    expected_token_ids = [
        token_id
        for _, text, _ in cleaned_rows
        for token_id in (*word_bpe.expected_ids(text), 2)
    ]
    assert np.frombuffer(packed_bytes, "<u4").tolist() == expected_token_ids


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    texts = {-1: "a few words", -2: None, -3: " ", None: "no id"}
    data_dir = write_tables(
        spark, tmp_path, {doc_id: (text, None) for doc_id, text in texts.items()}
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_per_stage = [
        collect_sorted(stage(spark, docs_df, data_dir), "doc_id")
        for _, stage in corpus_pipeline.STAGES
    ]
    assert ids_per_stage == [[(-1,)]] * 4 + [[(-3,), (-2,), (-1,)]]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, {}))
    assert "sequence_id" in packed_df.columns and collect_sorted(packed_df) == []


def test_cli_reports_each_stage_and_resumes_from_work_dir(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("repeated_passages", corpus_pipeline.cut_repeated_passages)],
    )
    data_dir = write_tables(
        spark, tmp_path, {0: CLEAN_DOCS[0], 1: CLEAN_DOCS[1], 2: CLEAN_DOCS[0]}
    )
    for output, reused in (("first", False), ("second", True)):
        corpus_pipeline.main(
            [
                "--data",
                data_dir,
                "--work",
                f"{data_dir}/work",
                "--output",
                f"{data_dir}/{output}",
            ]
        )
        [report] = json.loads(capsys.readouterr().out)
        assert (report["name"], report["rows"], report["reused"]) == (
            "repeated_passages",
            2,
            reused,
        )
        assert collect_sorted(spark.read.parquet(f"{data_dir}/{output}"), "doc_id") == [
            (0,),
            (1,),
        ]


def test_deduplicates_and_excludes_documents_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    docs_df = deduplicate_by_id(
        documents(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")])
    )
    assert collect_sorted(
        exclude_documents(docs_df, documents(spark, [(2, "")])), "doc_id"
    ) == [(1,), (3,)]
