import pytest
from pyspark.sql import functions as F

from spendmart.llm.stages import run_stages
from tests.support.compare import collect_sorted


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def keep_labelled(spark, docs, data_dir):
    return docs.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "left_semi"
    )


def fail_while_writing(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("doc_id") < 4, "stopped halfway").isNull())


STAGES = [("even", keep_even), ("labelled", keep_labelled)]


@pytest.fixture
def add_ids(spark, tmp_path):
    def append_ids(table: str, start: int, end: int) -> None:
        spark.range(start, end).toDF("doc_id").write.mode("append").parquet(
            f"{tmp_path}/{table}.parquet"
        )

    return append_ids


@pytest.fixture
def run(spark, tmp_path, add_ids):
    """Return a function that runs stages on ten documents (five labelled), reusing the same work directory."""
    add_ids("documents", 0, 10)
    add_ids("labels", 0, 5)
    return lambda stages: run_stages(
        spark, stages, str(tmp_path), f"{tmp_path}/work", ["labels"]
    )


def summarise_results(results) -> list[tuple]:
    return [(result.name, result.rows, result.reused) for result in results]


def test_failed_run_resumes_after_last_completed_stage(spark, run):
    with pytest.raises(Exception, match="stopped halfway"):
        run([STAGES[0], ("labelled", fail_while_writing)])
    resumed = run([("even", fail_while_writing), STAGES[1]])
    assert summarise_results(resumed) == [("even", 5, True), ("labelled", 3, False)]
    assert collect_sorted(spark.read.parquet(resumed[-1].path)) == [(0,), (2,), (4,)]
    assert summarise_results(run(STAGES)) == [("even", 5, True), ("labelled", 3, True)]


def test_changed_input_tables_invalidate_checkpoints(run, add_ids):
    run(STAGES)
    add_ids("documents", 10, 12)
    assert summarise_results(run(STAGES)) == [
        ("even", 6, False),
        ("labelled", 3, False),
    ]
    add_ids("labels", 10, 12)
    assert summarise_results(run(STAGES)) == [
        ("even", 6, False),
        ("labelled", 4, False),
    ]


def test_changed_upstream_stages_invalidate_checkpoints(run):
    run(STAGES)
    assert summarise_results(run(STAGES[1:])) == [("labelled", 5, False)]


def test_handles_empty_stage_output(run):
    drop_all_stage = ("nothing", lambda spark, docs, data_dir: docs.filter("false"))
    assert summarise_results(run([drop_all_stage, STAGES[0]])) == [
        ("nothing", 0, False),
        ("even", 0, False),
    ]
