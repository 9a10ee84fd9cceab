"""Helpers for inspecting a job's query plans and file I/O."""

import re
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def plan_text(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def corrupt_files(files: Iterable[str]) -> dict[Path, bytes]:
    """Overwrite the files with zeros so that reads fail, and return their original contents."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(file.removeprefix("file://")) for file in files)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    return original_contents


def measure_io_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run `action` and return the total shuffle write bytes and file output bytes of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    assert stages
    return sum(stage.shuffleWriteBytes() for stage in stages), sum(
        stage.outputBytes() for stage in stages
    )
