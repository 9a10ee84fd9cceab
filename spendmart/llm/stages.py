"""Run pipeline stages with checkpointing, so an interrupted run resumes after its last completed stage."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmart.storage.filesystem import FileSystem

# A stage's name and its transform, which takes the session, the remaining documents and the input directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class StageResult:
    """A stage's name, Parquet output path and row count. `reused` is true if an earlier run wrote the output."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    work_dir: str,
    side_tables: Sequence[str] = (),
) -> list[StageResult]:
    """Apply `stages` in order to the `documents` table in `data_dir`, writing each stage's output under `work_dir`.

    A completed output is reused if its upstream stages had the same names and no file of the documents or of the
    `side_tables` that the stages read has changed since. Code changes are not detected, so use a new `work_dir` after
    one. Each attempt writes to its own directory, so partial output is neither read nor deleted.
    """
    fs, results = FileSystem(spark, work_dir), []
    table_paths = [f"{data_dir}/{name}.parquet" for name in ("documents", *side_tables)]
    documents = spark.read.parquet(table_paths[0])
    lineage_hash = _hash_file_metadata(spark, table_paths)
    for name, transform in stages:
        lineage_hash = hashlib.sha256(f"{lineage_hash}/{name}".encode()).hexdigest()[
            :16
        ]
        stage_dir = f"{work_dir.rstrip('/')}/{name}-{lineage_hash}"
        attempt_paths = (
            f"{stage_dir}/{attempt}" for attempt in fs.glob(stage_dir, "attempt-*")
        )
        completed_path = min(
            (
                path
                for path in attempt_paths
                if fs.exists(f"{path}/{COMPLETION_MARKER}")
            ),
            default=None,
        )
        path = completed_path or f"{stage_dir}/attempt-{uuid.uuid4().hex}"
        if not completed_path:
            transform(spark, documents, data_dir).write.parquet(path)
            fs.create_text(f"{path}/{COMPLETION_MARKER}", "")
        documents = spark.read.parquet(path)
        results.append(
            StageResult(name, path, documents.count(), reused=bool(completed_path))
        )
    return results


def _hash_file_metadata(spark: SparkSession, table_paths: list[str]) -> int | None:
    """Hash the paths, sizes and modification times of the files in `table_paths` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_paths)
    )
    return files_df.select(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
