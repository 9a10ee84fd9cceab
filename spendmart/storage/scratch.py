"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmart.storage.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/spendmart-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return df.checkpoint()


class Workspace:
    """Context manager that creates a scratch folder for one job run and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        scratch_root = get_scratch_root(spark)
        self._lifetime = FileSystem(spark, scratch_root).temporary_folder(scratch_root)

    def __enter__(self) -> "Workspace":
        self.folder = self._lifetime.__enter__()
        return self

    def __exit__(self, *failure) -> None:
        self._lifetime.__exit__(*failure)

    def stage(self, df: DataFrame, read_schema: StructType | None = None) -> DataFrame:
        """Materialize `df` as Parquet and read it back, so that downstream steps benefit from column pruning."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(read_schema or df.schema).parquet(path)
