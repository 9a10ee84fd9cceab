"""Streaming file sources that read Parquet files from a landing folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendmart.session import lent_settings
from spendmart.storage.filesystem import FileSystem
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Warehouse

BATCH_BYTES = 8 * 2**30


def read_inbox_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `folder` recursively, reading about `batch_bytes` per micro-batch."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    warehouse: Warehouse,
    splits: int = 3,
) -> None:
    """Replay a static DataFrame through a streaming job.

    The rows are randomly divided into `splits` parts, delivered one at a time. The job stops after each part and
    restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    # Use one partition per core: state partitions are never coalesced, and a replay needs no headroom for growth.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with Workspace(spark) as workspace, lent_settings(spark, shuffle_conf):
        fs = FileSystem(spark, workspace.folder)
        staging_dir = f"{workspace.folder}/waiting"
        inbox_dir = f"{workspace.folder}/inbox"
        df.withColumn("arrival", F.floor(F.rand(seed=1) * splits)).write.partitionBy(
            "arrival"
        ).parquet(staging_dir)
        fs.make_folder(inbox_dir)
        for split_dir in fs.glob(staging_dir, "arrival=*"):
            fs.rename(f"{staging_dir}/{split_dir}", f"{inbox_dir}/{split_dir}")
            start_query(
                read_inbox_stream(spark, inbox_dir, df.schema), warehouse
            ).awaitTermination()
