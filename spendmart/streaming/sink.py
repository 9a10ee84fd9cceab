"""An exactly-once `foreachBatch` sink for the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendmart.session import lent_settings
from spendmart.storage.scratch import Workspace
from spendmart.storage.warehouse import Transaction, Warehouse

# Without a watermark, state never expires, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that runs `apply_batch` on each micro-batch in its own transaction.

    The query processes the available data and stops, unless `every` sets a trigger interval (such as "1 minute"). Its
    checkpoint is stored in the warehouse. Spark retries any batch whose completion it could not record, so the batch
    ID is committed with the tables and batches that were already applied are skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(
            warehouse.spark
        ) as workspace, warehouse.transaction() as transaction:
            # Stage retried batches too: stateful operators must process the whole batch, and only once.
            staged_df = workspace.stage(batch_df)
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            progress = transaction.marks.setdefault(
                f"{name}.stream", {"checkpoint": query_id, "batch": -1}
            )
            if progress["checkpoint"] != query_id:
                raise RuntimeError(
                    f"stream {name} has lost its checkpoint and would apply its input again"
                )
            if batch_id > progress["batch"]:
                apply_batch(transaction, staged_df)
                progress["batch"] = batch_id

    writer = df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with lent_settings(df.sparkSession, STATE_SETTINGS):
        return writer.start()
