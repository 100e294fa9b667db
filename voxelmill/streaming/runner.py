"""Run streaming queries that write to table stores with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voxelmill.cluster import scratch_scope, set_defaults, staged
from voxelmill.sources.workspace import Workspace

BatchHandler = Callable[[DataFrame, int], None]

# Streaming state retains every key seen, so it can grow too large for the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def run_stream(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    handler: BatchHandler,
    every: str | None = None,
    stateful: bool = True,
) -> None:
    """Call `handler(batch_df, batch_id)` with the new or updated rows of each micro-batch.

    On restart, Spark replays the unfinished batch with the same ID, so a handler that passes the ID to
    `TableStore.write_batch` neither loses nor duplicates rows. Data materialized by the handler is cleaned up
    after each batch. State is stored in RocksDB unless the session configures another state store provider.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            handler(batch_df, batch_id)

    set_defaults(workspace.spark, ROCKSDB_STATE_CONFIG)
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", f"{workspace.root}/streams/{name}")
        .foreachBatch(
            _with_staged_batch(workspace.spark, handle_with_cleanup)
            if stateful
            else handle_with_cleanup
        )
        .start()
    )
    query.awaitTermination()


def _with_staged_batch(spark: SparkSession, handler: BatchHandler) -> BatchHandler:
    """Wrap `handler` to stage each batch to storage first. Evaluating a stateful batch commits its state, so it
    must happen exactly once; the handler can then read the staged copy any number of times, or not at all.
    """

    def handle_staged(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df, "micro_batch") as staged_df:
            handler(staged_df, batch_id)

    return handle_staged
