"""Streaming sinks that upsert micro-batches into a keyed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelvotes.session import session_settings
from reelvotes.sources.keyed_table import KeyedTable

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query. State is never evicted, so it is stored on disk in RocksDB rather than on the heap."""
    with session_settings(spark, ROCKSDB_STATE_STORE_CONF):
        return writer.start()


def upsert_sink(
    stream: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch into ``table``, after ``transform(batch_df, batch_id)`` if given.

    The batch ID is used as the table version. A batch replayed after a restart overwrites its own
    commit, so writes are idempotent as long as ``transform`` reads only earlier versions.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, transform(batch_df, batch_id) if transform else batch_df)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/checkpoint"
    )
    return writer.foreachBatch(commit_batch)
