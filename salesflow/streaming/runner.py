"""Starting streaming queries with a durable checkpoint.

Every query gets a checkpoint location, so a restart resumes from the
recorded offsets and state.  ``available_now`` processes what has arrived and
stops (used for catch-up runs and tests); otherwise a processing-time trigger
keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(stream: DataFrame) -> None:
    """Keep join and dedup state in RocksDB (off-heap, incremental commits)
    unless the session already chose a state store.  The choice is recorded
    in each query's checkpoint at its first start."""
    conf = stream.sparkSession.conf
    if conf.get(STATE_PROVIDER_KEY, None) is None:
        conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        # Commits write a changelog instead of uploading a full snapshot.
        conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


SHUFFLE_KEY = "spark.sql.shuffle.partitions"


def _start(stream: DataFrame, writer) -> StreamingQuery:
    """Start ``writer``.  When the session leaves the shuffle partitions at
    Spark's default, the query's state is split into one partition per core of
    the cluster; the count is fixed in the checkpoint at the first start, and a
    restart keeps it.  The session setting is restored once the query has
    taken its own copy of the session."""
    conf = stream.sparkSession.conf
    if conf.get(SHUFFLE_KEY, None) is not None:
        return writer.start()
    cores = stream.sparkSession.sparkContext.defaultParallelism
    conf.set(SHUFFLE_KEY, str(cores))
    try:
        return writer.start()
    finally:
        conf.unset(SHUFFLE_KEY)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "5 seconds")


def start_to_parquet(stream: DataFrame, path: str, checkpoint: str,
                     partition_cols: list[str] | None = None, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly once through the sink's log)."""
    prefer_rocksdb_state(stream)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return _start(stream, _trigger(writer, available_now, processing_time))


def start_foreach_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None,
                        output_mode: str = "append", stateful: bool = True) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch.

    foreachBatch is at-least-once: after a failure the last batch is replayed
    with the same id and the same rows, so handlers write idempotently per id.
    A ``stream`` without joins or aggregates of its own is not ``stateful``: its
    handler then shuffles into as many partitions as a batch job, not one per core.
    """
    prefer_rocksdb_state(stream)
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = _trigger(writer, available_now, processing_time)
    return _start(stream, writer) if stateful else writer.start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
