"""Dropping redelivered change records from a stream.

Copies are records of one topic with byte-equal key and value (NULL values
equal).  Each micro-batch keeps, per copy group, the copy with the smallest
(timestamp, partition, offset) and drops groups already delivered in an
earlier batch.  Delivered groups are remembered in a digest table
partitioned by the UTC day of their first delivery.  A copy is dropped however
late it comes; a caller that knows how late copies can be may set a horizon, and
then only the days within it are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.scalar import utc_day
from salesflow.sources.lake import read_partitioned, replace_partitions
from salesflow.streaming.runner import start_foreach_batch

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def copy_digest() -> Column:
    """A digest identifying a copy group: topic, key and value bytes."""
    value = F.coalesce(F.concat(F.lit(b"v"), F.col("value")), F.lit(b"n"))
    return F.sha2(F.concat(F.encode(F.col("topic"), "UTF-8"), F.lit(b"\x00"),
                           F.hex(F.col("key")).cast("binary"), F.lit(b"\x00"),
                           F.hex(value).cast("binary")), 256)


def first_copies(records: DataFrame) -> DataFrame:
    """Per copy group of one batch, the earliest copy (all columns unchanged)."""
    order = F.struct("timestamp", "partition", "offset")
    best = F.min_by(F.struct(*RECORD_COLUMNS), order)
    return (records.withColumn("digest", copy_digest()).groupBy("digest")
            .agg(best.alias("r")).select("digest", "r.*"))


def start_dedup(records: DataFrame, out_path: str, seen_path: str, checkpoint: str,
                horizon_days: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Deduplicate a record stream into ``out_path`` (partitioned by batch id)."""
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        firsts = first_copies(batch).withColumn("seen_day", utc_day("timestamp"))
        seen = read_partitioned(spark, seen_path)
        if seen is not None:
            seen = seen.where(F.col("batch_id") != F.lit(batch_id))
            if horizon_days is not None:
                # Partition pruning keeps the read to the horizon's days.
                lo = firsts.agg(F.min("seen_day")).first()[0]
                seen = seen.where(F.col("seen_day") >= F.date_sub(F.lit(lo), horizon_days))
            firsts = firsts.join(seen.select("digest"), "digest", "left_anti")
        out = firsts.withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(out.select(*RECORD_COLUMNS, "digest", "seen_day", "batch_id"),
                           out_path, "batch_id")
        stored = read_partitioned(spark, out_path)
        if stored is None:
            return
        mine = stored.where(F.col("batch_id") == F.lit(batch_id))
        replace_partitions(mine.select("digest", "seen_day", "batch_id"), seen_path,
                           ["seen_day", "batch_id"])

    return start_foreach_batch(records, write, checkpoint, available_now, stateful=False)
