"""Current-state tables maintained from a change topic.

Each micro-batch is one version of a keyed table: the latest record per id
(largest timestamp, then offset) replaces the row, and a tombstone deletes it.
Any split of the records into batches gives the same table, and a batch that is
replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampType

from salesflow.functions.payloads import decode_value, parse_image
from salesflow.operators.changes import record_key_id
from salesflow.sources.keyed import KeyedTable
from salesflow.streaming.runner import start_foreach_batch

RECORD_TIME = StructType().add("timestamp", TimestampType()).add("offset", LongType())


def change_candidates(records: DataFrame, topic: str, payload: StructType) -> DataFrame:
    """Tombstones and parsable images of ``topic`` keyed by the record key's id."""
    img = parse_image(decode_value("value"), payload)
    return (records.where(F.col("topic") == F.lit(topic))
            .select(record_key_id(F.col("key")).alias("id"), "timestamp", "offset",
                    F.col("value").isNull().alias("deleted"), img.alias("image"))
            .where((F.col("deleted") | F.col("image").isNotNull()) & F.col("id").isNotNull()))


def state_table(path: str, payload: StructType) -> KeyedTable:
    """The current-state table of a topic whose row images are ``payload``."""
    return KeyedTable(path, RECORD_TIME, payload)


def fold_changes(records: DataFrame, topic: str, table: KeyedTable, batch_id: int) -> None:
    """Bring the records of ``topic`` in one micro-batch into its table."""
    found = change_candidates(records, topic, table.image)
    table.fold(found.select("id", F.struct("timestamp", "offset").alias("at"), "image"), batch_id)


def start_upsert(records: DataFrame, topic: str, table: KeyedTable, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Maintain the current-state table of ``topic`` from a record stream."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_changes(batch, topic, table, batch_id)

    return start_foreach_batch(records, fold, checkpoint, available_now)


def current_state(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The rows that the table holds now, one column per field."""
    fields = [F.col("image")[f.name].alias(f.name) for f in table.image.fields if f.name != "id"]
    return table.rows(spark, table.newest(spark)).select("id", *fields)
