"""Change streams: Kafka topics of captured tables, or an archived record log.

Live capture publishes one topic per table, named ``<prefix>.<db>.<table>``,
with Kafka's record columns (key, value, topic, partition, offset, timestamp,
timestampType).  An archived log with the same columns, stored as Parquet, can
be read as a batch or replayed as a stream; the operators downstream see the
same columns either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import CDC_RECORDS
from salesflow.sources.tables import stream_glob


def kafka_options(bootstrap_servers: str, topics: list[str] | tuple[str, ...],
                  starting_offsets: str = "latest", group_id: str | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to ``topics``."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        # Records that expired before they were read must stop the query.
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str] | tuple[str, ...],
               starting_offsets: str = "latest", **kwargs) -> DataFrame:
    """Subscribe to change topics (needs the Kafka connector on the classpath).

    Offsets are tracked by the query's checkpoint, so a restarted query resumes
    where it stopped; ``starting_offsets`` applies only to a first start.
    """
    opts = kafka_options(bootstrap_servers, topics, starting_offsets, **kwargs)
    return spark.readStream.format("kafka").options(**opts).load()


def read_record_log(spark: SparkSession, path: str) -> DataFrame:
    """An archived record log (Parquet with Kafka's columns) as a batch."""
    return spark.read.schema(CDC_RECORDS).parquet(path)


def read_record_log_stream(spark: SparkSession, path: str, is_file: bool = False,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived record log as a stream.

    ``path`` is a folder that receives new Parquet files over time, or (with
    ``is_file``) one file read as a single batch.  Offsets into the folder are
    kept in the query checkpoint, like Kafka offsets.
    """
    reader = spark.readStream.schema(CDC_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path) if is_file else path)
