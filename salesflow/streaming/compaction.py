"""Packing the small files of a speed view's closed days.

Every micro-batch adds files, so a day ends up with thousands.  Packing copies a
closed day into few files below ``_packed``, then notes the day in a log.  Readers
take the noted days from there and all others from the batches' own files, so they
see every row once at any moment.  The old files stay where they are for readers that
have begun; they may be deleted later.  A run that stops midway has noted nothing, and
the next one packs its days anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.facts import as_date
from salesflow.sources.lake import ROWS_PER_FILE, read_lake, read_partitioned

PACKED, LOG = "_packed", "_packed_days"
DAY_FILES = "view_date date, n_rows long, sold long, revenue long, n_files long"


def packed_days(spark: SparkSession, path: str) -> dict[dt.date, str]:
    """The run that packed each day; the first one, should two have done it."""
    log = read_lake(spark, path, LOG, "view_date date, run string")
    if log is None:
        return {}
    return {r.view_date: r.run for r in log.groupBy("view_date").agg(F.min("run").alias("run"))
            .collect()}


def _parts(spark: SparkSession, path: str, day: dt.date | str | None) -> list[DataFrame]:
    """The packed days and the others, each as far as there are any."""
    packed, rows = packed_days(spark, path), read_partitioned(spark, path)
    if day is not None:
        packed = {d: run for d, run in packed.items() if d == as_date(day)}
        rows = rows and rows.where(F.col("view_date") == F.lit(as_date(day)))
    parts = [] if rows is None else [
        rows.where(~F.col("view_date").isin(list(packed))) if packed else rows]
    if packed:
        folders = [f"{path}/{PACKED}/run={run}/view_date={d}" for d, run in packed.items()]
        parts.append(spark.read.option("basePath", f"{path}/{PACKED}").parquet(*folders))
    return parts


def read_days(spark: SparkSession, path: str, day: dt.date | str | None = None) -> DataFrame | None:
    """The rows of a speed view, of one ``day`` or of all; null if it holds no files."""
    parts = [part.drop("run") for part in _parts(spark, path, day)]
    return reduce(DataFrame.unionByName, parts) if parts else None


def pack_days(spark: SparkSession, path: str, closed: dt.date | str,
              rows_per_file: int = ROWS_PER_FILE) -> list[dt.date]:
    """Pack the days up to ``closed`` that are not packed yet; returns them."""
    rows, done = read_partitioned(spark, path), list(packed_days(spark, path))
    if rows is None:
        return []
    rows = rows.where((F.col("view_date") <= F.lit(as_date(closed)))
                      & ~F.col("view_date").isin(done))
    sizes = rows.groupBy("view_date").count().collect()
    if not sizes:
        return []
    run = uuid.uuid4().hex
    files = spark.createDataFrame([(r.view_date, 1 + r["count"] // rows_per_file) for r in sizes],
                                  "view_date date, files long")
    part = F.pmod(F.xxhash64(*rows.columns), F.col("files"))
    (rows.join(F.broadcast(files), "view_date").withColumn("part", part)
     .repartition("view_date", "part").select(*rows.columns)
     .write.partitionBy("view_date").parquet(f"{path}/{PACKED}/run={run}"))
    days = sorted(r.view_date for r in sizes)
    (spark.createDataFrame([(d, run) for d in days], "view_date date, run string").coalesce(1)
     .write.mode("append").parquet(f"{path}/{LOG}"))
    return days


def day_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows, units, revenue and data files of each day of a speed view."""
    parts = [part.select("view_date", "sold", "revenue", F.col("_metadata.file_path").alias("file"))
             for part in _parts(spark, path, None)]
    if not parts:
        return spark.createDataFrame([], DAY_FILES)
    return reduce(DataFrame.unionByName, parts).groupBy("view_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sold").alias("sold"),
        F.sum("revenue").alias("revenue"), F.countDistinct("file").alias("n_files"))
