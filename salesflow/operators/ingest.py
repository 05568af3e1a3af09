"""Incremental copy of source tables into the lake.

Each run compares the source's largest ids with the lake's (the high-water
marks) and appends only the rows above the lake's mark, stamped with the load
day.  Ids of orders and their details rise in commit order only within a
database shard, so these tables have one mark per shard.  The source marks are
read first and bound the copy, so rows committed while the copy runs wait for
the next run.  The load is insert-only: updates and deletes below a mark are
not seen.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.scalar import SHARD_BLOCK, shard_of
from salesflow.operators.facts import as_date
from salesflow.schemas import TABLE_SCHEMAS, with_load_date
from salesflow.sources.lake import append_lake, lake_path, read_lake

log = logging.getLogger(__name__)


def high_water_mark(df: DataFrame, key: str = "id") -> int | None:
    """The largest key, or None for an empty table.  Computed as a 64-bit
    integer; it never passes through a floating type."""
    row = df.agg(F.max(key).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def marks_and_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """``max_id`` and ``n_rows`` of a table in one pass."""
    return df.agg(F.max(key).cast("long").alias("max_id"), F.count(F.lit(1)).alias("n_rows"))


def new_rows(df: DataFrame, key: str, low: int | None, high: int | None) -> DataFrame:
    """Rows with ``low < key <= high``; no lower bound when ``low`` is None."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(key) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(key) <= F.lit(high))
    return df.where(cond)


def stamp(df: DataFrame, as_of: dt.date | str, column: str = "load_date") -> DataFrame:
    """Stamp rows with the day they were loaded."""
    return df.withColumn(column, F.lit(as_date(as_of)))


# Tables whose ids rise in commit order only within a shard's block of ids.
SHARDED_TABLES = ("car_orders", "order_detail")

Marks = dict[int, int]


def shard_column(table: str, key: str) -> Column:
    """The shard that a row's mark belongs to: one for all rows of a table that
    is loaded above a single mark."""
    return shard_of(key, SHARD_BLOCK) if table in SHARDED_TABLES else F.lit(0).cast("long")


def marks_of(ids: DataFrame, table: str, key: str = "id") -> Marks:
    """The largest key per shard (one row per shard reaches the driver)."""
    rows = (ids.where(F.col(key).isNotNull()).groupBy(shard_column(table, key).alias("shard"))
            .agg(F.max(key).alias("mark")).collect())
    return {r["shard"]: r["mark"] for r in rows}


@dataclass(frozen=True)
class IngestResult:
    """What one load did: the lake's marks before it, the source's marks, and
    the rows appended."""

    table: str
    lake_marks: Marks
    source_marks: Marks
    rows_written: int
    path: str

    def rows(self, spark: SparkSession, as_of: dt.date | str) -> DataFrame:
        """The rows this run appended, read back from the lake."""
        if not self.rows_written:
            return spark.createDataFrame([], with_load_date(TABLE_SCHEMAS[self.table]))
        lake = spark.read.parquet(self.path).where(F.col("load_date") == F.lit(as_date(as_of)))
        return above_marks(lake, self.table, self.lake_marks, self.source_marks)


def above_marks(df: DataFrame, table: str, low: Marks, high: Marks, key: str = "id") -> DataFrame:
    """Rows above their shard's ``low`` mark (all, if it has none) up to its
    ``high`` mark.

    The marks of the shards that grew are joined as a small table.  Their
    overall bounds are plain filters as well, which reach the scan.
    """
    grown = [(s, low.get(s), m) for s, m in high.items() if s not in low or m > low[s]]
    floor = None if any(m is None for _, m, _ in grown) else min(
        (m for _, m, _ in grown), default=None)
    bounded = new_rows(df, key, floor, max((m for *_, m in grown), default=None))
    marks = df.sparkSession.createDataFrame(grown, "__shard bigint, __low bigint, __high bigint")
    inside = ((shard_column(table, key) == F.col("__shard")) & (F.col(key) <= F.col("__high"))
              & (F.col("__low").isNull() | (F.col(key) > F.col("__low"))))
    return bounded.join(F.broadcast(marks), inside, "left_semi")


def lake_marks(spark: SparkSession, lake_root: str, table: str, key: str = "id") -> Marks:
    """The lake's high-water marks without scanning the whole lake.

    Every load records the marks that it raised, with its load day.  A shard's
    mark is the larger of its last recorded mark and its largest key in the
    partitions from the last recorded day on (normally one partition), which
    also covers a load that appended rows but stopped before recording its
    marks.  Without any record the whole key column is scanned once.
    """
    lake = read_lake(spark, lake_root, table)
    if lake is None:
        return {}
    recorded = read_lake(spark, f"{lake_root.rstrip('/')}/_marks", table)
    if recorded is None:
        return marks_of(lake, table, key)
    last = recorded.agg(F.max("load_date")).first()[0]
    recent = lake.where(F.col("load_date") >= F.lit(last)).select(F.col(key).alias("mark"))
    return marks_of(recent.unionByName(recorded.select("mark")), table, "mark")


def record_marks(spark: SparkSession, lake_root: str, table: str, marks: Marks,
                 as_of: dt.date | str) -> None:
    """Append one row (mark, load_date) per raised mark to the table's marks log."""
    spark.createDataFrame([(m, as_date(as_of)) for m in marks.values()],
                          "mark bigint, load_date date") \
        .coalesce(1).write.mode("append").parquet(f"{lake_root.rstrip('/')}/_marks/{table}")


# Column each lake table's files are sorted by: reads that filter on it (the
# detail scan of a daily report filters order ids) then skip row groups.
CLUSTER_COLUMNS = {"order_detail": "order_id"}


def ingest_table(spark: SparkSession, source: DataFrame, lake_root: str, table: str,
                 as_of: dt.date | str, marks: Marks | None = None, key: str = "id") -> IngestResult:
    """Append the source rows above the lake's marks to ``lake_root/table``.

    ``marks`` are the lake's high-water marks per shard (shard 0 for a table
    with a single mark); when not given they are read from the lake
    (``lake_marks``), and a missing or empty lake table means a full load.
    Nothing is written when no shard of the source is ahead of the lake.  The
    new marks are recorded after the append.
    """
    path = lake_path(lake_root, table)
    low = lake_marks(spark, lake_root, table, key) if marks is None else marks
    high = marks_of(source, table, key)
    raised = {s: m for s, m in high.items() if s not in low or m > low[s]}
    if not raised:
        log.info("%s: nothing new", table)
        return IngestResult(table, low, high, 0, path)
    delta = stamp(above_marks(source, table, low, high, key), as_of)
    # A sort within each task (no shuffle) keeps row-group statistics tight.
    delta = delta.sortWithinPartitions(CLUSTER_COLUMNS.get(table, key))
    written = append_lake(delta, lake_root, table, value=as_date(as_of))
    record_marks(spark, lake_root, table, raised, as_of)
    return IngestResult(table, low, high, written, path)
