"""Current-state tables that hold one row per id.

The rows lie in buckets of neighbouring ids.  A batch rewrites only the buckets
that hold its ids; ids of new rows rise, so these are few.  Every batch is a
version of the table: a log lists the folder of each bucket, and a version counts
once its list is written.  A reader thus sees whole batches only, the version
before a batch stays readable, and a batch that comes again changes nothing.

Each row has a place in time, ``at``, and the latest one wins whatever the order
of the batches.  The places of deleted rows are kept apart, without their data,
so that an older row cannot come back.  ``before`` and ``changed`` tell how a
batch changed a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from salesflow.functions.scalar import shard_of
from salesflow.session import shared_dir
from salesflow.sources.lake import read_lake

IDS_PER_BUCKET = 1_000_000
LISTED = "bucket long, deleted boolean, version long"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` of rows ``(id, at, image)`` with the given types."""

    path: str
    at: StructType
    image: StructType
    block: int = IDS_PER_BUCKET

    @property
    def schema(self) -> StructType:
        return (StructType().add("id", LongType()).add("at", self.at).add("image", self.image)
                .add("before", self.image).add("changed", BooleanType()))

    def _buckets(self, ids: DataFrame, column: str = "id") -> set[int]:
        found = ids.select(shard_of(column, self.block).alias("b")).distinct().collect()
        return {r.b for r in found if r.b is not None}

    def _listed(self, spark: SparkSession, version: int) -> dict[tuple[int, bool], int] | None:
        """Per bucket, and apart for deleted rows, the version that wrote it last."""
        rows = read_lake(spark, f"{self.path}/log", f"batch={version}", LISTED)
        if rows is None:
            return None
        return {(r.bucket, r.deleted): r.version for r in rows.collect()}

    def _read(self, spark: SparkSession, parts: dict[tuple[int, bool], int]) -> DataFrame:
        paths = [f"{self.path}/data/{version}/bucket={bucket}/deleted={str(deleted).lower()}"
                 for (bucket, deleted), version in sorted(parts.items())]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def newest(self, spark: SparkSession) -> int:
        """The last version with rows; -1 if there is none."""
        log = read_lake(spark, self.path, "log", f"{LISTED}, batch long")
        last = None if log is None else log.agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def rows(self, spark: SparkSession, version: int, near: DataFrame | None = None,
             column: str = "id") -> DataFrame:
        """``(id, image)`` after batch ``version``, of all buckets or of those that
        hold the ids in a column of ``near``."""
        parts = {k: v for k, v in (self._listed(spark, version) or {}).items() if not k[1]}
        if near is not None and parts:
            wanted = self._buckets(near, column)
            parts = {k: v for k, v in parts.items() if k[0] in wanted}
        return self._read(spark, parts).select("id", "image")

    def changes(self, spark: SparkSession, version: int) -> DataFrame:
        """``(id, before, after)`` of the rows that batch ``version`` changed; null
        where there was or is none."""
        parts = {k: v for k, v in (self._listed(spark, version) or {}).items() if v == version}
        return self._read(spark, parts).where("changed").select(
            "id", "before", F.col("image").alias("after"))

    def fold(self, rows: DataFrame, version: int) -> None:
        """Bring in ``(id, at, image)`` rows as batch ``version``, which follows the
        one before it; a null image deletes the row."""
        spark = rows.sparkSession
        if self._listed(spark, version) is not None:
            return
        shared_dir(spark)
        latest = (rows.where("id IS NOT NULL").groupBy("id")
                  .agg(F.max_by(F.struct("at", "image"), "at").alias("new")).checkpoint())
        touched, parts = self._buckets(latest), self._listed(spark, version - 1) or {}
        old = self._read(spark, {k: v for k, v in parts.items() if k[0] in touched}).select(
            "id", F.struct("at", "image").alias("old"))
        newer = F.col("old").isNull() | F.coalesce(F.col("new.at") > F.col("old.at"), F.lit(False))
        kept = F.when(newer, F.col("new")).otherwise(F.col("old"))
        merged = (old.join(latest, "id", "full_outer")
                  .select("id", kept.alias("kept"), F.when(newer, F.col("old.image")).alias("before"),
                          newer.alias("changed"))
                  .select("id", "kept.at", "kept.image", "before", "changed",
                          shard_of("id", self.block).alias("bucket"),
                          F.col("kept.image").isNull().alias("deleted")))
        if touched:
            # A bucket has a bounded number of ids and becomes one file.
            (merged.repartition("bucket").sortWithinPartitions("bucket", "deleted", "id")
             .write.mode("overwrite").partitionBy("bucket", "deleted")
             .parquet(f"{self.path}/data/{version}"))
            written = spark.read.parquet(f"{self.path}/data/{version}").select(
                "bucket", F.col("deleted").cast("boolean")).distinct().collect()
            parts = {k: v for k, v in parts.items() if k[0] not in touched} | {
                (r.bucket, r.deleted): version for r in written}
        listed = [(bucket, deleted, v) for (bucket, deleted), v in sorted(parts.items())]
        (spark.createDataFrame(listed, LISTED).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/log/batch={version}"))
