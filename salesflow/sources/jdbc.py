"""Relational sources and the serving database over JDBC.

The shop database is read table by table; the incremental load passes the
lake's and the source's high-water marks as bounds so that the read is split
into parallel range queries and the ``id > mark`` filter reaches the database.
Serving views can be appended to a JDBC table; rows already present (compared
on ``keys``) are skipped so that a replayed write adds nothing.

These functions need a JDBC driver on the classpath and a reachable database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def as_options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.options}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def read_jdbc(spark: SparkSession, conn: JdbcConnection, table: str, key: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int = 1,
              schema: str | None = None) -> DataFrame:
    """Read a table; with ``key`` and ``bounds`` the read is split into
    ``partitions`` range queries on ``key``.  Bounds only split the read; they
    do not filter it, so callers add their own ``where``."""
    reader = spark.read.format("jdbc").options(**conn.as_options()).option("dbtable", table)
    if schema:
        reader = reader.option("customSchema", schema)
    if key and bounds and partitions > 1:
        reader = (reader.option("partitionColumn", key)
                  .option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def jdbc_max(spark: SparkSession, conn: JdbcConnection, table: str, key: str = "id") -> int | None:
    """``max(key)`` computed by the database rather than by pulling every key."""
    row = (spark.read.format("jdbc").options(**conn.as_options())
           .option("query", f"SELECT MAX({key}) AS m FROM {table}").load().first())
    return None if row is None or row[0] is None else int(row[0])


def write_jdbc(df: DataFrame, conn: JdbcConnection, table: str, keys: list[str] | None = None,
               existing: DataFrame | None = None) -> None:
    """Append ``df``; when ``keys`` and the ``existing`` rows are given, rows
    whose keys are already present are skipped (null-safe comparison)."""
    out = df
    if keys and existing is not None:
        cond = [df[k].eqNullSafe(existing[k]) for k in keys]
        out = df.join(existing.select(*keys), cond, "left_anti")
    writer = out.write.format("jdbc").options(**conn.as_options()).option("dbtable", table)
    writer.mode("append").save()
