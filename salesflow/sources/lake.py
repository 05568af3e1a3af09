"""The Parquet lake and the serving store.

Lake tables are append-only and partitioned by ``load_date``.  Serving views
are partitioned by their report day; rewriting a day replaces only that day's
partition (dynamic partition overwrite), so reruns never duplicate rows.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesflow.session import shared_dir

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000


def lake_path(lake_root: str, table: str) -> str:
    return f"{lake_root.rstrip('/')}/{table}"


def read_lake(spark: SparkSession, lake_root: str, table: str, schema=None) -> DataFrame | None:
    """Read a lake table, or None when it has never been written."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(lake_path(lake_root, table))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the action that writes ``df``.

    The count comes from the write itself, so the rows are not computed twice.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def append_lake(df: DataFrame, lake_root: str, table: str, partition_col: str = "load_date",
                value=None) -> int:
    """Append rows to a lake table; returns the number of rows written.

    With ``value`` all rows belong to that partition and go straight into its folder.
    Spark would otherwise sort them by the partition column too, in memory and on top of
    the order that they have.
    """
    tagged, obs = counted(df, f"append_{table}")
    path = lake_path(lake_root, table)
    if value is None:
        tagged.write.mode("append").partitionBy(partition_col).parquet(path)
    else:
        tagged.drop(partition_col).write.mode("append").parquet(
            partition_folder(path, partition_col, value))
    written = observed_rows(obs)
    log.info("appended %d rows to lake table %s", written, table)
    return written


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str] | str) -> int:
    """Write ``df`` replacing only the partitions it contains.

    Partitions that receive no rows keep their files; every partition that
    receives rows is replaced as a whole, so a rerun of the same day or batch
    leaves exactly one copy.  Returns the number of rows written.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    # Written from the partitions that ``df`` has, so a large batch is many files.
    tagged, obs = counted(df, "replace_" + "_".join(cols))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    written = observed_rows(obs)
    log.info("wrote %d rows to %s", written, path)
    return written


def in_few_files(df: DataFrame) -> DataFrame:
    """``df`` in as few partitions as its rows need, each of which becomes one file.

    For the small results of micro-batches, which would otherwise be spread over as many
    files as the stream has state partitions.
    """
    shared_dir(df.sparkSession)
    rows = df.checkpoint()
    return rows.coalesce(1 + rows.count() // ROWS_PER_FILE)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def partition_folder(path: str, column: str, value) -> str:
    return f"{path.rstrip('/')}/{column}={value.isoformat() if hasattr(value, 'isoformat') else value}"


def replace_days(df: DataFrame, path: str, column: str, first, last) -> int:
    """Make the days [first, last] of the table at ``path`` hold exactly the
    rows of ``df``: partitions of days with rows are replaced (dynamic
    overwrite), and days of the range that had rows before but have none now
    are overwritten with an empty partition.  Other days are untouched.
    Returns the number of rows written.
    """
    spark = df.sparkSession
    before = read_partitioned(spark, path)
    existing = set()
    if before is not None and column in before.columns:
        existing = {r[0] for r in before.where(F.col(column).between(F.lit(first), F.lit(last)))
                    .select(column).distinct().collect()}
    written = replace_listed_days(df, path, column, existing)
    log.info("wrote %d rows for %s..%s to %s", written, first, last, path)
    return written


def replace_listed_days(df: DataFrame, path: str, column: str, days: set) -> int:
    """Replace the days that ``df`` has, and empty those of ``days`` that it lacks.

    The days written are observed during the write itself, so ``df`` is
    computed once.  Returns the number of rows written.
    """
    obs = Observation(f"days_{column}")
    # Rebalancing gathers small days into one file and splits large ones.
    tagged = df.hint("rebalance", column).observe(obs, F.count(F.lit(1)).alias("rows"),
                                            F.collect_set(column).alias("days"))
    (tagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    result = obs.get
    written_days = set(result.get("days") or [])
    empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for day in sorted(days - written_days):
        empty.write.mode("overwrite").parquet(partition_folder(path, column, day))
    return int(result.get("rows", 0) or 0)
