"""Loading uploaded CSV files as new source rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import uploads
from salesflow.session import new_run_dir, shared_dir
from salesflow.sources.tables import read_table


def append_source(df: DataFrame, target_root: str, table: str) -> None:
    """Append new rows to a source table kept as a Parquet folder."""
    df.write.mode("append").parquet(f"{target_root.rstrip('/')}/{table}")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    # The split runs in Python once; both the quarantine and the load read
    # the checkpointed records.
    return uploads.parse_uploads(read_table(spark, root, "order_uploads")).checkpoint(eager=True)


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records of uploaded files that cannot be read as rows, written to a
    quarantine table."""
    run = new_run_dir(spark, "upload-quarantine")
    bad = uploads.quarantined(uploads.parse_uploads(read_table(spark, root, "order_uploads")))
    bad.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine")


def upload_csv_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Pair uploaded order and detail files line by line, give the pairs ids
    after the current maxima, append them to the order tables at
    ``target_root`` and set unparsable records aside."""
    target = target_root or f"{new_run_dir(spark, 'upload-load')}/source"
    parsed = _parsed(spark, root)
    uploads.quarantined(parsed).write.mode("append").parquet(f"{target}/upload_quarantine")
    loaded = uploads.paired_orders(parsed, read_table(spark, root, "car_orders"),
                                   read_table(spark, root, "order_detail"))
    staged = f"{target}/upload_batches/{uuid.uuid4().hex}"
    loaded.write.mode("errorifexists").parquet(staged)
    batch = spark.read.parquet(staged)
    append_source(batch.select("id", "product_id", "quantity", "created_at"), target, "car_orders")
    append_source(batch.select(F.col("detail_id").alias("id"), "order_id", "user_id", "total",
                               "payment"), target, "order_detail")
    return batch


def stock_seed_load(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """New inventory rows from uploaded stock seed files, appended at ``target_root``."""
    target = target_root or f"{new_run_dir(spark, 'stock-seed')}/source"
    rows = uploads.stock_rows(_parsed(spark, root), read_table(spark, root, "inventory"))
    staged = f"{target}/stock_batches/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staged)
    batch = spark.read.parquet(staged)
    append_source(batch.select("id", "quantity"), target, "inventory")
    return batch
