"""The speed layer.

Order and detail change topics are decoded, joined on the order id in
whatever order and at whatever distance their records arrive, and every
micro-batch's new pairs are summed per product, payment and stock level.
Each batch is written to the speed view partitioned by ``view_date`` and
``batch_id``; a replayed batch replaces its own partition, so the view holds
every batch exactly once.  Measures are additive: summing the partial rows
over batches gives the totals of all pairs so far.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.functions.scalar import utc_day
from salesflow.operators import changes
from salesflow.operators.facts import with_run_stamp
from salesflow.operators.serving import SPEED_KEYS, speed_rows
from salesflow.sources.lake import in_few_files, replace_partitions
from salesflow.streaming.compaction import read_days
from salesflow.streaming.joins import DISORDER
from salesflow.streaming.runner import start_foreach_batch

log = logging.getLogger(__name__)

VIEW_COLUMNS = ["product_id", "make", "model", "category", "payment", "sold", "revenue",
                "inv_quantity", "batch_ts", "view_date", "batch_id"]
VIEW_SCHEMA = ("product_id bigint, make string, model string, category string, payment string, "
               "sold bigint, revenue bigint, inv_quantity bigint, batch_ts timestamp, "
               "view_date date, batch_id bigint")


def read_view(spark, view_path: str) -> DataFrame:
    """All rows of a speed view; empty when no batch has written any."""
    view = read_days(spark, view_path)
    if view is None:
        return spark.createDataFrame([], VIEW_SCHEMA)
    return view.select(*VIEW_COLUMNS)


def stream_sales(records: DataFrame, max_gap: str | None = None,
                 lateness: str = DISORDER) -> DataFrame:
    """Pairs of order and detail events: ``product_id, payment, quantity,
    total, order_ts, detail_ts``.

    Without ``max_gap`` the join keeps every record, matched ones too, since a
    further partner may arrive (no match is ever lost; state grows with the log).
    With ``max_gap`` both sides carry a watermark on the record timestamp and
    only pairs within the gap are produced, so state older than the gap plus
    ``lateness`` is dropped.
    """
    o = changes.usable_orders(records).select(
        F.col("order_id").alias("o_id"), "product_id", "quantity",
        F.col("timestamp").alias("order_ts"))
    d = changes.usable_details(records).select(
        F.col("order_id").alias("d_order_id"), "payment", "total",
        F.col("timestamp").alias("detail_ts"))
    cond = F.col("o_id") == F.col("d_order_id")
    if max_gap:
        o = o.withWatermark("order_ts", lateness)
        d = d.withWatermark("detail_ts", lateness)
        gap = F.expr(f"INTERVAL {max_gap}")
        cond = cond & (F.col("detail_ts") >= F.col("order_ts") - gap) & (
            F.col("detail_ts") <= F.col("order_ts") + gap)
    return o.join(d, cond).select("product_id", "payment", "quantity", "total", "order_ts",
                                  "detail_ts")


def make_batch_writer(view_path: str, stock_loader: Callable[..., DataFrame],
                      on_written: Callable[[int, int], None] | None = None,
                      loader_takes_time: bool = False) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler that sums a batch and replaces its partition.

    ``stock_loader`` returns the product-stock dimension and is called for
    every batch, so a loader that reads the current tables shows stock changes
    while the stream runs.  With ``loader_takes_time`` it receives the latest
    record time of the batch, for stock as of that instant; the batch is then
    cached so that its join runs once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if loader_takes_time:
            batch = batch.persist()
            latest = batch.agg(F.max(F.greatest("order_ts", "detail_ts"))).first()[0]
            stock = stock_loader(latest)
        else:
            stock = stock_loader()
        rows = speed_rows(batch, stock, extra_keys=("batch_ts",))
        out = (rows.withColumn("view_date", utc_day("batch_ts"))
               .withColumn("batch_id", F.lit(batch_id).cast("long"))
               .select(*VIEW_COLUMNS))
        written = replace_partitions(in_few_files(out), view_path, ["view_date", "batch_id"])
        if loader_takes_time:
            batch.unpersist()
        log.info("speed batch %d: %d rows written", batch_id, written)
        if on_written:
            on_written(batch_id, written)

    return write_batch


def start_speed(records: DataFrame, stock_loader: Callable[..., DataFrame], view_path: str,
                checkpoint: str, available_now: bool = True, processing_time: str = "5 seconds",
                max_gap: str | None = None,
                on_written: Callable[[int, int], None] | None = None,
                loader_takes_time: bool = False) -> StreamingQuery:
    """Start the speed layer over a stream of change records.

    ``batch_ts`` is taken from ``current_timestamp()`` inside the streaming
    plan, which Spark fixes per batch and records in the checkpoint, so a
    replayed batch lands in the same day and batch partition.
    """
    pairs = with_run_stamp(stream_sales(records, max_gap), "batch_ts")
    handler = make_batch_writer(view_path, stock_loader, on_written, loader_takes_time)
    return start_foreach_batch(pairs, handler, checkpoint, available_now, processing_time)


def speed_totals(view: DataFrame) -> DataFrame:
    """The speed view summed over batches per product, payment and stock level."""
    return view.groupBy(*SPEED_KEYS).agg(F.sum("sold").alias("sold"),
                                         F.sum("revenue").alias("revenue")).select(
        "product_id", "make", "model", "category", "payment", "inv_quantity", "sold", "revenue")


def read_daily(spark, view_path: str, day) -> DataFrame:
    """One day of the speed view (partition-pruned on ``view_date``)."""
    view = read_days(spark, view_path, day)
    return spark.createDataFrame([], VIEW_SCHEMA) if view is None else view


def daily_table(prefix: str, day) -> str:
    """Name of the day's serving table, ``<prefix>_D_M_YYYY`` without zero
    padding (the same text as ``functions.scalar.day_suffix``)."""
    from salesflow.operators.facts import as_date
    d = as_date(day)
    return f"{prefix}_{d.day}_{d.month}_{d.year}"


def missing_table(err: Exception) -> bool:
    """Whether a database error says that the table does not exist: SQLSTATE
    class 42S02 (MySQL, ODBC) or 42P01 (PostgreSQL)."""
    text = str(err)
    return any(sign in text for sign in ("42S02", "42P01", "doesn't exist", "does not exist"))


def make_jdbc_batch_writer(conn, prefix: str, stock_loader: Callable[[], DataFrame]
                           ) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler writing each batch's speed rows to the day's
    database table.  Rows already there for the batch id are skipped, so a
    replayed batch adds nothing.  Needs a reachable database and its driver."""
    from salesflow.sources.jdbc import read_jdbc, write_jdbc

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = speed_rows(batch, stock_loader(), extra_keys=("batch_ts",)).withColumn(
            "batch_id", F.lit(batch_id).cast("long")).persist()
        days = [r[0] for r in rows.select(utc_day("batch_ts")).distinct().collect()]
        for day in days:
            table = daily_table(prefix, day)
            day_rows = rows.where(utc_day("batch_ts") == F.lit(day))
            try:
                existing = read_jdbc(batch.sparkSession, conn, table).where(
                    F.col("batch_id") == F.lit(batch_id))
            except Exception as err:
                if not missing_table(err):
                    raise
                existing = None  # the write creates the day's table
            write_jdbc(day_rows, conn, table, keys=["batch_id", "product_id", "payment",
                                                    "inv_quantity"], existing=existing)
        rows.unpersist()

    return write_batch
