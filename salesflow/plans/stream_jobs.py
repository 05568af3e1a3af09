"""Streaming jobs over the archived record log of the order topics.

The log (Parquet with Kafka's columns) is read as a file stream, so these
jobs run the same streaming plans as a live Kafka subscription.  Each job
writes to a fresh run folder with its own checkpoint and returns what its
sink holds once the available records are processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.scalar import day_from_text, utc_day
from salesflow.operators import changes
from salesflow.operators.facts import as_date, product_stock, sales_facts
from salesflow.operators.serving import SPEED_ROW_COLUMNS, speed_rows
from salesflow.plans.batch import product_view_for
from salesflow.plans.change_jobs import (DETAIL_EVENTS_SQL, ORDER_EVENTS_SQL, USABLE_DETAILS_SQL,
                                         USABLE_ORDERS_SQL, _valid_image_sql, stock_versions)
from salesflow.schemas import DETAIL_PAYLOAD, ORDER_DETAIL_TOPIC, ORDER_PAYLOAD, ORDERS_TOPIC
from salesflow.schemas import CDC_RECORDS
from salesflow.session import new_run_dir, shared_dir
from salesflow.sources.lake import read_partitioned
from salesflow.sources.changes import read_record_log_stream
from salesflow.sources.tables import read_table, table_path
from salesflow.streaming import corrected, dedup, joins, soldout, speed, upsert
from salesflow.streaming.runner import run_to_completion, start_to_parquet


def _read_out(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's sink output, or an empty DataFrame of ``schema`` when the
    stream wrote nothing."""
    out = read_partitioned(spark, path)
    return spark.createDataFrame([], schema) if out is None else out


def _records_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_record_log_stream(spark, table_path(root, "cdc_records"), is_file=True)


def _decode_job(spark: SparkSession, root: str, decoder, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    decoded = decoder(_records_stream(spark, root))
    run_to_completion(start_to_parquet(decoded, f"{run}/out", f"{run}/checkpoint"))
    return _read_out(spark, f"{run}/out", decoded.schema)


def decode_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed Orders events, decoded as a stream."""
    return _decode_job(spark, root, changes.order_events, "decode-orders")


def decode_detail_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed Order_detail events, decoded as a stream."""
    return _decode_job(spark, root, changes.detail_events, "decode-details")


def cdc_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The record log without redelivered copies, deduplicated as a stream."""
    run = new_run_dir(spark, "cdc-dedup")
    q = dedup.start_dedup(_records_stream(spark, root), f"{run}/out", f"{run}/seen",
                          f"{run}/checkpoint")
    run_to_completion(q)
    return _read_out(spark, f"{run}/out", CDC_RECORDS).select(*dedup.RECORD_COLUMNS)


def _upsert_job(spark: SparkSession, root: str, topic: str, payload, name: str) -> DataFrame:
    run = new_run_dir(spark, name)
    table = upsert.state_table(f"{run}/table", payload)
    run_to_completion(upsert.start_upsert(_records_stream(spark, root), topic, table,
                                          f"{run}/checkpoint"))
    return upsert.current_state(spark, table)


def cdc_upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders from the Orders topic: latest image per id, deletes applied."""
    rows = _upsert_job(spark, root, ORDERS_TOPIC, ORDER_PAYLOAD, "upsert-orders")
    return rows.select("id", "product_id", "quantity",
                       day_from_text(F.col("created_at")).alias("created_at"))


def cdc_upsert_order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Current order details from the Order_detail topic."""
    rows = _upsert_job(spark, root, ORDER_DETAIL_TOPIC, DETAIL_PAYLOAD, "upsert-details")
    return rows.select("id", "order_id", "payment", "total", "user_id")


def corrected_speed_view(spark: SparkSession, root: str) -> DataFrame:
    """Live sales totals in which updates replace and deletes take back earlier sales."""
    run = new_run_dir(spark, "corrected")
    run_to_completion(corrected.start_corrected(_records_stream(spark, root), f"{run}/view",
                                                f"{run}/checkpoint"))
    return corrected.corrected_totals(spark, f"{run}/view", _static_stock(spark, root)())


def sold_out_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stock the streamed orders use up, with the order that did it."""
    run = new_run_dir(spark, "sold-out")
    stock = _static_stock(spark, root)().select("product_id", F.col("inv_quantity").alias("stock"))
    run_to_completion(soldout.start_alerts(_records_stream(spark, root), lambda: stock,
                                           f"{run}/view", f"{run}/checkpoint"))
    return soldout.alerts(spark, f"{run}/view")


def merged_product_sales(spark: SparkSession, root: str, covered: str = "2026-11-01") -> DataFrame:
    """One product view without a gap: days up to ``covered`` from the batch
    tables, later days from the current state of the change topics."""
    stock = [read_table(spark, root, t) for t in ("products", "inventory")]
    last = as_date(covered)
    batch = product_view_for(read_table(spark, root, "car_orders"),
                             read_table(spark, root, "order_detail"), *stock, last=last)
    live = product_view_for(cdc_upsert_orders(spark, root), cdc_upsert_order_detail(spark, root),
                            *stock, first=last + dt.timedelta(days=1))
    both = batch.withColumn("layer", F.lit("batch")).unionByName(
        live.withColumn("layer", F.lit("speed")))
    return both.select("report_date", "product_id", "make", "model", "category", "sold", "revenue",
                       "left_over", "layer")


def stream_join_bounded(spark: SparkSession, root: str, max_gap: str = "1 hour") -> DataFrame:
    """Order/detail pairs at most ``max_gap`` apart, joined with bounded state."""
    run = new_run_dir(spark, "bounded-join")
    records = _records_stream(spark, root)
    schema = joins.bounded_pairs(records, max_gap).schema
    run_to_completion(joins.start_bounded_join(records, f"{run}/out", f"{run}/checkpoint",
                                               max_gap))
    return _read_out(spark, f"{run}/out", schema).select(*joins.PAIR_COLUMNS)


def hourly_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time sales per product from the joined change streams."""
    run = new_run_dir(spark, "hourly")
    q = joins.start_hourly_sales(_records_stream(spark, root), f"{run}/out", f"{run}/checkpoint")
    run_to_completion(q)
    empty = ("window_start timestamp, product_id bigint, n_pairs bigint, sold bigint, "
             "revenue bigint, batch_id bigint")
    return joins.hourly_totals(_read_out(spark, f"{run}/out", empty))


def _static_stock(spark: SparkSession, root: str):
    stock = product_stock(read_table(spark, root, "products"), read_table(spark, root, "inventory"))
    return lambda: stock


def run_speed(spark: SparkSession, root: str, records: DataFrame | None = None,
              stock_loader=None, loader_takes_time: bool = False) -> str:
    """Run the speed layer over a stream of ``records``, by default the record log;
    returns the speed view's path."""
    run = new_run_dir(spark, "speed")
    records = _records_stream(spark, root) if records is None else records
    loader = stock_loader or _static_stock(spark, root)
    run_to_completion(speed.start_speed(records, loader, f"{run}/speed_view", f"{run}/checkpoint",
                                        loader_takes_time=loader_takes_time))
    return f"{run}/speed_view"


def speed_layer_stream(spark: SparkSession, root: str) -> DataFrame:
    """The speed view's totals per product, payment and stock level."""
    return speed.speed_totals(speed.read_view(spark, run_speed(spark, root)))


def processed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The speed view's rows for the whole record log, with ``batch_ts`` and ``view_date``.
    A pair is processed in the five-second batch in which the later of its two records
    arrives."""
    batch = F.window(F.greatest("order_ts", "detail_ts"), "5 seconds").getField("start")
    sales = speed.stream_sales(read_table(spark, root, "cdc_records")).withColumn("batch_ts", batch)
    rows = speed_rows(sales, _static_stock(spark, root)(), extra_keys=("batch_ts",))
    return rows.withColumn("view_date", utc_day("batch_ts"))


def speed_view_day(spark: SparkSession, root: str, day: str = "2026-11-01") -> DataFrame:
    """The dashboard's load step: one processing day of the speed view.  The whole view
    is written by day, then one day is read."""
    path = f"{new_run_dir(spark, 'speed-day')}/speed_view"
    (processed_rows(spark, root).hint("rebalance", "view_date")
     .write.partitionBy("view_date").parquet(path))
    return speed.read_daily(spark, path, day).select(
        *SPEED_ROW_COLUMNS, "batch_ts", "view_date").orderBy("product_id")


def speed_view_partials(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """The speed view's own rows: partial sums of each micro-batch."""
    return speed.read_view(spark, run_speed(spark, root, records))


def speed_fresh_stock(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """Speed view whose product and stock data are read again for every
    micro-batch.

    Stock is looked up as of the batch's latest record time in the validity
    intervals built from the Inventory change envelopes (rows without any
    envelope keep the table's level), so a stock change lands in the rows of
    the batches after it.  The envelope archive is fixed for the run, so its
    intervals are built once and checkpointed; products and inventory are read
    again for every batch.
    """
    shared_dir(spark)
    versions = stock_versions(read_table(spark, root, "change_envelopes")).checkpoint(eager=True)
    tracked = versions.select("id").distinct()

    def loader(as_of) -> DataFrame:
        products = read_table(spark, root, "products")
        inventory = read_table(spark, root, "inventory")
        at = F.lit(as_of).cast("timestamp")
        valid = versions.where((F.col("valid_from") <= at)
                               & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))
        untracked = inventory.join(tracked, "id", "left_anti").select("id", "quantity")
        stock = valid.select("id", "quantity").unionByName(untracked)
        return product_stock(products, stock)

    return speed.read_view(spark, run_speed(spark, root, records, loader, loader_takes_time=True))


def speed_batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Speed-layer totals per product against batch totals of the same orders."""
    stream_side = (speed.read_view(spark, run_speed(spark, root)).groupBy("product_id")
                   .agg(F.sum("sold").alias("stream_sold"),
                        F.sum("revenue").alias("stream_revenue")))
    records = read_table(spark, root, "cdc_records")
    streamed_ids = changes.usable_orders(records).select(F.col("order_id").alias("id")).distinct()
    orders = read_table(spark, root, "car_orders").join(streamed_ids, "id", "left_semi")
    facts = sales_facts(orders, read_table(spark, root, "order_detail"))
    stock = product_stock(read_table(spark, root, "products"), read_table(spark, root, "inventory"))
    batch_side = (facts.groupBy("product_id").agg(F.sum("quantity").alias("batch_sold"),
                                                  F.sum("total").alias("batch_revenue"))
                  .join(stock.select("product_id"), "product_id", "left_semi"))
    both = stream_side.join(batch_side, "product_id", "full_outer")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return both.select("product_id", z("stream_sold").alias("stream_sold"),
                       z("stream_revenue").alias("stream_revenue"),
                       z("batch_sold").alias("batch_sold"), z("batch_revenue").alias("batch_revenue"),
                       (z("stream_sold") - z("batch_sold")).alias("sold_diff"),
                       (z("stream_revenue") - z("batch_revenue")).alias("revenue_diff"))


# Reference SQL (DuckDB) for the streaming jobs, stated over the whole log.


DECODE_ORDER_EVENTS_SQL = ORDER_EVENTS_SQL
DECODE_DETAIL_EVENTS_SQL = DETAIL_EVENTS_SQL

CDC_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY topic, key, value
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM cdc_records)
WHERE rn = 1
"""


def _upsert_sql(topic: str, int_fields: tuple[str, ...], select: str) -> str:
    return f"""
SELECT {select} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "offset" DESC) AS rn
  FROM (SELECT CAST(decode(key)->>'$.id' AS BIGINT) AS id, "timestamp", "offset", value, txt
        FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
              FROM cdc_records WHERE topic = '{topic}'))
  WHERE id IS NOT NULL AND (value IS NULL OR {_valid_image_sql("txt", int_fields)}))
WHERE rn = 1 AND value IS NOT NULL
"""


CDC_UPSERT_ORDERS_SQL = _upsert_sql(
    "cdc.autoshop.Orders", ("id", "product_id", "quantity"),
    "id, CAST(txt->>'$.product_id' AS BIGINT) AS product_id, "
    "CAST(txt->>'$.quantity' AS BIGINT) AS quantity, "
    "CASE WHEN regexp_full_match(trim(txt->>'$.created_at'), '-?[0-9]+') "
    "THEN CAST(DATE '1970-01-01' + CAST(trim(txt->>'$.created_at') AS INTEGER) AS DATE) "
    "ELSE TRY_CAST(trim(txt->>'$.created_at') AS DATE) END AS created_at")

CDC_UPSERT_ORDER_DETAIL_SQL = _upsert_sql(
    "cdc.autoshop.Order_detail", ("id", "order_id", "total", "user_id"),
    "id, CAST(txt->>'$.order_id' AS BIGINT) AS order_id, txt->>'$.payment' AS payment, "
    "CAST(txt->>'$.total' AS BIGINT) AS total, CAST(txt->>'$.user_id' AS BIGINT) AS user_id")

CORRECTED_SPEED_VIEW_SQL = f"""
SELECT o.product_id, p.make, p.model, p.category, d.payment, i.quantity AS inv_quantity,
       COUNT(*) AS n_sales, CAST(SUM(o.quantity) AS BIGINT) AS sold,
       CAST(SUM(d.total) AS BIGINT) AS revenue
FROM ({CDC_UPSERT_ORDERS_SQL}) o JOIN ({CDC_UPSERT_ORDER_DETAIL_SQL}) d ON d.order_id = o.id
JOIN products p ON o.product_id = p.id JOIN inventory i ON p.inventory_id = i.id
GROUP BY o.product_id, p.make, p.model, p.category, d.payment, i.quantity
"""

SOLD_OUT_ALERTS_SQL = f"""
WITH firsts AS (
  SELECT * FROM ({USABLE_ORDERS_SQL})
  QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY "timestamp", "partition", "offset") = 1),
running AS (
  SELECT f.*, i.quantity AS stock, SUM(coalesce(f.quantity, 0)) OVER (
           PARTITION BY f.product_id ORDER BY "timestamp", "partition", "offset") AS units
  FROM firsts f JOIN products p ON f.product_id = p.id JOIN inventory i ON p.inventory_id = i.id)
SELECT product_id, stock, order_id, "timestamp" AS sold_out_at, CAST(units AS BIGINT) AS units
FROM running WHERE units >= stock
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY "timestamp", "partition", "offset") = 1
"""

STREAM_JOIN_BOUNDED_SQL = f"""
SELECT o."partition" AS order_partition, o."offset" AS order_offset,
       d."partition" AS detail_partition, d."offset" AS detail_offset,
       o.order_id, o.product_id, o.quantity, d.payment, d.total, d.user_id,
       o."timestamp" AS order_ts, d."timestamp" AS detail_ts
FROM ({USABLE_ORDERS_SQL}) o JOIN ({USABLE_DETAILS_SQL}) d ON d.order_id = o.order_id
WHERE abs(epoch(d."timestamp") - epoch(o."timestamp")) <= 3600
"""

HOURLY_SALES_STREAM_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, o."timestamp") AS window_start, o.product_id,
       COUNT(*) AS n_pairs, CAST(SUM(o.quantity) AS BIGINT) AS sold,
       CAST(SUM(d.total) AS BIGINT) AS revenue
FROM ({USABLE_ORDERS_SQL}) o JOIN ({USABLE_DETAILS_SQL}) d ON d.order_id = o.order_id
GROUP BY 1, 2
"""

SPEED_LAYER_STREAM_SQL = f"""
SELECT o.product_id, p.make, p.model, p.category, d.payment, i.quantity AS inv_quantity,
       CAST(SUM(o.quantity) AS BIGINT) AS sold, CAST(SUM(d.total) AS BIGINT) AS revenue
FROM ({USABLE_ORDERS_SQL}) o JOIN ({USABLE_DETAILS_SQL}) d ON d.order_id = o.order_id
JOIN products p ON o.product_id = p.id JOIN inventory i ON p.inventory_id = i.id
GROUP BY o.product_id, p.make, p.model, p.category, d.payment, i.quantity
"""

SPEED_BATCH_RECONCILE_SQL = f"""
WITH s AS (SELECT product_id, SUM(sold) AS ss, SUM(revenue) AS sr
           FROM ({SPEED_LAYER_STREAM_SQL}) GROUP BY product_id),
b AS (SELECT o.product_id, SUM(o.quantity) AS bs, SUM(d.total) AS br
      FROM car_orders o JOIN order_detail d ON d.order_id = o.id
      JOIN products p ON o.product_id = p.id JOIN inventory i ON p.inventory_id = i.id
      WHERE o.id IN (SELECT order_id FROM ({USABLE_ORDERS_SQL}))
      GROUP BY o.product_id)
SELECT coalesce(s.product_id, b.product_id) AS product_id,
       CAST(coalesce(ss, 0) AS BIGINT) AS stream_sold, CAST(coalesce(sr, 0) AS BIGINT) AS stream_revenue,
       CAST(coalesce(bs, 0) AS BIGINT) AS batch_sold, CAST(coalesce(br, 0) AS BIGINT) AS batch_revenue,
       CAST(coalesce(ss, 0) - coalesce(bs, 0) AS BIGINT) AS sold_diff,
       CAST(coalesce(sr, 0) - coalesce(br, 0) AS BIGINT) AS revenue_diff
FROM s FULL OUTER JOIN b ON s.product_id = b.product_id
"""

MERGED_PRODUCT_SALES_SQL = f"""
WITH live_orders AS ({CDC_UPSERT_ORDERS_SQL}), live_details AS ({CDC_UPSERT_ORDER_DETAIL_SQL}),
facts AS (
  SELECT o.created_at AS report_date, o.product_id, o.quantity, d.total, 'batch' AS layer
  FROM car_orders o JOIN order_detail d ON d.order_id = o.id
  WHERE o.created_at <= DATE '2026-11-01'
  UNION ALL
  SELECT o.created_at, o.product_id, o.quantity, d.total, 'speed'
  FROM live_orders o JOIN live_details d ON d.order_id = o.id
  WHERE o.created_at > DATE '2026-11-01')
SELECT report_date, f.product_id, p.make, p.model, p.category,
       CAST(SUM(f.quantity) AS BIGINT) AS sold, CAST(SUM(f.total) AS BIGINT) AS revenue,
       CAST(i.quantity - SUM(f.quantity) AS BIGINT) AS left_over, layer
FROM facts f JOIN products p ON f.product_id = p.id JOIN inventory i ON p.inventory_id = i.id
GROUP BY report_date, f.product_id, p.make, p.model, p.category, i.quantity, layer
"""
