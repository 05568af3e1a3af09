"""Batch jobs over change data: the archived record log of the order topics
and the archived envelopes of the catalogue topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import changes
from salesflow.operators.asof import asof_join
from salesflow.operators.facts import neighbours
from salesflow.operators.revisions import report_revisions
from salesflow.schemas import (DETAIL_PAYLOAD, INVENTORY_IMAGE, INVENTORY_TOPIC, ORDER_DETAIL_TOPIC,
                               ORDER_PAYLOAD, ORDERS_TOPIC, PRODUCT_IMAGE, PRODUCTS_TOPIC, TABLE_SCHEMAS, USER_IMAGE,
                               USERS_TOPIC)
from salesflow.session import new_run_dir, shared_dir
from salesflow.sources.lake import read_partitioned
from salesflow.sources.tables import read_table
from salesflow.streaming.upsert import change_candidates


def cdc_unwrap(spark: SparkSession, root: str, ops: Sequence[str] = ("c", "r", "u")) -> DataFrame:
    """Flat new-row images of the stock table's change envelopes."""
    return changes.unwrap(read_table(spark, root, "change_envelopes"), INVENTORY_TOPIC,
                          INVENTORY_IMAGE, ops)


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tag every order-topic record once and write it, in one pass, either to
    the accepted part (columns unchanged) or to the quarantine part with its
    reason; returns the quarantine."""
    run = new_run_dir(spark, "cdc-quarantine")
    tagged = changes.tag_records(read_table(spark, root, "cdc_records"))
    (tagged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted"))
                       .otherwise(F.lit("quarantined")))
     .write.mode("errorifexists").partitionBy("status").parquet(f"{run}/records"))
    stored = spark.read.parquet(f"{run}/records")
    return changes.quarantine_rows(stored.where(F.col("status") == F.lit("quarantined")))


def accepted_records(spark: SparkSession, path: str) -> DataFrame:
    """The records a quarantine run passed on, with their original columns."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("status") == F.lit("accepted")).drop("status", "reason")


def repair_lake(spark: SparkSession, lake: dict[str, DataFrame], records: DataFrame,
                out: str) -> DataFrame:
    """Write the orders and details of ``lake`` with the updates and deletes of
    the change topics to ``out``, and list every correction.

    Rows far from any id of the topics are copied as they are."""
    shared_dir(spark)
    found = []
    for table, topic in (("car_orders", ORDERS_TOPIC), ("order_detail", ORDER_DETAIL_TOPIC)):
        rows = lake[table].select(*TABLE_SCHEMAS[table].names)
        ids = records.where(F.col("topic") == F.lit(topic)).select(
            changes.record_key_id(F.col("key")).alias("id"))
        updates = changes.field_updates(records, topic, TABLE_SCHEMAS[table])
        near = changes.repaired(neighbours(rows, ids), updates).checkpoint()
        (neighbours(rows, ids, how="left_anti")
         .unionByName(near.where("new IS NOT NULL").select("id", "new.*"))
         .write.mode("errorifexists").parquet(f"{out}/{table}.parquet"))
        found.append(changes.corrections(near).select(F.lit(table).alias("table_name"), "*"))
    return found[0].unionByName(found[1])


def lake_change_repair(spark: SparkSession, root: str) -> DataFrame:
    """Every correction that the change topics make to the loaded orders and details."""
    lake = {t: read_table(spark, root, t) for t in ("car_orders", "order_detail")}
    return repair_lake(spark, lake, read_table(spark, root, "cdc_records"),
                       f"{new_run_dir(spark, 'repair')}/lake")


def unmatched_stream_records(spark: SparkSession, root: str) -> DataFrame:
    """Usable change records whose join partner never arrives."""
    records = read_table(spark, root, "cdc_records")
    return changes.unmatched(changes.usable_orders(records), changes.usable_details(records))


def late_detail_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose detail arrives on a later day than the order."""
    records = read_table(spark, root, "cdc_records")
    return changes.late_details(changes.usable_orders(records), changes.usable_details(records))


def detail_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how long details trail their orders on the change stream."""
    records = read_table(spark, root, "cdc_records")
    pairs = changes.pair_events(changes.usable_orders(records), changes.usable_details(records))
    return changes.lag_percentiles(pairs)


# ------------------------------------------------------------ envelope merges

def merge_changes(spark: SparkSession, envelopes: DataFrame, topic: str, image,
                  table_path: str) -> DataFrame:
    """Merge envelopes into the current-state table at ``table_path``.

    The table keeps, per id, the last applied event (deletes included, so a
    replay of older envelopes cannot bring a row back).  Each merge writes a
    new snapshot version next to the previous one; the new state is the last
    event per id over the previous snapshot and the new envelopes, so replaying
    the same envelopes yields the same rows.  Returns the current rows.
    """
    events = changes.distinct_events(envelopes, topic, image)
    prev = read_partitioned(spark, table_path)
    version = 1
    if prev is not None:
        latest = prev.agg(F.max("version")).first()[0]
        version = int(latest) + 1
        old = prev.where(F.col("version") == F.lit(latest)).select(
            "id", F.col("op"), "ts_ms", "after", F.col("envelope"))
        events = events.unionByName(old)
    state = changes.apply_envelopes(events.withColumn("envelope", F.coalesce("envelope", F.lit(""))))
    stored = state.select("id", F.when(F.col("deleted"), F.lit("d")).otherwise(F.lit("u")).alias("op"),
                          "ts_ms", "after", F.lit(None).cast("string").alias("envelope"))
    stored.withColumn("version", F.lit(version)).write.mode("append").partitionBy(
        "version").parquet(table_path)
    current = read_partitioned(spark, table_path).where(F.col("version") == F.lit(version))
    return changes.envelope_rows(current.withColumn("deleted", F.col("op") == F.lit("d")), image)


def _merge_job(spark: SparkSession, root: str, topic: str, image, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'merge-' + name)}/lake/{name}"
    return merge_changes(spark, read_table(spark, root, "change_envelopes"), topic, image, path)


def merge_inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current stock rows from the Inventory change envelopes."""
    return _merge_job(spark, root, INVENTORY_TOPIC, INVENTORY_IMAGE, "inventory")


def merge_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current catalogue rows from the Products change envelopes."""
    rows = _merge_job(spark, root, PRODUCTS_TOPIC, PRODUCT_IMAGE, "products")
    return rows.withColumn("created_at", F.date_from_unix_date(F.col("created_at").cast("int")))


def merge_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current user rows from the Users change envelopes (deleted users absent)."""
    return _merge_job(spark, root, USERS_TOPIC, USER_IMAGE, "users")


def stock_versions(envelopes: DataFrame) -> DataFrame:
    """Validity intervals of every stock level."""
    events = changes.distinct_events(envelopes, INVENTORY_TOPIC, INVENTORY_IMAGE)
    return changes.versions(events, "quantity")


def inventory_versions(spark: SparkSession, root: str) -> DataFrame:
    """Stock level history per inventory row as validity intervals."""
    return stock_versions(read_table(spark, root, "change_envelopes"))


def stock_level_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each stock level that held for a day or more, less the units ordered under it."""
    return changes.level_balance(stock_versions(read_table(spark, root, "change_envelopes")),
                                 read_table(spark, root, "products"),
                                 read_table(spark, root, "car_orders"))


def sales_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each report day's figures changed from one nightly close to the next."""
    records = read_table(spark, root, "cdc_records")
    return report_revisions(change_candidates(records, ORDERS_TOPIC, ORDER_PAYLOAD),
                            change_candidates(records, ORDER_DETAIL_TOPIC, DETAIL_PAYLOAD))


def order_stock_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each usable order record with the stock its product had when it arrived."""
    orders = changes.usable_orders(read_table(spark, root, "cdc_records"))
    products = read_table(spark, root, "products").select(
        F.col("id").alias("product_id"), "inventory_id")
    with_inv = orders.join(products, "product_id", "left")
    versions = stock_versions(read_table(spark, root, "change_envelopes"))
    out = asof_join(with_inv, versions, "inventory_id", "timestamp", "id", "quantity",
                    "stock_at_order")
    return out.select("partition", "offset", "order_id", "product_id", "quantity",
                      "inventory_id", "stock_at_order")


# Reference SQL (DuckDB) for the change jobs.  A row image is valid when it is
# a JSON object whose integer fields, when present, hold integers.

_INT = "('NULL', 'BIGINT', 'UBIGINT')"


def _valid_image_sql(txt: str, int_fields: tuple[str, ...]) -> str:
    checks = " AND ".join(f"coalesce(json_type({txt}, '$.{f}'), 'NULL') IN {_INT}"
                          for f in int_fields)
    return (f"CASE WHEN {txt} IS NOT NULL AND json_valid({txt}) THEN "
            f"json_type({txt}) = 'OBJECT' AND {checks} ELSE FALSE END")


def _day_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({text}), '-?[0-9]+') "
            f"THEN CAST(DATE '1970-01-01' + CAST(trim({text}) AS INTEGER) AS DATE) "
            f"ELSE TRY_CAST(trim({text}) AS DATE) END")


ORDER_EVENTS_SQL = f"""
SELECT "partition", "offset", "timestamp",
       CASE WHEN ok THEN CAST(txt->>'$.id' AS BIGINT) END AS order_id,
       CASE WHEN ok THEN CAST(txt->>'$.product_id' AS BIGINT) END AS product_id,
       CASE WHEN ok THEN CAST(txt->>'$.quantity' AS BIGINT) END AS quantity,
       CASE WHEN ok THEN {_day_sql("txt->>'$.created_at'")} END AS created_at
FROM (SELECT *, {_valid_image_sql("txt", ("id", "product_id", "quantity"))} AS ok
      FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
            FROM cdc_records WHERE topic = 'cdc.autoshop.Orders'))
"""

DETAIL_EVENTS_SQL = f"""
SELECT "partition", "offset", "timestamp",
       CASE WHEN ok THEN CAST(txt->>'$.id' AS BIGINT) END AS detail_id,
       CASE WHEN ok THEN CAST(txt->>'$.order_id' AS BIGINT) END AS order_id,
       CASE WHEN ok THEN txt->>'$.payment' END AS payment,
       CASE WHEN ok THEN CAST(txt->>'$.total' AS BIGINT) END AS total,
       CASE WHEN ok THEN CAST(txt->>'$.user_id' AS BIGINT) END AS user_id
FROM (SELECT *, {_valid_image_sql("txt", ("id", "order_id", "total", "user_id"))} AS ok
      FROM (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
            FROM cdc_records WHERE topic = 'cdc.autoshop.Order_detail'))
"""

USABLE_ORDERS_SQL = f"SELECT * FROM ({ORDER_EVENTS_SQL}) WHERE order_id IS NOT NULL"
USABLE_DETAILS_SQL = f"SELECT * FROM ({DETAIL_EVENTS_SQL}) WHERE order_id IS NOT NULL"

UNMATCHED_STREAM_RECORDS_SQL = f"""
WITH uo AS ({USABLE_ORDERS_SQL}), ud AS ({USABLE_DETAILS_SQL})
SELECT 'order' AS side, "partition", "offset", order_id AS ref_id, "timestamp" FROM uo
WHERE order_id NOT IN (SELECT order_id FROM ud)
UNION ALL
SELECT 'detail', "partition", "offset", order_id, "timestamp" FROM ud
WHERE order_id NOT IN (SELECT order_id FROM uo)
"""

LATE_DETAIL_ORDERS_SQL = f"""
WITH fo AS (SELECT order_id, CAST(timezone('UTC', MIN("timestamp")) AS DATE) AS d
            FROM ({USABLE_ORDERS_SQL}) GROUP BY 1),
fd AS (SELECT order_id, CAST(timezone('UTC', MIN("timestamp")) AS DATE) AS d
       FROM ({USABLE_DETAILS_SQL}) GROUP BY 1)
SELECT fo.order_id, fo.d AS order_day, fd.d AS detail_day, CAST(fd.d - fo.d AS INT) AS days_late
FROM fo JOIN fd USING (order_id) WHERE fd.d > fo.d
"""

CDC_QUARANTINE_SQL = """
WITH r AS (SELECT topic, "partition", "offset", value,
                  CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
           FROM cdc_records WHERE topic IN ('cdc.autoshop.Orders', 'cdc.autoshop.Order_detail')),
c AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                     ELSE FALSE END AS is_obj FROM r)
SELECT topic, "partition", "offset", reason, txt AS value_text FROM (
  SELECT *, CASE
    WHEN value IS NULL THEN 'tombstone'
    WHEN NOT is_obj THEN 'malformed'
    WHEN topic = 'cdc.autoshop.Orders' AND (json_type(txt, '$.id') IS NULL
         OR json_type(txt, '$.product_id') IS NULL OR json_type(txt, '$.quantity') IS NULL)
      THEN 'missing_field'
    WHEN topic = 'cdc.autoshop.Order_detail' AND (json_type(txt, '$.id') IS NULL
         OR json_type(txt, '$.order_id') IS NULL OR json_type(txt, '$.payment') IS NULL
         OR json_type(txt, '$.total') IS NULL OR json_type(txt, '$.user_id') IS NULL)
      THEN 'missing_field'
  END AS reason FROM c)
WHERE reason IS NOT NULL
"""

CDC_UNWRAP_SQL = """
SELECT CAST(envelope->>'$.after.id' AS BIGINT) AS id,
       CAST(envelope->>'$.after.quantity' AS BIGINT) AS quantity,
       envelope->>'$.op' AS op, CAST(envelope->>'$.ts_ms' AS BIGINT) AS ts_ms
FROM change_envelopes
WHERE topic = 'cdc.autoshop.Inventory' AND envelope IS NOT NULL AND json_valid(envelope)
  AND envelope->>'$.op' IN ('c', 'r', 'u') AND json_type(envelope, '$.after') = 'OBJECT'
"""


def _last_events_sql(topic: str) -> str:
    return f"""
SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts_ms DESC, (op = 'd') DESC,
                                                        envelope DESC) AS rn
  FROM (SELECT CAST(key->>'$.id' AS BIGINT) AS id, envelope->>'$.op' AS op,
               CAST(envelope->>'$.ts_ms' AS BIGINT) AS ts_ms, envelope
        FROM (SELECT DISTINCT topic, key, envelope FROM change_envelopes
              WHERE topic = '{topic}' AND envelope IS NOT NULL)
        WHERE json_valid(envelope)))
WHERE rn = 1 AND op <> 'd'
"""


MERGE_INVENTORY_CHANGES_SQL = f"""
SELECT id, CAST(envelope->>'$.after.quantity' AS BIGINT) AS quantity
FROM ({_last_events_sql('cdc.autoshop.Inventory')})
"""

MERGE_PRODUCT_CHANGES_SQL = f"""
SELECT id, envelope->>'$.after.make' AS make, envelope->>'$.after.model' AS model,
       envelope->>'$.after.category' AS category,
       CAST(envelope->>'$.after.year' AS INTEGER) AS year,
       CAST(envelope->>'$.after.inventory_id' AS BIGINT) AS inventory_id,
       CAST(DATE '1970-01-01' + CAST(envelope->>'$.after.created_at' AS INTEGER) AS DATE) AS created_at
FROM ({_last_events_sql('cdc.autoshop.Products')})
"""

MERGE_USER_CHANGES_SQL = f"""
SELECT id, envelope->>'$.after.username' AS username, envelope->>'$.after.firstname' AS firstname,
       envelope->>'$.after.lastname' AS lastname, envelope->>'$.after.email' AS email
FROM ({_last_events_sql('cdc.autoshop.Users')})
"""

INVENTORY_VERSIONS_SQL = """
WITH p AS (
  SELECT CAST(key->>'$.id' AS BIGINT) AS id, envelope->>'$.op' AS op,
         CAST(envelope->>'$.ts_ms' AS BIGINT) AS ts_ms,
         CAST(envelope->>'$.after.quantity' AS BIGINT) AS quantity, envelope
  FROM (SELECT DISTINCT topic, key, envelope FROM change_envelopes
        WHERE topic = 'cdc.autoshop.Inventory' AND envelope IS NOT NULL)
  WHERE json_valid(envelope)),
v AS (SELECT *, LEAD(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, (op = 'd'), envelope) AS nxt
      FROM p)
SELECT id, to_timestamp(ts_ms / 1000.0) AS valid_from, to_timestamp(nxt / 1000.0) AS valid_to,
       quantity
FROM v WHERE op IN ('c', 'r', 'u')
"""

ORDER_STOCK_ASOF_SQL = f"""
WITH uo AS ({USABLE_ORDERS_SQL}), v AS ({INVENTORY_VERSIONS_SQL})
SELECT uo."partition", uo."offset", uo.order_id, uo.product_id, uo.quantity, p.inventory_id,
       v.quantity AS stock_at_order
FROM uo LEFT JOIN products p ON uo.product_id = p.id
LEFT JOIN v ON v.id = p.inventory_id AND v.valid_from <= uo."timestamp"
           AND (v.valid_to IS NULL OR uo."timestamp" < v.valid_to)
"""

STOCK_LEVEL_BALANCE_SQL = f"""
WITH v AS (
  SELECT id, CAST(timezone('UTC', valid_from) AS DATE) AS from_day,
         CAST(timezone('UTC', valid_to) AS DATE) AS until_day, quantity
  FROM ({INVENTORY_VERSIONS_SQL})),
o AS (SELECT p.inventory_id, o.created_at, o.quantity
      FROM car_orders o JOIN products p ON o.product_id = p.id)
SELECT v.id AS inventory_id, from_day, until_day, v.quantity AS stock,
       CAST(coalesce(SUM(o.quantity), 0) AS BIGINT) AS units,
       CAST(v.quantity - coalesce(SUM(o.quantity), 0) AS BIGINT) AS left_over
FROM v LEFT JOIN o ON o.inventory_id = v.id AND o.created_at >= from_day
                  AND (until_day IS NULL OR o.created_at < until_day)
WHERE until_day IS NULL OR from_day < until_day
GROUP BY v.id, from_day, until_day, v.quantity
"""


def _state_at_close_sql(topic: str, int_fields: tuple[str, ...], select: str) -> str:
    return f"""
SELECT close_day, id, {select} FROM (
  SELECT close_day, r.* FROM closes JOIN (
    SELECT CAST(decode(key)->>'$.id' AS BIGINT) AS id, "timestamp", "offset", value,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM cdc_records WHERE topic = '{topic}') r
    ON CAST(timezone('UTC', r."timestamp") AS DATE) <= close_day
  WHERE id IS NOT NULL AND (value IS NULL OR {_valid_image_sql("txt", int_fields)})
  QUALIFY ROW_NUMBER() OVER (PARTITION BY close_day, id
                             ORDER BY "timestamp" DESC, "offset" DESC) = 1)
WHERE value IS NOT NULL
"""


# The state at every close, worked out anew from all records before it.
SALES_REVISIONS_SQL = f"""
WITH span AS (SELECT CAST(timezone('UTC', MIN("timestamp")) AS DATE) AS a,
                     CAST(timezone('UTC', MAX("timestamp")) AS DATE) AS b FROM cdc_records),
closes AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS close_day FROM span),
o AS ({_state_at_close_sql("cdc.autoshop.Orders", ("id", "product_id", "quantity"),
                           "CAST(txt->>'$.quantity' AS BIGINT) AS quantity, "
                           + _day_sql("txt->>'$.created_at'") + " AS report_date")}),
d AS ({_state_at_close_sql("cdc.autoshop.Order_detail", ("id", "order_id", "total", "user_id"),
                           "CAST(txt->>'$.order_id' AS BIGINT) AS order_id, "
                           "CAST(txt->>'$.total' AS BIGINT) AS total")}),
figures AS (
  SELECT report_date, o.close_day, COUNT(DISTINCT o.id) AS n_orders,
         coalesce(SUM(quantity), 0) AS sold, coalesce(SUM(total), 0) AS revenue
  FROM o JOIN d ON d.order_id = o.id AND d.close_day = o.close_day
  WHERE report_date IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT report_date, close_day, coalesce(n_orders, 0) AS n_orders, coalesce(sold, 0) AS sold,
         coalesce(revenue, 0) AS revenue
  FROM (SELECT DISTINCT report_date FROM figures) CROSS JOIN closes
  LEFT JOIN figures USING (report_date, close_day)),
steps AS (
  SELECT *, lag(n_orders, 1, 0) OVER w AS n0, lag(sold, 1, 0) OVER w AS s0,
         lag(revenue, 1, 0) OVER w AS r0
  FROM filled WINDOW w AS (PARTITION BY report_date ORDER BY close_day))
SELECT report_date, close_day, n_orders, CAST(sold AS BIGINT) AS sold,
       CAST(revenue AS BIGINT) AS revenue, CAST(revenue - r0 AS BIGINT) AS revenue_change
FROM steps WHERE n_orders <> n0 OR sold <> s0 OR revenue <> r0
"""
