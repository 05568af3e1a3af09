"""Batch reports over a folder of source tables.

Each function takes ``(spark, source_root)``.  Jobs that load or publish data
write into a fresh run folder (lake and serving store) below the session's
shared folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.scalar import shard_of
from salesflow.operators.facts import as_date
from salesflow.operators.ingest import Marks, ingest_table, marks_and_counts
from salesflow.operators.views import PRODUCT_VIEW_COLUMNS, USER_VIEW_COLUMNS
from salesflow.plans.batch import (DEFAULT_LOAD_DAY, DEFAULT_REPORT_DAY, lake_table, load_lake,
                                   product_view_for, read_view_days, run_batch, user_view_for,
                                   write_view)
from salesflow.schemas import SOURCE_TABLES, TABLE_SCHEMAS
from salesflow.session import new_run_dir
from salesflow.sources.tables import read_table

PRODUCT_TABLES = ("inventory", "products", "car_orders", "order_detail")
USER_TABLES = ("users", "user_detail", "car_orders", "order_detail")


def _ingest_job(spark: SparkSession, source_root: str, table: str, as_of: dt.date | str,
                marks: Marks | None) -> DataFrame:
    run = new_run_dir(spark, f"ingest-{table}")
    result = ingest_table(spark, read_table(spark, source_root, table), f"{run}/lake", table,
                          as_of, marks or {})
    return result.rows(spark, as_of).select(*TABLE_SCHEMAS[table].names, "load_date")


def _single(mark: int | None) -> Marks:
    return {} if mark is None else {0: mark}


def ingest_inventory(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                     mark: int | None = None) -> DataFrame:
    """Copy the inventory rows with ids above ``mark`` into the lake, stamped with the load day."""
    return _ingest_job(spark, source_root, "inventory", as_of, _single(mark))


def ingest_products(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                    mark: int | None = None) -> DataFrame:
    """Copy the product rows with ids above ``mark`` into the lake, stamped with the load day."""
    return _ingest_job(spark, source_root, "products", as_of, _single(mark))


def ingest_users(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                 mark: int | None = None) -> DataFrame:
    """Copy the user rows with ids above ``mark`` into the lake, stamped with the load day."""
    return _ingest_job(spark, source_root, "users", as_of, _single(mark))


def ingest_user_detail(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                       mark: int | None = None) -> DataFrame:
    """Copy the postal-profile rows with ids above ``mark`` into the lake, stamped with the load day."""
    return _ingest_job(spark, source_root, "user_detail", as_of, _single(mark))


def ingest_car_orders(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                      marks: Marks | None = None) -> DataFrame:
    """Copy the order rows above their shard's mark into the lake, stamped with the
    load day.  ``marks`` has the largest loaded id per shard."""
    return _ingest_job(spark, source_root, "car_orders", as_of, marks)


def ingest_order_detail(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                        marks: Marks | None = None) -> DataFrame:
    """Copy the order-detail rows above their shard's mark into the lake, stamped with the
    load day.  ``marks`` has the largest loaded id per shard."""
    return _ingest_job(spark, source_root, "order_detail", as_of, marks)


def high_water_marks(spark: SparkSession, source_root: str) -> DataFrame:
    """Largest id and row count of every source table (one scan of each id column)."""
    parts = [marks_and_counts(read_table(spark, source_root, t).select("id"))
             .select(F.lit(t).alias("table_name"), "max_id", "n_rows") for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_day_run(spark: SparkSession, source_root: str, as_of=DEFAULT_LOAD_DAY,
                  day=DEFAULT_REPORT_DAY, marks: dict[str, Marks] | None = None) -> DataFrame:
    """The nightly run into a fresh lake: rows written per lake table and view.
    ``marks`` has, per table, the largest ids loaded earlier."""
    run = new_run_dir(spark, "batch")
    report = run_batch(spark, source_root, f"{run}/lake", f"{run}/serving", as_of, day, marks)
    return spark.createDataFrame(report.collect(), report.schema)


def daily_product_sales(spark: SparkSession, source_root: str,
                        day=DEFAULT_REPORT_DAY) -> DataFrame:
    """Publish the product view of ``day`` to the serving store."""
    t = {n: read_table(spark, source_root, n) for n in PRODUCT_TABLES}
    path = f"{new_run_dir(spark, 'product-view')}/serving/product_view"
    return rebuild_day(spark, t, path, day)


def daily_user_sales(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """Publish the user view of ``day`` to the serving store."""
    t = {n: read_table(spark, source_root, n) for n in USER_TABLES}
    path, day = f"{new_run_dir(spark, 'user-view')}/serving/user_view", as_date(day)
    rows = user_view_for(t["car_orders"], t["order_detail"], t["users"], t["user_detail"], day, day)
    write_view(rows, path, day, day)
    return read_view_days(spark, path, day, schema=rows.schema).select(*USER_VIEW_COLUMNS)


def product_sales_by_load_day(spark: SparkSession, source_root: str,
                              as_of=DEFAULT_LOAD_DAY) -> DataFrame:
    """Load the lake, then publish the product view keyed on the day the
    orders were loaded (``load_date``) rather than the order day: a first load
    reports the whole history as that one day, later loads only new orders."""
    run = new_run_dir(spark, "product-view-load-day")
    lake_root, path = f"{run}/lake", f"{run}/serving/product_view_by_load"
    load_lake(spark, source_root, lake_root, as_of, tables=PRODUCT_TABLES)
    lake = {t: lake_table(spark, lake_root, t) for t in PRODUCT_TABLES}
    day = as_date(as_of)
    rows = product_view_for(lake["car_orders"], lake["order_detail"], lake["products"],
                            lake["inventory"], day, day, date_col="load_date")
    write_view(rows, path, day, day)
    return read_view_days(spark, path, day, schema=rows.schema).select(*PRODUCT_VIEW_COLUMNS)


def shard_high_water_marks(spark: SparkSession, source_root: str,
                           block: int = 10_000_000_000) -> DataFrame:
    """Largest id and row count per source table and shard (ids of a shard
    lie in its own block of ``block`` ids), the marks a per-shard load uses."""
    parts = [read_table(spark, source_root, t).select("id")
             .groupBy(shard_of("id", block).alias("shard"))
             .agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "shard", "max_id", "n_rows")
             for t in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_day_range(orders: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = orders.agg(F.min("created_at").alias("a"), F.max("created_at").alias("b")).first()
    return row["a"], row["b"]


def backfill_product_sales(spark: SparkSession, source_root: str, first=None,
                           last=None) -> DataFrame:
    """Rebuild the product view for every day of [first, last] in one job,
    replacing only the partitions of those days."""
    t = {n: read_table(spark, source_root, n) for n in PRODUCT_TABLES}
    if first is None or last is None:
        lo, hi = order_day_range(t["car_orders"])
        first, last = first or lo, last or hi
    rows = product_view_for(t["car_orders"], t["order_detail"], t["products"], t["inventory"],
                            first, last)
    if first is None or last is None:
        return rows
    path = f"{new_run_dir(spark, 'backfill-product')}/serving/product_view"
    write_view(rows, path, first, last)
    return read_view_days(spark, path, first, last, rows.schema).select(*PRODUCT_VIEW_COLUMNS)


def backfill_user_sales(spark: SparkSession, source_root: str, first=None, last=None) -> DataFrame:
    """Rebuild the user view for every day of [first, last] in one job."""
    t = {n: read_table(spark, source_root, n) for n in USER_TABLES}
    if first is None or last is None:
        lo, hi = order_day_range(t["car_orders"])
        first, last = first or lo, last or hi
    rows = user_view_for(t["car_orders"], t["order_detail"], t["users"], t["user_detail"],
                         first, last)
    if first is None or last is None:
        return rows
    path = f"{new_run_dir(spark, 'backfill-user')}/serving/user_view"
    write_view(rows, path, first, last)
    return read_view_days(spark, path, first, last, rows.schema).select(*USER_VIEW_COLUMNS)


def rebuild_day(spark: SparkSession, tables: dict[str, DataFrame], path: str, day) -> DataFrame:
    """Replace the product-view partition of ``day`` at ``path`` with the view
    computed from ``tables`` now; other days keep their rows."""
    day = as_date(day)
    rows = product_view_for(tables["car_orders"], tables["order_detail"], tables["products"],
                            tables["inventory"], day, day)
    write_view(rows, path, day, day)
    return read_view_days(spark, path, day, schema=rows.schema).select(*PRODUCT_VIEW_COLUMNS)


def rebuild_report_day(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                       path: str | None = None) -> DataFrame:
    """Rebuild ``day`` of the product view at ``path`` (a new one by default) from
    the current tables, reading no other day's orders."""
    t = {n: read_table(spark, source_root, n) for n in PRODUCT_TABLES}
    return rebuild_day(spark, t, path or f"{new_run_dir(spark, 'rebuild')}/product_view", day)


# Reference SQL (DuckDB, tables registered under their names) for the reports
# whose result is fully determined by the source tables.

DAILY_PRODUCT_SALES_SQL = """
SELECT o.product_id, p.make, p.model, p.category,
       CAST(SUM(o.quantity) AS BIGINT) AS sold, CAST(SUM(d.total) AS BIGINT) AS revenue,
       CAST(i.quantity - SUM(o.quantity) AS BIGINT) AS left_over,
       DATE '2026-10-14' AS report_date
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN products p ON o.product_id = p.id
JOIN inventory i ON p.inventory_id = i.id
WHERE o.created_at = DATE '2026-10-14'
GROUP BY o.product_id, p.make, p.model, p.category, i.quantity
"""

DAILY_USER_SALES_SQL = """
SELECT u.id AS user_id, u.firstname || ' ' || u.lastname AS full_name, x.country,
       CAST(SUM(o.quantity) AS BIGINT) AS purchased, CAST(SUM(d.total) AS BIGINT) AS revenue,
       DATE '2026-10-14' AS report_date
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN users u ON d.user_id = u.id
JOIN user_detail x ON x.user_id = u.id
WHERE o.created_at = DATE '2026-10-14'
GROUP BY u.id, u.firstname || ' ' || u.lastname, x.country
"""

BACKFILL_PRODUCT_SALES_SQL = """
SELECT o.product_id, p.make, p.model, p.category,
       CAST(SUM(o.quantity) AS BIGINT) AS sold, CAST(SUM(d.total) AS BIGINT) AS revenue,
       CAST(i.quantity - SUM(o.quantity) AS BIGINT) AS left_over,
       o.created_at AS report_date
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN products p ON o.product_id = p.id
JOIN inventory i ON p.inventory_id = i.id
WHERE o.created_at IS NOT NULL
GROUP BY o.created_at, o.product_id, p.make, p.model, p.category, i.quantity
"""

BACKFILL_USER_SALES_SQL = """
SELECT u.id AS user_id, u.firstname || ' ' || u.lastname AS full_name, x.country,
       CAST(SUM(o.quantity) AS BIGINT) AS purchased, CAST(SUM(d.total) AS BIGINT) AS revenue,
       o.created_at AS report_date
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN users u ON d.user_id = u.id
JOIN user_detail x ON x.user_id = u.id
WHERE o.created_at IS NOT NULL
GROUP BY o.created_at, u.id, u.firstname || ' ' || u.lastname, x.country
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'inventory' AS table_name, MAX(id) AS max_id, COUNT(*) AS n_rows FROM inventory
UNION ALL SELECT 'products', MAX(id), COUNT(*) FROM products
UNION ALL SELECT 'users', MAX(id), COUNT(*) FROM users
UNION ALL SELECT 'user_detail', MAX(id), COUNT(*) FROM user_detail
UNION ALL SELECT 'car_orders', MAX(id), COUNT(*) FROM car_orders
UNION ALL SELECT 'order_detail', MAX(id), COUNT(*) FROM order_detail
"""


def _ingest_sql(table: str) -> str:
    return f"SELECT *, DATE '2026-11-09' AS load_date FROM {table}"


INGEST_INVENTORY_SQL = _ingest_sql("inventory")
INGEST_PRODUCTS_SQL = _ingest_sql("products")
INGEST_USERS_SQL = _ingest_sql("users")
INGEST_USER_DETAIL_SQL = _ingest_sql("user_detail")
INGEST_CAR_ORDERS_SQL = _ingest_sql("car_orders")
INGEST_ORDER_DETAIL_SQL = _ingest_sql("order_detail")

BATCH_DAY_RUN_SQL = f"""
SELECT 'inventory' AS target, COUNT(*) AS rows_written FROM inventory
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'user_detail', COUNT(*) FROM user_detail
UNION ALL SELECT 'car_orders', COUNT(*) FROM car_orders
UNION ALL SELECT 'order_detail', COUNT(*) FROM order_detail
UNION ALL SELECT 'product_view', COUNT(*) FROM ({DAILY_PRODUCT_SALES_SQL})
UNION ALL SELECT 'user_view', COUNT(*) FROM ({DAILY_USER_SALES_SQL})
"""

PRODUCT_SALES_BY_LOAD_DAY_SQL = """
SELECT o.product_id, p.make, p.model, p.category,
       CAST(SUM(o.quantity) AS BIGINT) AS sold, CAST(SUM(d.total) AS BIGINT) AS revenue,
       CAST(i.quantity - SUM(o.quantity) AS BIGINT) AS left_over,
       DATE '2026-11-09' AS report_date
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN products p ON o.product_id = p.id
JOIN inventory i ON p.inventory_id = i.id
GROUP BY o.product_id, p.make, p.model, p.category, i.quantity
"""


def _shard_marks_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(floor(id / 10000000000) AS BIGINT) AS shard, "
            f"MAX(id) AS max_id, COUNT(*) AS n_rows FROM {table} GROUP BY 2")


SHARD_HIGH_WATER_MARKS_SQL = "\nUNION ALL\n".join(
    _shard_marks_sql(t) for t in ("inventory", "products", "users", "user_detail", "car_orders",
                                  "order_detail"))
