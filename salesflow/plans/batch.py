"""The nightly batch layer: ingest the six source tables, then build and
write the daily product and user views for one report day."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.facts import (as_date, in_range, neighbours, order_id_ranges,
                                       product_stock, sales_facts, user_profiles, within_ranges)
from salesflow.operators.ingest import (SHARDED_TABLES, IngestResult, Marks, above_marks,
                                        ingest_table, lake_marks, marks_of)
from salesflow.operators.views import product_view, user_view
from salesflow.schemas import SOURCE_TABLES, TABLE_SCHEMAS, with_load_date
from salesflow.session import joined_in_place, shared_dir
from salesflow.sources.lake import read_lake, read_partitioned, replace_days, replace_partitions
from salesflow.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_LOAD_DAY = dt.date(2026, 11, 9)
DEFAULT_REPORT_DAY = dt.date(2026, 10, 14)


def load_lake(spark: SparkSession, source_root: str, lake_root: str, as_of: dt.date | str,
              marks: dict[str, Marks] | None = None,
              tables: tuple[str, ...] = SOURCE_TABLES) -> dict[str, IngestResult]:
    """Ingest ``tables`` in order; ``marks`` replaces the marks read from the
    lake for the tables that it names (no marks = first run of that table)."""
    return {table: ingest_table(spark, read_table(spark, source_root, table), lake_root, table,
                                as_of, (marks or {}).get(table)) for table in tables}


def lake_table(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    """A lake table with the source columns (and load_date); empty when missing."""
    schema = with_load_date(TABLE_SCHEMAS[table])
    df = read_lake(spark, lake_root, table, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def dated_facts(orders: DataFrame, details: DataFrame, first=None, last=None,
                date_col: str = "created_at") -> DataFrame:
    """Facts of the report days in [first, last], with ``report_date``.

    The day filter is applied to the orders before the join, so it reaches the
    order scan.  Details carry no day; for a single day the detail scan is
    limited to the id range of that day's orders in each shard.  Orders and details are committed in id order within a shard,
    so this filter, pushed to the Parquet reader, skips most row groups of the
    detail table while dropping only details that cannot match.
    """
    o = in_range(orders, first, last, date_col).select(
        "id", "product_id", "quantity", F.col(date_col).alias("created_at"))
    if first is not None and first == last:
        details = details.where(within_ranges("order_id", order_id_ranges(o)))
    return sales_facts(o, details, in_blocks=True).withColumnRenamed("created_at", "report_date")


def facts_of_days(orders: DataFrame, details: DataFrame, days: list[dt.date]) -> DataFrame:
    """Facts of the listed report days.  Only details near an order of these days move."""
    chosen = orders.where(F.col("created_at").isin(days))
    return dated_facts(chosen, neighbours(details, chosen.select("id"), "order_id"))


def product_view_for(orders, details, products, inventory, first=None, last=None,
                     date_col: str = "created_at") -> DataFrame:
    facts = dated_facts(orders, details, first, last, date_col)
    return product_view(facts, product_stock(products, inventory))


def user_view_for(orders, details, users, user_detail, first=None, last=None,
                  date_col: str = "created_at") -> DataFrame:
    facts = dated_facts(orders, details, first, last, date_col)
    return user_view(facts, user_profiles(users, user_detail))


@dataclass(frozen=True)
class ViewWrite:
    path: str
    rows_written: int


def write_view(df: DataFrame, path: str, first=None, last=None) -> ViewWrite:
    """Write view rows, replacing the partitions of their report days.  With
    ``first`` and ``last`` the days of that range hold exactly ``df``'s rows
    afterwards, even days that no longer have any."""
    with joined_in_place(df.sparkSession):
        if first is None or last is None:
            return ViewWrite(path, replace_partitions(df.hint("rebalance", "report_date"), path,
                                                      "report_date"))
        return ViewWrite(path, replace_days(df, path, "report_date", as_date(first), as_date(last)))


def read_view_days(spark: SparkSession, path: str, first, last=None,
                   schema=None) -> DataFrame | None:
    """View rows of the days [first, last] stored at ``path``; with ``schema``
    an empty DataFrame of that schema when nothing is stored there."""
    df = read_partitioned(spark, path)
    if df is None or "report_date" not in df.columns:
        return None if schema is None else spark.createDataFrame([], schema)
    last = first if last is None else last
    return df.where((F.col("report_date") >= F.lit(as_date(first)))
                    & (F.col("report_date") <= F.lit(as_date(last))))


def run_batch(spark: SparkSession, source_root: str, lake_root: str, serving_root: str,
              as_of: dt.date | str = DEFAULT_LOAD_DAY, day: dt.date | str = DEFAULT_REPORT_DAY,
              marks: dict[str, Marks] | None = None) -> DataFrame:
    """One nightly run: ingest the six tables in order, then build and write
    both views for ``day`` from the lake.  Returns ``(target, rows_written)``."""
    ingested = load_lake(spark, source_root, lake_root, as_of, marks)
    lake = {t: lake_table(spark, lake_root, t) for t in SOURCE_TABLES}
    day = as_date(day)
    pv = product_view_for(lake["car_orders"], lake["order_detail"], lake["products"],
                          lake["inventory"], day, day)
    uv = user_view_for(lake["car_orders"], lake["order_detail"], lake["users"],
                       lake["user_detail"], day, day)
    pw = write_view(pv, f"{serving_root.rstrip('/')}/product_view", day, day)
    uw = write_view(uv, f"{serving_root.rstrip('/')}/user_view", day, day)
    report = [(t, ingested[t].rows_written) for t in SOURCE_TABLES]
    report += [("product_view", pw.rows_written), ("user_view", uw.rows_written)]
    for target, n in report:
        log.info("batch %s: %s rows written to %s", day, n, target)
    return spark.createDataFrame(report, "target string, rows_written bigint")


def touched_days(orders: DataFrame, details: DataFrame, new_orders: DataFrame,
                 new_details: DataFrame) -> list[dt.date]:
    """Report days whose sales a load changed: days of orders with a new detail,
    and of new orders whose details were there before."""
    by_detail = orders.join(new_details.select(F.col("order_id").alias("id")), "id", "left_semi")
    by_order = new_orders.join(details.select(F.col("order_id").alias("id")), "id", "left_semi")
    days = by_detail.select("created_at").unionByName(by_order.select("created_at"))
    return sorted(r[0] for r in days.where("created_at IS NOT NULL").distinct().collect())


@dataclass(frozen=True)
class CatchUp:
    appended: dict[str, int]
    days: list[dt.date]


def covered_log(serving_root: str, table: str) -> str:
    return f"{serving_root.rstrip('/')}/_covered/{table}"


def record_covered(spark: SparkSession, serving_root: str, table: str, marks: Marks,
                   as_of: dt.date | str) -> None:
    """Note that the views cover the lake rows of ``table`` up to ``marks``."""
    spark.createDataFrame([(m, as_date(as_of)) for m in marks.values()],
                          "mark bigint, load_date date") \
        .coalesce(1).write.mode("append").parquet(covered_log(serving_root, table))


def reached(load: IngestResult) -> Marks:
    """The lake's marks after a load."""
    return {s: max(marks[s] for marks in (load.lake_marks, load.source_marks) if s in marks)
            for s in {*load.lake_marks, *load.source_marks}}


def uncovered_rows(spark: SparkSession, lake_root: str, serving_root: str, table: str,
                   marks: Marks) -> DataFrame:
    """Lake rows up to ``marks`` that no finished catch-up has brought into the views."""
    log_rows = spark.read.parquet(covered_log(serving_root, table))
    since = log_rows.agg(F.max("load_date")).first()[0]
    rows = lake_table(spark, lake_root, table)
    recent = rows if since is None else rows.where(F.col("load_date") >= F.lit(since))
    return above_marks(recent, table, marks_of(log_rows, table, "mark"), marks)


def catch_up(spark: SparkSession, source_root: str, lake_root: str, serving_root: str,
             as_of: dt.date | str = DEFAULT_LOAD_DAY) -> CatchUp:
    """A nightly run that also mends earlier days: append what every shard
    committed since the last load, then replace exactly the days that the new
    rows touch in both views.  Other days keep their rows.

    What the views cover is noted beside them, by the first run before it loads
    anything and by each run once both views are written.  So a run that stops in
    between leaves its days to the next one.
    """
    shared_dir(spark)
    for table in SHARDED_TABLES:
        if read_partitioned(spark, covered_log(serving_root, table)) is None:
            record_covered(spark, serving_root, table, lake_marks(spark, lake_root, table), as_of)
    loads = load_lake(spark, source_root, lake_root, as_of)
    lake = {t: lake_table(spark, lake_root, t) for t in SOURCE_TABLES}
    appended = {t: r.rows_written for t, r in loads.items()}
    new = {t: uncovered_rows(spark, lake_root, serving_root, t, reached(loads[t]))
           for t in SHARDED_TABLES}
    days = touched_days(lake["car_orders"], lake["order_detail"], new["car_orders"],
                        new["order_detail"])
    if days:
        facts = facts_of_days(lake["car_orders"], lake["order_detail"], days).select(
            "report_date", "product_id", "user_id", "quantity", "total").checkpoint()
        root = serving_root.rstrip("/")
        write_view(product_view(facts, product_stock(lake["products"], lake["inventory"])),
                   f"{root}/product_view")
        write_view(user_view(facts, user_profiles(lake["users"], lake["user_detail"])),
                   f"{root}/user_view")
    for table in SHARDED_TABLES:
        record_covered(spark, serving_root, table, reached(loads[table]), as_of)
    log.info("caught up: rows appended %s, days replaced %s", appended, days)
    return CatchUp(appended, days)
