"""Nightly corrections: updates and deletes of the change topics reach the loaded
tables and the published views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.facts import neighbours, product_stock, user_profiles
from salesflow.operators.ingest import SHARDED_TABLES
from salesflow.operators.views import product_view, user_view
from salesflow.plans.batch import facts_of_days
from salesflow.plans.change_jobs import repair_lake
from salesflow.session import joined_in_place
from salesflow.sources.lake import replace_listed_days
from salesflow.sources.tables import read_table


def corrected_days(old: dict[str, DataFrame], new: dict[str, DataFrame],
                   found: DataFrame) -> list[dt.date]:
    """Report days of the orders that corrections touch, themselves or through a
    detail, as dated before and after."""
    def corrected(table: str) -> DataFrame:
        return found.where(F.col("table_name") == table).select("id")

    def both(table: str, ids: DataFrame) -> DataFrame:
        rows = old[table].unionByName(new[table])
        return neighbours(rows, ids).join(ids, "id", "left_semi")

    through_details = both("order_detail", corrected("order_detail")).select(
        F.col("order_id").alias("id"))
    ids = corrected("car_orders").unionByName(through_details).distinct().checkpoint()
    days = both("car_orders", ids).select("created_at")
    return sorted(r[0] for r in days.where("created_at IS NOT NULL").distinct().collect())


def changed_figures(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of the product view whose units or revenue differ, or that only one side has."""
    def figures(view: DataFrame, name: str) -> DataFrame:
        return view.select("report_date", "product_id", F.struct("sold", "revenue").alias(name))

    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .otherwise("update"))
    return (figures(old, "old").join(figures(new, "new"), ["report_date", "product_id"], "full_outer")
            .where("NOT old <=> new")
            .select("report_date", "product_id", change.alias("change"),
                    F.col("old.sold").alias("old_sold"), F.col("new.sold").alias("new_sold"),
                    F.col("old.revenue").alias("old_revenue"),
                    F.col("new.revenue").alias("new_revenue")))


def day_checksums(rows: DataFrame) -> DataFrame:
    """Per ``report_date`` the number of rows and a 128-bit checksum of them, whatever
    their order.  Nulls count by their place."""
    values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    sums = [F.sum(F.xxhash64(F.lit(part), *values).cast("decimal(20,0)")) for part in (0, 1)]
    return rows.groupBy("report_date").agg(F.struct(F.count(F.lit(1)), *sums).alias("checksum"))


def republish(rows: DataFrame, path: str, days: list[dt.date]) -> set[dt.date]:
    """Bring ``days`` of the published view at ``path`` to the stored ``rows``; days
    that hold them already keep their files.  Returns the days replaced."""
    published = rows.sparkSession.read.parquet(path).where(F.col("report_date").isin(days))
    new, old = (dict(day_checksums(x).collect()) for x in (rows, published.select(*rows.columns)))
    replaced = {day for day in new.keys() | old.keys() if new.get(day) != old.get(day)}
    if replaced:
        replace_listed_days(rows.where(F.col("report_date").isin(list(replaced))), path,
                            "report_date", replaced)
    return replaced


def publish_corrections(spark: SparkSession, tables: dict[str, DataFrame], records: DataFrame,
                        out: str, serving_root: str) -> DataFrame:
    """Correct the orders and details of ``tables``, then the days of both published
    views whose figures changed; lists each changed row of the product view.

    The corrected tables are written to ``out``, a new folder, and take the place of
    the old ones once this returns.  A run that stops midway is thus repeated over the
    old tables: it lists the same rows and replaces the days that are still to do.
    """
    found = repair_lake(spark, tables, records, out).checkpoint()
    fixed = tables | {t: read_table(spark, out, t) for t in SHARDED_TABLES}
    days = corrected_days(tables, fixed, found)

    def facts(lake: dict[str, DataFrame]) -> DataFrame:
        return facts_of_days(lake["car_orders"], lake["order_detail"], days)

    stock = product_stock(tables["products"], tables["inventory"])
    sales, root = facts(fixed), serving_root.rstrip("/")
    with joined_in_place(spark):
        products = product_view(sales, stock).checkpoint()
        changed = changed_figures(product_view(facts(tables), stock), products).checkpoint()
        republish(products, f"{root}/product_view", days)
        buyers = user_view(sales, user_profiles(tables["users"], tables["user_detail"]))
        republish(buyers.checkpoint(), f"{root}/user_view", days)
    return changed
