"""Dashboard answers for one report day.

The day's speed rows are the day's sales taken as one micro-batch: facts of
the day summed per product, payment and stock level.  Each dashboard query
applies the model and category facets and derives one widget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import serving
from salesflow.operators.facts import as_date, product_stock
from salesflow.plans.batch import DEFAULT_REPORT_DAY, dated_facts
from salesflow.sources.tables import read_table


def day_speed_rows(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """The speed rows of ``day``: ``product_id, make, model, category, payment,
    sold, revenue, inv_quantity``."""
    t = {n: read_table(spark, source_root, n)
         for n in ("car_orders", "order_detail", "products", "inventory")}
    facts = dated_facts(t["car_orders"], t["order_detail"], day, day)
    return serving.speed_rows(facts, product_stock(t["products"], t["inventory"]))


def _faceted(spark, source_root, day, models, categories) -> DataFrame:
    return serving.filter_facets(day_speed_rows(spark, source_root, day), models, categories)


def speed_rows_day(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    """Speed rows of one day with their ``view_date``."""
    return day_speed_rows(spark, source_root, day).withColumn("view_date",
                                                              F.lit(as_date(day)))


def sales_kpis(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
               models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Total sale amount and cars sold for the day under the facets."""
    return serving.sales_kpis(_faceted(spark, source_root, day, models, categories))


def sold_by_make(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                 models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Units per make (exact text) for the make chart."""
    return serving.sold_by(_faceted(spark, source_root, day, models, categories), "make")


def top_makes(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
              models: Sequence[str] = (), categories: Sequence[str] = (), k: int = 10) -> DataFrame:
    """The k makes with most units for the day."""
    return serving.top_makes(_faceted(spark, source_root, day, models, categories), k)


def payment_mix(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Share of speed rows per payment method for the payment chart."""
    return serving.payment_mix(_faceted(spark, source_root, day, models, categories))


def inventory_status(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                     models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Units per product and stock level and the stock left."""
    return serving.inventory_status(_faceted(spark, source_root, day, models, categories))


def lowest_stock(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                 models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """The stock table: products ranked from least to most stock left."""
    status = serving.inventory_status(_faceted(spark, source_root, day, models, categories))
    return serving.lowest_stock(status)


def facet_values(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                 models: Sequence[str] = ()) -> DataFrame:
    """The model choices and the category choices among the chosen models."""
    return serving.facet_values(day_speed_rows(spark, source_root, day), models)


def facet_filter(spark: SparkSession, source_root: str, day=DEFAULT_REPORT_DAY,
                 models: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """The day's speed rows under the facets, in product order."""
    return serving.listing(_faceted(spark, source_root, day, models, categories))


# Reference SQL (DuckDB) for the day's speed rows and the dashboard widgets.

DAY_ROWS_SQL = """
SELECT o.product_id, p.make, p.model, p.category, d.payment,
       CAST(SUM(o.quantity) AS BIGINT) AS sold, CAST(SUM(d.total) AS BIGINT) AS revenue,
       i.quantity AS inv_quantity
FROM car_orders o
JOIN order_detail d ON d.order_id = o.id
JOIN products p ON o.product_id = p.id
JOIN inventory i ON p.inventory_id = i.id
WHERE o.created_at = DATE '2026-10-14'
GROUP BY o.product_id, p.make, p.model, p.category, d.payment, i.quantity
"""

SPEED_ROWS_DAY_SQL = f"SELECT *, DATE '2026-10-14' AS view_date FROM ({DAY_ROWS_SQL})"

SALES_KPIS_SQL = f"""
SELECT CAST(COALESCE(SUM(revenue), 0) AS BIGINT) AS total_revenue,
       CAST(COALESCE(SUM(sold), 0) AS BIGINT) AS total_sold
FROM ({DAY_ROWS_SQL})
"""

SOLD_BY_MAKE_SQL = f"""
SELECT make, CAST(COALESCE(SUM(sold), 0) AS BIGINT) AS sold
FROM ({DAY_ROWS_SQL}) WHERE make IS NOT NULL GROUP BY make
"""

TOP_MAKES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sold DESC, make) AS INT) AS rank, make, sold
FROM ({SOLD_BY_MAKE_SQL}) ORDER BY sold DESC, make LIMIT 10
"""

PAYMENT_MIX_SQL = f"""
SELECT payment, COUNT(*) AS n_rows,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM ({DAY_ROWS_SQL}) WHERE payment IS NOT NULL GROUP BY payment
"""

INVENTORY_STATUS_SQL = f"""
SELECT product_id, make, model, category, inv_quantity,
       CAST(COALESCE(SUM(sold), 0) AS BIGINT) AS sold,
       CAST(inv_quantity - COALESCE(SUM(sold), 0) AS BIGINT) AS left_over
FROM ({DAY_ROWS_SQL})
WHERE make IS NOT NULL AND model IS NOT NULL AND category IS NOT NULL
  AND inv_quantity IS NOT NULL
GROUP BY product_id, make, model, category, inv_quantity
"""

LOWEST_STOCK_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY left_over, product_id, inv_quantity) AS rank,
       product_id, make, model, category, sold, left_over
FROM ({INVENTORY_STATUS_SQL})
"""

FACET_VALUES_SQL = f"""
SELECT DISTINCT 'model' AS facet, model AS value FROM ({DAY_ROWS_SQL})
UNION
SELECT DISTINCT 'category' AS facet, category AS value FROM ({DAY_ROWS_SQL})
"""

FACET_FILTER_SQL = DAY_ROWS_SQL
