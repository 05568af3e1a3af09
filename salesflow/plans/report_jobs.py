"""History reports and data-quality reports over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import analytics, quality, rolling
from salesflow.operators.buyers import master_records
from salesflow.operators.components import connected_components
from salesflow.operators.facts import as_date, product_stock, sales_facts
from salesflow.plans import batch_jobs
from salesflow.plans.batch import dated_facts, product_view_for, user_view_for
from salesflow.schemas import SOURCE_TABLES
from salesflow.session import new_run_dir
from salesflow.sources.tables import read_table


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return sales_facts(read_table(spark, root, "car_orders"), read_table(spark, root, "order_detail"))


def daily_kpis_series(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units, orders and buyers per order day over the whole history."""
    return analytics.daily_kpis(_facts(spark, root))


def approx_distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Exact facts and estimated distinct buyers per day (HyperLogLog, 1% rsd)."""
    return analytics.approx_buyers_daily(_facts(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that hold at least 1% of all order rows."""
    return analytics.heavy_hitters(read_table(spark, root, "car_orders"))


def order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of order amounts per category."""
    return analytics.total_quantiles(_facts(spark, root), read_table(spark, root, "products"))


def make_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units, revenue and orders per make and category over the whole history."""
    return analytics.make_category_revenue(_facts(spark, root), read_table(spark, root, "products"))


def top_buyers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty buyers with the highest lifetime revenue."""
    return analytics.top_buyers(_facts(spark, root), 20)


def user_lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime orders, units, money and first and last order day per buyer."""
    return analytics.buyer_totals(_facts(spark, root))


def payment_mix_orders(spark: SparkSession, root: str, day=batch_jobs.DEFAULT_REPORT_DAY) -> DataFrame:
    """Payment mix of one day in orders and money, over facts with known stock."""
    t = {n: read_table(spark, root, n) for n in batch_jobs.PRODUCT_TABLES}
    facts = dated_facts(t["car_orders"], t["order_detail"], day, day)
    stocked = product_stock(t["products"], t["inventory"]).select("product_id")
    return analytics.payment_mix_orders(facts.join(stocked, "product_id", "left_semi"))


def unsold_products(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Catalogue products with no sale in the range (default: whole history)."""
    t = {n: read_table(spark, root, n) for n in batch_jobs.PRODUCT_TABLES}
    return analytics.unsold_products(t["car_orders"], t["order_detail"], t["products"],
                                     t["inventory"], first, last)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month, make, category and buyer country with every subtotal."""
    names = ("car_orders", "order_detail", "products", "user_detail")
    return analytics.sales_cube(*(read_table(spark, root, n) for n in names))


def reorder_forecast(spark: SparkSession, root: str, known: str = "2026-10-25",
                     days: int = 14) -> DataFrame:
    """Expected demand per product in the days after ``known``, next to its stock."""
    names = ("car_orders", "products", "inventory")
    return analytics.demand_forecast(*(read_table(spark, root, n) for n in names), as_date(known),
                                     days)


def buyer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly buyer retention by first-purchase week."""
    return analytics.buyer_cohorts(_facts(spark, root))


def late_committed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders committed after later-dated orders of the same shard."""
    return analytics.late_committed(read_table(spark, root, "car_orders"))


def country_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and buyers per country and day over the user view of
    the whole history (the rows a backfill publishes, computed directly)."""
    t = {n: read_table(spark, root, n) for n in batch_jobs.USER_TABLES}
    rows = user_view_for(t["car_orders"], t["order_detail"], t["users"], t["user_detail"])
    return analytics.country_daily(rows)


def top_products_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products of every day over the product view of
    the whole history."""
    t = {n: read_table(spark, root, n) for n in batch_jobs.PRODUCT_TABLES}
    rows = product_view_for(t["car_orders"], t["order_detail"], t["products"], t["inventory"])
    return analytics.top_products_by_day(rows)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the source schema's keys, references and NOT NULL rules."""
    audit = quality.constraint_audit({t: read_table(spark, root, t) for t in SOURCE_TABLES})
    # Fifteen rows: collected once, flagged in the log, returned as computed.
    rows = audit.collect()
    quality.flag_violations(spark.createDataFrame(rows, audit.schema))
    return spark.createDataFrame(rows, audit.schema)


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of unknown products and users, and details of unknown orders."""
    t = {n: read_table(spark, root, n) for n in ("car_orders", "order_detail", "products", "users")}
    facts = sales_facts(t["car_orders"], t["order_detail"])
    return quality.orphan_sales(facts, t["order_detail"], t["car_orders"], t["products"], t["users"])


def duplicate_user_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Users registered more than once under one e-mail address."""
    return quality.duplicate_accounts(read_table(spark, root, "users"))


def user_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped into buyers through shared e-mails and postal addresses."""
    users = read_table(spark, root, "users")
    details = read_table(spark, root, "user_detail")
    nodes = users.select(F.col("id").alias("user_id"))
    return connected_components(nodes, quality.identity_links(users, details))


def buyer_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per real buyer: duplicate accounts merged, with contact data and sales."""
    return master_records(read_table(spark, root, "users"), read_table(spark, root, "user_detail"),
                          _facts(spark, root), user_identity_clusters(spark, root).checkpoint())


def rolling_buyers(spark: SparkSession, root: str, lengths: tuple[int, ...] = (7, 28, 91)) -> DataFrame:
    """Active buyers and typical order amounts of the last week, month and quarter for
    every day, answered from stored daily summaries."""
    path = f"{new_run_dir(spark, 'rolling')}/serving/buyer_summaries"
    rolling.store_summaries(_facts(spark, root), path)
    return rolling.rolling_windows(rolling.read_summaries(spark, path), lengths)


# Reference SQL (DuckDB).

FACTS_SQL = """
SELECT o.id AS order_id, o.product_id, o.quantity, o.created_at,
       d.id AS detail_id, d.user_id, d.total, d.payment
FROM car_orders o JOIN order_detail d ON d.order_id = o.id
"""

DAILY_KPIS_SERIES_SQL = f"""
SELECT created_at AS report_date, CAST(SUM(total) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT user_id) AS n_buyers
FROM ({FACTS_SQL}) WHERE created_at IS NOT NULL GROUP BY created_at
"""

MAKE_CATEGORY_REVENUE_SQL = f"""
SELECT p.make, p.category, CAST(SUM(f.quantity) AS BIGINT) AS sold,
       CAST(SUM(f.total) AS BIGINT) AS revenue, COUNT(DISTINCT f.order_id) AS n_orders
FROM ({FACTS_SQL}) f JOIN products p ON f.product_id = p.id
GROUP BY p.make, p.category
"""

USER_LIFETIME_TOTALS_SQL = f"""
SELECT user_id, COUNT(DISTINCT order_id) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total) AS BIGINT) AS revenue, MIN(created_at) AS first_day,
       MAX(created_at) AS last_day
FROM ({FACTS_SQL}) GROUP BY user_id
"""

TOP_BUYERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, user_id) AS INT) AS rank,
       user_id, revenue, n_orders, units
FROM ({USER_LIFETIME_TOTALS_SQL}) ORDER BY revenue DESC, user_id LIMIT 20
"""

PAYMENT_MIX_ORDERS_SQL = """
WITH f AS (
  SELECT o.id AS order_id, d.payment, d.total
  FROM car_orders o JOIN order_detail d ON d.order_id = o.id
  JOIN products p ON o.product_id = p.id JOIN inventory i ON p.inventory_id = i.id
  WHERE o.created_at = DATE '2026-10-14'),
per AS (SELECT payment, COUNT(DISTINCT order_id) AS n_orders,
               CAST(SUM(total) AS BIGINT) AS revenue FROM f GROUP BY payment)
SELECT payment, n_orders, revenue, n_orders / SUM(n_orders) OVER () AS order_share FROM per
"""

UNSOLD_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.make, p.model, p.category, i.quantity AS inv_quantity
FROM products p LEFT JOIN inventory i ON p.inventory_id = i.id
WHERE p.id NOT IN (SELECT o.product_id FROM car_orders o
                   WHERE EXISTS (SELECT 1 FROM order_detail d WHERE d.order_id = o.id))
"""

BUYER_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week
           FROM ({FACTS_SQL}) WHERE created_at IS NOT NULL),
c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INT) AS week_offset,
       COUNT(*) AS buyers, s.cohort_size
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY c.cohort_week, week_offset, s.cohort_size
"""

LATE_COMMITTED_ORDERS_SQL = """
WITH r AS (
  SELECT id, created_at,
         MAX(created_at) OVER (PARTITION BY floor(id / 10000000000) ORDER BY id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_max_day
  FROM car_orders WHERE created_at IS NOT NULL)
SELECT id, created_at, running_max_day,
       CAST(running_max_day - created_at AS INT) AS days_late
FROM r WHERE created_at < running_max_day
"""

COUNTRY_DAILY_REVENUE_SQL = f"""
SELECT report_date, country, CAST(SUM(revenue) AS BIGINT) AS revenue,
       CAST(SUM(purchased) AS BIGINT) AS purchased, COUNT(DISTINCT user_id) AS buyers
FROM ({batch_jobs.BACKFILL_USER_SALES_SQL}) GROUP BY report_date, country
"""

TOP_PRODUCTS_BY_DAY_SQL = f"""
SELECT report_date, CAST(rank AS INT) AS rank, product_id, make, model, sold, revenue FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY report_date ORDER BY sold DESC, product_id) AS rank
  FROM ({batch_jobs.BACKFILL_PRODUCT_SALES_SQL}) WHERE sold IS NOT NULL)
WHERE rank <= 10
"""

CONSTRAINT_AUDIT_SQL = """
SELECT 'inventory' AS table_name, 'pk:id' AS rule,
       COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) AS violations FROM inventory
UNION ALL SELECT 'products', 'pk:id', COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) FROM products
UNION ALL SELECT 'users', 'pk:id', COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) FROM users
UNION ALL SELECT 'user_detail', 'pk:id', COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) FROM user_detail
UNION ALL SELECT 'car_orders', 'pk:id', COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) FROM car_orders
UNION ALL SELECT 'order_detail', 'pk:id', COUNT(*) FILTER (WHERE id IS NULL) + COUNT(*) - COUNT(DISTINCT id) FROM order_detail
UNION ALL SELECT 'car_orders', 'not_null:product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM car_orders
UNION ALL SELECT 'order_detail', 'not_null:order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'not_null:payment', COUNT(*) FILTER (WHERE payment IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'not_null:total', COUNT(*) FILTER (WHERE total IS NULL) FROM order_detail
UNION ALL SELECT 'order_detail', 'not_null:user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM order_detail
UNION ALL SELECT 'products', 'fk:inventory_id', COUNT(*) FROM products
  WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT id FROM inventory WHERE id IS NOT NULL)
UNION ALL SELECT 'user_detail', 'fk:user_id', COUNT(*) FROM user_detail
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'order_detail', 'fk:user_id', COUNT(*) FROM order_detail
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL SELECT 'order_detail', 'fk:order_id', COUNT(*) FROM order_detail
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM car_orders WHERE id IS NOT NULL)
"""

ORPHAN_SALES_SQL = f"""
SELECT 'unknown_product' AS kind, COUNT(*) AS n_rows, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(total) AS BIGINT) AS revenue
FROM ({FACTS_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.id = f.product_id)
UNION ALL
SELECT 'unknown_user', COUNT(*), CAST(SUM(quantity) AS BIGINT), CAST(SUM(total) AS BIGINT)
FROM ({FACTS_SQL}) f WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = f.user_id)
UNION ALL
SELECT 'unknown_order', COUNT(*), CAST(NULL AS BIGINT), CAST(SUM(total) AS BIGINT)
FROM order_detail d WHERE NOT EXISTS (SELECT 1 FROM car_orders o WHERE o.id = d.order_id)
"""

DUPLICATE_USER_ACCOUNTS_SQL = """
WITH u AS (SELECT id AS user_id,
                  NULLIF(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')), '') AS email_norm
           FROM users),
g AS (SELECT email_norm, COUNT(*) AS group_size, MIN(user_id) AS canonical_id
      FROM u WHERE email_norm IS NOT NULL GROUP BY email_norm HAVING COUNT(*) >= 2)
SELECT u.user_id, u.email_norm, g.group_size, g.canonical_id FROM u JOIN g USING (email_norm)
"""

SALES_CUBE_SQL = r"""
WITH homes AS (
  SELECT user_id, FIRST(country ORDER BY id) AS country FROM user_detail GROUP BY user_id),
facts AS (
  SELECT o.id, o.quantity, d.total, CAST(DATE_TRUNC('month', o.created_at) AS DATE) AS month,
         LOWER(REGEXP_REPLACE(p.make, '^\s+|\s+$', '', 'g')) AS make,
         LOWER(REGEXP_REPLACE(p.category, '^\s+|\s+$', '', 'g')) AS category,
         LOWER(REGEXP_REPLACE(h.country, '^\s+|\s+$', '', 'g')) AS country
  FROM car_orders o JOIN order_detail d ON d.order_id = o.id
  LEFT JOIN products p ON p.id = o.product_id LEFT JOIN homes h ON h.user_id = d.user_id)
SELECT CAST(GROUPING(month, make, category, country) AS INT) AS rolled_up, month, make, category,
       country, COUNT(DISTINCT id) AS n_orders, CAST(SUM(quantity) AS BIGINT) AS sold,
       CAST(SUM(total) AS BIGINT) AS revenue
FROM facts GROUP BY CUBE (month, make, category, country)
"""

# Over the tables and ``clusters``, the result of user_identity_clusters.
BUYER_MASTER_SQL = r"""
WITH named AS (
  SELECT c.cluster_id AS buyer_id, u.id,
         NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
         NULLIF(firstname || ' ' || lastname, '') AS full_name
  FROM users u JOIN clusters c ON c.user_id = u.id),
sales AS (
  SELECT c.cluster_id AS buyer_id, COUNT(DISTINCT o.id) AS n_orders, SUM(o.quantity) AS units,
         SUM(d.total) AS revenue
  FROM car_orders o JOIN order_detail d ON d.order_id = o.id JOIN clusters c USING (user_id)
  GROUP BY 1),
homes AS (
  SELECT c.cluster_id AS buyer_id, FIRST(country ORDER BY x.id) AS country
  FROM user_detail x JOIN clusters c USING (user_id) WHERE country IS NOT NULL GROUP BY 1)
SELECT buyer_id, COUNT(*) AS n_accounts,
       FIRST(email ORDER BY id) FILTER (email IS NOT NULL) AS email,
       FIRST(full_name ORDER BY id) FILTER (full_name IS NOT NULL) AS full_name,
       ANY_VALUE(country) AS country, CAST(coalesce(ANY_VALUE(n_orders), 0) AS BIGINT) AS n_orders,
       CAST(coalesce(ANY_VALUE(units), 0) AS BIGINT) AS units,
       CAST(coalesce(ANY_VALUE(revenue), 0) AS BIGINT) AS revenue
FROM named LEFT JOIN sales USING (buyer_id) LEFT JOIN homes USING (buyer_id) GROUP BY buyer_id
"""
