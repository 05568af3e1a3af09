"""Reports over the whole sales history.

Facts are orders joined to their details.  Sums are pushed below the
dimension joins wherever a measure is additive, so a best-selling product or a
fleet buyer never puts its raw facts into a single join task; distinct counts
rely on Spark's partial aggregation on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.scalar import shard_of, strip_ws
from salesflow.operators.ranking import range_layout, top_k, top_k_per_group


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Revenue, units, distinct orders and distinct buyers per order day."""
    dated = facts.where(F.col("created_at").isNotNull())
    return (dated.groupBy(F.col("created_at").alias("report_date"))
            .agg(F.sum("total").alias("revenue"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.countDistinct("order_id").alias("n_orders"),
                 F.countDistinct("user_id").alias("n_buyers")))


def approx_buyers_daily(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact facts and HyperLogLog-estimated distinct buyers per order day."""
    dated = facts.where(F.col("created_at").isNotNull())
    return (dated.groupBy(F.col("created_at").alias("report_date"))
            .agg(F.count(F.lit(1)).alias("n_facts"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers_est")))


def per_product_totals(facts: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product.  Every order has one
    product, so distinct orders add up across products."""
    return facts.groupBy("product_id").agg(F.sum("quantity").alias("sold"),
                                           F.sum("total").alias("revenue"),
                                           F.countDistinct("order_id").alias("n_orders"))


def make_category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and orders per make and category as stored."""
    p = products.select(F.col("id").alias("product_id"), "make", "category")
    return (per_product_totals(facts).join(p, "product_id")
            .groupBy("make", "category")
            .agg(F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue"),
                 F.sum("n_orders").cast("long").alias("n_orders")))


def buyer_totals(facts: DataFrame) -> DataFrame:
    """Lifetime orders, units, money and first and last order day per buyer."""
    return facts.groupBy("user_id").agg(
        F.countDistinct("order_id").alias("n_orders"),
        F.sum("quantity").alias("units"),
        F.sum("total").alias("revenue"),
        F.min("created_at").alias("first_day"),
        F.max("created_at").alias("last_day"))


def top_buyers(facts: DataFrame, k: int = 20) -> DataFrame:
    totals = buyer_totals(facts)
    ranked = top_k(totals, k, [F.col("revenue").desc_nulls_last(), F.col("user_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "user_id", "revenue", "n_orders", "units")


def payment_mix_orders(facts: DataFrame) -> DataFrame:
    """Distinct orders, revenue and order share per payment method."""
    per = facts.groupBy("payment").agg(F.countDistinct("order_id").alias("n_orders"),
                                       F.sum("total").alias("revenue"))
    total = per.agg(F.sum("n_orders").alias("__all")).withColumn("__one", F.lit(1))
    return (per.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .select("payment", "n_orders", "revenue",
                    (F.col("n_orders") / F.col("__all")).alias("order_share")))


def unsold_products(orders: DataFrame, details: DataFrame, products: DataFrame,
                    inventory: DataFrame, first=None, last=None) -> DataFrame:
    """Products without a sale in [first, last] (NULL order days count as
    inside an open range), with their stock level when there is one."""
    o = orders
    if first is not None:
        o = o.where(F.col("created_at") >= F.lit(first))
    if last is not None:
        o = o.where(F.col("created_at") <= F.lit(last))
    sold = (o.join(details.select(F.col("order_id").alias("id")), "id", "left_semi")
            .select(F.col("product_id").alias("id")).distinct())
    unsold = products.join(sold, "id", "left_anti")
    inv = inventory.select(F.col("id").alias("inventory_id"), F.col("quantity").alias("inv_quantity"))
    return (unsold.join(inv, "inventory_id", "left")
            .select(F.col("id").alias("product_id"), "make", "model", "category", "inv_quantity"))


def buyer_cohorts(facts: DataFrame) -> DataFrame:
    """Weekly retention: buyers of each first-purchase week active k weeks later."""
    weeks = (facts.where(F.col("created_at").isNotNull())
             .select("user_id", F.date_trunc("week", "created_at").cast("date").alias("week"))
             .distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (weeks.join(cohorts, "user_id")
              .select("cohort_week",
                      (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")))
    return (active.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("buyers"))
            .join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "buyers", "cohort_size"))


def heavy_hitters(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order rows.

    Counts come from one partially aggregated pass (map-side combine keeps at
    most one counter per product per task, so memory is bounded by the number
    of distinct products, and spills beyond it); they are exact.
    """
    counts = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = orders.agg(F.count(F.lit(1)).alias("__all")).withColumn("__one", F.lit(1))
    return (counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .where(F.col("n") >= F.col("__all") * F.lit(min_share))
            .select("product_id", F.col("n").cast("double").alias("rows_est")))


def total_quantiles(facts: DataFrame, products: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of order amounts per product category."""
    p = products.select(F.col("id").alias("product_id"), "category")
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (facts.select("product_id", "total").join(p, "product_id")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_facts"), q.alias("q"))
            .select("category", "n_facts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def late_committed(orders: DataFrame, block: int = 10_000_000_000) -> DataFrame:
    """Orders whose day is earlier than that of an order committed before them
    in the same shard (a smaller id).

    The running maximum is computed without putting a whole shard in one task:
    rows are range-partitioned by (shard, id); each partition computes its own
    running maximum, and the maximum of all earlier partitions of the same
    shard (one summary row per partition and shard) is added back.
    """
    dated = orders.where(F.col("created_at").isNotNull()).select(
        "id", "created_at", shard_of("id", block).alias("shard"))
    laid = range_layout(dated, ["shard", "id"])
    local_w = (Window.partitionBy("__part", "shard").orderBy("__pos")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = laid.withColumn("__local_max", F.max("created_at").over(local_w))
    summary = laid.groupBy("__part", "shard").agg(F.max("created_at").alias("__part_max"))
    # One row per (partition, shard): bounded by partitions plus shards.
    prev_w = (Window.partitionBy("shard").orderBy("__part")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select("__part", "shard", F.max("__part_max").over(prev_w).alias("__carry"))
    joined = local.join(F.broadcast(carried), ["__part", "shard"])
    running = F.greatest("__local_max", "__carry")
    return (joined.withColumn("running_max_day", running)
            .where(F.col("created_at") < F.col("running_max_day"))
            .select("id", "created_at", "running_max_day",
                    F.datediff("running_max_day", "created_at").cast("int").alias("days_late")))


def country_daily(user_rows: DataFrame) -> DataFrame:
    """Revenue, units and distinct buyers per report day and country."""
    return user_rows.groupBy("report_date", "country").agg(
        F.sum("revenue").alias("revenue"), F.sum("purchased").alias("purchased"),
        F.countDistinct("user_id").alias("buyers"))


def top_products_by_day(product_rows: DataFrame, k: int = 10) -> DataFrame:
    rows = product_rows.where(F.col("sold").isNotNull())
    ranked = top_k_per_group(rows, ["report_date"], k,
                             [F.col("sold").desc(), F.col("product_id").asc()])
    return ranked.select("report_date", F.col("rank").cast("int"), "product_id", "make",
                         "model", "sold", "revenue")


def sales_cube(orders: DataFrame, details: DataFrame, products: DataFrame,
               user_detail: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, make, category and buyer country,
    with every subtotal.  ``rolled_up`` adds 8, 4, 2 and 1 for the labels, in
    this order, that a row sums over.

    An order whose details belong to buyers of several countries counts once in
    each country, and once where countries are summed over.  Only the country
    can differ within an order, so one row per order and country, one of them
    marked as the order's first, gives every distinct count as a plain sum.  The
    cube is taken of rows already summed per month, product and country.
    """
    def label(c: str):
        return F.lower(strip_ws(c)).alias(c)

    homes = (user_detail.groupBy("user_id").agg(F.min_by("country", "id").alias("country"))
             .select("user_id", label("country")))
    bought = (details.select("order_id", "user_id", "total").join(homes, "user_id", "left")
              .groupBy("order_id", "country")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("revenue")))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("country")) == 1
    dated = orders.select(F.col("id").alias("order_id"), "product_id", "quantity",
                          F.trunc("created_at", "month").alias("month"))
    summed = (bought.withColumn("first", first.cast("long")).join(dated, "order_id")
              .groupBy("month", "product_id", "country")
              .agg(F.sum("first").alias("orders"), F.count(F.lit(1)).alias("order_countries"),
                   F.sum(F.col("quantity") * F.col("n")).alias("sold"),
                   F.sum("revenue").alias("revenue")))
    kinds = products.select(F.col("id").alias("product_id"), label("make"), label("category"))
    n_orders = F.when(F.grouping("country") == 1, F.sum("orders")).otherwise(
        F.sum("order_countries"))
    return (summed.join(kinds, "product_id", "left").cube("month", "make", "category", "country")
            .agg(F.grouping_id().cast("int").alias("rolled_up"), n_orders.alias("n_orders"),
                 F.sum("sold").alias("sold"), F.sum("revenue").alias("revenue"))
            .select("rolled_up", "month", "make", "category", "country", "n_orders", "sold",
                    "revenue"))


def demand_forecast(orders: DataFrame, products: DataFrame, inventory: DataFrame, known, days: int,
                    usual: float = 0.99) -> DataFrame:
    """Units that each product is expected to sell in the ``days`` days after
    ``known``, beside its stock.

    The forecast is the product's mean daily demand up to ``known``.  Fleet
    orders are rare and seldom repeat, so an order counts with no more units than
    the ``usual`` quantile of all orders.
    """
    past = orders.where(F.col("created_at") <= F.lit(known))
    whole = past.agg(F.percentile_approx("quantity", usual, 10_000).alias("most"),
                     (F.datediff(F.lit(known), F.min("created_at")) + 1).alias("span"))
    daily = (past.join(F.broadcast(whole))
             .groupBy("product_id", "span")
             .agg(F.sum(F.least(F.coalesce("quantity", F.lit(0)), "most")).alias("units"))
             .select("product_id", (F.col("units") / F.col("span")).alias("daily")))
    stock = inventory.select(F.col("id").alias("inventory_id"),
                             F.col("quantity").alias("inv_quantity"))
    expected = F.greatest(F.coalesce(F.col("daily") * days, F.lit(0.0)), F.lit(0.0))
    return (products.select(F.col("id").alias("product_id"), "inventory_id")
            .join(daily, "product_id", "left").join(stock, "inventory_id", "left")
            .select("product_id", expected.alias("forecast_units"), "inv_quantity"))
