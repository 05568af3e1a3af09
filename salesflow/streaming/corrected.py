"""Live sales totals that follow corrections.

Orders and details are kept as current-state tables.  When a micro-batch changes
them, the sales with the old values are taken back and those with the new values
are added: first the changed orders with the details as they were, then the changed
details with the orders as they are now.  Only rows near the changed ids are read.
Each batch writes signed sums, so the totals are right after every batch, and a
batch that is replayed after a restart writes the same sums again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.facts import order_id_ranges, within_ranges
from salesflow.schemas import DETAIL_PAYLOAD, ORDER_DETAIL_TOPIC, ORDER_PAYLOAD, ORDERS_TOPIC
from salesflow.sources.keyed import KeyedTable
from salesflow.sources.lake import in_few_files, read_lake, replace_partitions
from salesflow.streaming.runner import start_foreach_batch
from salesflow.streaming.upsert import fold_changes, state_table

SUMS = ("product_id long, payment string, n_sales long, sold long, n_quantities long, "
        "revenue long, n_totals long, batch_id long")


def tables(path: str) -> tuple[KeyedTable, KeyedTable]:
    """The current orders and details behind the totals at ``path``."""
    return (state_table(f"{path}/orders", ORDER_PAYLOAD),
            state_table(f"{path}/details", DETAIL_PAYLOAD))


def signed(changes: DataFrame) -> DataFrame:
    """``(id, sign, image)``: old values with sign -1 and new ones with sign 1."""
    sides = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(side).alias("image"))
                      for sign, side in ((-1, "before"), (1, "after"))])
    return changes.select("id", F.inline(sides)).where("image IS NOT NULL")


def sales_changes(spark: SparkSession, orders: KeyedTable, details: KeyedTable,
                  version: int) -> DataFrame:
    """Sales that batch ``version`` adds (sign 1) or takes back (sign -1)."""
    new_orders, new_details = (signed(t.changes(spark, version)).checkpoint()
                               for t in (orders, details))
    bought = new_details.select("sign", "image.order_id", "image.payment", "image.total")
    # Ids of details and of their orders rise together, so the range skips most files.
    earlier = (details.rows(spark, version - 1)
               .where(within_ranges("image.order_id", order_id_ranges(new_orders)))
               .select(F.lit(1).alias("sign"), "image.order_id", "image.payment", "image.total"))
    now = orders.rows(spark, version, near=bought, column="order_id").select(
        "id", F.lit(1).alias("order_sign"), "image.product_id", "image.quantity")
    changed = new_orders.select("id", F.col("sign").alias("order_sign"), "image.product_id",
                                "image.quantity")
    pairs = [o.join(d, o["id"] == d["order_id"]) for o, d in ((changed, earlier), (now, bought))]
    return pairs[0].unionByName(pairs[1]).select(
        "product_id", "payment", "quantity", "total", (F.col("sign") * F.col("order_sign"))
        .alias("sign"))


def start_corrected(records: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the totals at ``path`` up to date from a stream of both order topics."""
    orders, details = tables(path)

    def amount(column: str, name: str, count: str) -> tuple[Column, Column]:
        return (F.sum(F.col("sign") * F.coalesce(column, F.lit(0))).alias(name),
                F.sum(F.when(F.col(column).isNotNull(), F.col("sign")).otherwise(0)).alias(count))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fold_changes(batch, ORDERS_TOPIC, orders, batch_id)
        fold_changes(batch, ORDER_DETAIL_TOPIC, details, batch_id)
        sums = sales_changes(spark, orders, details, batch_id).groupBy("product_id", "payment").agg(
            F.sum("sign").alias("n_sales"), *amount("quantity", "sold", "n_quantities"),
            *amount("total", "revenue", "n_totals"))
        replace_partitions(in_few_files(sums.withColumn("batch_id", F.lit(batch_id))),
                           f"{path}/sums", "batch_id")

    return start_foreach_batch(records, write, checkpoint, available_now)


def corrected_totals(spark: SparkSession, path: str, stock: DataFrame) -> DataFrame:
    """Sales, units and revenue per product and payment, with the product's stock."""
    sums = read_lake(spark, path, "sums", SUMS)
    if sums is None:
        sums = spark.createDataFrame([], SUMS)
    names = ("n_sales", "sold", "n_quantities", "revenue", "n_totals")
    totals = sums.groupBy("product_id", "payment").agg(*[F.sum(c).alias(c) for c in names])
    return totals.where("n_sales > 0").join(stock, "product_id").select(
        "product_id", "make", "model", "category", "payment", "inv_quantity", "n_sales",
        F.when(F.col("n_quantities") > 0, F.col("sold")).alias("sold"),
        F.when(F.col("n_totals") > 0, F.col("revenue")).alias("revenue"))
