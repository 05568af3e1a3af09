"""Live alerts for products that the orders on the change stream sell out.

An order counts by its earliest record, wherever in the stream that one arrives.
The first records are kept in a keyed table; when a batch changes them, the old
order is taken back and the new one added, as signed moves.  Running totals are
kept per product and hour, so a best seller is spread over its hours.  They tell in
which hour a product sells out, and only the orders of that hour are put in order to
find the moment.  Every batch looks again at the products it touched, since an
earlier order that arrives late moves the moment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from salesflow.operators.changes import usable_orders
from salesflow.sources.keyed import KeyedTable
from salesflow.sources.lake import in_few_files, read_lake, replace_partitions
from salesflow.streaming.corrected import signed
from salesflow.streaming.runner import start_foreach_batch

PLACE = ["timestamp", "partition", "offset"]
EARLIEST = StructType().add("t", LongType()).add("p", LongType()).add("o", LongType())
ORDER = (StructType().add("product_id", LongType()).add("quantity", LongType())
         .add("timestamp", TimestampType()).add("partition", IntegerType())
         .add("offset", LongType()))
MOVES = ("sign int, order_id long, product_id long, quantity long, timestamp timestamp, "
         "partition int, offset long, hour timestamp, batch_id long")
TOTALS = "product_id long, hour timestamp, n long, units long, added long, batch_id long"
ALERTS = ("product_id long, stock long, order_id long, sold_out_at timestamp, units long, "
          "batch_id long")


def first_orders(records: DataFrame) -> DataFrame:
    """Orders for a keyed table in which the earliest record of an id wins."""
    early = F.struct((-F.unix_micros("timestamp")).alias("t"),
                     (-F.col("partition").cast("long")).alias("p"), (-F.col("offset")).alias("o"))
    image = F.struct("product_id", F.coalesce("quantity", F.lit(0)).alias("quantity"), *PLACE)
    return usable_orders(records).select(F.col("order_id").alias("id"), early.alias("at"),
                                         image.alias("image"))


def sold_out(products: DataFrame, totals: DataFrame, moves: DataFrame,
             stock: DataFrame) -> DataFrame:
    """``(product_id, stock, order_id, sold_out_at, units)``: the first order with which
    each of ``products`` reaches its stock; products that do not are left out."""
    by_hour = Window.partitionBy("product_id").orderBy("hour")
    hours = (totals.join(products, "product_id", "left_semi").groupBy("product_id", "hour")
             .agg(*[F.sum(c).alias(c) for c in ("n", "units", "added")]).where("n > 0")
             .join(stock.where("stock IS NOT NULL"), "product_id")
             .withColumn("before", F.coalesce(F.sum("units").over(
                 by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    # An hour that ends at or above the stock is the last to look at.  Returns within an
    # hour may hide that an earlier one reached it.
    sure = F.min(F.when(F.col("before") + F.col("units") >= F.col("stock"), F.col("hour"))).over(
        Window.partitionBy("product_id"))
    likely = (hours.withColumn("sure", sure)
              .where((F.col("before") + F.col("added") >= F.col("stock"))
                     & (F.col("sure").isNull() | (F.col("hour") <= F.col("sure"))))
              .select("product_id", "hour", "stock", "before"))
    order = ["product_id", "hour", "stock", "before", "order_id", "quantity", *PLACE]
    in_hour = Window.partitionBy("product_id", "hour").orderBy(*PLACE, "order_id")
    running = F.col("before") + F.sum("quantity").over(in_hour.rowsBetween(
        Window.unboundedPreceding, 0))
    reached = (moves.join(likely, ["product_id", "hour"]).groupBy(*order)
               .agg(F.sum("sign").alias("sign")).where("sign > 0")
               .withColumn("units", running).where("units >= stock"))
    first = F.min_by(F.struct("stock", "order_id", F.col("timestamp").alias("sold_out_at"), "units"),
                     F.struct(*PLACE, "order_id"))
    return reached.groupBy("product_id").agg(first.alias("first")).select("product_id", "first.*")


def start_alerts(records: DataFrame, stock_loader: Callable[[], DataFrame], path: str,
                 checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts at ``path`` up to date from a stream of the orders topic.

    ``stock_loader`` returns ``(product_id, stock)`` and is called for every batch.
    """
    orders = KeyedTable(f"{path}/orders", EARLIEST, ORDER)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
        orders.fold(first_orders(batch), batch_id)
        moves = signed(orders.changes(spark, batch_id)).select(
            "sign", F.col("id").alias("order_id"), "image.*",
            F.date_trunc("hour", "image.timestamp").alias("hour"), number)
        replace_partitions(in_few_files(moves), f"{path}/moves", "batch_id")
        kept = read_lake(spark, path, "moves", MOVES)
        if kept is None:
            return
        now = kept.where(F.col("batch_id") == batch_id)
        units = F.col("sign") * F.col("quantity")
        totals = now.groupBy("product_id", "hour").agg(
            F.sum("sign").alias("n"), F.sum(units).alias("units"),
            F.sum(F.when(F.col("quantity") > 0, units).otherwise(0)).alias("added"))
        replace_partitions(in_few_files(totals.select("*", number)), f"{path}/totals", "batch_id")
        touched = now.select("product_id").distinct()
        known = read_lake(spark, path, "totals", TOTALS)
        if known is not None:
            found = sold_out(touched, known, kept, stock_loader())
            news = touched.join(found, "product_id", "left").select("*", number)
            replace_partitions(in_few_files(news), f"{path}/alerts", "batch_id")

    return start_foreach_batch(records, write, checkpoint, available_now)


def alerts(spark: SparkSession, path: str) -> DataFrame:
    """The products that are sold out, each with the order that did it."""
    found = read_lake(spark, path, "alerts", ALERTS)
    if found is None:
        found = spark.createDataFrame([], ALERTS)
    last = F.max_by(F.struct("stock", "order_id", "sold_out_at", "units"), "batch_id")
    return found.groupBy("product_id").agg(last.alias("last")).select(
        "product_id", "last.*").where("order_id IS NOT NULL")
