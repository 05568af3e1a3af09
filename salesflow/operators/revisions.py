"""How the figures of a day change after the day.

A row is valid from the close of the day on which its record arrived until the close
at which a later record has replaced it.  Orders and details that are valid together
make a sale, which adds to its report day at the first such close and is taken back
at the one that ends it.  The figures at any close are running sums of these changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.scalar import day_from_text, utc_day


def valid_days(changes: DataFrame) -> DataFrame:
    """``(id, image, first, after)`` from ``(id, timestamp, offset, image)`` records, of
    which a null image deletes the row: the closes from day ``first`` on up to, but
    without, day ``after`` (null: all).  Records of one day are reduced to the last."""
    daily = (changes.groupBy("id", utc_day("timestamp").alias("first"))
             .agg(F.max_by(F.struct("image"), F.struct("timestamp", "offset")).alias("last")))
    after = F.lead("first").over(Window.partitionBy("id").orderBy("first"))
    return daily.select("id", "last.image", "first", after.alias("after")).where("image IS NOT NULL")


def report_revisions(orders: DataFrame, details: DataFrame) -> DataFrame:
    """The figures of every report day at each close that changed them."""
    o = valid_days(orders).select(
        F.col("id").alias("order_id"), day_from_text("image.created_at").alias("report_date"),
        "image.quantity", "first", "after").where("report_date IS NOT NULL")
    d = valid_days(details).select("image.order_id", "image.total", F.col("first").alias("d_first"),
                                   F.col("after").alias("d_after"))
    begin, end = F.greatest("first", "d_first"), F.least("after", "d_after")
    sales = o.join(d, "order_id").where(end.isNull() | (begin < end))
    moves = F.array(F.struct(begin.alias("close_day"), F.lit(1).alias("sign")),
                    F.struct(end.alias("close_day"), F.lit(-1).alias("sign")))
    # An order counts once, however many details it has at a close.
    per_order = (sales.select("report_date", "order_id", "quantity", "total", F.inline(moves))
                 .where("close_day IS NOT NULL").groupBy("report_date", "order_id", "close_day")
                 .agg(F.sum("sign").alias("n"),
                      F.sum(F.col("sign") * F.coalesce("quantity", F.lit(0))).alias("sold"),
                      F.sum(F.col("sign") * F.coalesce("total", F.lit(0))).alias("revenue")))
    so_far = F.sum("n").over(Window.partitionBy("report_date", "order_id").orderBy("close_day"))
    counted = (so_far > 0).cast("long") - (so_far - F.col("n") > 0).cast("long")
    changed = (per_order.withColumn("n_orders", counted).groupBy("report_date", "close_day")
               .agg(*[F.sum(c).alias(c) for c in ("n_orders", "sold", "revenue")])
               .where("n_orders <> 0 OR sold <> 0 OR revenue <> 0"))
    closes = Window.partitionBy("report_date").orderBy("close_day")  # one row per day
    return changed.select("report_date", "close_day", F.sum("n_orders").over(closes).alias("n_orders"),
                          F.sum("sold").over(closes).alias("sold"),
                          F.sum("revenue").over(closes).alias("revenue"),
                          F.col("revenue").alias("revenue_change"))
