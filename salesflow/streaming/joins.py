"""Stream-stream joins of the order topics with bounded state, and event-time
hourly sales built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators import changes
from salesflow.sources.lake import in_few_files, replace_partitions
from salesflow.streaming.runner import start_foreach_batch, start_to_parquet

#: How far behind the newest record another partition may still be read.
DISORDER = "7 days"
PAIR_COLUMNS = ["order_partition", "order_offset", "detail_partition", "detail_offset",
                "order_id", "product_id", "quantity", "payment", "total", "user_id",
                "order_ts", "detail_ts"]


def all_pairs(records: DataFrame) -> DataFrame:
    """Every order event with every detail event of its order, however far
    apart they arrive; unmatched and matched rows stay in the join's state."""
    o, d = _sides(records)
    return o.join(d, F.col("order_id") == F.col("d_order_id")).select(*PAIR_COLUMNS)


def _sides(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = changes.usable_orders(records).select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "order_id", "product_id", "quantity", F.col("timestamp").alias("order_ts"))
    details = changes.usable_details(records).select(
        F.col("partition").alias("detail_partition"), F.col("offset").alias("detail_offset"),
        F.col("order_id").alias("d_order_id"), "payment", "total", "user_id",
        F.col("timestamp").alias("detail_ts"))
    return orders, details


def bounded_pairs(records: DataFrame, max_gap: str = "1 hour",
                  lateness: str = DISORDER) -> DataFrame:
    """Order and detail events of one order whose timestamps differ by at most
    ``max_gap``, whichever arrives first.

    Both sides carry a watermark on the record timestamp, and the time-range
    condition lets Spark drop join state once the watermark has passed a row's
    time plus the gap.  The watermark's delay ``lateness`` has nothing to do
    with the gap: it must cover how far one partition's records can be read
    behind another's.
    """
    o, d = _sides(records)
    o, d = o.withWatermark("order_ts", lateness), d.withWatermark("detail_ts", lateness)
    gap = F.expr(f"INTERVAL {max_gap}")
    cond = ((F.col("order_id") == F.col("d_order_id"))
            & (F.col("detail_ts") >= F.col("order_ts") - gap)
            & (F.col("detail_ts") <= F.col("order_ts") + gap))
    return o.join(d, cond).select(*PAIR_COLUMNS)


def start_bounded_join(records: DataFrame, path: str, checkpoint: str, max_gap: str = "1 hour",
                       lateness: str = DISORDER, available_now: bool = True) -> StreamingQuery:
    """Append bounded pairs to a Parquet table."""
    return start_to_parquet(bounded_pairs(records, max_gap, lateness), path, checkpoint,
                            available_now=available_now)


def hourly_partials(pairs: DataFrame) -> DataFrame:
    """Pairs of one batch summed per UTC hour of the order record and product."""
    return (pairs.groupBy(F.window("order_ts", "1 hour").getField("start").alias("window_start"),
                          "product_id")
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("quantity").alias("sold"),
                 F.sum("total").alias("revenue")))


def start_hourly_sales(records: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Event-time hourly sales per product.

    A detail counts however late it comes.  Every micro-batch appends its hourly partial sums, partitioned by batch id so a
    replayed batch replaces its own rows.  ``hourly_totals`` adds them up.
    """
    pairs = all_pairs(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        out = hourly_partials(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        replace_partitions(in_few_files(out), path, "batch_id")

    return start_foreach_batch(pairs, write, checkpoint, available_now)


def hourly_totals(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("window_start", "product_id")
            .agg(F.sum("n_pairs").alias("n_pairs"), F.sum("sold").alias("sold"),
                 F.sum("revenue").alias("revenue")))
