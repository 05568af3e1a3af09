"""Buyers and order amounts of rolling windows from small daily summaries.

Distinct buyers and quantiles do not add up over days, but sketches of them can be
merged.  One row per day holds a HyperLogLog sketch of its buyers (standard error
about 1.2 %) and a KLL sketch of its order amounts (rank error below 0.5 %), some
30 kB in all.  Any window is answered from its days' rows, and a day that is built
again replaces its own row alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.sources.lake import read_partitioned, replace_partitions

BUYER_PRECISION = 13
AMOUNT_PRECISION = 1000
SUMMARY = "n_facts long, buyers binary, amounts binary, day date"


def daily_summaries(facts: DataFrame) -> DataFrame:
    """One row per day of sales facts; facts without a day are left out."""
    return (facts.where("created_at IS NOT NULL").groupBy(F.col("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_facts"),
                 F.hll_sketch_agg("user_id", BUYER_PRECISION).alias("buyers"),
                 F.kll_sketch_agg_bigint("total", AMOUNT_PRECISION).alias("amounts")))


def store_summaries(facts: DataFrame, path: str) -> int:
    """Write the summaries of all days in ``facts``, replacing those of the same days."""
    return replace_partitions(daily_summaries(facts).coalesce(1), path, "day")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    found = read_partitioned(spark, path)
    return spark.createDataFrame([], SUMMARY) if found is None else found


def rolling_windows(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(window_days, window_end, n_facts, buyers_est, p50_total, p90_total)`` for each
    length and each day from the first to the last one; windows without facts are left out."""
    last = summaries.agg(F.max("day").alias("last"))  # one row
    days = summaries.withColumn("window_days", F.explode(F.array(*map(F.lit, lengths))))
    end = F.least(F.date_add("day", F.col("window_days") - 1), F.col("last"))
    merged = (days.join(F.broadcast(last))
              .withColumn("window_end", F.explode(F.sequence("day", end)))
              .groupBy("window_days", "window_end")
              .agg(F.sum("n_facts").alias("n_facts"), F.hll_union_agg("buyers").alias("buyers"),
                   F.kll_merge_agg_bigint("amounts").alias("amounts")))

    def quantile(rank: float):
        return F.when(F.kll_sketch_get_n_bigint("amounts") > 0,
                      F.kll_sketch_get_quantile_bigint("amounts", F.lit(rank)))
    return merged.select(
        F.col("window_days").cast("int"), "window_end", "n_facts",
        F.hll_sketch_estimate("buyers").cast("double").alias("buyers_est"),
        quantile(0.5).alias("p50_total"), quantile(0.9).alias("p90_total"))
