"""Rankings and prefix scans that stay distributed.

``top_k`` keeps only k rows per task before merging (Spark plans it as
TakeOrderedAndProject).  ``global_rank`` numbers every row without moving all
rows into one task: rows are range-partitioned on the ordering, each partition
numbers its own rows, and the offsets of the partitions (one row per
partition) are added back.  The range layout is checkpointed so that the
counting pass and the numbering pass see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import shared_dir

_PART = "__part"
_POS = "__pos"


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k."""
    cols = _sort_cols(order)
    head = df.orderBy(*cols).limit(k)
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column | str],
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of every group; Spark applies the limit per task
    before the shuffle (window group limit), so a large group is cut early."""
    cols = _sort_cols(order)
    w = Window.partitionBy(*group).orderBy(*cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def range_layout(df: DataFrame, order: Sequence[Column | str],
                 partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order`` and number rows within each
    partition; the layout is checkpointed so it is stable across passes."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    laid = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within its partition in the lower 33 bits.
    return (laid.withColumn("__mid", mid)
            .withColumn(_PART, F.shiftright("__mid", 33))
            .withColumn(_POS, F.col("__mid") - F.shiftleft(F.col(_PART), 33))
            .drop("__mid"))


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` with no gaps and no ties."""
    laid = range_layout(df, order, partitions)
    counts = laid.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (laid.join(F.broadcast(offsets), _PART)
            .withColumn(rank_col, F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_POS) + 1)
            .drop(_PART, _POS, "__offset"))


def with_grand_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows (a one-row broadcast join)."""
    total = df.agg(F.sum(column).alias(alias)).withColumn("__one", F.lit(1))
    return (df.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one").drop("__one"))


def assign_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column,
               id_col: str = "id") -> DataFrame:
    """Give rows consecutive ids ``start + 1, start + 2, ...`` in ``order``,
    numbered by the distributed ``global_rank``."""
    base = start if isinstance(start, Column) else F.lit(int(start))
    ranked = global_rank(df, order, "__rank")
    return ranked.withColumn(id_col, base + F.col("__rank")).drop("__rank")


def next_within(df: DataFrame, key: str, order: Sequence[Column | str], value: str,
                out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the ``value`` of the next row of the same ``key`` in
    ``order`` (NULL for a key's last row), without a per-key window.

    Rows are range-partitioned on (key, order), so a key with very many rows
    spans several partitions.  Each partition takes the next row within its
    own segment of a key; the last row of a segment takes the first row of the
    key in a later partition, found in a summary with one row per partition
    and key.
    """
    laid = range_layout(df, [key, *order], partitions)
    w = Window.partitionBy(_PART, key).orderBy(_POS)
    local = (laid.withColumn("__next", F.lead(value).over(w))
             .withColumn("__last", F.lead(_POS).over(w).isNull()))
    firsts = laid.groupBy(_PART, key).agg(F.min_by(value, _POS).alias("__first"))
    # One row per (partition, key); a hot key has one row per partition it spans.
    carry = firsts.select(_PART, key, F.lead("__first").over(
        Window.partitionBy(key).orderBy(_PART)).alias("__carry"))
    joined = local.join(carry, [_PART, key])
    return (joined.withColumn(out, F.when(F.col("__last"), F.col("__carry"))
                              .otherwise(F.col("__next")))
            .drop(_PART, _POS, "__next", "__last", "__carry"))


def running_total(df: DataFrame, key: str, order: Sequence[Column | str], value: str,
                  out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same
    ``key`` in ``order`` (0 for a key's first row), without a per-key window.

    ``key`` holds no NULL.  As in ``next_within``, a key with very many rows
    spans several partitions, whose sums are carried over in a summary with one
    row per partition and key.
    """
    laid = range_layout(df, [key, *order], partitions)
    earlier = Window.partitionBy(_PART, key).orderBy(_POS).rowsBetween(
        Window.unboundedPreceding, -1)
    sums = laid.groupBy(_PART, key).agg(F.sum(value).alias("__sum"))
    carry = sums.select(_PART, key, F.sum("__sum").over(
        Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"))
    return (laid.withColumn("__local", F.sum(value).over(earlier)).join(carry, [_PART, key])
            .withColumn(out, F.coalesce("__local", F.lit(0)) + F.coalesce("__carry", F.lit(0)))
            .drop(_PART, _POS, "__local", "__carry"))
