"""Sales facts and the two dimensions they are reported against.

A fact is one order row joined to one of its order-detail rows (inner join on
``order_id``): an order with k details counts k times and an order without a
detail is not a sale.  Product stock and buyer profiles are joined after the
facts are aggregated to one row per product or user, so hot products and fleet
buyers never concentrate raw facts in one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import full_name, shard_of


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` laid out by ``keys`` over all of the session's shuffle partitions.

    Partitions that Spark merges by their compressed size hold millions of such narrow
    rows, and a task that sorts and groups them takes over twenty times that size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


# Ids rise in commit order, so orders of one block are mostly of the same few days.
ORDERS_PER_BLOCK = 10_000
ORDER_BLOCK = "order_block"


def neighbours(rows: DataFrame, ids: DataFrame, column: str = "id",
               how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` lies in a block of ids that the ``id`` of ``ids`` has too; with
    ``how="left_anti"`` the other rows.

    Only blocks are compared, against a small table, so rows that cannot meet any of
    ``ids`` are told apart without a shuffle.
    """
    blocks = ids.select(shard_of("id", ORDERS_PER_BLOCK).alias("__block")).distinct()
    return rows.join(F.broadcast(blocks), shard_of(column, ORDERS_PER_BLOCK) == F.col("__block"), how)


def sales_facts(orders: DataFrame, details: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Orders joined to their details: ``order_id, product_id, quantity,
    created_at, detail_id, user_id, total, payment``.

    With ``in_blocks`` neighbouring orders stay together, named by ``order_block``, for
    sums per day (see ``day_sums``).
    """
    o = conform(orders, {"id": "order_id", "product_id": "product_id", "quantity": "quantity",
                         "created_at": "created_at"})
    d = conform(details, {"id": "detail_id", "order_id": "order_id", "user_id": "user_id",
                          "total": "total", "payment": "payment"})
    if in_blocks:
        o, d = (x.withColumn(ORDER_BLOCK, shard_of("order_id", ORDERS_PER_BLOCK)) for x in (o, d))
        return spread(o, ORDER_BLOCK).join(spread(d, ORDER_BLOCK), [ORDER_BLOCK, "order_id"])
    return spread(o, "order_id").join(spread(d, "order_id"), "order_id")


def day_sums(facts: DataFrame, key: str) -> DataFrame:
    """``quantity`` and ``total`` summed per ``report_date`` and ``key``.

    Facts that lie in blocks are summed there before anything moves, and the sums move
    once, to where ``key`` is joined next.  A hot key is a few rows per block by then.
    """
    sums = [F.sum(c).alias(c) for c in ("quantity", "total")]
    if ORDER_BLOCK in facts.columns:
        facts = spread(facts.groupBy(ORDER_BLOCK, "report_date", key).agg(*sums), key)
    return facts.groupBy("report_date", key).agg(*sums)


def on_day(df: DataFrame, day: dt.date | str, date_col: str = "created_at") -> DataFrame:
    """Rows of one day; NULL days never match."""
    return df.where(F.col(date_col) == F.lit(_as_date(day)))


def in_range(df: DataFrame, first: dt.date | str | None, last: dt.date | str | None,
             date_col: str = "created_at") -> DataFrame:
    cond = F.col(date_col).isNotNull()
    if first is not None:
        cond = cond & (F.col(date_col) >= F.lit(_as_date(first)))
    if last is not None:
        cond = cond & (F.col(date_col) <= F.lit(_as_date(last)))
    return df.where(cond)


def product_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Products with their stock row (inner): ``product_id, make, model,
    category, inv_quantity``.  Inventory ids are unique, so each product has at
    most one stock row."""
    p = products.select(F.col("id").alias("product_id"), "make", "model", "category",
                        "inventory_id")
    i = inventory.select(F.col("id").alias("inventory_id"), F.col("quantity").alias("inv_quantity"))
    return p.join(i, "inventory_id").drop("inventory_id")


def user_profiles(users: DataFrame, user_detail: DataFrame) -> DataFrame:
    """Users joined to their postal profiles on the user's id (inner): a user
    with k detail rows has k profiles.  ``user_id, full_name, country``."""
    u = users.select(F.col("id").alias("user_id"), "firstname", "lastname")
    x = user_detail.select("user_id", "country")
    return (u.join(x, "user_id")
            .select("user_id", full_name("firstname", "lastname").alias("full_name"), "country"))


def _as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def as_date(day: dt.date | str) -> dt.date:
    return _as_date(day)


def conform(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Select and rename columns by ``{source_name: new_name}`` so that ``id``,
    ``quantity`` and ``created_at`` stay unambiguous before a join."""
    return df.select(*[F.col(src).alias(dst) for src, dst in spec.items()])


def with_run_stamp(df: DataFrame, name: str, at=None) -> DataFrame:
    """Stamp rows with the run's report day or batch time: one value for the
    whole run (``at``), or the query's own timestamp when ``at`` is None."""
    value = F.current_timestamp() if at is None else F.lit(at)
    return df.withColumn(name, value)


def order_id_ranges(orders: DataFrame, block: int = 10_000_000_000) -> list[tuple[int, int]]:
    """Smallest and largest order id per shard of ``orders`` (one row per
    shard reaches the driver)."""
    rows = (orders.groupBy(shard_of("id", block).alias("shard"))
            .agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect())
    return sorted((int(r["lo"]), int(r["hi"])) for r in rows if r["lo"] is not None)


def within_ranges(column: str, ranges: list[tuple[int, int]]):
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col(column).between(F.lit(lo), F.lit(hi))
    return cond
