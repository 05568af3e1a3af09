"""Data-quality checks the lake files cannot enforce: keys, references,
NOT NULL columns, orphaned sales and duplicate or linked user accounts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import email_norm, text_norm

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_key: str = "id"


# The source schema's rules: a primary key on every table, four references and
# the NOT NULL columns besides the keys.
PRIMARY_KEYS = ("inventory", "products", "users", "user_detail", "car_orders", "order_detail")
FOREIGN_KEYS = (
    ForeignKey("products", "inventory_id", "inventory"),
    ForeignKey("user_detail", "user_id", "users"),
    ForeignKey("order_detail", "user_id", "users"),
    ForeignKey("order_detail", "order_id", "car_orders"),
)
NOT_NULL = {
    "car_orders": ("product_id",),
    "order_detail": ("order_id", "payment", "total", "user_id"),
}


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, violations)`` for every rule, 0 when clean.

    Key and NOT NULL rules of a table are computed in one scan of it; each
    reference is a left-anti join of the distinct non-null child values.
    """
    parts = []
    for table in PRIMARY_KEYS:
        df = tables[table]
        aggs = [(F.count_if(F.col("id").isNull()) + F.count(F.lit(1))
                 - F.countDistinct("id")).alias("pk:id")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}")
                 for c in NOT_NULL.get(table, ())]
        row = df.agg(*aggs)
        names = [a for a in row.columns]
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule"), F.col(f"`{n}`").cast("long").alias("violations"))
            for n in names])).alias("r"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    for fk in FOREIGN_KEYS:
        child = tables[fk.table].where(F.col(fk.column).isNotNull())
        parent = tables[fk.parent].select(F.col(fk.parent_key).alias(fk.column)).distinct()
        orphans = child.join(parent, fk.column, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(fk.table).alias("table_name"), F.lit(f"fk:{fk.column}").alias("rule"),
            "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_violations(audit: DataFrame, fail: bool = False) -> list[tuple[str, str, int]]:
    """Log (or raise on) every rule with violations; returns the failing rules.
    The audit has one row per rule, so its violations are collected."""
    bad = [(r.table_name, r.rule, int(r.violations))
           for r in audit.where(F.col("violations") > 0).collect()]
    for table, rule, n in bad:
        log.warning("constraint %s on %s: %d violations", rule, table, n)
    if bad and fail:
        raise ValueError(f"constraint violations: {bad}")
    return bad


def orphan_sales(facts: DataFrame, details: DataFrame, orders: DataFrame,
                 products: DataFrame, users: DataFrame) -> DataFrame:
    """Sales referring to unknown products or users, and details of unknown orders.

    Facts are first summed per product and per user, so the anti-joins see one
    row per key however hot the key is.
    """
    def summed(key: str) -> DataFrame:
        return facts.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                                      F.sum("total").alias("t"))

    def measure(df: DataFrame, kind: str, with_units: bool = True) -> DataFrame:
        units = F.sum("q") if with_units else F.lit(None).cast("long")
        return df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                      units.cast("long").alias("units"), F.sum("t").cast("long").alias("revenue")
                      ).select(F.lit(kind).alias("kind"), "n_rows", "units", "revenue")

    pid = products.select(F.col("id").alias("product_id"))
    uid = users.select(F.col("id").alias("user_id"))
    unknown_product = summed("product_id").join(pid, "product_id", "left_anti")
    unknown_user = summed("user_id").join(uid, "user_id", "left_anti")
    per_order = details.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("total").alias("t"))
    unknown_order = per_order.join(orders.select(F.col("id").alias("order_id")), "order_id",
                                   "left_anti")
    return (measure(unknown_product, "unknown_product")
            .unionByName(measure(unknown_user, "unknown_user"))
            .unionByName(measure(unknown_order, "unknown_order", with_units=False)))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Users whose normalised e-mail is shared by at least two accounts."""
    u = users.select(F.col("id").alias("user_id"), email_norm("email").alias("email_norm")) \
        .where(F.col("email_norm").isNotNull())
    groups = (u.groupBy("email_norm").agg(F.count(F.lit(1)).alias("group_size"),
                                          F.min("user_id").alias("canonical_id"))
              .where(F.col("group_size") >= 2))
    return u.join(groups, "email_norm").select("user_id", "email_norm", "group_size",
                                               "canonical_id")


def identity_links(users: DataFrame, user_detail: DataFrame) -> DataFrame:
    """Edges from every user to the identities it holds: its normalised e-mail
    and each normalised (address, postcode) of its profiles."""
    emails = users.select(F.col("id").alias("user_id"),
                          F.concat(F.lit("e:"), email_norm("email")).alias("ident"))
    addr, post = text_norm("address"), text_norm("postcode")
    places = (user_detail.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
              .select("user_id", F.when(addr.isNotNull() & post.isNotNull(),
                                        F.concat(F.lit("a:"), addr, F.lit("\u0000"), post))
                      .alias("ident")))
    return emails.unionByName(places).where(F.col("ident").isNotNull()).distinct()
