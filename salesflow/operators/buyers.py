"""One record per real buyer, from all accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import email_norm, full_name
from salesflow.operators.analytics import buyer_totals
from salesflow.operators.facts import spread


def first_known(value: Column, place: str) -> Column:
    """The value with the smallest ``place`` among those that are not null."""
    return F.min_by(value, F.when(value.isNotNull(), F.col(place)))


def buyer_sales(clusters: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders, units and revenue per buyer over all of its accounts.

    Sales are summed per account first, so a fleet buyer is one row in the join.  An
    order that two accounts of a buyer share then counts twice; such orders are few
    and are taken off again.
    """
    owner = clusters.select("user_id", F.col("cluster_id").alias("buyer_id"))
    sums = buyer_totals(facts).join(owner, "user_id").groupBy("buyer_id").agg(
        *[F.sum(c).alias(c) for c in ("n_orders", "units", "revenue")])
    accounts = facts.groupBy("order_id").agg(F.min("user_id").alias("one"),
                                             F.max("user_id").alias("other"),
                                             F.collect_set("user_id").alias("users"))
    shared = (accounts.where("one <> other").select("order_id", F.explode("users").alias("user_id"))
              .join(owner, "user_id").groupBy("buyer_id", "order_id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("buyer_id").agg(F.sum(F.col("n") - 1).alias("again")))
    return sums.join(shared, "buyer_id", "left").withColumn(
        "n_orders", F.col("n_orders") - F.coalesce("again", F.lit(0))).drop("again")


def master_records(users: DataFrame, user_detail: DataFrame, facts: DataFrame,
                   clusters: DataFrame) -> DataFrame:
    """``clusters``' buyers with their contact data and sales.  E-mail, name and country
    each come from the oldest account or profile that has one.

    A buyer is listed by its first account, whose id it has.  That list is spread over all
    tasks, and what is merged with it follows, so no task sorts and joins too many buyers.
    """
    firsts = clusters.where("user_id = cluster_id").select(F.col("cluster_id").alias("buyer_id"))
    owner = clusters.select("user_id", F.col("cluster_id").alias("buyer_id"))
    name = full_name("firstname", "lastname")
    contacts = (users.withColumnRenamed("id", "user_id").join(owner, "user_id").groupBy("buyer_id")
                .agg(F.count(F.lit(1)).alias("n_accounts"),
                     first_known(email_norm("email"), "user_id").alias("email"),
                     first_known(F.when(name != "", name), "user_id").alias("full_name")))
    homes = user_detail.join(owner, "user_id").groupBy("buyer_id").agg(
        first_known(F.col("country"), "id").alias("country"))
    sales = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_orders", "units", "revenue")]
    return (spread(firsts, "buyer_id").hint("merge").join(contacts, "buyer_id")
            .join(homes, "buyer_id", "left")
            .join(buyer_sales(clusters, facts), "buyer_id", "left")
            .select("buyer_id", "n_accounts", "email", "full_name", "country", *sales))
