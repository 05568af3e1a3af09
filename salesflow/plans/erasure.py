"""Erasure of deleted accounts from every copy of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.erasure import deleted_accounts, personal_events, redacted
from salesflow.plans.batch import write_view
from salesflow.session import shared_dir


def clear_names(spark: SparkSession, accounts: DataFrame, path: str) -> None:
    """Null the names of ``accounts`` in the published user view; their sales stay.
    Only days that show such a name are rewritten."""
    view = spark.read.parquet(path)
    named = view.where("full_name IS NOT NULL").join(accounts, "user_id", "left_semi")
    days = [r[0] for r in named.select("report_date").distinct().collect()]
    if days:
        cleared = (view.where(F.col("report_date").isin(days))
                   .join(accounts.withColumn("gone", F.lit(True)), "user_id", "left")
                   .withColumn("full_name", F.when(F.col("gone").isNull(), F.col("full_name"))))
        write_view(cleared.select(*view.columns).checkpoint(), path)


def erase_accounts(spark: SparkSession, tables: dict[str, DataFrame], out: str,
                   user_view_path: str) -> DataFrame:
    """Write users, profiles and the change archive without the personal data of
    deleted accounts to ``out``, clear their names in the user view, and report per
    account what was erased and how many order details stay.

    A run that stops midway is repeated over the same tables with a new ``out``.
    """
    shared_dir(spark)
    accounts = deleted_accounts(tables["change_envelopes"]).checkpoint()
    kept = {
        "users": tables["users"].join(accounts, F.col("id") == F.col("user_id"), "left_anti"),
        "user_detail": tables["user_detail"].join(accounts, "user_id", "left_anti"),
        "change_envelopes": redacted(tables["change_envelopes"], accounts)}
    for name, rows in kept.items():
        rows.select(*tables[name].columns).write.mode("errorifexists").parquet(
            f"{out}/{name}.parquet")
    clear_names(spark, accounts, user_view_path)
    report = accounts
    # Counted per account first: one buyer may have a large part of all orders.
    for name, rows in {
            "accounts_removed": tables["users"].select(F.col("id").alias("user_id")),
            "profiles_removed": tables["user_detail"],
            "events_redacted": personal_events(tables["change_envelopes"]).where("personal"),
            "orders_kept": tables["order_detail"]}.items():
        counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "user_id", "left")
    return report.na.fill(0)
