"""The two daily views: sales per product and sales per buyer.

Both are defined for any set of report days: the facts carry a
``report_date`` column and every aggregate groups by it, so one function
serves a single day, a backfill over a range and a rebuild of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import left_over
from salesflow.operators.facts import ORDER_BLOCK, day_sums, spread

PRODUCT_VIEW_COLUMNS = ["product_id", "make", "model", "category", "sold", "revenue",
                        "left_over", "report_date"]
USER_VIEW_COLUMNS = ["user_id", "full_name", "country", "purchased", "revenue", "report_date"]


def product_view(facts: DataFrame, stock: DataFrame) -> DataFrame:
    """Units, revenue and remaining stock per product and report day.

    Facts are summed per (report_date, product_id) before the stock join; the
    product's make, model, category and stock depend on its id alone, so this is
    the same as grouping by them after the join.  Sales of products without a
    stock row drop out (inner join).  ``sold`` is NULL when every quantity is.
    """
    per_product = day_sums(facts, "product_id").withColumnsRenamed(
        {"quantity": "sold", "total": "revenue"})
    return (per_product.join(stock, "product_id")
            .select("product_id", "make", "model", "category", "sold", "revenue",
                    left_over("inv_quantity", "sold").alias("left_over"), "report_date"))


def user_view(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Units and money per buyer, full name and country, per report day.

    Facts are summed per (report_date, user_id) first, and profiles that are alike are
    counted.  Each profile of the user contributes those sums once, so two profiles in
    one country double the sums and profiles in two countries give two rows.
    """
    per_user = day_sums(facts, "user_id").withColumnsRenamed(
        {"quantity": "purchased", "total": "revenue"})
    if ORDER_BLOCK not in facts.columns:
        per_user = spread(per_user, "user_id")
    alike = profiles.groupBy("user_id", "full_name", "country").agg(F.count(F.lit(1)).alias("n"))
    sums = [(F.col(c) * F.col("n")).alias(c) for c in ("purchased", "revenue")]
    return (per_user.join(alike, "user_id")
            .select("report_date", "user_id", "full_name", "country", *sums)
            .select(*USER_VIEW_COLUMNS))
