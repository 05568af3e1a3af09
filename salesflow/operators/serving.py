"""Dashboard queries over speed rows.

Speed rows hold partial sums per product, make, model, category, payment and
stock level.  The dashboard filters them by model and category facets and
derives headline figures, the make chart, the payment chart and the stock
table.  Headline sums treat "nothing" as 0; charts leave out rows whose
grouping values are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import left_over
from salesflow.operators.ranking import global_rank, top_k, with_grand_total

SPEED_KEYS = ["product_id", "make", "model", "category", "payment", "inv_quantity"]
SPEED_ROW_COLUMNS = ["product_id", "make", "model", "category", "payment", "sold", "revenue",
                     "inv_quantity"]


def speed_rows(sales: DataFrame, stock: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum one batch of sales per product, payment and stock level.

    ``sales`` holds ``product_id, payment, quantity, total`` (and any
    ``extra_keys`` constant within a batch); it is reduced to one row per
    (product_id, payment) before the stock join.
    """
    keys = ["product_id", "payment", *extra_keys]
    per_product = (sales.groupBy(*keys)
                   .agg(F.sum("quantity").alias("sold"), F.sum("total").alias("revenue")))
    return per_product.join(stock, "product_id").select(*SPEED_ROW_COLUMNS, *extra_keys)


def filter_facets(rows: DataFrame, models: Sequence[str] = (),
                  categories: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose model and category are in the chosen lists; an empty
    list does not restrict.  NULL never matches a non-empty list."""
    out = rows
    if models:
        out = out.where(F.col("model").isin(list(models)))
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    return out


def listing(rows: DataFrame) -> DataFrame:
    """Speed rows in product order (applied to output only)."""
    return rows.orderBy("product_id", "payment", "inv_quantity")


def sales_kpis(rows: DataFrame) -> DataFrame:
    """Total sale amount and cars sold; 0 when no row is kept."""
    return rows.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("total_revenue"),
                    F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("total_sold"))


def sold_by(rows: DataFrame, column: str = "make") -> DataFrame:
    """Units per value of ``column``; NULL values are left out, sums of nothing are 0."""
    return (rows.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold")))


def top_makes(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k makes with most units; ties by make in binary string order."""
    return top_k(sold_by(rows, "make"), k, [F.col("sold").desc(), F.col("make").asc()],
                 rank_col="rank").select(F.col("rank").cast("int"), "make", "sold")


def payment_mix(rows: DataFrame) -> DataFrame:
    """Number and share of speed rows (not orders) per payment method."""
    counts = rows.where(F.col("payment").isNotNull()).groupBy("payment").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return (with_grand_total(counts, "n_rows", "__all")
            .select("payment", "n_rows", (F.col("n_rows") / F.col("__all")).alias("share")))


def inventory_status(rows: DataFrame) -> DataFrame:
    """Units per product and stock level summed over payments, with what is left.

    Rows with a NULL make, model, category or stock are left out; a product
    whose stock changed between batches gives one row per stock level.
    """
    keys = ["product_id", "make", "model", "category", "inv_quantity"]
    kept = rows.where(F.col("make").isNotNull() & F.col("model").isNotNull()
                      & F.col("category").isNotNull() & F.col("inv_quantity").isNotNull())
    summed = kept.groupBy(*keys).agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("long").alias("sold"))
    return summed.select(*keys, "sold", left_over("inv_quantity", "sold").alias("left_over"))


def lowest_stock(status: DataFrame) -> DataFrame:
    """Every inventory-status row ranked by remaining stock, then product, then stock level."""
    ranked = global_rank(status, ["left_over", "product_id", "inv_quantity"], rank_col="rank")
    return ranked.select("rank", "product_id", "make", "model", "category", "sold", "left_over")


def facet_values(rows: DataFrame, models: Sequence[str] = ()) -> DataFrame:
    """Choices of the two filters: every model, and the categories among the
    chosen models (all rows when none is chosen)."""
    model_rows = rows.select(F.lit("model").alias("facet"), F.col("model").alias("value"))
    cat_src = filter_facets(rows, models=models)
    cat_rows = cat_src.select(F.lit("category").alias("facet"), F.col("category").alias("value"))
    return model_rows.union(cat_rows).distinct()
