"""Uploaded CSV files: typing, quarantine, pairing and id assignment.

Each upload row holds a whole file.  Its records are split out first, a batch at a
time, so every later step works on single records.
A record fails when its field count differs from its header's or a non-empty
field does not convert (integers, ISO dates); failing records are set aside,
never loaded.  Ids for the loaded rows continue after the current maximum in
upload order, numbered by the distributed ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.functions.csvtext import record_batches
from salesflow.operators.ranking import assign_ids, global_rank
from salesflow.schemas import UPLOAD_TYPES

RECORDS = ("file_id long, file_name string, kind string, uploaded_at timestamp, "
           "header array<string>, record_no long, raw_text string, fields array<string>")
_INT_RE = r"^-?[0-9]+$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _convert(value: Column, kind: str) -> Column:
    if kind == "int":
        return F.when(value.rlike(_INT_RE), value.try_cast("long"))
    if kind == "date":
        return F.when(value.rlike(_DATE_RE), value.try_cast("date"))
    return value


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per data record: ``file_id, file_name, kind, uploaded_at,
    record_no, raw_text, ok`` and a typed column for every known field
    (NULL when the file has no such column or the field is empty)."""
    schema = to_arrow_schema(StructType.fromDDL(RECORDS))
    rows = uploads.select("file_id", "file_name", "kind", "uploaded_at", "body").mapInArrow(
        lambda files: record_batches(files, schema), RECORDS)
    ok = F.size("fields") == F.size("header")
    typed = []
    for name, kind in UPLOAD_TYPES.items():
        pos = F.array_position("header", name)
        raw = F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))
        value = F.when(raw != F.lit(""), raw)
        converted = _convert(value, kind)
        ok = ok & (value.isNull() | converted.isNotNull())
        typed.append(converted.alias(name))
    return rows.select("file_id", "file_name", "kind", "uploaded_at", "record_no", "raw_text",
                       F.coalesce(ok, F.lit(False)).alias("ok"), *typed)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Records that cannot be read as rows."""
    return parsed.where(~F.col("ok")).select("file_id", "record_no", "raw_text")


def _max_id(table: DataFrame, alias: str) -> DataFrame:
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias(alias)).withColumn(
        "__one", F.lit(1))


def _name_suffix(kind_prefix: str) -> Column:
    return F.regexp_extract("file_name", f"^{kind_prefix}(.*)$", 1)


def paired_orders(parsed: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Order and detail records of paired files, matched by position, with
    new order and detail ids after the current maxima."""
    o = (parsed.where((F.col("kind") == "orders") & F.col("ok"))
         .select(F.col("file_id").alias("o_file"), _name_suffix("orders").alias("suffix"),
                 "uploaded_at", "record_no", "product_id", "quantity", "created_at"))
    d = (parsed.where((F.col("kind") == "order_details") & F.col("ok"))
         .select(F.col("file_id").alias("d_file"), _name_suffix("order_details").alias("suffix"),
                 "record_no", "order_id", "user_id", "total", "payment"))
    pairs = o.join(d, (o["o_file"] + 1 == d["d_file"]) & (o["suffix"] == d["suffix"])
                   & (o["record_no"] == d["record_no"])).drop(d["suffix"]).drop(d["record_no"])
    ranked = global_rank(pairs, ["uploaded_at", "o_file", "record_no"], "__rank")
    base = _max_id(orders, "__order_base").join(_max_id(details, "__detail_base"), "__one")
    return (ranked.withColumn("__one", F.lit(1)).join(F.broadcast(base), "__one")
            .select((F.col("__order_base") + F.col("__rank")).alias("id"),
                    (F.col("__detail_base") + F.col("__rank")).alias("detail_id"),
                    "product_id", "quantity", "created_at", "order_id", "user_id", "total",
                    "payment"))


def stock_rows(parsed: DataFrame, inventory: DataFrame) -> DataFrame:
    """Kept stock records as new inventory rows with ids after the maximum."""
    s = parsed.where((F.col("kind") == "stock") & F.col("ok")).select(
        "file_id", "uploaded_at", "record_no", "quantity")
    base = _max_id(inventory, "__base")
    with_base = s.withColumn("__one", F.lit(1)).join(F.broadcast(base), "__one")
    return assign_ids(with_base, ["uploaded_at", "file_id", "record_no"], F.col("__base")) \
        .select("id", "quantity", "file_id")
