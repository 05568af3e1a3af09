"""Declared schemas of the source tables, change payloads and envelopes.

Sources are read with these schemas instead of trusting file footers, so a
drifting upstream type fails loudly at the scan.  Integer keys, quantities and
money are 64-bit; money is whole currency units.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INVENTORY = _struct(("id", LongType()), ("quantity", LongType()))
PRODUCTS = _struct(("id", LongType()), ("make", StringType()), ("model", StringType()),
                   ("category", StringType()), ("year", IntegerType()),
                   ("inventory_id", LongType()), ("created_at", DateType()))
USERS = _struct(("id", LongType()), ("username", StringType()), ("firstname", StringType()),
                ("lastname", StringType()), ("email", StringType()))
USER_DETAIL = _struct(("id", LongType()), ("user_id", LongType()), ("address", StringType()),
                      ("city", StringType()), ("postcode", StringType()),
                      ("country", StringType()))
CAR_ORDERS = _struct(("id", LongType()), ("product_id", LongType()),
                     ("quantity", LongType()), ("created_at", DateType()))
ORDER_DETAIL = _struct(("id", LongType()), ("order_id", LongType()), ("user_id", LongType()),
                       ("total", LongType()), ("payment", StringType()))
CDC_RECORDS = _struct(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                      ("partition", IntegerType()), ("offset", LongType()),
                      ("timestamp", TimestampType()), ("timestampType", IntegerType()))
CHANGE_ENVELOPES = _struct(("topic", StringType()), ("key", StringType()),
                           ("envelope", StringType()))
ORDER_UPLOADS = _struct(("file_id", LongType()), ("file_name", StringType()),
                        ("kind", StringType()), ("uploaded_at", TimestampType()),
                        ("body", StringType()))

def with_load_date(schema: StructType) -> StructType:
    """A copy of ``schema`` with the lake's ``load_date`` column appended."""
    return StructType(list(schema.fields) + [StructField("load_date", DateType(), True)])


# The six relational source tables in the order the nightly load copies them.
SOURCE_TABLES = ("inventory", "products", "users", "user_detail", "car_orders", "order_detail")

TABLE_SCHEMAS: dict[str, StructType] = {
    "inventory": INVENTORY,
    "products": PRODUCTS,
    "users": USERS,
    "user_detail": USER_DETAIL,
    "car_orders": CAR_ORDERS,
    "order_detail": ORDER_DETAIL,
    "cdc_records": CDC_RECORDS,
    "change_envelopes": CHANGE_ENVELOPES,
    "order_uploads": ORDER_UPLOADS,
}

# Kafka topics of the two captured order tables and of the archived envelopes.
ORDERS_TOPIC = "cdc.autoshop.Orders"
ORDER_DETAIL_TOPIC = "cdc.autoshop.Order_detail"
INVENTORY_TOPIC = "cdc.autoshop.Inventory"
PRODUCTS_TOPIC = "cdc.autoshop.Products"
USERS_TOPIC = "cdc.autoshop.Users"

# Row images carried by the order topics.  created_at is read as text because
# it arrives either as a day number or as an ISO date string.
ORDER_PAYLOAD = _struct(("id", LongType()), ("product_id", LongType()),
                        ("quantity", LongType()), ("created_at", StringType()))
DETAIL_PAYLOAD = _struct(("id", LongType()), ("order_id", LongType()),
                         ("payment", StringType()), ("total", LongType()),
                         ("user_id", LongType()))

# Row images inside archived envelopes; dates are day numbers.
INVENTORY_IMAGE = _struct(("id", LongType()), ("quantity", LongType()))
PRODUCT_IMAGE = _struct(("id", LongType()), ("make", StringType()), ("model", StringType()),
                        ("category", StringType()), ("year", IntegerType()),
                        ("inventory_id", LongType()), ("created_at", LongType()))
USER_IMAGE = _struct(("id", LongType()), ("username", StringType()),
                     ("firstname", StringType()), ("lastname", StringType()),
                     ("email", StringType()))

# Columns every upload kind must carry, in header order.
UPLOAD_COLUMNS = {
    "orders": ("product_id", "quantity", "created_at"),
    "order_details": ("order_id", "user_id", "total", "payment"),
    "stock": ("quantity",),
}
# Value type of each upload column: integers, ISO dates or free text.
UPLOAD_TYPES = {
    "product_id": "int", "quantity": "int", "created_at": "date",
    "order_id": "int", "user_id": "int", "total": "int", "payment": "text",
}
