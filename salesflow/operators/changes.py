"""Change records: decoding, quarantine, current state and version history.

Two kinds of change data arrive.  Kafka records of the order topics carry a
flat row image per record (a NULL value is a tombstone).  Archived envelopes
of the catalogue topics carry ``before``, ``after``, ``op`` and ``ts_ms``.
Every function here works on batch and streaming DataFrames alike unless it
says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from salesflow.functions.payloads import decode_value, is_json_object, parse_image
from salesflow.functions.scalar import day_from_text, utc_day
from salesflow.operators.ranking import next_within
from salesflow.schemas import DETAIL_PAYLOAD, ORDER_DETAIL_TOPIC, ORDER_PAYLOAD, ORDERS_TOPIC

KEY_SCHEMA = StructType([StructField("id", LongType(), True)])


def record_key_id(key: Column) -> Column:
    """The ``id`` of a record key such as ``{"id":42}`` (bytes or text)."""
    return F.from_json(key.cast("string"), KEY_SCHEMA).getField("id")


# ---------------------------------------------------------------- order topics

def order_events(records: DataFrame) -> DataFrame:
    """Typed events of the Orders topic: ``partition, offset, timestamp,
    order_id, product_id, quantity, created_at``.  Tombstones and broken
    values keep their row with NULL payload columns."""
    img = parse_image(decode_value("value"), ORDER_PAYLOAD)
    return records.where(F.col("topic") == F.lit(ORDERS_TOPIC)).select(
        "partition", "offset", "timestamp",
        img.getField("id").alias("order_id"), img.getField("product_id").alias("product_id"),
        img.getField("quantity").alias("quantity"),
        day_from_text(img.getField("created_at")).alias("created_at"))


def detail_events(records: DataFrame) -> DataFrame:
    """Typed events of the Order_detail topic: ``partition, offset, timestamp,
    detail_id, order_id, payment, total, user_id``."""
    img = parse_image(decode_value("value"), DETAIL_PAYLOAD)
    return records.where(F.col("topic") == F.lit(ORDER_DETAIL_TOPIC)).select(
        "partition", "offset", "timestamp",
        img.getField("id").alias("detail_id"), img.getField("order_id").alias("order_id"),
        img.getField("payment").alias("payment"), img.getField("total").alias("total"),
        img.getField("user_id").alias("user_id"))


def usable_orders(records: DataFrame) -> DataFrame:
    """Order events whose value parsed and whose id is known."""
    return order_events(records).where(F.col("order_id").isNotNull())


def usable_details(records: DataFrame) -> DataFrame:
    """Detail events whose value parsed and whose order_id is known."""
    return detail_events(records).where(F.col("order_id").isNotNull())


# Fields each topic's row image must carry, with their JSON value type.
REQUIRED_FIELDS = {
    ORDERS_TOPIC: (("id", "int"), ("product_id", "int"), ("quantity", "int")),
    ORDER_DETAIL_TOPIC: (("id", "int"), ("order_id", "int"), ("payment", "string"),
                         ("total", "int"), ("user_id", "int")),
}

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field_checks(fields: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, kind in fields:
        vtype = F.col(f"__t_{name}")
        allowed = list(_INT_TYPES) if kind == "int" else ["STRING"]
        missing = missing | vtype.isNull()
        wrong = wrong | (vtype.isNotNull() & ~vtype.isin(allowed + ["VOID"]))
    return missing, wrong


def tag_records(records: DataFrame) -> DataFrame:
    """Records of the order topics with ``reason``: why the record cannot be
    used (``tombstone``; ``malformed``: not UTF-8, not a JSON object, or a
    required field of the wrong type; ``missing_field``), or NULL when it can.

    The JSON document is parsed once into its own column and each required
    field's JSON type is read once; the reason is derived from those columns.
    """
    text = decode_value("value")
    fields = sorted({name for spec in REQUIRED_FIELDS.values() for name, _ in spec})
    parsed = records.where(F.col("topic").isin(list(REQUIRED_FIELDS))).select(
        "*", F.when(is_json_object(text), F.try_parse_json(text)).alias("__doc"))
    typed = parsed.select(
        "*", F.schema_of_variant("__doc").alias("__t_doc"),
        *[F.schema_of_variant(F.try_variant_get("__doc", f"$.{n}", "variant")).alias(f"__t_{n}")
          for n in fields])
    reason = F.when(F.col("value").isNull(), F.lit("tombstone")).when(
        F.col("__doc").isNull() | ~F.coalesce(F.col("__t_doc").startswith("OBJECT"), F.lit(False)),
        F.lit("malformed"))
    for topic, spec in REQUIRED_FIELDS.items():
        missing, wrong = _field_checks(spec)
        on_topic = F.col("topic") == F.lit(topic)
        reason = reason.when(on_topic & wrong, F.lit("malformed")).when(
            on_topic & missing, F.lit("missing_field"))
    helper = ["__doc", "__t_doc", *[f"__t_{n}" for n in fields]]
    return typed.withColumn("reason", reason).drop(*helper)


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Failing records as ``topic, partition, offset, reason, value_text``."""
    return tagged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", decode_value("value").alias("value_text"))


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantined)``: good records unchanged, and the failing ones as
    ``topic, partition, offset, reason, value_text``."""
    tagged = tag_records(records)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, quarantine_rows(tagged)


# ------------------------------------------------------------- current state

def reduce_latest(cand: DataFrame) -> DataFrame:
    """Keep the latest of ``id, timestamp, offset, deleted, image`` rows per id."""
    order = F.struct("timestamp", "offset")
    best = F.max_by(F.struct("timestamp", "offset", "deleted", "image"), order)
    return cand.groupBy("id").agg(best.alias("w")).select(
        "id", "w.timestamp", "w.offset", "w.deleted", "w.image")


def current_rows(latest: DataFrame, payload: StructType, drop: Sequence[str] = ("id",)) -> DataFrame:
    """Rows of ids whose latest record is not a tombstone, image flattened."""
    cols = [F.col("image").getField(f.name).alias(f.name) for f in payload.fields
            if f.name not in drop]
    return latest.where(~F.col("deleted")).select("id", *cols)


# ------------------------------------------------------------- repairs

def field_updates(records: DataFrame, topic: str, fields: StructType) -> DataFrame:
    """What a topic says last about each row id: ``deleted_at``, ``seen_at`` (its
    last image) and, per field, the last image that carries it, as a struct of
    place and value.  A date that cannot be read counts as not carried.  Malformed
    records and those without an id in their key are left out."""
    usable = tag_records(records.where(F.col("topic") == F.lit(topic))).where(
        "reason IS NULL OR reason <> 'malformed'")
    rows = usable.select(
        record_key_id(F.col("key")).alias("id"), F.col("value").isNull().alias("deleted"),
        F.struct("timestamp", "offset", "partition").alias("at"),
        F.from_json(decode_value("value"), "map<string,string>").alias("doc"))

    def last(field: StructField) -> Column:
        text = F.try_element_at("doc", F.lit(field.name))
        is_date = isinstance(field.dataType, DateType)
        value = day_from_text(text) if is_date else text.try_cast(field.dataType)
        carried = F.map_contains_key("doc", field.name) & (text.isNull() | value.isNotNull())
        return F.max(F.when(carried, F.struct("at", value.alias("value")))).alias(field.name)

    return rows.where("id IS NOT NULL").groupBy("id").agg(
        F.max(F.when(F.col("deleted"), F.col("at"))).alias("deleted_at"),
        F.max(F.when(~F.col("deleted"), F.col("at"))).alias("seen_at"),
        *[last(f) for f in fields.fields if f.name != "id"])


def repaired(lake: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of a lake table before and after its updates: ``id, old, new``, each a
    struct of the other fields, null where there is no such row."""
    fields = [c for c in updates.columns if c not in ("id", "deleted_at", "seen_at")]
    gone = F.col("deleted_at")

    def new(name: str) -> Column:
        update = F.col(name)
        holds = update.isNotNull() & (gone.isNull() | (update["at"] > gone))
        return F.when(holds, update["value"]).when(gone.isNull(), F.col("old")[name]).alias(name)

    exists = gone.isNull() | F.coalesce(F.col("seen_at") > gone, F.lit(False))
    return (lake.select("id", F.struct(*fields).alias("old")).join(updates, "id", "full_outer")
            .select("id", "old", F.when(exists, F.struct(*map(new, fields))).alias("new")))


def corrections(rows: DataFrame) -> DataFrame:
    """One row per field that differs between ``old`` and ``new``, and one per
    field of rows that are gone or added: ``id, change, field, lake_value, new_value``."""
    change = (F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert")
              .otherwise("update"))
    values = F.array(*[F.struct(F.lit(f).alias("field"),
                                F.col("old")[f].cast("string").alias("lake_value"),
                                F.col("new")[f].cast("string").alias("new_value"))
                       for f in rows.schema["old"].dataType.names])
    return (rows.where("old IS NOT NULL OR new IS NOT NULL")
            .select("id", change.alias("change"), F.inline(values))
            .where("change <> 'update' OR NOT lake_value <=> new_value"))


# ------------------------------------------------------------ envelopes

def envelope_schema(image: StructType) -> StructType:
    return StructType([
        StructField("before", image, True), StructField("after", image, True),
        StructField("op", StringType(), True), StructField("ts_ms", LongType(), True),
    ])


def parse_envelopes(envelopes: DataFrame, topic: str, image: StructType) -> DataFrame:
    """Parsable envelopes of ``topic`` with their key id: ``id, op, ts_ms,
    after, envelope``.  NULL envelopes and unparsable ones are dropped."""
    env = parse_image(F.col("envelope"), envelope_schema(image))
    return (envelopes.where(F.col("topic") == F.lit(topic))
            .select(record_key_id(F.col("key")).alias("id"), F.col("envelope"), env.alias("e"))
            .where(F.col("e").isNotNull())
            .select("id", F.col("e.op").alias("op"), F.col("e.ts_ms").alias("ts_ms"),
                    F.col("e.after").alias("after"), "envelope"))


def unwrap(envelopes: DataFrame, topic: str, image: StructType,
           ops: Sequence[str] = ("c", "r", "u")) -> DataFrame:
    """New-row images of envelopes with ``op`` in ``ops`` and a non-NULL
    ``after``; row by row, no state: repeated envelopes repeat."""
    env = parse_envelopes(envelopes, topic, image)
    kept = env.where(F.col("op").isin(list(ops)) & F.col("after").isNotNull())
    return kept.select(*[F.col("after").getField(f.name).alias(f.name) for f in image.fields],
                       "op", "ts_ms")


def distinct_events(envelopes: DataFrame, topic: str, image: StructType) -> DataFrame:
    """Parsed envelopes of ``topic`` with exact repeats counted once."""
    raw = envelopes.where(F.col("topic") == F.lit(topic)).dropDuplicates(
        ["topic", "key", "envelope"])
    return parse_envelopes(raw, topic, image).where(F.col("id").isNotNull())


def apply_envelopes(events: DataFrame) -> DataFrame:
    """Last event per id in ``ts_ms`` order: ``id, ts_ms, deleted, after``.
    On equal ``ts_ms`` a delete is taken as the later event."""
    order = F.struct("ts_ms", (F.col("op") == F.lit("d")).alias("is_delete"), "envelope")
    best = F.max_by(F.struct("ts_ms", (F.col("op") == F.lit("d")).alias("deleted"), "after"),
                    order)
    return events.groupBy("id").agg(best.alias("w")).select("id", "w.ts_ms", "w.deleted",
                                                            "w.after")


def envelope_rows(state: DataFrame, image: StructType) -> DataFrame:
    """Current rows from applied envelopes: ids whose last event is not a delete."""
    return state.where(~F.col("deleted")).select(
        "id", *[F.col("after").getField(f.name).alias(f.name) for f in image.fields
                if f.name != "id"])


def versions(events: DataFrame, value_field: str = "quantity") -> DataFrame:
    """Validity intervals per id: each c, r or u event opens a version that
    lasts until the id's next event; a delete closes the open version.

    The next event is found with ``next_within``, so an id with a very long
    history is spread over several tasks instead of one window partition.
    """
    ordered = events.withColumn("op_rank", (F.col("op") == F.lit("d")).cast("int"))
    linked = next_within(ordered, "id", ["ts_ms", "op_rank", "envelope"], "ts_ms", "next_ts")
    return (linked.where(F.col("op").isin("c", "r", "u"))
            .select("id", F.timestamp_millis("ts_ms").alias("valid_from"),
                    F.timestamp_millis("next_ts").alias("valid_to"),
                    F.col("after").getField(value_field).alias(value_field)))


def level_balance(levels: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock levels by whole days, each with the units ordered until the next one.

    A level covers the days from that of ``valid_from`` up to, but without, that of
    ``valid_to``; one that was replaced on its first day is left out.  Orders are summed
    per product and day before they meet the stock.
    """
    days = levels.select(F.col("id").alias("inventory_id"), utc_day("valid_from").alias("from_day"),
                         utc_day("valid_to").alias("until_day"), F.col("quantity").alias("stock"))
    days = days.where("until_day IS NULL OR from_day < until_day")
    drawn = (orders.where("created_at IS NOT NULL").groupBy("product_id", "created_at")
             .agg(F.sum("quantity").alias("units"))
             .join(products.select(F.col("id").alias("product_id"), "inventory_id"), "product_id")
             .groupBy("inventory_id", "created_at").agg(F.sum("units").alias("units"))
             .withColumnRenamed("inventory_id", "drawn_from"))
    covered = ((F.col("inventory_id") == F.col("drawn_from")) & (F.col("created_at") >= F.col("from_day"))
               & (F.col("until_day").isNull() | (F.col("created_at") < F.col("until_day"))))
    return (days.join(drawn, covered, "left").groupBy("inventory_id", "from_day", "until_day", "stock")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
            .withColumn("left_over", F.col("stock") - F.col("units")))


# ------------------------------------------------------------ pairing

def pair_events(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Every usable order event with every usable detail event of its id."""
    o = orders.select(F.col("partition").alias("order_partition"),
                      F.col("offset").alias("order_offset"), "order_id", "product_id",
                      "quantity", F.col("timestamp").alias("order_ts"))
    d = details.select(F.col("partition").alias("detail_partition"),
                       F.col("offset").alias("detail_offset"), "order_id", "payment", "total",
                       "user_id", F.col("timestamp").alias("detail_ts"))
    return o.join(d, "order_id")


def unmatched(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Usable records whose partner never arrives anywhere in the input."""
    o = orders.select("partition", "offset", "timestamp", F.col("order_id").alias("ref_id"))
    d = details.select("partition", "offset", "timestamp", F.col("order_id").alias("ref_id"))
    o_ids = details.select(F.col("order_id").alias("ref_id")).distinct()
    d_ids = orders.select(F.col("order_id").alias("ref_id")).distinct()
    lonely_o = o.join(o_ids, "ref_id", "left_anti").withColumn("side", F.lit("order"))
    lonely_d = d.join(d_ids, "ref_id", "left_anti").withColumn("side", F.lit("detail"))
    cols = ["side", "partition", "offset", "ref_id", "timestamp"]
    return lonely_o.select(*cols).unionByName(lonely_d.select(*cols))


def late_details(orders: DataFrame, details: DataFrame) -> DataFrame:
    """Orders whose first detail arrives on a later UTC day than the order."""
    first_o = orders.groupBy("order_id").agg(F.min("timestamp").alias("order_ts"))
    first_d = details.groupBy("order_id").agg(F.min("timestamp").alias("detail_ts"))
    both = first_o.join(first_d, "order_id").select(
        "order_id", utc_day("order_ts").alias("order_day"), utc_day("detail_ts").alias("detail_day"))
    return (both.where(F.col("detail_day") > F.col("order_day"))
            .withColumn("days_late", F.datediff("detail_day", "order_day").cast("int")))


def lag_percentiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the order record: pairs, approximate p50 and p95 lag and
    the exact maximum lag of details behind orders, in seconds."""
    from salesflow.functions.scalar import seconds_between
    lag = seconds_between("detail_ts", "order_ts")
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return (pairs.select(utc_day("order_ts").alias("day"), lag.alias("lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_pairs"), q.alias("q"),
                                F.max("lag").alias("max_lag_s"))
            .select("day", "n_pairs", F.col("q")[0].alias("p50_lag_s"),
                    F.col("q")[1].alias("p95_lag_s"), "max_lag_s"))
