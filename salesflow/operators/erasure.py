"""Personal data of deleted accounts: who was deleted, and change events without it."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.payloads import parse_image
from salesflow.operators.changes import (apply_envelopes, distinct_events, envelope_schema,
                                         record_key_id)
from salesflow.schemas import USER_IMAGE, USERS_TOPIC

PERSONAL_FIELDS = ("email", "firstname", "lastname", "username")
IMAGES = ("before", "after")


def deleted_accounts(envelopes: DataFrame) -> DataFrame:
    """``user_id`` of the accounts whose last change event is a delete."""
    last = apply_envelopes(distinct_events(envelopes, USERS_TOPIC, USER_IMAGE))
    return last.where("deleted").select(F.col("id").alias("user_id"))


def personal_events(envelopes: DataFrame) -> DataFrame:
    """Account events with ``user_id``, ``readable``, and ``personal``: whether a row
    image holds personal data.  An event that cannot be read may hold some."""
    event = parse_image(F.col("envelope"), envelope_schema(USER_IMAGE))
    held = F.coalesce(*[F.col("event")[i][f] for i in IMAGES for f in PERSONAL_FIELDS])
    return (envelopes.where(F.col("topic") == USERS_TOPIC)
            .withColumns({"user_id": record_key_id(F.col("key")), "event": event})
            .withColumn("readable", F.col("event").isNotNull())
            .withColumn("personal", F.col("envelope").isNotNull() & (~F.col("readable")
                                                                     | held.isNotNull()))
            .drop("event"))


def blanked(text: str) -> str | None:
    """A change event with null for the personal fields that its row images have."""
    try:
        event = json.loads(text)
    except ValueError:
        return None
    for image in filter(None, map(event.get, IMAGES)):
        image.update((f, None) for f in PERSONAL_FIELDS if f in image)
    return json.dumps(event, separators=(",", ":"))


def redacted(envelopes: DataFrame, accounts: DataFrame) -> DataFrame:
    """The change archive without the personal data of ``accounts``.  Their events
    that cannot be read become null; all other rows stay as they are."""
    blank = F.arrow_udf(lambda c: pa.array([t and blanked(t) for t in c.to_pylist()], pa.string()),
                        "string")
    erase = F.col("personal") & F.col("gone").isNotNull()
    theirs = (personal_events(envelopes).join(accounts.withColumn("gone", F.lit(True)), "user_id",
                                              "left")
              .withColumn("envelope", F.when(erase, blank(F.when(erase & F.col("readable"),
                                                                 F.col("envelope"))))
                          .otherwise(F.col("envelope"))))
    others = envelopes.where(~F.col("topic").eqNullSafe(USERS_TOPIC))
    return others.unionByName(theirs.select(*envelopes.columns))
