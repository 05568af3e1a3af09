"""As-of lookup: the version of a slowly changing value valid at an instant.

Spark has no as-of join, so versions are bucketed by the UTC days they cover
and joined on (key, day) with the interval test as join condition.  A hot key
is spread over its days instead of landing in one task, and each event meets
only the few versions of its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.scalar import utc_day


def day_buckets(versions: DataFrame, first_day, last_day) -> DataFrame:
    """One row per version and UTC day it covers within [first_day, last_day]
    (Columns); open versions run to ``last_day``."""
    start = F.greatest(utc_day("valid_from"), first_day)
    end = F.least(F.coalesce(utc_day("valid_to"), last_day), last_day)
    return (versions.where(start <= end)
            .withColumn("__bucket", F.explode(F.sequence(start, end))))


def asof_join(events: DataFrame, versions: DataFrame, event_key: str, event_ts: str,
              version_key: str, value_col: str, out_col: str) -> DataFrame:
    """Left join of events to the version whose ``[valid_from, valid_to)``
    contains the event time; NULL ``valid_to`` is open-ended.

    Versions are bucketed only over the days that hold events and only for
    keys that events refer to, so the bucket table grows with the event window
    and the referenced keys, not with the whole history.
    """
    span = (events.agg(F.min(utc_day(event_ts)).alias("__first"),
                       F.max(utc_day(event_ts)).alias("__last"))
            .withColumn("__one", F.lit(1)))
    keys = events.select(F.col(event_key).alias(version_key)).where(
        F.col(version_key).isNotNull()).distinct()
    v = (versions.join(keys, version_key, "left_semi")
         .withColumn("__one", F.lit(1)).join(F.broadcast(span), "__one")
         .transform(lambda df: day_buckets(df, F.col("__first"), F.col("__last")))
         .select(F.col(version_key).alias("__vkey"), "__bucket", "valid_from", "valid_to",
                 F.col(value_col).alias(out_col)))
    e = events.withColumn("__bucket", utc_day(event_ts))
    cond = ((e[event_key] == v["__vkey"]) & (e["__bucket"] == v["__bucket"])
            & (v["valid_from"] <= e[event_ts])
            & (v["valid_to"].isNull() | (e[event_ts] < v["valid_to"])))
    return e.join(v, cond, "left").drop("__vkey", "__bucket", "valid_from", "valid_to")
