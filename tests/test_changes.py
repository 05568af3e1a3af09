"""Change records on hand-made inputs: decoding, quarantine, current state,
envelope merges, version history and the as-of stock lookup.  The record
values below are made up for the tests, including the deliberately broken
ones."""

from __future__ import annotations

import datetime as dt
import json

from salesflow.operators import changes
from salesflow.operators.asof import asof_join
from salesflow.plans.change_jobs import merge_changes
from salesflow.schemas import (CDC_RECORDS, CHANGE_ENVELOPES, INVENTORY_IMAGE, INVENTORY_TOPIC,
                               ORDER_DETAIL_TOPIC, ORDER_PAYLOAD, ORDERS_TOPIC)
from salesflow.streaming.upsert import change_candidates

T0 = dt.datetime(2026, 10, 25, 8, 0, tzinfo=dt.timezone.utc)


def rec(topic, key_id, value, offset, minutes=0, partition=0):
    raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value).encode()
    return (json.dumps({"id": key_id}).encode(), raw, topic, partition, offset,
            T0 + dt.timedelta(minutes=minutes), 0)


def records(spark, rows):
    return spark.createDataFrame(rows, CDC_RECORDS)


def test_decode_dates_and_broken_values(spark):
    rows = [
        rec(ORDERS_TOPIC, 1, {"created_at": 20751, "id": 1, "product_id": 7, "quantity": 2}, 0),
        rec(ORDERS_TOPIC, 2, {"created_at": "2026-10-25", "id": 2, "product_id": 7}, 1),
        rec(ORDERS_TOPIC, 3, b'{"created_at":20751,"id":3,"prod', 2),
        rec(ORDERS_TOPIC, 4, None, 3),
        rec(ORDERS_TOPIC, 5, {"id": "5", "product_id": 7, "quantity": 1}, 4),
        rec(ORDER_DETAIL_TOPIC, 9, {"id": 9, "order_id": 1, "payment": " CASH", "total": 5,
                                    "user_id": 3}, 0),
    ]
    got = {r.offset: r for r in changes.order_events(records(spark, rows)).collect()}
    assert len(got) == 5
    assert got[0].created_at == got[1].created_at == dt.date(2026, 10, 25)
    assert got[1].quantity is None and got[1].order_id == 2
    for broken in (2, 3, 4):
        assert (got[broken].order_id, got[broken].product_id, got[broken].quantity) == (None,) * 3
    detail = changes.detail_events(records(spark, rows)).collect()
    assert [(d.detail_id, d.payment) for d in detail] == [(9, " CASH")]


def test_quarantine_reasons(spark):
    rows = [
        rec(ORDERS_TOPIC, 1, {"id": 1, "product_id": 7, "quantity": None}, 0),
        rec(ORDERS_TOPIC, 2, {"id": 2, "product_id": 7}, 1),
        rec(ORDERS_TOPIC, 3, b'{"id":3,', 2),
        rec(ORDERS_TOPIC, 4, None, 3),
        rec(ORDERS_TOPIC, 5, {"id": 5, "product_id": "7", "quantity": 1}, 4),
        rec(ORDERS_TOPIC, 6, b"[1, 2]", 5),
        rec(ORDERS_TOPIC, 7, b'{"id":7,"product_id":7,"quantity":1,"x":"\xff"}', 6),
        rec(ORDER_DETAIL_TOPIC, 8, {"id": 8, "order_id": 1, "payment": "cash", "user_id": 3}, 0),
    ]
    good, bad = changes.split_quarantine(records(spark, rows))
    reasons = {(r.topic, r.offset): r.reason for r in bad.collect()}
    assert reasons == {
        (ORDERS_TOPIC, 1): "missing_field", (ORDERS_TOPIC, 2): "malformed",
        (ORDERS_TOPIC, 3): "tombstone", (ORDERS_TOPIC, 4): "malformed",
        (ORDERS_TOPIC, 5): "malformed", (ORDERS_TOPIC, 6): "malformed",
        (ORDER_DETAIL_TOPIC, 0): "missing_field",
    }
    assert [r.offset for r in good.collect()] == [0]


def test_latest_image_per_id_in_any_batch_split(spark):
    rows = [
        rec(ORDERS_TOPIC, 1, {"id": 1, "product_id": 7, "quantity": 1}, 0, 0),
        rec(ORDERS_TOPIC, 1, {"id": 1, "product_id": 7, "quantity": 3}, 1, 5),
        rec(ORDERS_TOPIC, 1, {"id": 1, "product_id": 7, "quantity": 3}, 2, 9),
        rec(ORDERS_TOPIC, 2, {"id": 2, "product_id": 8, "quantity": 1}, 3, 1),
        rec(ORDERS_TOPIC, 2, None, 4, 2),
        rec(ORDERS_TOPIC, 3, {"id": 3, "product_id": 9, "quantity": 1}, 5, 1),
        rec(ORDERS_TOPIC, 3, b"{broken", 6, 3),
    ]
    cand = change_candidates(records(spark, rows), ORDERS_TOPIC, ORDER_PAYLOAD)
    whole = changes.current_rows(changes.reduce_latest(cand), ORDER_PAYLOAD)
    expect = {(1, 7, 3), (3, 9, 1)}
    assert {(r.id, r.product_id, r.quantity) for r in whole.collect()} == expect
    # Reducing two batches separately and then together gives the same rows.
    first = changes.reduce_latest(cand.where("offset < 3")).drop()
    second = changes.reduce_latest(cand.where("offset >= 3"))
    merged = changes.current_rows(changes.reduce_latest(first.unionByName(second)), ORDER_PAYLOAD)
    assert {(r.id, r.product_id, r.quantity) for r in merged.collect()} == expect


def env(op, ident, quantity, ts_ms, before=None):
    after = None if op == "d" else {"id": ident, "quantity": quantity}
    body = {"before": before, "after": after, "op": op, "ts_ms": ts_ms}
    return (INVENTORY_TOPIC, json.dumps({"id": ident}), json.dumps(body))


def test_envelope_merge_is_idempotent_and_applies_deletes(spark, scratch_dir):
    rows = [env("r", 1, 50, 100), env("u", 1, 45, 200), env("u", 1, 45, 200),
            env("r", 2, 70, 100), env("d", 2, None, 300), (INVENTORY_TOPIC, '{"id":2}', None),
            env("c", 3, 10, 400), (INVENTORY_TOPIC, '{"id":4}', "{not json")]
    envelopes = spark.createDataFrame(rows, CHANGE_ENVELOPES)
    path = f"{scratch_dir}/inventory"
    first = {(r.id, r.quantity) for r in
             merge_changes(spark, envelopes, INVENTORY_TOPIC, INVENTORY_IMAGE, path).collect()}
    assert first == {(1, 45), (3, 10)}
    # Replaying the same envelopes, or only older ones, changes nothing.
    again = merge_changes(spark, envelopes, INVENTORY_TOPIC, INVENTORY_IMAGE, path)
    older = merge_changes(spark, envelopes.limit(4), INVENTORY_TOPIC, INVENTORY_IMAGE, path)
    assert {(r.id, r.quantity) for r in again.collect()} == first
    assert {(r.id, r.quantity) for r in older.collect()} == first
    unwrapped = changes.unwrap(envelopes, INVENTORY_TOPIC, INVENTORY_IMAGE).collect()
    assert sorted((r.id, r.op) for r in unwrapped) == [
        (1, "r"), (1, "u"), (1, "u"), (2, "r"), (3, "c")]


def test_versions_and_asof_lookup(spark):
    rows = [env("r", 1, 50, 0), env("u", 1, 40, 3_600_000), env("d", 1, None, 7_200_000),
            env("r", 2, 9, 0)]
    events = changes.distinct_events(spark.createDataFrame(rows, CHANGE_ENVELOPES),
                                     INVENTORY_TOPIC, INVENTORY_IMAGE)
    vers = changes.versions(events)
    got = sorted((r.id, r.quantity, r.valid_to is None) for r in vers.collect())
    assert got == [(1, 40, False), (1, 50, False), (2, 9, True)]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    at = [(i, 1, epoch + dt.timedelta(minutes=m)) for i, m in [(1, 10), (2, 61), (3, 200)]]
    at += [(4, 2, epoch + dt.timedelta(days=3)), (5, None, epoch)]
    ev = spark.createDataFrame(at, "event_id int, inventory_id bigint, ts timestamp")
    out = {r.event_id: r.stock for r in
           asof_join(ev, vers, "inventory_id", "ts", "id", "quantity", "stock").collect()}
    assert out == {1: 50, 2: 40, 3: None, 4: 9, 5: None}


def test_quarantine_job_passes_the_rest_on(spark, data_dir):
    from salesflow.plans.change_jobs import accepted_records, cdc_quarantine
    root = f"{data_dir}/odd"
    bad = cdc_quarantine(spark, root)
    path = bad.inputFiles()[0].split("/status=")[0]
    good = accepted_records(spark, path)
    total = spark.read.parquet(f"{root}/cdc_records.parquet").count()
    assert good.count() + bad.count() == total
    assert good.columns == ["key", "value", "topic", "partition", "offset", "timestamp",
                            "timestampType"]
