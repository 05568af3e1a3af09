"""Lake repairs against a plain replay of the change records, one after another."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from salesflow.plans.change_jobs import cdc_quarantine, lake_change_repair, repair_lake
from salesflow.schemas import CAR_ORDERS, CDC_RECORDS, ORDER_DETAIL, TABLE_SCHEMAS
from salesflow.sources.tables import read_table

TOPICS = {"cdc.autoshop.Orders": "car_orders", "cdc.autoshop.Order_detail": "order_detail"}


def day_of(value):
    try:
        return (dt.date(1970, 1, 1) + dt.timedelta(days=int(value))).isoformat()
    except ValueError:
        try:
            return dt.date.fromisoformat(value).isoformat()
        except ValueError:
            return None


def replay(lake: dict, records: list, malformed: set) -> set:
    """Corrections found by applying record after record to rows held as dicts."""
    state = {t: {i: dict(r) for i, r in rows.items()} for t, rows in lake.items()}
    for r in sorted(records, key=lambda r: (r.timestamp, r.offset, r.partition)):
        if (r.topic, r.partition, r.offset) in malformed:
            continue
        table, row_id = TOPICS[r.topic], json.loads(bytes(r.key)).get("id")
        if r.value is None:
            state[table].pop(row_id, None)
            continue
        names = [c for c in TABLE_SCHEMAS[table].names if c != "id"]
        row = state[table].setdefault(row_id, dict.fromkeys(names))
        for name, value in json.loads(bytes(r.value)).items():
            if name in names:
                text = None if value is None else str(value)
                if name == "created_at" and text is not None:
                    text = day_of(text)
                    if text is None:
                        continue
                row[name] = text
    out = set()
    for table, rows in lake.items():
        for i in rows.keys() | state[table].keys():
            old, new = rows.get(i), state[table].get(i)
            kind = "delete" if new is None else "insert" if old is None else "update"
            for name in old or new:
                a, b = (old or {}).get(name), (new or {}).get(name)
                if kind != "update" or a != b:
                    out.add((table, i, kind, name, a, b))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairs_equal_a_plain_replay(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    lake = {t: {r["id"]: {k: None if v is None else str(v) for k, v in r.asDict().items()
                          if k != "id"} for r in read_table(spark, root, t).collect()}
            for t in ("car_orders", "order_detail")}
    malformed = {(r.topic, r.partition, r.offset) for r in cdc_quarantine(spark, root).collect()
                 if r.reason == "malformed"}
    expected = replay(lake, read_table(spark, root, "cdc_records").collect(), malformed)
    got = [tuple(r) for r in lake_change_repair(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected and expected


def test_partial_images_deletes_and_a_second_run(spark, scratch_dir):
    day, at = dt.date(2026, 10, 1), dt.datetime(2026, 11, 1)

    def record(offset, row_id, image):
        value = None if image is None else bytearray(json.dumps(image).encode())
        return (bytearray(b'{"id":%d}' % row_id), value, "cdc.autoshop.Orders", 0, offset,
                at + dt.timedelta(seconds=offset), 0)

    def image(row_id, quantity, **more):
        return {"id": row_id, "product_id": 7, "quantity": quantity, **more}

    records = spark.createDataFrame(
        [record(0, 1, image(1, 5, created_at="soon")), record(1, 2, None),
         record(2, 3, None), record(3, 3, image(3, 9)), record(4, 4, image(4, None))], CDC_RECORDS)
    lake = {"car_orders": spark.createDataFrame([(i, 7, 1, day) for i in (1, 2, 3)], CAR_ORDERS),
            "order_detail": spark.createDataFrame([], ORDER_DETAIL)}
    got = {(r.id, r.change, r.field): (r.lake_value, r.new_value)
           for r in repair_lake(spark, lake, records, f"{scratch_dir}/one").collect()}
    assert got == {
        (1, "update", "quantity"): ("1", "5"),
        (2, "delete", "product_id"): ("7", None), (2, "delete", "quantity"): ("1", None),
        (2, "delete", "created_at"): ("2026-10-01", None),
        (3, "update", "quantity"): ("1", "9"), (3, "update", "created_at"): ("2026-10-01", None),
        (4, "insert", "product_id"): (None, "7"), (4, "insert", "quantity"): (None, None),
        (4, "insert", "created_at"): (None, None)}
    again = {t: read_table(spark, f"{scratch_dir}/one", t) for t in lake}
    assert again["car_orders"].count() == 3
    assert repair_lake(spark, again, records, f"{scratch_dir}/two").count() == 0
