"""Live views that follow corrections hold the right totals after any mix of updates,
deletes and redeliveries, in any order and number of batches, and after a failure."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from salesflow.schemas import CDC_RECORDS, ORDER_DETAIL_TOPIC, ORDERS_TOPIC
from salesflow.sources.changes import read_record_log_stream
from salesflow.streaming import corrected, soldout
from salesflow.streaming.runner import run_to_completion

T0 = dt.datetime(2026, 10, 25, 8, 0)
STOCK = {7: 12, 8: 3, 9: 0, 10: None}


def made_up_records(seed: int) -> list[tuple]:
    """Made-up changes of a few orders and details that move between products and orders."""
    chance, rows = random.Random(seed), []
    for n in range(160):
        topic, ident = chance.choice((ORDERS_TOPIC, ORDER_DETAIL_TOPIC)), chance.randint(1, 25)
        image = {"id": ident}
        if topic == ORDERS_TOPIC:
            image |= {"product_id": chance.choice((7, 7, 7, 8, 9, 10, 11)),
                      "quantity": chance.choice((None, 0, 1, 1, 2, -1))}
        else:
            image |= {"order_id": chance.randint(1, 25), "payment": chance.choice(("cash", "card", None)),
                      "total": chance.choice((None, 10, 20)), "user_id": 3}
        value = None if chance.random() < 0.15 else json.dumps(image).encode()
        at = T0 + dt.timedelta(minutes=chance.randint(0, 400))
        rows.append((json.dumps({"id": ident}).encode(), value, topic, 0, n, at, 0))
    copies = [r[:4] + (500 + i,) + r[5:] for i, r in enumerate(chance.sample(rows, 20))]
    rows += copies
    chance.shuffle(rows)
    return rows


def current(rows, topic):
    last = {}
    for key, value, name, _, offset, at, _ in rows:
        ident = json.loads(key)["id"]
        if name == topic and (ident not in last or (at, offset) > last[ident][0]):
            last[ident] = ((at, offset), value and json.loads(value))
    return {i: image for i, (_, image) in last.items() if image}


def expected_totals(rows):
    sales, orders = defaultdict(list), current(rows, ORDERS_TOPIC)
    for detail in current(rows, ORDER_DETAIL_TOPIC).values():
        order = orders.get(detail["order_id"])
        if order and order["product_id"] in STOCK:
            sales[order["product_id"], detail["payment"]].append((order["quantity"], detail["total"]))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None
    return {k: (len(v), total(q for q, _ in v), total(t for _, t in v)) for k, v in sales.items()}


def expected_alerts(rows):
    first = {}
    for _, value, name, part, offset, at, _ in rows:
        if name == ORDERS_TOPIC and value:
            image = json.loads(value)
            first[image["id"]] = min(first.get(image["id"], ((T0.replace(year=9999),), None)),
                                     ((at, part, offset), image), key=lambda f: f[0])
    running, found = defaultdict(int), {}
    for (at, _, _), image in sorted(first.values(), key=lambda f: f[0]):
        product = image["product_id"]
        running[product] += image["quantity"] or 0
        if STOCK.get(product) is not None and running[product] >= STOCK[product]:
            found.setdefault(product, (STOCK[product], image["id"], at, running[product]))
    return found


def replay(spark, folder, rows, parts, start, check):
    """Each part arrives after the stream has stopped, and the stream starts again."""
    size = -(-len(rows) // parts)
    for n in range(parts):
        batch = rows[n * size:(n + 1) * size]
        spark.createDataFrame(batch, CDC_RECORDS).coalesce(1).write.mode("append").parquet(
            f"{folder}/log")
        start(read_record_log_stream(spark, f"{folder}/log"))
        check(rows[:(n + 1) * size])


@pytest.mark.parametrize("parts", [1, 4])
def test_corrected_totals(spark, scratch_dir, monkeypatch, parts):
    stock = spark.createDataFrame([(p, "A", "m", None, q) for p, q in STOCK.items()],
                                  "product_id long, make string, model string, category string, "
                                  "inv_quantity long")
    failed = []

    def start(records):
        if failed == [] and parts > 1:
            # The sums of the first batch are lost after its tables were written.
            failed.append(True)
            monkeypatch.setattr(corrected, "replace_partitions", None)
            with pytest.raises(Exception, match="not callable"):
                run_to_completion(corrected.start_corrected(records, f"{scratch_dir}/view",
                                                            f"{scratch_dir}/ck"))
            monkeypatch.undo()
        run_to_completion(corrected.start_corrected(records, f"{scratch_dir}/view",
                                                    f"{scratch_dir}/ck"))

    def check(rows):
        got = corrected.corrected_totals(spark, f"{scratch_dir}/view", stock).collect()
        assert {(r.product_id, r.payment): (r.n_sales, r.sold, r.revenue)
                for r in got} == expected_totals(rows)

    replay(spark, scratch_dir, made_up_records(5), parts, start, check)


@pytest.mark.parametrize("parts,seed", [(1, 5), (5, 6)])
def test_alerts(spark, scratch_dir, parts, seed):
    stock = spark.createDataFrame(list(STOCK.items()), "product_id long, stock long")

    def start(records):
        run_to_completion(soldout.start_alerts(records, lambda: stock, f"{scratch_dir}/view",
                                               f"{scratch_dir}/ck"))

    def check(rows):
        got = soldout.alerts(spark, f"{scratch_dir}/view").collect()
        assert {r.product_id: (r.stock, r.order_id, r.sold_out_at, r.units)
                for r in got} == expected_alerts(rows)

    replay(spark, scratch_dir, made_up_records(seed), parts, start, check)
