"""Incremental loads: full first load, nothing on rerun, stepwise equals full."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesflow.operators.ingest import high_water_mark, ingest_table
from salesflow.schemas import CAR_ORDERS

A1, A2, A3, A4 = (dt.date(2026, 11, n) for n in (9, 10, 11, 12))


def orders(spark, ids):
    return spark.createDataFrame([(i, 7, 1, dt.date(2026, 10, 1)) for i in ids], CAR_ORDERS)


def lake_rows(spark, lake, table="car_orders"):
    return spark.read.parquet(f"{lake}/{table}")


def test_first_run_loads_all_and_rerun_adds_nothing(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    src = orders(spark, [3, 1, 2])
    first = ingest_table(spark, src, lake, "car_orders", A1)
    assert (first.lake_marks, first.source_marks, first.rows_written) == ({}, {0: 3}, 3)
    again = ingest_table(spark, src, lake, "car_orders", A2)
    assert again.rows_written == 0
    assert lake_rows(spark, lake).count() == 3


def test_only_rows_above_the_mark(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    ingest_table(spark, orders(spark, [1, 2]), lake, "car_orders", A1)
    # Row 2 changed at the source: below the mark, so it is not seen again.
    changed = spark.createDataFrame([(1, 7, 1, None), (2, 9, 9, None), (3, 7, 1, None)],
                                    CAR_ORDERS)
    res = ingest_table(spark, changed, lake, "car_orders", A2)
    assert res.rows_written == 1
    got = {r.id: (r.product_id, r.load_date) for r in lake_rows(spark, lake).collect()}
    assert got == {1: (7, A1), 2: (7, A1), 3: (7, A2)}


def test_empty_source_and_source_behind_lake(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    empty = spark.createDataFrame([], CAR_ORDERS)
    assert ingest_table(spark, empty, lake, "car_orders", A1).rows_written == 0
    ingest_table(spark, orders(spark, [5, 6]), lake, "car_orders", A1)
    behind = ingest_table(spark, orders(spark, [1, 2]), lake, "car_orders", A2)
    assert behind.rows_written == 0 and behind.lake_marks == {0: 6}


def test_marks_never_pass_through_floating_point(spark):
    big = 2**53 + 1
    assert high_water_mark(orders(spark, [big - 2, big])) == big


@settings(max_examples=4, deadline=None)
@given(cuts=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=3, unique=True))
def test_stepwise_load_equals_full_load(spark, cuts):
    import tempfile
    ids = list(range(1, 41))
    lake = tempfile.mkdtemp(prefix="salesflow-steps-") + "/lake"
    days = [A1, A2, A3]
    for step, cut in enumerate(sorted(cuts)):
        ingest_table(spark, orders(spark, [i for i in ids if i <= cut]), lake, "car_orders",
                     days[step])
    ingest_table(spark, orders(spark, ids), lake, "car_orders", A3)
    got = sorted(r.id for r in lake_rows(spark, lake).select("id").collect())
    assert got == ids
    assert lake_rows(spark, lake).where(F.col("load_date").isNull()).count() == 0


def test_mark_recovers_from_a_load_that_stopped_before_recording(spark, scratch_dir):
    from salesflow.operators.ingest import lake_marks, stamp
    from salesflow.sources.lake import append_lake
    lake = f"{scratch_dir}/lake"
    ingest_table(spark, orders(spark, [1, 2, 3]), lake, "car_orders", A1)
    # Rows 4 and 5 reach the lake but their mark is never recorded.
    append_lake(stamp(orders(spark, [4, 5]), A2), lake, "car_orders")
    assert lake_marks(spark, lake, "car_orders") == {0: 5}
    again = ingest_table(spark, orders(spark, [1, 2, 3, 4, 5, 6]), lake, "car_orders", A3)
    assert (again.lake_marks, again.rows_written) == ({0: 5}, 1)
    assert sorted(r.id for r in lake_rows(spark, lake).collect()) == [1, 2, 3, 4, 5, 6]


def test_rows_of_one_load_day_keep_their_order(spark, scratch_dir):
    from salesflow.operators.ingest import stamp
    from salesflow.sources.lake import append_lake
    rows = stamp(orders(spark, [3, 1, 2]).coalesce(1), A1)
    assert append_lake(rows, scratch_dir, "car_orders", value=A1) == 3
    assert [(r.id, r.load_date) for r in lake_rows(spark, scratch_dir).collect()] == [
        (3, A1), (1, A1), (2, A1)]


def test_every_shard_has_its_own_mark(spark, scratch_dir):
    lake, block = f"{scratch_dir}/lake", 10**10
    ingest_table(spark, orders(spark, [1, 2, block + 1]), lake, "car_orders", A1)
    # Shards 0 and 1 go on, shard 2 is new.
    later = orders(spark, [1, 2, 3, block + 1, block + 2, 2 * block + 5])
    second = ingest_table(spark, later, lake, "car_orders", A2)
    assert sorted(r.id for r in second.rows(spark, A2).collect()) == [3, block + 2, 2 * block + 5]
    third = ingest_table(spark, later, lake, "car_orders", A3)
    assert third.rows_written == 0
    assert third.lake_marks == {0: 3, 1: block + 2, 2: 2 * block + 5}
    assert lake_rows(spark, lake).count() == 6


def test_catch_up_replaces_only_touched_days(spark, scratch_dir, monkeypatch):
    from salesflow.plans import batch
    from salesflow.plans.batch import catch_up
    from salesflow.schemas import INVENTORY, ORDER_DETAIL, PRODUCTS, USER_DETAIL, USERS
    block, d1, d2, d3 = 10**10, dt.date(2026, 10, 1), dt.date(2026, 10, 2), dt.date(2026, 10, 3)
    fixed = {"inventory": ([(1, 50)], INVENTORY),
             "products": ([(7, "Orel", "S", "Coupe", 2020, 1, d1)], PRODUCTS),
             "users": ([(3, "u", "A", "B", None)], USERS),
             "user_detail": ([(1, 3, None, None, None, "France")], USER_DETAIL)}

    def source(name, orders_, details):
        for table, (rows, schema) in {**fixed, "car_orders": (orders_, CAR_ORDERS),
                                      "order_detail": (details, ORDER_DETAIL)}.items():
            data = [dict(zip([c for c in schema.names], r, strict=True)) for r in rows]
            spark.createDataFrame(data, schema).write.parquet(f"{scratch_dir}/{name}/{table}.parquet")
        return f"{scratch_dir}/{name}"

    def detail(n, order, total):
        by_name = {"id": n, "order_id": order, "user_id": 3, "total": total, "payment": "cash"}
        return tuple(by_name[c] for c in ORDER_DETAIL.names)

    lake, serving = f"{scratch_dir}/lake", f"{scratch_dir}/serving"
    first_orders = [(1, 7, 1, d1), (2, 7, 2, d2), (block + 1, 7, 4, d2)]
    first_details = [detail(1, 1, 10), detail(2, 2, 20), detail(block + 1, block + 1, 40)]
    one = source("one", first_orders, first_details)
    assert catch_up(spark, one, lake, serving, A1).days == [d1, d2]
    # A late order of day 2 in the lower shard, and a new day in the higher one.
    two = source("two", [*first_orders, (3, 7, 8, d2), (block + 2, 7, 16, d3)],
                 [*first_details, detail(3, 3, 80), detail(block + 2, block + 2, 160)])
    again = catch_up(spark, two, lake, serving, A2)
    assert again.days == [d2, d3]
    assert (again.appended["car_orders"], again.appended["order_detail"]) == (2, 2)
    for view, units in (("product_view", "sold"), ("user_view", "purchased")):
        rows = spark.read.parquet(f"{serving}/{view}").select("report_date", units, "revenue")
        assert sorted(map(tuple, rows.collect())) == [(d1, 1, 10), (d2, 14, 140), (d3, 16, 160)]
    idle = catch_up(spark, two, lake, serving, A3)
    assert idle.days == [] and not any(idle.appended.values())
    # A run that stops between the load and the views leaves its days to the next one.
    three = source("three", [*first_orders, (3, 7, 8, d2), (block + 2, 7, 16, d3), (4, 7, 32, d1)],
                   [*first_details, detail(3, 3, 80), detail(block + 2, block + 2, 160),
                    detail(4, 4, 320)])
    monkeypatch.setattr(batch, "touched_days", None)
    with pytest.raises(TypeError):
        catch_up(spark, three, lake, serving, A3)
    monkeypatch.undo()
    mended = catch_up(spark, three, lake, serving, A4)
    assert mended.days == [d1] and not any(mended.appended.values())
    rows = spark.read.parquet(f"{serving}/product_view").where(F.col("report_date") == d1)
    assert [(r.sold, r.revenue) for r in rows.collect()] == [(33, 330)]
    assert catch_up(spark, three, lake, serving, A4).days == []
