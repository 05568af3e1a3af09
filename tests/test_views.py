"""Daily views on hand-made rows: join keys, NULL handling, repeated details,
unknown products and users, and reruns of the serving write."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesflow.operators.facts import neighbours, sales_facts
from salesflow.operators.views import user_view
from salesflow.plans.batch import dated_facts, product_view_for, read_view_days, user_view_for, write_view
from salesflow.schemas import CAR_ORDERS, INVENTORY, ORDER_DETAIL, PRODUCTS, USER_DETAIL, USERS
from salesflow.session import joined_in_place

D = dt.date(2026, 10, 14)
D2 = dt.date(2026, 10, 15)


def tables(spark):
    inventory = spark.createDataFrame([(101, 5), (102, 50), (103, None)], INVENTORY)
    products = spark.createDataFrame([
        (1, "Norvik", "Aro", "SUV", 2020, 101, D),
        (2, None, "Bex", "Sedan", 2021, 102, D),
        (3, "NORVIK ", "Cly", "Coupe, Convertible", 2019, 103, D),
        (4, "Zed", "Dun", "Van", 2018, 999, D),
    ], PRODUCTS)
    orders = spark.createDataFrame([
        (10, 1, 4, D), (11, 1, 3, D), (12, 2, None, D), (13, 3, 1, D),
        (14, 4, 2, D), (15, 77, 1, D), (16, 1, 9, D2), (17, 1, 1, None),
    ], CAR_ORDERS)
    details = spark.createDataFrame([
        (1000, 10, 500, 100, "cash"), (1001, 11, 501, 60, "cash"), (1002, 11, 501, 60, "CASH"),
        (1003, 12, 502, 20, "cash"), (1004, 13, 999, 30, "cash"), (1005, 14, 500, 40, "cash"),
        (1006, 15, 500, 50, "cash"), (1007, 16, 500, 70, "cash"), (1008, 17, 500, 80, "cash"),
    ], ORDER_DETAIL)
    users = spark.createDataFrame([
        (500, "a", "Ann", "Lee", "a@x"), (501, "b", "Bo", None, "b@x"), (502, "c", "Cy", "Oh", None),
    ], USERS)
    user_detail = spark.createDataFrame([
        (9000, 501, "1 Rd", "T", "01", "Chad"), (9001, 500, "2 Rd", "T", "02", "Peru"),
        (9002, 500, "3 Rd", "T", "03", "Peru"), (9003, 502, "4 Rd", "T", "04", "Mali"),
        (9004, 502, "5 Rd", "T", "05", "mali "),
    ], USER_DETAIL)
    return inventory, products, orders, details, users, user_detail


def test_product_view_semantics(spark):
    inventory, products, orders, details, _, _ = tables(spark)
    rows = {r.product_id: r for r in
            product_view_for(orders, details, products, inventory, D, D).collect()}
    # Order 11 has two details: its quantity counts twice; 4 + 3 + 3 = 10 > stock 5.
    assert (rows[1].sold, rows[1].revenue, rows[1].left_over) == (10, 220, -5)
    # A NULL make is kept as its own value; all-NULL quantities sum to NULL.
    assert rows[2].make is None and rows[2].sold is None and rows[2].left_over is None
    assert rows[3].make == "NORVIK " and rows[3].left_over is None
    # Product 4 has no stock row and product 77 is unknown: both drop out.
    assert set(rows) == {1, 2, 3}
    assert all(r.report_date == D for r in rows.values())


def test_sales_are_spread_over_all_shuffle_partitions(spark):
    _, _, orders, details, users, user_detail = tables(spark)
    # Without broadcasts, as for tables too large for them.
    wanted = {"spark.sql.shuffle.partitions": "7", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, v in wanted.items():
            spark.conf.set(k, v)
        assert sales_facts(orders, details).rdd.getNumPartitions() == 7
        assert user_view_for(orders, details, users, user_detail).rdd.getNumPartitions() == 7
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_days_are_independent(spark):
    inventory, products, orders, details, _, _ = tables(spark)
    both = product_view_for(orders, details, products, inventory, D, D2)
    got = {(r.report_date, r.product_id): (r.sold, r.left_over) for r in both.collect()}
    assert got[(D2, 1)] == (9, -4)
    assert got[(D, 1)] == (10, -5)


def test_user_view_joins_on_the_users_id(spark):
    _, _, orders, details, users, user_detail = tables(spark)
    rows = user_view_for(orders, details, users, user_detail, D, D).collect()
    got = {(r.user_id, r.country): (r.full_name, r.purchased, r.revenue) for r in rows}
    # User 500 has two profiles in Peru: sums doubled in one row.  Sales of the
    # unknown product 77 and of the product without stock stay in this view.
    assert got[(500, "Peru")] == ("Ann Lee", 2 * (4 + 2 + 1), 2 * (100 + 40 + 50))
    # A NULL last name gives a NULL full name; both details of order 11 count.
    assert got[(501, "Chad")] == (None, 6, 120)
    # Country text is kept as stored: two rows for one user.
    assert got[(502, "Mali")] == ("Cy Oh", None, 20) and (502, "mali ") in got
    # User 999 is unknown and drops out.
    assert {k[0] for k in got} == {500, 501, 502}


def test_rerun_replaces_the_day(spark, scratch_dir):
    inventory, products, orders, details, _, _ = tables(spark)
    path = f"{scratch_dir}/product_view"
    first = product_view_for(orders, details, products, inventory, D, D2)
    write_view(first, path)
    # A rebuild of D from fewer facts replaces D only; D2 keeps its rows.
    fewer = details.where(F.col("order_id") != 13)
    write_view(product_view_for(orders, fewer, products, inventory, D, D), path)
    write_view(product_view_for(orders, fewer, products, inventory, D, D), path)
    day = read_view_days(spark, path, D).collect()
    assert sorted(r.product_id for r in day) == [1, 2]
    assert len(read_view_days(spark, path, D2).collect()) == 1


def test_rebuild_clears_a_day_that_lost_all_rows(spark, scratch_dir):
    inventory, products, orders, details, _, _ = tables(spark)
    path = f"{scratch_dir}/product_view"
    write_view(product_view_for(orders, details, products, inventory, D, D2), path)
    none = details.where(F.col("order_id") < 0)
    write_view(product_view_for(orders, none, products, inventory, D, D), path, D, D)
    assert read_view_days(spark, path, D).count() == 0
    assert read_view_days(spark, path, D2).count() == 1


def test_nightly_rerun_adds_nothing(spark, data_dir, scratch_dir):
    from salesflow.plans.batch import run_batch
    root = f"{data_dir}/sf0.001"
    lake, serving = f"{scratch_dir}/lake", f"{scratch_dir}/serving"
    first = dict(run_batch(spark, root, lake, serving).collect())
    views = {v: read_view_days(spark, f"{serving}/{v}", D).count()
             for v in ("product_view", "user_view")}
    second = dict(run_batch(spark, root, lake, serving).collect())
    assert all(first[t] > 0 for t in first)
    assert all(second[t] == 0 for t in ("inventory", "products", "users", "user_detail",
                                        "car_orders", "order_detail"))
    assert {v: read_view_days(spark, f"{serving}/{v}", D).count() for v in views} == views
    assert second["product_view"] == views["product_view"]


def test_a_day_without_sales_publishes_an_empty_view(spark, data_dir):
    from salesflow.plans import batch_jobs
    for job in (batch_jobs.daily_product_sales, batch_jobs.daily_user_sales):
        out = job(spark, f"{data_dir}/sf0.001", day="2030-01-01")
        assert out.count() == 0 and "report_date" in out.columns


def test_sales_are_summed_before_they_move_to_their_buyers(spark):
    orders = spark.createDataFrame([(i, 7, 1, dt.date(2026, 9, 1)) for i in range(1, 9)],
                                   "id long, product_id long, quantity long, created_at date")
    details = spark.createDataFrame([(i, i, 3 + i % 2, 10, "cash") for i in range(1, 9)],
                                    "id long, order_id long, user_id long, total long, payment string")
    profiles = spark.createDataFrame([(3, "A B", "FR"), (4, "C D", "FR")],
                                     "user_id long, full_name string, country string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with joined_in_place(spark):
            view = user_view(dated_facts(orders, details), profiles)
            plan = view._jdf.queryExecution().executedPlan().toString()
        rows = {(r.user_id, r.purchased, r.revenue) for r in view.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert rows == {(3, 4, 40), (4, 4, 40)}
    # Orders, details and sums move once each; profiles are counted, then joined.
    assert plan.count("Exchange hashpartitioning") == 5


def test_neighbours_share_a_block_of_ids(spark):
    rows = spark.createDataFrame([(1,), (9_999,), (10_000,), (25_000,), (None,)], "order_id long")
    ids = spark.createDataFrame([(5,), (20_001,), (None,)], "id long")
    near = [r[0] for r in neighbours(rows, ids, "order_id").collect()]
    far = [r[0] for r in neighbours(rows, ids, "order_id", "left_anti").collect()]
    assert sorted(near) == [1, 9_999, 25_000]
    assert sorted(far, key=str) == [10_000, None]
