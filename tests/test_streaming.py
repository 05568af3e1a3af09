"""Streaming jobs on real streams: the speed layer equals its batch
definition, replays are idempotent, bounded joins drop far pairs and the
deduplicating stream keeps the first delivery."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter


from salesflow.operators import changes
from salesflow.operators.facts import product_stock
from salesflow.operators.serving import speed_rows
from salesflow.plans import stream_jobs
from salesflow.schemas import CDC_RECORDS, ORDER_DETAIL_TOPIC, ORDERS_TOPIC
from salesflow.sources.changes import read_record_log_stream
from salesflow.sources.tables import read_table
from salesflow.streaming import dedup, joins, speed
from salesflow.streaming.runner import SHUFFLE_KEY, run_to_completion
from tests.conftest import rows_of

T0 = dt.datetime(2026, 10, 25, 8, 0, tzinfo=dt.timezone.utc)


def order(i, minutes, offset, product=7, quantity=1):
    value = json.dumps({"id": i, "product_id": product, "quantity": quantity, "created_at": 20751})
    return (json.dumps({"id": i}).encode(), value.encode(), ORDERS_TOPIC, 0, offset,
            T0 + dt.timedelta(minutes=minutes), 0)


def detail(i, order_id, minutes, offset, total=100, payment="cash"):
    value = json.dumps({"id": i, "order_id": order_id, "payment": payment, "total": total,
                        "user_id": 3})
    return (json.dumps({"id": i}).encode(), value.encode(), ORDER_DETAIL_TOPIC, 1, offset,
            T0 + dt.timedelta(minutes=minutes), 0)


def test_speed_layer_equals_batch_definition(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = stream_jobs.speed_layer_stream(spark, root)
    records = read_table(spark, root, "cdc_records")
    pairs = changes.pair_events(changes.usable_orders(records), changes.usable_details(records))
    stock = product_stock(read_table(spark, root, "products"), read_table(spark, root, "inventory"))
    batch = speed_rows(pairs, stock).select("product_id", "make", "model", "category", "payment",
                                            "inv_quantity", "sold", "revenue")
    assert Counter(rows_of(got)) == Counter(rows_of(batch))


def test_replayed_batch_replaces_its_own_rows(spark, scratch_dir):
    stock = spark.createDataFrame([(7, "A", "m", "c", 10)],
                                  "product_id bigint, make string, model string, category string, "
                                  "inv_quantity bigint")
    batch = spark.createDataFrame(
        [(7, "cash", 2, 100, T0), (7, "cash", 1, 50, T0)],
        "product_id bigint, payment string, quantity bigint, total bigint, batch_ts timestamp")
    write = speed.make_batch_writer(f"{scratch_dir}/view", lambda: stock)
    write(batch, 4)
    write(batch, 4)
    view = spark.read.parquet(f"{scratch_dir}/view").collect()
    assert [(r.batch_id, r.sold, r.revenue) for r in view] == [(4, 3, 150)]


def test_bounded_join_keeps_only_near_pairs(spark, scratch_dir):
    rows = [order(1, 0, 0), detail(10, 1, 30, 0), detail(11, 1, 90, 1),
            detail(12, 2, -50, 2), order(2, 0, 1), order(1, 5, 2)]
    log = f"{scratch_dir}/log"
    spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.parquet(log)
    q = joins.start_bounded_join(read_record_log_stream(spark, log), f"{scratch_dir}/out",
                                 f"{scratch_dir}/ck", "1 hour")
    run_to_completion(q)
    got = sorted((r.order_offset, r.detail_offset)
                 for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    # Order 1 was sent twice; both copies pair with the detail 30 minutes
    # away, none with the one 90 minutes away.  Detail 12 came first.
    assert got == [(0, 0), (1, 2), (2, 0)]


def test_dedup_shuffles_into_more_partitions_than_cores(spark, scratch_dir, monkeypatch):
    log, counts = f"{scratch_dir}/log", []
    spark.createDataFrame([order(1, 0, 0)], CDC_RECORDS).write.parquet(log)
    first_copies = dedup.first_copies

    def noted(batch):
        counts.append(int(batch.sparkSession.conf.get(SHUFFLE_KEY)))
        return first_copies(batch)

    monkeypatch.setattr(dedup, "first_copies", noted)
    usual = spark.conf.get(SHUFFLE_KEY)
    spark.conf.unset(SHUFFLE_KEY)
    try:
        run_to_completion(dedup.start_dedup(
            read_record_log_stream(spark, log), f"{scratch_dir}/out", f"{scratch_dir}/seen",
            f"{scratch_dir}/cp"))
    finally:
        spark.conf.set(SHUFFLE_KEY, usual)
    assert counts[0] > spark.sparkContext.defaultParallelism


def test_dedup_stream_keeps_first_delivery_across_batches(spark, scratch_dir):
    first = [order(1, 0, 0), order(1, 3, 5), order(2, 1, 1)]
    later = [order(1, 9, 7), order(2, 10, 8, quantity=5)]
    log = f"{scratch_dir}/log"
    spark.createDataFrame(first, CDC_RECORDS).coalesce(1).write.parquet(log)
    q = dedup.start_dedup(read_record_log_stream(spark, log), f"{scratch_dir}/out",
                          f"{scratch_dir}/seen", f"{scratch_dir}/ck")
    run_to_completion(q)
    spark.createDataFrame(later, CDC_RECORDS).coalesce(1).write.mode("append").parquet(log)
    q = dedup.start_dedup(read_record_log_stream(spark, log), f"{scratch_dir}/out",
                          f"{scratch_dir}/seen", f"{scratch_dir}/ck")
    run_to_completion(q)
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert sorted(r.offset for r in out.collect()) == [0, 1, 8]


def test_hourly_windows_follow_order_time(spark, scratch_dir):
    rows = [order(1, 10, 0, quantity=2), detail(10, 1, 200, 0, total=70),
            order(2, 65, 1), detail(11, 2, 0, 1, total=30)]
    log = f"{scratch_dir}/log"
    spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.parquet(log)
    q = joins.start_hourly_sales(read_record_log_stream(spark, log), f"{scratch_dir}/out",
                                 f"{scratch_dir}/ck")
    run_to_completion(q)
    got = joins.hourly_totals(spark.read.parquet(f"{scratch_dir}/out")).orderBy("window_start")
    assert [(r.window_start.replace(tzinfo=None), r.n_pairs, r.sold, r.revenue)
            for r in got.collect()] == [
        (dt.datetime(2026, 10, 25, 8, 0), 1, 2, 70), (dt.datetime(2026, 10, 25, 9, 0), 1, 1, 30)]


def in_three_batches(spark, root, folder):
    """The record log as a stream whose files came one after the other."""
    records = read_table(spark, root, "cdc_records")
    edges = records.approxQuantile(["offset"], [0.3, 0.6], 0.01)[0]
    for low, high in ((-1, edges[0]), (edges[0], edges[1]), (edges[1], 1e18)):
        part = records.where(f"offset > {low} AND offset <= {high}")
        part.coalesce(1).write.mode("append").parquet(f"{folder}/incoming")
    return read_record_log_stream(spark, f"{folder}/incoming", max_files_per_trigger=1)


def test_partials_add_up_to_the_stream_result(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    partials = stream_jobs.speed_view_partials(spark, root, in_three_batches(spark, root, scratch_dir))
    assert partials.select("batch_id").distinct().count() > 1
    summed = speed.speed_totals(partials)
    assert Counter(rows_of(summed)) == Counter(rows_of(stream_jobs.speed_layer_stream(spark, root)))


def test_fresh_stock_follows_the_stock_versions(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F
    from salesflow.plans.change_jobs import stock_versions
    root = f"{data_dir}/sf0.001"
    view = stream_jobs.speed_fresh_stock(spark, root, in_three_batches(spark, root, scratch_dir))
    # Units and money do not depend on the stock dimension.
    per_key = view.groupBy("product_id", "payment").agg(F.sum("sold").alias("s"),
                                                        F.sum("revenue").alias("r"))
    stream = stream_jobs.speed_layer_stream(spark, root).groupBy("product_id", "payment").agg(
        F.sum("sold").alias("s"), F.sum("revenue").alias("r"))
    assert Counter(rows_of(per_key)) == Counter(rows_of(stream))
    # Every stock level shown is a level its inventory row had at some time.
    products = read_table(spark, root, "products").select(
        F.col("id").alias("product_id"), F.col("inventory_id").alias("id"))
    levels = stock_versions(read_table(spark, root, "change_envelopes")).select(
        "id", F.col("quantity").alias("inv_quantity")).unionByName(
        read_table(spark, root, "inventory").select("id", F.col("quantity").alias("inv_quantity")))
    known = products.join(levels, "id").select("product_id", "inv_quantity").distinct()
    shown = view.select("product_id", "inv_quantity").distinct()
    same = (shown["product_id"] == known["product_id"]) & \
        shown["inv_quantity"].eqNullSafe(known["inv_quantity"])
    assert shown.join(known, same, "left_anti").count() == 0


def test_kafka_options_subscribe_to_both_topics():
    from salesflow.sources.changes import kafka_options
    opts = kafka_options("broker:9092", [ORDERS_TOPIC, ORDER_DETAIL_TOPIC], group_id="speed")
    assert opts["subscribe"] == f"{ORDERS_TOPIC},{ORDER_DETAIL_TOPIC}"
    assert opts["startingOffsets"] == "latest" and opts["kafka.group.id"] == "speed"


def test_speed_layer_with_a_gap_bound(spark, scratch_dir):
    rows = [order(1, 0, 0, quantity=2), detail(10, 1, 30, 0, total=100),
            order(2, 0, 1, quantity=5), detail(11, 2, 600, 1, total=999)]
    log = f"{scratch_dir}/log"
    spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.parquet(log)
    stock = spark.createDataFrame([(7, "A", "m", "c", 10)],
                                  "product_id bigint, make string, model string, category string, "
                                  "inv_quantity bigint")
    q = speed.start_speed(read_record_log_stream(spark, log), lambda: stock,
                          f"{scratch_dir}/view", f"{scratch_dir}/ck", max_gap="1 hour")
    run_to_completion(q)
    got = speed.speed_totals(spark.read.parquet(f"{scratch_dir}/view")).collect()
    # The detail ten hours after its order is beyond the gap.
    assert [(r.sold, r.revenue) for r in got] == [(2, 100)]


def test_upserts_keep_one_row_per_id_and_rewrite_few_buckets(spark, scratch_dir):
    from salesflow.schemas import ORDER_PAYLOAD
    from salesflow.sources.keyed import KeyedTable
    from salesflow.streaming import upsert

    def gone(i, minutes, offset):
        return (json.dumps({"id": i}).encode(), None, ORDERS_TOPIC, 0, offset,
                T0 + dt.timedelta(minutes=minutes), 0)

    table = KeyedTable(f"{scratch_dir}/table", upsert.RECORD_TIME, ORDER_PAYLOAD, block=10)
    src = f"{scratch_dir}/records"
    batches = [[order(1, 0, 0), order(2, 0, 1), order(3, 0, 2), order(25, 0, 3)],
               [order(1, 5, 4, quantity=4), gone(2, 6, 5), order(3, -5, 6, quantity=9)],
               [order(2, 3, 7, quantity=8), order(31, 7, 8)]]
    expect = [{1: 1, 2: 1, 3: 1, 25: 1}, {1: 4, 3: 1, 25: 1}, {1: 4, 3: 1, 25: 1, 31: 1}]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.mode("append").parquet(src)
        run_to_completion(upsert.start_upsert(read_record_log_stream(spark, src), ORDERS_TOPIC,
                                              table, f"{scratch_dir}/ck"))
        state = upsert.current_state(spark, table).collect()
        assert sorted((r.id, r.quantity) for r in state) == sorted(expect[n].items())
    # The second batch left the bucket of id 25 alone, and every version stays readable.
    written = spark.read.parquet(f"{table.path}/data/1")
    assert {(r.bucket, r.id) for r in written.collect()} == {(0, 1), (0, 2), (0, 3)}
    for n, rows in enumerate(expect):
        assert {r.id: r.image.quantity for r in table.rows(spark, n).collect()} == rows
    assert [(r.id, r.before.quantity, r.after and r.after.quantity)
            for r in table.changes(spark, 1).orderBy("id").collect()] == [(1, 1, 4), (2, 1, None)]
