"""Records that come very late, from slow partitions or in a bad state are
neither lost nor counted twice, and large batches are written by several tasks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from salesflow.functions.csvtext import split_records
from salesflow.operators import changes
from salesflow.plans import report_jobs, stream_jobs
from salesflow.schemas import CDC_RECORDS, ORDERS_TOPIC
from salesflow.sources.changes import kafka_options, read_record_log_stream
from salesflow.sources.lake import replace_days, replace_partitions
from salesflow.streaming import dedup, joins
from salesflow.streaming.runner import run_to_completion
from tests.test_streaming import T0, detail, order

DAY = 24 * 60


def write_logs(spark, path, *batches):
    for rows in batches:
        spark.createDataFrame(rows, CDC_RECORDS).coalesce(1).write.mode("append").parquet(path)


def test_details_and_copies_count_however_late(spark, scratch_dir):
    write_logs(spark, f"{scratch_dir}/log", [order(1, 0, 0)], [order(2, 5 * DAY, 1)],
               [detail(10, 1, 8 * DAY, 0, total=70), order(1, 9 * DAY, 2)])
    records = read_record_log_stream(spark, f"{scratch_dir}/log", max_files_per_trigger=1)
    run_to_completion(joins.start_hourly_sales(records, f"{scratch_dir}/hours", f"{scratch_dir}/a"))
    hours = joins.hourly_totals(spark.read.parquet(f"{scratch_dir}/hours"))
    assert hours.agg(F.sum("n_pairs"), F.sum("revenue")).first() == (2, 140)
    run_to_completion(dedup.start_dedup(records, f"{scratch_dir}/out", f"{scratch_dir}/seen",
                                        f"{scratch_dir}/b"))
    out = spark.read.parquet(f"{scratch_dir}/out").where(F.col("topic") == ORDERS_TOPIC)
    assert sorted(r.offset for r in out.collect()) == [0, 1]


def test_near_pairs_from_a_slow_partition_are_found(spark, scratch_dir):
    write_logs(spark, f"{scratch_dir}/log", [order(1, 0, 0)], [order(2, 5 * 60, 1)],
               [order(3, 9 * 60, 2)], [detail(10, 1, 10, 0)])
    records = read_record_log_stream(spark, f"{scratch_dir}/log", max_files_per_trigger=1)
    run_to_completion(joins.start_bounded_join(records, f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 1


def test_lost_offsets_stop_a_query():
    assert kafka_options("host:1", ["t"])["failOnDataLoss"] == "true"


def test_stray_quotes_carriage_returns_and_long_fields():
    # Deliberately damaged text, made up for the test.
    body = 'a,b\n5" rim,1\n"x, ""y""\nz",2\nbare\rreturn,3\n' + "w" * 200_000 + ',4\n"open,5'
    records = split_records(body)
    assert [r["record_no"] for r in records] == list(range(6))
    assert records[1]["fields"] == ['5" rim', "1"]
    assert records[2]["fields"] == ['x, "y"\nz', "2"]
    assert records[3]["fields"] is None
    assert records[4]["fields"] == ["w" * 200_000, "4"]


def test_one_rule_for_valid_json(spark):
    good = order(1, 0, 0)
    rows = [good[:1] + (value,) + good[2:] for value in (
        b"\n\t " + good[1] + b" \r\n", good[1][:-1] + b', "note": {"a": "}{"} }',
        good[1] + b" xyz", b"[1]", good[1] + b" {}", good[1] + b" x}", good[1] + b", {}",
        good[1] + b', "w": {}', good[1] + b"], {}", good[1] + b",0] }")]
    records = spark.createDataFrame(rows, CDC_RECORDS)
    assert [r.order_id for r in changes.order_events(records).collect()] == [1, 1] + [None] * 8
    assert [r.reason for r in changes.tag_records(records).collect()] == [
        None, None, *["malformed"] * 8]


def test_large_batches_and_days_are_several_files(spark, scratch_dir):
    rows = spark.range(0, 400_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256)
                                                .alias("text"), F.lit(3).alias("batch_id"),
                                                F.lit(dt.date(2026, 10, 1)).alias("day"))
    for _ in range(2):
        replace_partitions(rows.drop("day"), f"{scratch_dir}/batches", "batch_id")
    batches = spark.read.parquet(f"{scratch_dir}/batches")
    assert batches.count() == 400_000 and len(batches.inputFiles()) == 4
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "2m")
    try:
        day = dt.date(2026, 10, 1)
        replace_days(rows.drop("batch_id"), f"{scratch_dir}/days", "day", day, day)
    finally:
        spark.conf.unset(size)
    assert len(spark.read.parquet(f"{scratch_dir}/days").inputFiles()) > 1


def test_days_of_the_speed_view_add_up_to_the_stream(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    one = stream_jobs.speed_view_day(spark, root, "2026-11-01").collect()
    assert one and {r.view_date for r in one} == {dt.date(2026, 11, 1)}
    assert all(r.batch_ts.second % 5 == 0 for r in one)
    records = stream_jobs.read_table(spark, root, "cdc_records")
    pairs = stream_jobs.speed.stream_sales(records).where(
        F.to_date(F.greatest("order_ts", "detail_ts")) == "2026-11-01")
    known = stream_jobs.read_table(spark, root, "products").select(F.col("id").alias("product_id"))
    expected = pairs.join(known, "product_id").groupBy("product_id").agg(
        F.sum("quantity"), F.sum("total")).collect()
    sums = Counter()
    for r in one:
        sums[r.product_id, "sold"] += r.sold or 0
        sums[r.product_id, "revenue"] += r.revenue or 0
    assert all(sums[p, "sold"] == (q or 0) and sums[p, "revenue"] == (t or 0)
               for p, q, t in expected if p in {r.product_id for r in one})


def test_unsold_products_lists_products_without_orders(spark, scratch_dir):
    tables = {
        "products": ([(1, "A", "m", "c", 2020, 5, None), (2, "B", "n", "c", 2020, 6, None)],
                     "id long, make string, model string, category string, year int, "
                     "inventory_id long, created_at date"),
        "inventory": ([(5, 10), (6, 20)], "id long, quantity long"),
        "car_orders": ([(1, 1, 1, dt.date(2026, 10, 14))],
                       "id long, product_id long, quantity long, created_at date"),
        "order_detail": ([(1, 1, 3, 100, "cash")],
                         "id long, order_id long, user_id long, total long, payment string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert [r[0] for r in report_jobs.unsold_products(spark, scratch_dir).collect()] == [2]
