"""Small helpers: day suffixes, run stamps, id assignment, CSV file reads,
constraint flags and the archived record-log reader."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesflow.functions.scalar import day_suffix, full_name
from salesflow.operators.facts import conform, on_day, with_run_stamp
from salesflow.operators.quality import flag_violations
from salesflow.operators.ranking import assign_ids
from salesflow.schemas import CAR_ORDERS, CDC_RECORDS
from salesflow.sources.changes import read_record_log
from salesflow.sources.tables import read_csv


def test_day_suffix_and_full_name(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 8), "Ann", None)], "d date, f string, l string")
    row = df.select(day_suffix("d").alias("s"), full_name("f", "l").alias("n")).first()
    assert (row.s, row.n) == ("8_11_2023", None)


def test_run_stamp_conform_and_day_filter(spark):
    df = spark.createDataFrame([(1, 7, 1, dt.date(2026, 10, 14)), (2, 7, 1, None)], CAR_ORDERS)
    stamped = with_run_stamp(conform(df, {"id": "order_id", "created_at": "day"}), "at",
                             dt.date(2026, 11, 9))
    assert stamped.columns == ["order_id", "day", "at"]
    assert [r.id for r in on_day(df, "2026-10-14").collect()] == [1]


def test_assign_ids_continue_after_the_maximum(spark):
    df = spark.createDataFrame([("b", 2), ("a", 9), ("c", 1)], "k string, v int")
    got = sorted((r.k, r.id) for r in assign_ids(df, ["k"], 100).collect())
    assert got == [("a", 101), ("b", 102), ("c", 103)]


def test_read_csv_keeps_quoted_line_breaks(spark, scratch_dir):
    # A made-up order-detail file with a CRLF header and a quoted line break.
    with open(f"{scratch_dir}/details.csv", "w", newline="") as fh:
        fh.write('order_id,user_id,total,payment \r\n1,3,500,"card\r\nsplit"\r\n2,4,70,cash\r\n')
    df = read_csv(spark, f"{scratch_dir}/details.csv",
                  "order_id bigint, user_id bigint, total bigint, payment string")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 3, 500, "card\nsplit"), (2, 4, 70, "cash")]


def test_flag_violations_logs_or_fails(spark):
    audit = spark.createDataFrame([("users", "pk:id", 0), ("products", "fk:inventory_id", 2)],
                                  "table_name string, rule string, violations bigint")
    assert flag_violations(audit) == [("products", "fk:inventory_id", 2)]
    with pytest.raises(ValueError):
        flag_violations(audit, fail=True)


def test_record_log_reader(spark, data_dir):
    log = read_record_log(spark, f"{data_dir}/sf0.001/cdc_records.parquet")
    assert log.schema == CDC_RECORDS
    assert log.where(F.col("topic").isNull()).count() == 0


def test_daily_table_name_has_no_zero_padding():
    from salesflow.streaming.speed import daily_table
    assert daily_table("speedView", dt.date(2023, 11, 8)) == "speedView_8_11_2023"
