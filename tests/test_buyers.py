"""Buyer records against SQL over the accounts' clusters."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow.plans import report_jobs
from tests.conftest import duck_over, rows_of, sql_rows

@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_buyers_equal_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_over(folder)
    con.register("clusters", report_jobs.user_identity_clusters(spark, folder).toPandas())
    got = report_jobs.buyer_master(spark, folder)
    cols, expected = sql_rows(con, report_jobs.BUYER_MASTER_SQL)
    assert got.columns == cols
    assert Counter(rows_of(got)) == Counter(expected)


def test_buyers_are_spread_over_all_tasks(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = report_jobs.buyer_master(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
